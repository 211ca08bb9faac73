"""Reports for planning, on small made-up rows with known answers."""

import datetime as dt
import json

from riverbed.plans.bike import demand_forecast
from riverbed.plans.names import name_profiles
from riverbed.plans.sales import margin_by_month, schema_checks
from riverbed.plans.streams import network_history
from riverbed.plans.taxi import route_times, service_share


def rows_of(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_profiles_join_names_whatever_their_case_and_padding(spark):
    names = spark.createDataFrame(
        [("Ada ", "F", 2000, 5), ("ada", "M", 2001, 5), ("ADA", "F", 1999, 1), ("Bo", "M", 2000, 2)],
        "name string, sex string, year int, occurences bigint",
    )
    at = dt.datetime(2024, 1, 1)
    meanings = spark.createDataFrame(
        [("ada", "late", at, 9), ("ada", "early", at, 3), ("zoe", "life", at, 1)],
        "name string, meaning string, received_at timestamp, msg_id bigint",
    )
    figures = spark.createDataFrame([("ada", "Ada Z"), ("ada", "Ada B")], "name string, full_name string")
    assert rows_of(name_profiles(names, meanings, figures)) == [
        ("ada", 6, 5, 1999, 2001, 2000, "early", ["Ada B", "Ada Z"]),
        ("bo", 0, 2, 2000, 2000, 2000, None, []),
    ]


def test_for_hire_copies_and_unknown_zones_do_not_count(spark):
    fact = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 5), "Yellow")], "pickup_locationid int, pickup_datetime timestamp_ntz, service_type string"
    )
    trip = (1, 2, dt.datetime(2024, 1, 9))
    hired = spark.createDataFrame(
        [trip, trip, (1, 1, dt.datetime(2024, 1, 9)), (1, 7, trip[2]), (None, 1, trip[2])],
        "pulocationid int, dolocationid int, pickup_datetime timestamp_ntz",
    )
    zones = spark.createDataFrame([(1, "A"), (2, None)], "locationid int, zone string")
    month = dt.datetime(2024, 1, 1)
    assert rows_of(service_share(fact, hired, zones)) == [(1, "A", month, "For-hire", 2, 2 / 3), (1, "A", month, "Yellow", 1, 1 / 3)]


def test_schema_checks_count_characters_and_orphans(spark):
    tables = {
        "customer_location": spark.createDataFrame([("a",), ("x",), ("x",), (None,)], "cid string"),
        "customer_info": spark.createDataFrame([("a",)], "cid string"),
        "customer_order_info": spark.createDataFrame([("A",)], "cst_key string"),
        "product_info": spark.createDataFrame([("p", "é" * 50), ("p", "é" * 51)], "prd_cat_id string, prd_nm string"),
        "product_categories": spark.createDataFrame([("p",)], "id string"),
    }
    failed = schema_checks(tables).where("status = 'fail'")
    assert rows_of(failed) == [
        ("customer_location", "cid", "foreign_key", 2, 1, "fail"),
        ("customer_order_info", "cst_key", "foreign_key", 1, 1, "fail"),
        ("product_info", "prd_nm", "max_length", 1, 1, "fail"),
    ]


def test_forecast_uses_only_past_rides(spark):
    start = dt.datetime(2024, 1, 15)
    hours = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=h) for h in range(21 * 24)]
    weather = spark.createDataFrame([(h, None) for h in hours], "timestamp timestamp_ntz, weather string")
    past = [(h,) for h in hours if h < start and h.hour == 8 for _ in range(4)]
    later = [(start,)] * 9
    first, second = (
        {r.ride_hour: r for r in demand_forecast(spark.createDataFrame(t, "started_at timestamp_ntz"), weather, start).collect()}
        for t in (past, past + later)
    )
    assert len(first) == 7 * 24 and second[start].actual_rides == 9
    assert all(first[h].predicted_rides == second[h].predicted_rides == (4.0 if h.hour == 8 else 0.0) for h in first)


def test_route_times_are_true_quantiles(spark):
    start = dt.datetime(2024, 3, 10, 1, 59, 59, 900_000)
    lasting = lambda here, there, seconds: (here, there, start, start + dt.timedelta(seconds=seconds))
    trips = [lasting(1, 2, s) for s in (*range(10, 110, 10), 0, -5)] + [lasting(2, 1, 0.9), lasting(3, 3, 7), lasting(3, 3, 7.5)]
    fact = spark.createDataFrame(trips, "pickup_locationid int, dropoff_locationid int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    assert rows_of(route_times(fact)) == [(1, 2, 10, 50, 90), (2, 1, 1, 0, 0), (3, 3, 2, 7, 7)]


def test_margin_takes_the_version_valid_at_the_order(spark):
    day = lambda month, number: dt.date(2024, month, number)
    versions = spark.createDataFrame(
        [(1, "P", day(1, 10), "Old", 1.0), (2, "P", day(2, 10), "Lower id", 9.0), (3, "P", day(2, 10), "New", 2.0)],
        "product_id bigint, product_number string, start_date date, category string, cost double",
    )
    lines = spark.createDataFrame(
        [("P", day(1, 1), 10.0, 1), ("P", day(1, 1), 10.0, 1), ("P", day(2, 9), None, 3), ("P", day(2, 10), 5.0, 1), ("Q", day(2, 10), 5.0, 1)],
        "sls_prd_key string, sls_order_dt date, sls_sales double, sls_quantity bigint",
    )
    assert rows_of(margin_by_month(lines, versions)) == [
        (day(1, 1), "Old", 20.0, 2.0, 18.0), (day(2, 1), "New", 5.0, 2.0, 3.0), (day(2, 1), "Old", 0.0, 3.0, -3.0),
    ]


def test_network_history_has_every_quarter_hour(spark):
    at = lambda hour, minute: dt.datetime(2024, 6, 1, hour, minute)
    told = [
        ("station_information", {"station_id": "a"}, at(9, 0)), ("station_information", {"station_id": "b"}, at(9, 0)),
        ("station_status", {"station_id": "a", "num_bikes_available": 3, "num_docks_available": 1}, at(8, 1)),
        ("station_status", {"station_id": "a", "num_bikes_available": 4, "num_docks_available": None}, at(8, 15)),
        ("station_status", {"station_id": "unknown", "num_bikes_available": 4}, at(7, 0)),
        ("station_status", {"station_id": "b", "num_bikes_available": 5, "num_docks_available": 6}, at(8, 46)),
    ]
    rows = [(i, source, json.dumps(value).encode(), time, i) for i, (source, value, time) in enumerate(told)]
    messages = spark.createDataFrame(rows, "msg_id bigint, source string, value binary, received_at timestamp, broker_offset bigint")
    found = network_history(messages)
    assert rows_of(found) == [(at(8, 15), 1, 4, 0), (at(8, 30), 1, 4, 0), (at(8, 45), 1, 4, 0), (at(9, 0), 2, 9, 6)]
    assert network_history(messages.where("source = 'none'")).count() == 0
