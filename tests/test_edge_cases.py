"""Hand-built rows with literal expectations, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from riverbed.functions.codes import payment_description, weekday_name
from riverbed.functions.dates import compact_date, first_date_text
from riverbed.functions.ids import encode_base_id
from riverbed.operators.extract import element_text, parse_archive_listing
from riverbed.operators.keys import fill_from_neighbors, latest_with_ties
from riverbed.plans import bike, names, sales, taxi

D = dt.date


def test_latest_with_ties_keeps_tied_latest_rows_only(spark):
    df = spark.createDataFrame(
        [(1, D(2024, 1, 1), "a"), (1, D(2024, 1, 2), "b"), (1, D(2024, 1, 2), "c"), (None, D(2024, 1, 3), "d"), (2, None, "e")],
        "k int, d date, v string",
    )
    got = sorted(r["v"] for r in latest_with_ties(df, "k", "d").collect())
    assert got == ["b", "c"]


def test_fill_from_neighbors_uses_next_then_previous_row(spark):
    df = spark.createDataFrame([(1, D(2024, 1, 1), None), (2, D(2024, 2, 1), None), (3, D(2024, 3, 1), None)], "id int, s date, e date")
    got = {r["id"]: r["e"] for r in fill_from_neighbors(df, "e", "s", [F.col("id")]).collect()}
    assert got == {1: D(2024, 2, 1), 2: D(2024, 3, 1), 3: D(2024, 2, 1)}


def test_repair_amounts(spark):
    df = spark.createDataFrame([(None, 2, -5.0), (20.0, 4, None), (7.0, 2, 0.0), (-10.0, 2, None), (None, 0, None)], "sls_sales double, sls_quantity bigint, sls_price double")
    got = [(r["sls_sales"], r["sls_quantity"], r["sls_price"]) for r in sales.repair_amounts(df).collect()]
    assert got == [(10.0, 2, 5.0), (20.0, 4, 5.0), (7.0, 2, 0.0), (-10.0, 2, -5.0), (None, 0, None)]


def test_product_key_split(spark):
    df = spark.createDataFrame(
        [(1, "CO-RF-FR-R92B-58", "n", None, None, D(2024, 1, 1), None), (2, "ABC", "n", 1.0, "m", D(2024, 1, 2), None)],
        "prd_id bigint, prd_key string, prd_nm string, prd_cost double, prd_line string, prd_start_dt date, prd_end_dt date",
    )
    rows = {r["prd_id"]: r for r in sales.clean_products(df).collect()}
    assert (rows[1]["prd_cat_id"], rows[1]["prd_sub_key"]) == ("CO_RF", "FR-R92B-58")
    assert (rows[2]["prd_cat_id"], rows[2]["prd_sub_key"]) == (None, None)
    assert rows[1]["prd_cost"] == 0.0 and rows[1]["prd_line"] == "N/A" and rows[2]["prd_line"] == "m"


def test_bad_order_date_becomes_day_before_shipping(spark):
    df = spark.createDataFrame(
        [("SO1", "P", 1, 0, 20110105, 20110110, 10.0, 1, 10.0), ("SO2", "P", 1, 20111301, 20110105, 20110110, 10.0, 1, 10.0)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt bigint, sls_ship_dt bigint, sls_due_dt bigint, sls_sales double, sls_quantity bigint, sls_price double",
    )
    got = [r["sls_order_dt"] for r in sales.clean_order_lines(df).collect()]
    assert got == [D(2011, 1, 4), D(2011, 1, 4)]


def test_compact_date_rejects_short_and_impossible_values(spark):
    df = spark.createDataFrame([(20240131,), (2024013,), (20241301,), (None,)], "d bigint")
    assert [r[0] for r in df.select(compact_date(F.col("d"))).collect()] == [D(2024, 1, 31), None, None, None]


def test_cost_bands(spark):
    df = spark.createDataFrame([(99.0,), (100.0,), (500.0,), (1500.0,), (None,)], "cost double")
    got = [r[0] for r in df.select(sales.cost_band(F.col("cost"))).collect()]
    assert got == ["Below 100", "100-500", "100-500", "500-1000", "500-1000"]


def test_customer_segments_month_part_lifespan(spark):
    fact = spark.createDataFrame(
        [(1, D(2023, 1, 5), 2500.0), (1, D(2023, 12, 5), 2500.0), (2, D(2023, 1, 5), 2500.0), (2, D(2024, 1, 5), 2500.0)],
        "customer_key bigint, order_date date, sales_amount double",
    )
    coded = {r["segment"]: r["customer_count"] for r in sales.customer_segments(fact).collect()}
    assert coded == {"VIP": 1, "New": 1}
    total = {r["segment"]: r["customer_count"] for r in sales.customer_segments(fact, lifespan="total").collect()}
    assert total == {"VIP": 2}


def test_product_year_performance_labels(spark):
    fact = spark.createDataFrame([(D(2020, 5, 1), "A", 10.0), (D(2021, 5, 1), "A", 10.0)], "order_date date, product_name string, sales_amount double")
    got = sorted((r["year"], r["avg_change"], r["py_change"]) for r in sales.product_year_performance(fact).collect())
    assert got == [(2020, "Above Average", "No Change"), (2021, "Above Average", "Increase")]


def test_longest_streak_counts_total_years_by_default(spark):
    df = spark.createDataFrame(
        [(2000, "A", "F", 10), (2001, "A", "F", 10), (2002, "B", "F", 10), (2003, "A", "F", 10)],
        "year int, name string, sex string, occurences bigint",
    )
    default = {(r["name"], r["num_consecutive_years"]) for r in names.longest_top_streak(df).collect()}
    assert ("A", 3) in default
    true_runs = {(r["name"], r["num_consecutive_years"]) for r in names.longest_top_streak(df, consecutive=True).collect()}
    assert ("A", 2) in true_runs and ("A", 3) not in true_runs


def test_gender_balance_excludes_even_and_single_sex(spark):
    df = spark.createDataFrame(
        [("Even", "F", 50), ("Even", "M", 50), ("Close", "F", 49), ("Close", "M", 51), ("Solo", "F", 10), ("Close", "M", None)],
        "name string, sex string, occurences bigint",
    )
    assert [r["name"] for r in names.gender_balance(df).collect()] == ["Close"]


def test_trip_cleaning_drops_short_and_round_trips(spark):
    base = dt.datetime(2024, 1, 1, 8, 0, 0)
    rows = [
        ("a", base, base + dt.timedelta(seconds=60), "1", "2"),
        ("b", base, base + dt.timedelta(seconds=61), "1", "2"),
        ("c", base, base + dt.timedelta(seconds=300), "1", "1"),
        ("d", base, base + dt.timedelta(seconds=300), "1", None),
        ("e", base + dt.timedelta(microseconds=900000), base + dt.timedelta(seconds=61, microseconds=100000), "1", "2"),
    ]
    df = spark.createDataFrame(rows, "ride_id string, started_at timestamp_ntz, ended_at timestamp_ntz, start_station_id string, end_station_id string").select(
        F.lit("classic_bike").alias("rideable_type"), "started_at", "ended_at", F.lit("S").alias("start_station_name"),
        "start_station_id", F.lit("E").alias("end_station_name"), "end_station_id", F.lit(1.0).alias("start_lat"),
        F.lit(1.0).alias("start_lng"), F.lit(1.0).alias("end_lat"), F.lit(1.0).alias("end_lng"),
        F.lit(" Subscriber").alias("member_casual"), F.lit(2024).alias("year"), F.lit(1).alias("month"), "ride_id",
    )
    got = bike.clean_trips(df).collect()
    assert [r["trip_duration"] for r in got] == [61, 61]
    assert got[0]["member_casual"] == " subscriber"


def test_rider_type_mapping(spark):
    from riverbed.functions.codes import rider_type

    df = spark.createDataFrame([("Customer",), ("SUBSCRIBER",), (None,), ("member",)], "m string")
    assert [r[0] for r in df.select(rider_type(F.col("m"))).collect()] == ["casual", "member", "unknown", "member"]


def test_weekday_name_is_iso(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 12, 0),), (dt.datetime(2024, 1, 8, 0, 0),)], "t timestamp_ntz")
    assert [r[0] for r in df.select(weekday_name(F.col("t"))).collect()] == ["sunday", "monday"]


def test_payment_codes_and_labels(spark):
    df = spark.createDataFrame([(None,), (0,), (2,), (7,)], "payment_type bigint")
    got = df.select(
        F.coalesce(F.col("payment_type").cast("int"), F.lit(0)).alias("code"), payment_description(F.col("payment_type")).alias("label")
    ).collect()
    assert [(r["code"], r["label"]) for r in got] == [(0, None), (0, None), (2, "Cash"), (7, None)]


def test_previous_month_rolls_over_the_year():
    assert taxi.previous_month(D(2025, 1, 15)) == (2024, 12)
    assert taxi.previous_month(D(2024, 7, 15)) == (2024, 6)


def test_date_text_patterns(spark):
    df = spark.createDataFrame([("born 19 September 1964 Rome",), ("December 1, 1913",), ("15 March 44 BC",), ("N/A",), (None,)], "t string")
    got = [r[0] for r in df.select(first_date_text(F.col("t"))).collect()]
    assert got == ["19 September 1964", "December 1, 1913", None, None, None]


def test_html_element_text():
    html = '<div class="ad">x</div><div class="namedef big"> From <b>Latin</b> &amp; more <div>in</div> </div><div class="namedef">2</div>'
    assert element_text(html, "div", "namedef") == "FromLatin& morein"
    assert element_text('<div class="namedef"> From <b>Latin</b> </div>', "div", "namedef") == "FromLatin"
    assert element_text("<p>none</p>", "div", "namedef") is None


def test_archive_listing(spark):
    # Made-up bucket listing for the test.
    xml = (
        "<ListBucketResult><Contents><Key>202506-citibike-tripdata.zip</Key></Contents>"
        "<Contents><Key>2013-citibike-tripdata.zip</Key></Contents>"
        "<Contents><Key>JC-202506-citibike-tripdata.csv.zip</Key></Contents>"
        "<Contents><Key>index.html</Key></Contents></ListBucketResult>"
    )
    df = spark.createDataFrame([(bytearray(xml.encode()),)], "value binary")
    got = sorted((r["archive_key"], r["year"], r["month"]) for r in parse_archive_listing(df).collect())
    assert got == [("2013-citibike-tripdata.zip", 2013, None), ("202506-citibike-tripdata.zip", 2025, 6)]


def test_base_id_encoding(spark):
    df = spark.createDataFrame([("B00021",), ("B00009",), ("B04100",), (None,), ("Bxx",)], "b string")
    assert [r[0] for r in df.select(encode_base_id(F.col("b"))).collect()] == ["s/015", "a/009", "e/1004", None, None]


def test_zone_cleaning(spark):
    zones = spark.createDataFrame(
        [(1, "A", "z1", "Boro Zone"), (2, "N/A", "z2", "Yellow Zone"), (3, None, "z3", None), (4, "B", "z4", None)],
        "locationid int, borough string, zone string, service_zone string",
    )
    got = sorted((r["locationid"], r["service_zone"]) for r in taxi.clean_zones(zones).collect())
    assert got == [(1, "Green Zone"), (4, None)]


def test_fact_repeats_per_version_unless_current_only(spark):
    lines = spark.createDataFrame(
        [("SO1", "P-1", 7, D(2024, 1, 2), D(2024, 1, 3), D(2024, 1, 4), 20.0, 2, 10.0)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales double, sls_quantity bigint, sls_price double",
    )
    products = spark.createDataFrame(
        [(1, "P-1", 10.0, D(2023, 1, 1)), (2, "P-1", 12.0, D(2023, 6, 1))],
        "product_key bigint, product_number string, cost double, start_date date",
    )
    customers = spark.createDataFrame([(5, 7)], "customer_key bigint, customer_id bigint")
    assert sales.fact_sales(lines, products, customers).count() == 2
    current = sales.fact_sales(lines, products, customers, current_only=True).collect()
    assert [r["product_key"] for r in current] == [2]


def test_end_dates_from_neighbours_within_a_product(spark):
    df = spark.createDataFrame([(1, D(2024, 1, 1), None), (2, D(2024, 2, 1), None), (3, D(2024, 3, 1), None)], "id int, s date, e date")
    keyed = df.withColumn("k", F.when(F.col("id") < 3, F.lit("a")).otherwise(F.lit("b")))
    got = {r["id"]: r["e"] for r in fill_from_neighbors(keyed, "e", "s", [F.col("id")], partition_by=["k"]).collect()}
    assert got == {1: D(2024, 2, 1), 2: D(2024, 1, 1), 3: None}


def test_load_window_modes(spark):
    periods = spark.createDataFrame([(y, m) for y in (2019, 2024, 2025) for m in range(1, 13)], "year int, month int")

    def got(mode, as_of):
        return sorted(tuple(r) for r in taxi.load_window(periods, as_of, mode).collect())

    assert got("previous_month", D(2025, 1, 15)) == [(2024, 12)]
    assert got("year_to_date", D(2024, 5, 1)) == [(2024, 1), (2024, 2), (2024, 3)]
    assert got("year_to_date", D(2024, 2, 1)) == []
    assert len(got("since", D(2024, 5, 1))) == 24


def test_sums_and_means_treat_special_values_as_plain_ones_do(spark):
    from riverbed.functions.numbers import exact_avg, exact_sum

    rows = [("exact", 0.1), ("exact", 0.2), ("exact", None), ("nan", 1.0), ("nan", float("nan")), ("huge", 1e29), ("huge", 3e29), ("none", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: (str(r["s"]), str(r["m"])) for r in df.groupBy("k").agg(exact_sum(F.col("v")).alias("s"), exact_avg(F.col("v")).alias("m")).collect()}
    assert got == {"exact": ("0.3", "0.15"), "nan": ("nan", "nan"), "huge": ("4e+29", "2e+29"), "none": ("None", "None")}


def test_dates_text_and_html_beyond_ascii(spark):
    from riverbed.functions.dates import first_date_text
    from riverbed.functions.text import strip
    from riverbed.operators.extract import element_text

    row = spark.createDataFrame([("né le 19 août 1964", " x ")], "d string, t string").select(first_date_text(F.col("d")), strip(F.col("t"))).first()
    assert tuple(row) == ("19 août 1964", "x")
    assert element_text('<div class="n"> a < b <i> c </i></div>', "div", "n") == "a < bc"
