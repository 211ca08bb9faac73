"""The stored summary of active customers. All orders are made up."""

import datetime as dt
import random
import tempfile

from riverbed.plans.sales_customers import active_customers, distinct_customers, read_monthly_customers, store_monthly_customers


def test_any_span_counts_each_customer_once(spark):
    pick = random.Random(1)
    orders = [(dt.date(2020 + pick.randint(0, 2), pick.randint(1, 12), pick.randint(1, 28)), pick.choice([pick.randint(1, 40), 70_000, 32_768, 32_769])) for _ in range(150)]
    fact = spark.createDataFrame([*orders, (None, 1), (dt.date(2020, 1, 1), None)], "order_date date, customer_key bigint")
    path = tempfile.mkdtemp(prefix="customers-")
    store_monthly_customers(fact.where("order_date < '2022-03-01'"), path)
    store_monthly_customers(fact.where("order_date >= '2022-03-01'"), path)  # later months join the stored ones
    summary = read_monthly_customers(spark, path)
    for first, last in [((2020, 1), (2022, 12)), ((2020, 11), (2021, 2)), ((2021, 5), (2021, 5)), ((2019, 1), (2019, 12))]:
        months = {(o.year, o.month) for o, _ in orders if first <= (o.year, o.month) <= last}
        assert distinct_customers(summary, dt.date(*first, 1), dt.date(*last, 1)) == len({c for o, c in orders if (o.year, o.month) in months})

    report = active_customers(summary).collect()
    new = {period: sum(r["new_customers"] for r in report if r["period"] == period) for period in ("month", "quarter", "year")}
    assert set(new.values()) == {len({c for _, c in orders})}
