"""Message validation and the warehouse's null gate, with literal expectations."""

from pyspark.sql import functions as F

from riverbed.plans import sales
from riverbed.plans.messages import classify_messages


def test_only_one_json_value_is_a_valid_message(spark):
    # Payloads made up for this test.
    reasons = {
        '{"station_id":"a"}': None,
        ' {"station_id":"a", "more":{"x":[1, 2]}} \n': None,
        '{"station_id":"a"} trailing': "malformed",
        '{"station_id":"a"}{"station_id":"b"}': "malformed",
        '{"station_id":"a"},{"station_id":"b"}': "malformed",
        '{"station_id":"a"}] x': "malformed",
        '{"station_id":"a"},"end":1}': "malformed",
        '{"station_id":null}': "missing:station_id",
        "": "malformed",
    }
    rows = spark.createDataFrame([("station_status", bytearray(text.encode())) for text in reasons], "source string, value binary")
    got = {row["value"].decode(): row["reason"] for row in classify_messages(rows).collect()}
    assert got == reasons


def test_a_table_that_now_fails_the_gate_leaves_no_earlier_rows(spark, sf_dir, tmp_path, monkeypatch):
    target = str(tmp_path / "warehouse")

    def rows(place):
        return spark.read.parquet(f"{target}/{place}/product_categories").count()

    sales.load_warehouse(spark, sf_dir, target)
    loaded = rows(".")
    assert loaded > 0 and rows("rejected") == 0
    tables = sales.cleaned_tables(spark, sf_dir)
    tables["product_categories"] = tables["product_categories"].withColumn("cat", F.lit(None).cast("string"))
    monkeypatch.setattr(sales, "cleaned_tables", lambda *_: tables)
    sales.load_warehouse(spark, sf_dir, target)
    assert rows(".") == 0 and rows("rejected") == loaded
