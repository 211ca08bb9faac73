"""File readers and writers, catalog publishing, generic rules and the base-id encoder."""

import gzip
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riverbed.functions.ids import encode_base_id
from riverbed.operators.incremental import pending_keys
from riverbed.operators.quality import column_rules
from riverbed.plans.taxi import preview
from riverbed.sources.catalog import materialize
from riverbed.sources.files import (
    number_exported_lines,
    read_csv_inferred,
    read_csv_text,
    read_csv_typed,
    read_headerless,
    rebalance,
    write_csv,
)


def _write(path, text, gz=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode("utf-8")
    with (gzip.open(path, "wb") if gz else open(path, "wb")) as f:
        f.write(data)


def test_csv_readers(spark):
    base = tempfile.mkdtemp(prefix="csv-")
    _write(os.path.join(base, "a", "trips.csv.gz"), "id,fare\n1,2.5\n2,\n", gz=True)
    inferred = read_csv_inferred(spark, os.path.join(base, "a"))
    assert dict(inferred.dtypes) == {"id": "int", "fare": "double"}
    typed = read_csv_typed(spark, os.path.join(base, "a"), "id bigint, fare double")
    assert [tuple(r) for r in typed.collect()] == [(1, 2.5), (2, None)]
    assert dict(read_csv_typed(spark, os.path.join(base, "a")).dtypes) == {"id": "string", "fare": "string"}
    _write(os.path.join(base, "b", "AK.TXT"), "AK,F,1910,Mary,14\nAK,M,1910,John,8\n")
    rows = read_headerless(spark, os.path.join(base, "b"), "state string, sex string, year int, name string, occurences bigint")
    assert rows.count() == 2 and rows.where("name = 'Mary'").first()["occurences"] == 14
    assert rebalance(typed, 3).rdd.getNumPartitions() == 3


def test_csv_round_trip_keeps_nulls(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csvw-"), "out")
    df = spark.createDataFrame([(1, "a b"), (2, None)], "id int, t string")
    write_csv(df, path)
    back = read_csv_typed(spark, path, "id int, t string")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == [(1, "a b"), (2, None)]


def test_materialize_view_and_table(spark):
    df = spark.createDataFrame([(1,)], "x int")
    assert materialize(df, "riverbed_probe_view").count() == 1
    path = os.path.join(tempfile.mkdtemp(prefix="tbl-"), "t")
    assert materialize(df, "riverbed_probe_table", kind="table", path=path).count() == 1
    assert materialize(df, "riverbed_probe_table", kind="table", path=path).count() == 1


def test_pending_keys_and_preview(spark):
    wanted = spark.createDataFrame([(2024, 1), (2024, 2), (2024, 3)], "year int, month int")
    done = spark.createDataFrame([(2024, 2), (2024, 2)], "year int, month int")
    assert sorted(tuple(r) for r in pending_keys(wanted, done, ["year", "month"]).collect()) == [(2024, 1), (2024, 3)]
    assert preview(wanted, "month").count() == 3
    assert [r["month"] for r in preview(wanted, "month", test_run=True, n=2).collect()] == [1, 2]


def test_column_rules(spark):
    df = spark.createDataFrame([("abc", None), ("abcdef", "x"), (None, "y")], "code string, name string")
    got = {(r["test"], r["column_name"]): r["failures"] for r in column_rules(df, ["name", "code"], {"code": 3}).collect()}
    assert got == {("not_null", "name"): 1, ("not_null", "code"): 1, ("max_length", "code"): 1}


def test_base_id_matches_a_python_udf(spark):
    def _python_encode(base):
        # Row-at-a-time reference used only to check the native expression.
        if base is None:
            return None
        try:
            number = int(base[1:])
        except ValueError:
            return None
        prefix = "s/" if number % 7 == 0 else "a/" if number % 3 == 0 else "e/"
        return prefix + format(number, "03x")

    values = [f"B{i:05d}" for i in range(0, 5000, 37)] + [None, "B", "Bx1", "B99999"]
    df = spark.createDataFrame([(v,) for v in values], "b string")
    ref = F.udf(_python_encode, StringType())
    rows = df.select(encode_base_id(F.col("b")).alias("native"), ref(F.col("b")).alias("python")).collect()
    assert all(r["native"] == r["python"] for r in rows)


def test_orphans_and_null_gate(spark):
    import pytest as _pytest

    from riverbed.operators.quality import assert_no_nulls, orphan_count

    child = spark.createDataFrame([(1,), (2,), (None,), (9,), (9,)], "zone int")
    parent = spark.createDataFrame([(1,), (2,), (2,)], "locationid int")
    assert sorted(r["zone"] for r in orphan_count(child, "zone", parent, "locationid").collect()) == [9, 9]
    assert_no_nulls(parent, "zones")
    with _pytest.raises(ValueError):
        assert_no_nulls(child, "trips")


def test_conversion_status_honours_quotes_and_field_counts(spark):
    from riverbed.sources.files import convert_with_status

    base = tempfile.mkdtemp(prefix="convert-")
    # Made-up name files: one good (with a quoted comma), one with an extra field, one short line, one empty.
    _write(os.path.join(base, "in", "good.csv"), 'Ann,F,10\n"Lee, Jr",M,4\n')
    _write(os.path.join(base, "in", "extra.csv"), "Bo,M,3,x\n")
    _write(os.path.join(base, "in", "short.csv"), "Cy,F\n")
    _write(os.path.join(base, "in", "empty.csv"), "")
    columns = [("name", "string"), ("sex", "string"), ("occurences", "bigint")]
    got = {r["file_name"]: (r["status"], r["row_count"]) for r in convert_with_status(spark, os.path.join(base, "in"), os.path.join(base, "out"), columns).collect()}
    assert got == {"good.csv": ("processed", 2), "extra.csv": ("failed", 0), "short.csv": ("failed", 0), "empty.csv": ("processed", 0)}
    names = sorted(r["name"] for r in spark.read.parquet(os.path.join(base, "out")).collect())
    assert names == ["Ann", "Lee, Jr"]


def test_exported_lines_are_numbered_by_their_place(spark, tmp_path):
    files = {"part-1.csv": [9, 3, 7], "part-0.csv": [5, 1, *range(400, 0, -1)], "part-2.csv": [], "part-3.csv": [2]}
    for name, values in files.items():
        (tmp_path / name).write_text("\n".join(["id", *map(str, values)]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")  # several splits for one file
    try:
        numbered = number_exported_lines(read_csv_text(spark, str(tmp_path), ["id"])).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    written = [value for name in sorted(files) for value in files[name]]
    assert [(r["line_no"], int(r["id"])) for r in numbered] == list(enumerate(written, 1))
