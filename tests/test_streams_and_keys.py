"""Ordered numbering, running maxima, stream semantics, restarts and load reruns."""

import datetime as dt
import json
import os
import pathlib
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riverbed.operators.keys import running_max_before, sequence_key
from riverbed.plans import messages, names, streams, taxi
from riverbed.streaming.stateful import merge_latest, tumbling_counts_stream, watermark_filtered_counts
from riverbed.streaming.sinks import read_version, write_version

T0 = dt.datetime(2024, 6, 1, 0, 0, 0)


def test_sequence_key_equals_global_row_number(spark):
    rows = [(i % 7, None if i % 5 == 0 else f"v{i % 3}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b string, c int")
    order = [F.col("a").asc(), F.col("b").asc_nulls_last(), F.col("c").desc()]
    want = {r["c"]: r["n"] for r in df.withColumn("n", F.row_number().over(Window.orderBy(*order))).collect()}
    for parts in (1, 3, 16):
        got = {r["c"]: r["n"] for r in sequence_key(df, order, "n", partitions=parts).collect()}
        assert got == want


def test_running_max_before_matches_brute_force(spark):
    rows = [(i, (i * 37) % 101) for i in range(150)]
    df = spark.createDataFrame(rows, "pos int, v int")
    got = {r["pos"]: r["m"] for r in running_max_before(df, [F.col("pos")], "v", "m", partitions=5).collect()}
    seen = None
    for pos, v in rows:
        assert got[pos] == seen
        seen = v if seen is None else max(seen, v)


def _ticks(spark, times):
    rows = [(1, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=i), i, i) for i, s in enumerate(times)]
    return spark.createDataFrame(rows, "test_data int, event_time timestamp, received_at timestamp, broker_offset bigint, msg_id bigint")


def test_late_row_of_a_closed_window_is_dropped(spark):
    df = _ticks(spark, [10, 120, 180, 20])
    got = {(r["event_hour"], r["num_hits"]) for r in watermark_filtered_counts(
        df, ["received_at", "broker_offset", "msg_id"], "event_time", "test_data", "1 minute", 1.0
    ).collect()}
    assert (T0, 1) in got
    assert sum(n for _, n in got) == 3


def test_carried_watermark_applies_to_the_next_batch(spark):
    df = _ticks(spark, [20])
    got = watermark_filtered_counts(
        df, ["received_at", "broker_offset", "msg_id"], "event_time", "test_data", "1 minute", 1.0,
        carried_max=T0 + dt.timedelta(seconds=180),
    ).collect()
    assert got == []


def test_spark_watermark_with_one_message_per_batch_agrees(spark):
    times = [10, 120, 180, 20, 185, 61]
    folder = tempfile.mkdtemp(prefix="ticks-")
    for i, s in enumerate(times):
        spark.createDataFrame([(1, T0 + dt.timedelta(seconds=s))], "test_data int, event_time timestamp").write.parquet(
            os.path.join(folder, f"in/{i:03d}")
        )
    src = spark.readStream.schema("test_data int, event_time timestamp").option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", True
    ).parquet(os.path.join(folder, "in"))
    query = (
        tumbling_counts_stream(src, "event_time", "test_data").writeStream.outputMode("update").format("memory")
        .queryName("tick_counts_probe").option("checkpointLocation", os.path.join(folder, "ckpt")).start()
    )
    query.processAllAvailable()
    query.stop()
    native = {}
    for r in spark.table("tick_counts_probe").collect():
        native[(r["event_hour"], r["test_data"])] = r["num_hits"]
    exact = {(r["event_hour"], r["test_data"]): r["num_hits"] for r in watermark_filtered_counts(
        _ticks(spark, times), ["received_at", "broker_offset", "msg_id"], "event_time", "test_data", "1 minute", 1.0
    ).collect()}
    assert native == exact


def test_keep_latest_never_regresses(spark):
    folder = tempfile.mkdtemp(prefix="latest-")
    schema = "station_id string, v int, event_time timestamp, _offset bigint, _msg_id bigint"
    merge = merge_latest("station_id", ["event_time", "_offset", "_msg_id"])
    newer = spark.createDataFrame([("s", 2, T0 + dt.timedelta(seconds=2), 1, 1)], schema)
    older = spark.createDataFrame([("s", 1, T0 + dt.timedelta(seconds=1), 2, 2)], schema)
    write_version(newer, 0, folder, schema, merge)
    write_version(older, 1, folder, schema, merge)
    write_version(older, 1, folder, schema, merge)
    assert [r["v"] for r in read_version(spark, folder, schema).collect()] == [2]


def test_status_stream_restart_adds_nothing(spark, odd_dir):
    run = streams.StreamRun(spark, "status-restart", base=tempfile.mkdtemp(prefix="status-"))
    first = streams.ingest_station_status(spark, odd_dir, run).count()
    second = streams.ingest_station_status(spark, odd_dir, run).count()
    landed = spark.read.parquet(os.path.join(odd_dir, "landed_messages.parquet")).where("source = 'station_status'").count()
    assert first == second == landed


def test_info_stream_keeps_one_row_per_station(spark, odd_dir):
    run = streams.StreamRun(spark, "info-restart", base=tempfile.mkdtemp(prefix="info-"))
    rows = streams.ingest_station_info(spark, odd_dir, run)
    again = streams.ingest_station_info(spark, odd_dir, run)
    assert rows.count() == rows.select("station_id").distinct().count() == again.count()


def test_published_json_round_trips(spark, sf_dir):
    green = spark.read.parquet(os.path.join(sf_dir, "green_trips.parquet")).limit(50)
    out = messages.json_messages(green).collect()
    for msg, row in zip(out, green.collect()):
        parsed = json.loads(msg["value"])
        assert list(parsed) == green.columns
        for key, value in row.asDict().items():
            if isinstance(value, dt.datetime):
                text = value.isoformat()
                assert parsed[key] == text
            else:
                assert parsed[key] == value


def test_incremental_append_is_inclusive_and_keyed(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="inc-"), "t")
    schema = "k int, ts timestamp_ntz"
    t = {i: dt.datetime(2024, 1 + i, 1) for i in (1, 2, 3)}
    taxi.incremental_append(spark, spark.createDataFrame([(2, t[2])], schema), target, ts="ts")
    taxi.incremental_append(spark, spark.createDataFrame([(i, t[i]) for i in (1, 2, 3)], schema), target, ts="ts")
    assert sorted(r["k"] for r in taxi.read_loaded(spark, target).collect()) == [2, 2, 3]
    keyed = os.path.join(tempfile.mkdtemp(prefix="inc-"), "t")
    taxi.incremental_append(spark, spark.createDataFrame([(2, t[2])], schema), keyed, ts="ts")
    taxi.incremental_append(spark, spark.createDataFrame([(i, t[i]) for i in (1, 2, 3)], schema), keyed, ts="ts", unique_key=["k"])
    assert sorted(r["k"] for r in taxi.read_loaded(spark, keyed).collect()) == [2, 3]
    assert taxi.read_loaded(spark, keyed).columns == ["k", "ts"]


def test_enrichment_resume_skips_filled_and_replaces_partial(spark):
    schema = names.ENRICHMENT_SCHEMA
    previous = spark.createDataFrame(
        [("ann", "Ann Old", "t", "d", "d", None, "filled"), ("bob", "Bob Part", "t", "d", "d", None, "partial")], schema
    )
    fresh = spark.createDataFrame(
        [("ann", "Ann New", "t", "d", "d", None, "filled"), ("bob", "Bob Full", "t", "d", "d", None, "filled")], schema
    )
    requested = spark.createDataFrame([("ann",), ("bob",)], "name string")
    got = sorted(r["full_name"] for r in names.resume_enrichment(previous, requested, fresh).collect())
    assert got == ["Ann Old", "Bob Full"]


def test_fill_from_neighbors_matches_brute_force_across_ranges(spark):
    from riverbed.operators.keys import fill_from_neighbors

    rows = [(i, None if i % 4 == 0 else i * 10, None if i % 3 else -i) for i in range(0, 300, 2)]
    df = spark.createDataFrame(rows, "id int, s int, e int")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        got = {r["id"]: r["e"] for r in fill_from_neighbors(df, "e", "s", [F.col("id")]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for k, (i, s, e) in enumerate(rows):
        nxt = rows[k + 1][1] if k + 1 < len(rows) else None
        prv = rows[k - 1][1] if k > 0 else None
        want = e if e is not None else (nxt if nxt is not None else prv)
        assert got[i] == want, (i, got[i], want)


def test_bucketed_upsert_rewrites_only_touched_buckets(spark):
    from riverbed.streaming.sinks import read_bucketed, write_bucketed_version
    from riverbed.streaming.stateful import merge_counts

    folder = tempfile.mkdtemp(prefix="bucketed-")
    schema = "event_hour timestamp, test_data int, num_hits bigint"
    add = merge_counts(["event_hour", "test_data"], "num_hits")
    day = F.date_format(F.col("event_hour"), "yyyy-MM-dd")
    d1, d2 = dt.datetime(2024, 6, 1, 8, 0), dt.datetime(2024, 6, 2, 8, 0)
    write_bucketed_version(spark.createDataFrame([(d1, 1, 2), (d2, 1, 1)], schema), 0, folder, schema, day, add)
    files = lambda bucket: {p: p.stat().st_mtime_ns for p in pathlib.Path(folder).rglob("*.parquet") if f"bucket={bucket}" in str(p)}
    untouched = files("2024-06-01")
    batch = spark.createDataFrame([(d2, 1, 3)], schema)
    write_bucketed_version(batch, 1, folder, schema, day, add)
    write_bucketed_version(batch, 1, folder, schema, day, add)
    got = sorted((r["event_hour"], r["num_hits"]) for r in read_bucketed(spark, folder, schema).collect())
    assert got == [(d1, 2), (d2, 4)]
    assert untouched and files("2024-06-01") == untouched


def test_many_batches_store_few_copies(spark):
    """After each of 50 batches, also a repeated one, the table is right, and its copies don't pile up."""
    from riverbed.streaming.sinks import SLOTS, read_bucketed, write_bucketed_version
    from riverbed.streaming.stateful import merge_counts

    folder = tempfile.mkdtemp(prefix="batches-")
    add = merge_counts(["k"], "n")
    want = {}
    for batch_id in range(50):
        keys = [(batch_id * 3 + i) % 5 for i in range(batch_id % 3)]  # some batches are empty
        batch = spark.createDataFrame([(k, batch_id) for k in keys], "k int, n bigint").coalesce(1)
        for _ in range(2 if batch_id % 10 == 9 else 1):
            write_bucketed_version(batch, batch_id, folder, "k int, n bigint", F.col("k") % 2, add)
        for k in keys:
            want[k] = want.get(k, 0) + batch_id
        if batch_id % 7 == 0 or batch_id == 49:
            assert {r["k"]: r["n"] for r in read_bucketed(spark, folder, "k int, n bigint").collect()} == want
    folders = {path.parent for path in pathlib.Path(folder).rglob("*.parquet")}
    assert len(folders) <= 3 * SLOTS  # two buckets and the manifest
    with pytest.raises(ValueError, match="bucket name"):
        write_bucketed_version(spark.createDataFrame([(1, 1)], "k int, n bigint"), 50, folder, "k int, n bigint", F.lit("a/b"), add)


def test_tick_counts_restart_neither_loses_nor_double_counts(spark, odd_dir):
    run = streams.StreamRun(spark, "ticks-restart", base=tempfile.mkdtemp(prefix="ticks-"))
    first = sorted(tuple(r) for r in streams.count_ticks(spark, odd_dir, run).collect() if r["test_data"] is not None)
    again = sorted(tuple(r) for r in streams.count_ticks(spark, odd_dir, run).collect() if r["test_data"] is not None)
    assert first == again and first
