"""Keys, deduplication and ordered numbering.

Everything here avoids sending a whole key, or the whole table, to one task:
deduplication and "latest row" selection run as aggregations with map-side
partial aggregation, so a hot key collapses before the shuffle; global
numbering is a range-partitioned scan plus per-partition offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.session import ensure_checkpoint_dir

ColumnLike = str | Column

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def any_null(cols: Sequence[str]) -> Column:
    """True when any of ``cols`` is null."""
    out = None
    for c in cols:
        term = F.col(c).isNull()
        out = term if out is None else (out | term)
    return out


def materialize_fixed(df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed to the shared checkpoint folder.

    Persisting first lets the checkpoint write read the computed blocks
    instead of computing ``df`` a second time; the checkpoint cuts the
    lineage, so retried tasks on any executor read the same rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    fixed = cached.checkpoint(eager=True)
    cached.unpersist()
    return fixed


def least_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the least row comparing the other columns in table order.

    Nulls compare lowest, so the survivor does not depend on partitioning, and
    null keys are equal. One ``min(struct)`` aggregate over one scan: map tasks
    keep a row for each key, so neither copies nor a hot key reach one task.
    """
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_least"))
    return picked.select(*[c if c in keys else F.col("_least")[c].alias(c) for c in df.columns])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]) -> DataFrame:
    """Exactly one row per key: the one with the greatest ``order`` tuple.

    ``max_by`` over a struct of the ordering columns: the partial aggregate
    keeps one candidate per key and map task, so skewed keys stay cheap.
    Rows with a null key are dropped.
    """
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[_col(c) for c in order])
    picked = (
        df.where(~any_null(keys))
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*rest), ordering).alias("_latest"))
    )
    return picked.select(*keys, *[F.col("_latest")[c].alias(c) for c in rest]).select(*df.columns)


def latest_with_ties(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Every row at its key's latest non-null ``ts``; null keys and null times drop.

    The per-key maximum is a small aggregate; joining on ``(key, ts)`` spreads
    the rows of a hot key over many partitions instead of one window task.
    """
    valid = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    latest = valid.groupBy(key).agg(F.max(ts).alias(ts))
    return valid.join(latest, on=[key, ts], how="left_semi")


def _range_tagged(df: DataFrame, order: Sequence[ColumnLike], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, tagged with ``_seq_mid``, and materialised.

    ``_seq_mid`` holds the partition index above bit 33 and the position
    inside the partition below it. The tagged rows are materialised with
    :func:`materialize_fixed`, which fixes the sampled range boundaries:
    every later use and every retried task sees the same tags.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A row id as the last sort key lets the range partitioner split a large
    # group of equal rows; equal rows are interchangeable, so any order among
    # them is a valid result.
    cols = [_col(c) for c in order] + [F.col("_seq_tie")]
    tagged = (
        df.withColumn("_seq_tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_seq_mid", F.monotonically_increasing_id())
        .drop("_seq_tie")
    )
    return materialize_fixed(tagged)


def _part() -> Column:
    return F.shiftright(F.col("_seq_mid"), _PARTITION_BITS)


def sequence_key(
    df: DataFrame,
    order: Sequence[ColumnLike],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` numbering rows 1..n in the given total order, without one-task windows.

    The rows are range-partitioned on the order and sorted within partitions;
    each row's position is its partition's offset (the row count of all
    earlier partitions) plus its index inside the partition. The offset table
    has one row per partition and is broadcast.
    """
    tagged = _range_tagged(df, order, partitions)
    local = F.col("_seq_mid").bitwiseAND(F.lit((1 << _PARTITION_BITS) - 1))
    counts = tagged.groupBy(_part().alias("_seq_part")).agg(F.count(F.lit(1)).alias("_seq_n"))
    before = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_seq_part", F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), _part() == F.col("_seq_part"))
    return numbered.withColumn(name, F.col("_seq_offset") + local + 1).drop(
        "_seq_mid", "_seq_part", "_seq_offset"
    )


def running_max_before(
    df: DataFrame, order: Sequence[ColumnLike], value: str, out: str, partitions: int | None = None
) -> DataFrame:
    """Add ``out``: the largest ``value`` over all rows strictly before each row in ``order``.

    Null for the first row. Each range partition contributes its maximum to a
    one-row-per-partition table whose prefix maxima are broadcast back; inside
    a partition a running window adds the rows before. No task sees more than
    its own range.
    """
    tagged = _range_tagged(df, order, partitions).withColumn("_rm_part", _part())
    per_part = tagged.groupBy("_rm_part").agg(F.max(value).alias("_rm_pmax"))
    earlier = Window.orderBy("_rm_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.select("_rm_part", F.max("_rm_pmax").over(earlier).alias("_rm_carry"))
    inside = Window.partitionBy("_rm_part").orderBy("_seq_mid").rowsBetween(Window.unboundedPreceding, -1)
    joined = tagged.join(F.broadcast(carry), "_rm_part")
    return joined.withColumn(out, F.greatest(F.col("_rm_carry"), F.max(value).over(inside))).drop(
        "_rm_part", "_rm_carry", "_seq_mid"
    )


def fill_from_neighbors(
    df: DataFrame,
    target: str,
    source: str,
    order: Sequence[ColumnLike],
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """A null ``target`` takes the next row's ``source``, else the previous row's.

    With ``partition_by``, neighbours are looked up within each key with an
    ordinary partitioned window. Without it, "next" and "previous" follow one
    global order, across all keys. Rows are
    range-partitioned on the order (see :func:`_range_tagged`); inside a
    range ``lead``/``lag`` find the neighbours, and a one-row-per-range table
    of each range's first and last ``source`` (broadcast) supplies the
    neighbour across a range boundary. No self-join and no one-task window.
    """
    if partition_by:
        spec = Window.partitionBy(*partition_by).orderBy(*[_col(c) for c in order])
        filled = F.coalesce(F.col(target), F.lead(source).over(spec), F.lag(source).over(spec))
        return df.withColumn(target, filled)
    tagged = _range_tagged(df, order).withColumn("_nb_part", _part())
    inside = Window.partitionBy("_nb_part").orderBy("_seq_mid")
    edges = tagged.groupBy("_nb_part").agg(
        F.min_by(F.col(source), F.col("_seq_mid")).alias("_nb_first"),
        F.max_by(F.col(source), F.col("_seq_mid")).alias("_nb_last"),
    )
    ranges = Window.orderBy("_nb_part")
    edges = edges.select(
        "_nb_part",
        F.lead("_nb_first").over(ranges).alias("_nb_next_first"),
        F.lag("_nb_last").over(ranges).alias("_nb_prev_last"),
    )
    joined = tagged.join(F.broadcast(edges), "_nb_part")
    last = F.lead("_seq_mid").over(inside).isNull()
    first = F.lag("_seq_mid").over(inside).isNull()
    nxt = F.when(last, F.col("_nb_next_first")).otherwise(F.lead(source).over(inside))
    prv = F.when(first, F.col("_nb_prev_last")).otherwise(F.lag(source).over(inside))
    filled = F.coalesce(F.col(target), nxt, prv)
    return joined.withColumn(target, filled).select(*df.columns)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    ties: bool = False,
) -> DataFrame:
    """Rows ranked 1..k within each group (``rank`` with ties when ``ties`` else ``row_number``).

    The rank filter becomes a ``WindowGroupLimit``: each map task keeps only its
    own top k per group before the shuffle, so a hot group moves k rows per task.
    """
    spec = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    ranking = F.rank() if ties else F.row_number()
    return df.withColumn(rank_col, ranking.over(spec)).where(F.col(rank_col) <= k)


def rank_at_most(df: DataFrame, col: str, k: int) -> DataFrame:
    """Rows whose ``rank()`` by ``col`` descending is at most ``k`` (ties kept), over the whole frame.

    ``rank <= k`` holds exactly when the value is at least the k-th largest
    value counted with repeats. That value comes from a distributed top-k
    (k rows reach the driver), so no window gathers the frame into one task.
    """
    top = [r[0] for r in df.select(col).where(F.col(col).isNotNull()).orderBy(F.desc(col)).limit(k).collect()]
    if not top:
        return df.where(F.lit(False))
    return df.where(F.col(col) >= F.lit(top[-1])) if len(top) == k else df.where(F.col(col).isNotNull())


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; a larger side is returned
    unchanged, and the planner joins it by shuffle instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
