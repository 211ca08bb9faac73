"""Data-quality checks: each returns a small report DataFrame.

Every check is a single aggregation pass (``count_if`` per rule) or an
anti-join; raising on failures is a separate, explicit call.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.operators.keys import any_null


def null_audit(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: ``(table_name, column_name, null_count, failed)``."""
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    stacked = counts.selectExpr(f"stack({len(df.columns)}, {pairs}) as (column_name, null_count)")
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        (F.col("null_count") > 0).alias("failed"),
    )


def null_cells(df: DataFrame) -> Column:
    """Aggregate expression: the number of null cells over all columns."""
    total = None
    for c in df.columns:
        term = F.count_if(F.col(f"`{c}`").isNull())
        total = term if total is None else total + term
    return total if total is not None else F.lit(0)


def assert_no_nulls(df: DataFrame, table_name: str) -> None:
    """Raise when any cell is null; the cleaning gate of a load."""
    bad = null_audit(df, table_name).where("failed").collect()
    if bad:
        cols = ", ".join(f"{r['column_name']}={r['null_count']}" for r in bad)
        raise ValueError(f"{table_name} has nulls: {cols}")


def rule_counts(df: DataFrame, rules: Sequence[tuple[str, str, Column | None]]) -> DataFrame:
    """Evaluate many failure predicates in one pass.

    ``rules`` holds ``(test, column_name, failing_predicate)``; a ``None``
    predicate marks a rule that cannot run (its failures are null). Returns
    ``(test, column_name, failures)``.
    """
    aggs = [
        (F.count_if(pred) if pred is not None else F.lit(None).cast("bigint")).alias(f"r{i}")
        for i, (_, _, pred) in enumerate(rules)
    ]
    counts = df.agg(*aggs)
    pairs = ", ".join(f"'{t}', '{c}', r{i}" for i, (t, c, _) in enumerate(rules))
    return counts.selectExpr(f"stack({len(rules)}, {pairs}) as (test, column_name, failures)").select(
        "test", "column_name", F.col("failures").cast("bigint").alias("failures")
    )


def not_null(col: str) -> Column:
    return F.col(col).isNull()


def not_accepted(col: str, values: Iterable) -> Column:
    """Failing predicate of an accepted-values rule; nulls pass."""
    return F.col(col).isNotNull() & ~F.col(col).isin(list(values))


def orphan_count(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Rows whose non-null ``col`` has no match in ``parent_col`` (a left anti join)."""
    keys = parent.select(F.col(parent_col).alias("_parent_key")).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values occurring more than once; a key with a null part never collides."""
    present = df.where(~any_null(keys))
    return present.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")


def column_rules(df: DataFrame, required=(), max_length=None) -> DataFrame:
    """Not-null rules and ``VARCHAR(n)`` length limits, evaluated in one pass.

    ``max_length`` maps a column to its limit. Returns ``(test, column_name, failures)``.
    """
    rules = [("not_null", c, not_null(c)) for c in required]
    for c, n in (max_length or {}).items():
        rules.append(("max_length", c, F.length(F.col(c)) > n))
    return rule_counts(df, rules)
