"""Finding work still to do."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def pending_keys(wanted: DataFrame, done: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``wanted`` whose key has no match in ``done`` (raw months with no clean output,
    files not yet converted, names not yet enriched). A left anti join, so both sides may be
    large; a small ``done`` side is broadcast by the planner."""
    return wanted.join(done.select(*keys).distinct(), list(keys), "left_anti")
