"""Order-independent sums and means of floating-point measures.

Summing doubles gives results that depend on the order of the additions,
which differs with partitioning. Money and other measures are summed as
decimals (exact) and converted to double once, so every run and every
cluster layout returns the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38, 10)"


def _fits(col: Column) -> Column:
    """True when every value of the group can be summed as a decimal."""
    return F.count(col.try_cast(EXACT)) == F.count(col)


def exact_sum(col: Column) -> Column:
    """Sum of a double column, exact before the final conversion; null over no values.

    A group with NaN, infinity or values from 1e28 on is summed as doubles.
    """
    return F.when(_fits(col), F.sum(col.try_cast(EXACT)).cast("double")).otherwise(F.sum(col))


def exact_avg(col: Column) -> Column:
    """Mean of a double column from :func:`exact_sum`; null over no values."""
    return F.try_divide(exact_sum(col), F.count(col).cast("double"))
