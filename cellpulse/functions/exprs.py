"""Column expressions shared by the jobs.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, on the binary value.

    ``rint(x * 10^n) / 10^n`` gives the same result as numpy's ``round`` and
    DuckDB's ``round_even(x * 10^n, 0) / 10^n``; Spark's ``round`` (half up)
    and ``bround`` (decimal half even) differ on values near a tie.
    """
    col = F.col(c) if isinstance(c, str) else c
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so comparisons and statistics skip it."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def is_missing(c: Column | str, numeric: bool) -> Column:
    """NULL, or NaN for a floating-point column."""
    col = F.col(c) if isinstance(c, str) else c
    return (col.isNull() | F.isnan(col)) if numeric else col.isNull()


def holds(pred: Column) -> Column:
    """A predicate that is false, not NULL, when an input is missing."""
    return F.coalesce(pred, F.lit(False))


def flag(pred: Column) -> Column:
    """A predicate as a 0/1 integer, NULL counting as 0."""
    return F.when(holds(pred), F.lit(1)).otherwise(F.lit(0))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def count_where(pred: Column) -> Column:
    """Number of rows where ``pred`` holds, as a long (0 for no rows)."""
    return F.coalesce(F.sum(flag(pred)).cast("long"), F.lit(0).cast("long"))


def double_text(c: Column) -> Column:
    """Shortest decimal text of a double ("0.1", "0.0"), NULL as 'null'."""
    return F.coalesce(c.cast("string"), F.lit("null"))
