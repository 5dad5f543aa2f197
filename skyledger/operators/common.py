"""Small building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows a side may have and still be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def checked_broadcast(df: DataFrame, row_bound: int, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when ``row_bound`` (a proven upper bound
    on its rows, such as the row count of the table it is keyed by) is small
    enough.  Otherwise the join is left to a shuffle join, which adaptive
    execution may still turn into a broadcast once it sees the real size."""
    return F.broadcast(df) if row_bound <= max_rows else df


def last_non_null(field: str, order: Sequence[str]) -> Column:
    """Value of ``field`` in the last row, by ``order``, where it is not NULL.

    ``max_by`` skips rows whose ordering value is NULL, so masking the
    ordering where the field is NULL keeps only rows that have a value.
    """
    return F.max_by(F.col(field), F.when(F.col(field).isNotNull(), F.struct(*order))).alias(field)


def row_at_max(cols: Sequence[str], order: Sequence[str | Column], alias: str = "_row") -> Column:
    """The whole row (as a struct of ``cols``) that is last by ``order``."""
    return F.max_by(F.struct(*cols), F.struct(*order)).alias(alias)


def row_at_min(cols: Sequence[str], order: Sequence[str | Column], alias: str = "_row") -> Column:
    """The whole row (as a struct of ``cols``) that is first by ``order``."""
    return F.min_by(F.struct(*cols), F.struct(*order)).alias(alias)


def not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def mean_parts(measures: Sequence[str]) -> list[Column]:
    """Partial sums and counts of non-null values, to merge means exactly
    across pre-aggregated groups."""
    parts: list[Column] = []
    for m in measures:
        parts.append(F.sum(m).alias(f"_sum_{m}"))
        parts.append(F.count(m).alias(f"_cnt_{m}"))
    return parts


def filter_by_key(df: DataFrame, **equals) -> DataFrame:
    """Rows whose columns equal the given values, e.g.
    ``filter_by_key(log, dag="forecast_hourly_load", task="load")``; the
    equalities reach the scan as pushed filters."""
    cond = F.lit(True)
    for col, value in equals.items():
        cond = cond & (F.col(col) == F.lit(value))
    return df.filter(cond)
