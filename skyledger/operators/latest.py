"""Top-1 per key, written as aggregations.

A window with ``row_number`` must hold each key's rows in one task, so one
hot key can stall a whole stage.  ``max_by``/``min_by`` are ordinary
aggregates: each map task first reduces its rows to one per key and only
those partial rows are shuffled, whatever the skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import wall_literal
from skyledger.operators.common import last_non_null, row_at_max, row_at_min

def latest_non_null_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str, order: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Per key, the largest ``time_col`` and, for every other field, its last
    non-null value by ``order``.  One output row may mix several records;
    a field is NULL only when it is NULL in all of them."""
    return df.groupBy(*keys).agg(
        F.max(time_col).alias(time_col), *[last_non_null(f, order) for f in fields]
    )


def last_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], cols: Sequence[str]) -> DataFrame:
    """The whole last row per key by ``order`` (values all from that row)."""
    return df.groupBy(*keys).agg(row_at_max(cols, order)).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], cols: Sequence[str]) -> DataFrame:
    """The whole first row per key by ``order`` (values all from that row)."""
    return df.groupBy(*keys).agg(row_at_min(cols, order)).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def latest_row_as_of(
    df: DataFrame, keys: Sequence[str], time_col: str, tiebreak: Sequence[str], cols: Sequence[str], as_of=None
) -> DataFrame:
    """The most recent whole record per key with ``time_col`` at or before
    ``as_of`` (all records when ``as_of`` is None); ties on time go to the
    largest ``tiebreak`` values."""
    if as_of is not None:
        df = df.filter(F.col(time_col) <= wall_literal(as_of))
    return last_row_per_key(df, keys, [time_col, *tiebreak], cols)
