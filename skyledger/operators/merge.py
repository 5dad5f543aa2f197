"""Keyed differences, first-write-wins loads, dimension joins and upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.common import checked_broadcast
from skyledger.operators.latest import first_row_per_key

def new_rows(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``target`` (a left anti join).

    NULL never equals NULL here, so a row with a NULL key part always passes,
    as an outer join followed by a NULL test would let it.  Target keys are
    reduced to distinct values first, so repeated forecasts of one key in a
    long history are shuffled once per map task, not once per row."""
    return batch.join(target.select(*keys).distinct(), list(keys), "left_anti")


def first_write_wins(batch: DataFrame, target: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                     cols: Sequence[str]) -> DataFrame:
    """One row per key of ``batch`` that ``target`` lacks: the first by
    ``order``.  A replay of the same batch finds every key stored and adds
    nothing; a later revision of a stored key is ignored."""
    fresh = new_rows(batch, target, keys)
    return first_row_per_key(fresh, keys, order, cols)


def value_by_version(dim: DataFrame, keys: Sequence[str], value: str, order: Sequence[str],
                     out_value: str = "value", version: str | None = None) -> DataFrame:
    """Reduce a dimension with several versions per key to its winning row:
    the last by ``order``.  The winner's value is taken as it is, NULL
    included; an older non-null value never replaces it."""
    keep = [value] + ([version] if version else [])
    agg = dim.groupBy(*keys).agg(F.max_by(F.struct(*keep), F.struct(*order)).alias("_w"))
    cols = [F.col(k) for k in keys] + [F.col(f"_w.{value}").cast("double").alias(out_value)]
    if version:
        cols.append(F.col(f"_w.{version}").alias("version"))
    return agg.select(*cols)


def enrich(facts: DataFrame, dim: DataFrame, fact_keys: Sequence[str], dim_keys: Sequence[str],
           dim_row_bound: int, how: str = "inner") -> DataFrame:
    """Join facts to a reduced dimension on a composite key.  The dimension
    is broadcast only when ``dim_row_bound`` shows it is small."""
    d = checked_broadcast(dim, dim_row_bound)
    cond = [facts[f] == d[k] for f, k in zip(fact_keys, dim_keys)]
    return facts.join(d, cond, how).drop(*[d[k] for k in dim_keys])


def upsert_by_key(target: DataFrame, changes: DataFrame, target_keys: Sequence[str], change_keys: Sequence[str],
                  updated: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Apply one change row per key to ``target``.

    Returns ``(merged, inserts)``: every target row, with the ``updated``
    columns replaced where a change matches its key (NULLs included, so a
    change can clear a value) and all other columns unchanged; and the
    changes whose key the target lacks.  The caller gives inserts their own
    ids before appending them."""
    c = changes.withColumn("_matched", F.lit(True))
    cond = [target[t] == c[k] for t, k in zip(target_keys, change_keys)]
    j = target.join(c, cond, "left")
    out = []
    for col in target.columns:
        if col in updated:
            out.append(F.when(c["_matched"], c[col]).otherwise(target[col]).alias(col))
        else:
            out.append(target[col].alias(col))
    merged = j.select(*out)
    stored_keys = target.select(*[F.col(t).alias(k) for t, k in zip(target_keys, change_keys)]).distinct()
    inserts = changes.join(stored_keys, list(change_keys), "left_anti")
    return merged, inserts
