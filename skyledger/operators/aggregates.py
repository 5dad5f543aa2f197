"""Grouped, trailing and rolling averages and other per-key summaries."""

from __future__ import annotations

from collections.abc import Sequence
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import wall_literal
from skyledger.operators.common import mean_parts

def grouped_avg(df: DataFrame, keys: Sequence[str], measures: dict[str, str], count_as: str | None = None) -> DataFrame:
    """Means of ``measures`` (output name -> column) per key, ignoring NULLs."""
    aggs = [F.avg(src).alias(out) for out, src in measures.items()]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs)


def trailing_window(time_col: str, as_of, span: dt.timedelta) -> Column:
    """Rows from ``as_of - span`` to ``as_of``, both ends included."""
    return F.col(time_col).between(wall_literal(as_of - span), wall_literal(as_of))


def trailing_avg(
    df: DataFrame, keys: Sequence[str], time_col: str, measures: dict[str, str], as_of, span: dt.timedelta,
    count_as: str = "n_rows",
) -> DataFrame:
    """One row per key with the means of ``measures`` over the span up to
    ``as_of``.  The filter is on the time column, so it reaches the scan of
    a table partitioned or sorted by time."""
    return grouped_avg(df.filter(trailing_window(time_col, as_of, span)), keys, measures, count_as)


def rolling_avg(
    df: DataFrame, keys: Sequence[str], time_col: str, measures: dict[str, str], span: dt.timedelta,
    count_as: str = "n_rows",
) -> DataFrame:
    """For every (key, time) present, the means of ``measures`` over that
    key's rows from ``time - span`` to ``time``, both ends included.

    Rows are first reduced to sums and counts per (key, time); the range
    window then runs over at most one row per distinct time of a key, so a
    key's partition grows with its time span, never with its row count."""
    srcs = list(dict.fromkeys(measures.values()))
    per_time = df.groupBy(*keys, time_col).agg(*mean_parts(srcs), F.count(F.lit(1)).alias("_n"))
    secs = F.unix_timestamp(F.col(time_col))
    w = Window.partitionBy(*keys).orderBy(secs).rangeBetween(-int(span.total_seconds()), 0)
    out = [F.col(k) for k in keys] + [F.col(time_col)]
    for name, src in measures.items():
        total = F.sum(f"_sum_{src}").over(w)
        cnt = F.sum(f"_cnt_{src}").over(w)
        out.append(F.when(cnt > 0, total / cnt).alias(name))
    out.append(F.sum("_n").over(w).cast("bigint").alias(count_as))
    return per_time.select(*out)


def daily_extremes(newest: DataFrame) -> DataFrame:
    """Per place and local day: highest, lowest and mean temperature over
    the kept hours, and how many hours were kept (NULL temperatures too)."""
    return newest.groupBy("ides", "idmun", F.to_date("hloc").alias("day")).agg(
        F.max("temp").alias("max_temp"),
        F.min("temp").alias("min_temp"),
        F.avg("temp").alias("avg_temp"),
        F.count(F.lit(1)).alias("n_hours"),
    )


def state_hourly(newest: DataFrame) -> DataFrame:
    """Per state and hour: municipalities forecast, mean temperature and
    precipitation probability, and the largest precipitation."""
    return newest.groupBy("ides", "hloc").agg(
        F.count_distinct("idmun").alias("n_municipalities"),
        F.avg("temp").alias("avg_temp"),
        F.avg("probprec").alias("avg_probprec"),
        F.max("prec").alias("max_prec"),
    )


def _place() -> Column:
    return F.when(F.col("ides").isNotNull() & F.col("idmun").isNotNull(), F.struct("ides", "idmun"))


def coverage_by_hour(typed: DataFrame) -> DataFrame:
    """Per local hour: distinct municipalities and payloads, and records.
    Records are first reduced to one row per hour, place and payload, as two
    distinct counts multiply the rows they read."""
    reduced = typed.filter(F.col("hloc").isNotNull()).groupBy("hloc", "ides", "idmun", "payload_id").agg(F.count("*").alias("_n"))
    return reduced.groupBy("hloc").agg(
        F.count_distinct(_place()).alias("n_municipalities"),
        F.count_distinct("payload_id").alias("n_payloads"),
        F.sum("_n").alias("n_records"),
    )


def approx_places_by_hour(typed: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per local hour, a HyperLogLog++ estimate of distinct municipalities
    (relative standard deviation ``rsd``) and the exact record count.  The
    sketch merges map-side, so no per-hour set of places is ever built; at
    ``rsd`` 0.02 it holds 4096 registers (about 3 KB) per hour, and 95% of
    estimates fall within two standard deviations (4%)."""
    return typed.filter(F.col("hloc").isNotNull()).groupBy("hloc").agg(
        F.approx_count_distinct(_place(), rsd).alias("approx_municipalities"),
        F.count(F.lit(1)).alias("n_records"),
    )


def approx_quantiles(df: DataFrame, keys: Sequence[Column | str], value: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per key from mergeable sketches (rank error at
    most ``1/accuracy`` of the group size), with the exact group size."""
    q = F.percentile_approx(value, list(probs), accuracy)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    key_cols = [c for c in agg.columns if c not in ("n", "_q")]
    return agg.select(*key_cols, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def revisions(typed: DataFrame) -> DataFrame:
    """How the forecast of each (state, municipality, hour) changed across
    payloads: counts, first and last temperature by arrival, spread and
    forecast lead range."""
    order = F.struct("fetched_at", "payload_id", "pos")
    return typed.groupBy("ides", "idmun", "hloc").agg(
        F.count_distinct("payload_id").alias("n_payloads"),
        F.count(F.lit(1)).alias("n_records"),
        F.min_by("temp", order).alias("first_temp"),
        F.max_by("temp", order).alias("last_temp"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.min("nhor").alias("min_nhor"),
        F.max("nhor").alias("max_nhor"),
    )


def namesakes(typed: DataFrame) -> DataFrame:
    """Names used by two or more (state, municipality) places.  Places are
    counted per name after a first grouping, so a common name never holds
    its raw records in one task."""
    per_place = typed.groupBy("nmun", "ides", "idmun").agg(F.count(F.lit(1)).alias("_c"))
    return (
        per_place.groupBy("nmun")
        .agg(
            F.count(F.lit(1)).alias("n_places"),
            F.count_distinct("ides").alias("n_states"),
            F.sum("_c").cast("bigint").alias("n_records"),
        )
        .filter(F.col("n_places") >= 2)
    )


def lead_drift(typed: DataFrame) -> DataFrame:
    """Per forecast lead (``nhor``), how far earlier forecasts of a place and
    hour were from its newest one: records, places-hours, mean and largest
    absolute temperature change.

    The newest temperature per key is a partial aggregate; counts of equal
    forecasts join it on the whole key (state, municipality, hour), so a busy
    place is spread over its hours."""
    t = typed.filter(F.col("temp").isNotNull() & F.col("nhor").isNotNull())
    final = t.groupBy("ides", "idmun", "hloc").agg(
        F.max_by("temp", F.struct("fetched_at", "payload_id", "pos")).alias("_final")
    )
    change = F.abs(F.col("temp") - F.col("_final"))
    counts = t.groupBy("ides", "idmun", "hloc", "nhor", "temp").agg(F.count("*").alias("_n"))
    return counts.join(final, ["ides", "idmun", "hloc"]).groupBy("nhor").agg(
        F.sum("_n").alias("n_records"),
        F.count_distinct("ides", "idmun", "hloc").alias("n_forecasts"),
        (F.sum(change * F.col("_n")) / F.sum("_n")).alias("mean_abs_change"),
        F.max(change).alias("max_abs_change"),
    )
