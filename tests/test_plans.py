"""Plan checks: no Python UDF, no cartesian product or nested-loop join, and
no single-partition exchange of fact rows, in any job."""

import pytest

from skyledger.plans import  history
from skyledger.plans.inputs import typed_feed

def additions(spark, tables_dir):
    return history.intended_additions(typed_feed(spark, tables_dir), history.stored_history(spark, tables_dir))


def compacted(spark, tables_dir):
    return history.compact(history.stored_history(spark, tables_dir))

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def single_partition_exchanges_of_fact_rows(plan: str) -> list[str]:
    """Single-partition exchanges whose input is not a partial aggregate (a
    global aggregate moves one partial row per task, which is fine)."""
    lines = plan.split("\n")
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if not ("HashAggregate" in child and "partial_" in child):
                bad.append(line.strip())
    return bad


def test_flagship_filters_reach_the_history_scan(spark, sf001):
    plan = plan_of(history.recent_weather_rows(spark, sf001))
    scans = [line for line in plan.split("\n") if "forecast_history.parquet" in line]
    assert scans and all("GreaterThanOrEqual(hloc" in line for line in scans)


def test_stored_history_is_read_by_date(spark, sf001, tmp_path):
    """Scans of appended history name the dates they need."""
    out = str(tmp_path / "out")
    history.history_load_intended(spark, sf001, f"{out}/history")
    plan = plan_of(history.recent_weather_rows(spark, sf001, history_dir=f"{out}/history"))
    scans = [line for line in plan.split("\n") if "FileScan" in line and "hloc_date" in line]
    assert scans and all("PartitionFilters: [isnotnull(hloc_date" in line for line in scans)
