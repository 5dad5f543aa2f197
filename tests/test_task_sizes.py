"""A task's share of the feed doesn't grow with the feed."""

import pytest
from pyspark.sql import functions as F

from skyledger import session
from skyledger.plans import feed
from skyledger.schemas import TABLE_SCHEMAS

FILES, ROWS = 40, 400


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory) -> str:
    """A made-up feed of one payload in many small files."""
    out = str(tmp_path_factory.mktemp("feed"))
    i = F.col("id")
    spark.range(ROWS).select(
        F.lit(1).cast("long").alias("payload_id"), i.cast("int").alias("pos"), F.lit("9").alias("ides"), i.cast("string").alias("idmun"),
        F.concat(F.lit("Place "), i % 50).alias("nmun"), F.lit("20240501T00").alias("hloc"), F.lit("20.5").alias("temp"),
    ).repartition(FILES).write.parquet(f"{out}/forecast_records.parquet")
    place = {"cve_ent": 2, "cve_mun": 1, "file_no": 1, "line_no": 1}
    for table, rows in {"forecast_history": [], "municipal_values": [place]}.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[table]).write.parquet(f"{out}/{table}.parquet")
    spark.sql("select 1L payload_id, 'a' file, 200 status, timestamp '2024-05-01 00:00:00' fetched_at").write.parquet(f"{out}/payloads.parquet")
    return out


def most_tasks(spark, group: str) -> int:
    """Tasks of the widest stage among the jobs of ``group``."""
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    return max(s.numTasks for s in stages if s)


@pytest.mark.parametrize("given", [None, "3"])
def test_the_sessions_setting_is_put_back(spark, given):
    if given:
        spark.conf.set(session.MIN_SCAN_TASKS_CONF, given)
    try:
        with pytest.raises(ValueError), session.small_scan_tasks(spark, 100 * session.TASK_ROWS):
            assert spark.conf.get(session.MIN_SCAN_TASKS_CONF) == "100"
            raise ValueError
        assert spark.conf.get(session.MIN_SCAN_TASKS_CONF, None) == given
    finally:
        spark.conf.unset(session.MIN_SCAN_TASKS_CONF)
