"""Typing rules for feed text, on small rows built here (odd ones included)."""

import datetime as dt

from pyspark.sql import functions as F

from skyledger.functions.parsing import parse_double, parse_int, parse_local_hour

def one(spark, expr, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_numbers_quoted_padded_and_decimal(spark):
    assert one(spark, parse_double, ["2.5", " 2.5 ", "\t-3\n", "", "abc", None, "NaN", "1d", "1e2"]) == [
        2.5, 2.5, -3.0, None, None, None, None, None, 100.0,
    ]


def test_integers_round_half_away_from_zero(spark):
    assert one(spark, parse_int, ["09", "9.0", "2.5", "-2.5", "2.49", " 7 ", "x", "", "99999999999", "0.4999999999999", "-1.50000000000001"]) == [
        9, 9, 3, -3, 2, 7, None, None, None, 0, -2,
    ]


def test_local_hour_layouts(spark):
    got = one(spark, parse_local_hour, [
        "20230905T14", "2023-09-05 14:00:00", "2023-09-05T14:00:00", "2023-09-05", "x", "--", None,
        "20231305T14", "2023-02-30", " 20230905T14", "20230905T24", "2023-9-05",
        "2023-09-05 14:00:60", "20230905T14\n",
    ])
    h14 = dt.datetime(2023, 9, 5, 14)
    assert got == [h14, h14, h14, dt.datetime(2023, 9, 5), *[None] * 10]


def test_local_hour_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
        assert one(spark, parse_local_hour, ["20240407T02"]) == [dt.datetime(2024, 4, 7, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_results_do_not_depend_on_session_zone(spark, sf001):
    """The flagship and the run log give the same rows in any session zone."""
    from skyledger.plans import history, runlog
    from tests.compare import multiset, rows_of_spark

    def run():
        return (multiset(rows_of_spark(history.recent_weather_by_municipality(spark, sf001))),
                multiset(rows_of_spark(runlog.run_event_log(spark, sf001).drop("observed_at"))))

    utc = run()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
        assert run() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
