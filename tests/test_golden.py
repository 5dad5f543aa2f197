"""Hand-worked cases: a seven-row feed on one day, five municipal places in
two files, and three run events.  All names and values are made up for the
test."""

import datetime as dt

from pyspark.sql import functions as F
import pytest

from skyledger.operators.aggregates import trailing_avg
from skyledger.operators.latest import latest_non_null_per_key

DAY = dt.datetime(2023, 9, 5)
FETCHED = dt.datetime(2023, 9, 5, 18, 0)


def h(hour):
    return DAY.replace(hour=hour)


FEED = [  # seq, ides, idmun, nmun, hloc, temp, probprec, prec
    (1, 5, 1, "Alba", h(10), 20.0, 10.0, 0.0),
    (2, 5, 1, "Alba", h(11), 22.0, 30.0, 1.0),
    (3, 5, 1, "Alba", h(12), None, 50.0, 2.0),
    (4, 6, 1, "Brisa", h(12), 30.0, 0.0, 0.0),
    (5, 5, 2, "Peñón", h(11), 10.0, 80.0, 4.0),
    (6, 7, 3, "Peñón", h(12), 16.0, 60.0, 3.0),
    (7, 5, 4, None, h(12), 18.0, 20.0, 0.5),
]

MUNICIPAL = [(5, 1, 100, 150), (6, 1, 200, 200), (5, 2, 300, 350), (7, 3, 400, 450), (32, 1, 500, 550)]


@pytest.fixture
def typed(spark):
    """The feed as typed records of one payload; the other fields are filler."""
    rows = [
        (1, seq, FETCHED, ides, idmun, nmun, "Estado", hloc, seq, -6, temp, probprec, prec,
         50.0, 10.0, 5.0, 3.0, 90.0, "Norte", "Despejado", "Martes", 19.0, -99.0)
        for seq, ides, idmun, nmun, hloc, temp, probprec, prec in FEED
    ]
    ddl = ("payload_id bigint, pos int, fetched_at timestamp, ides int, idmun int, nmun string, nes string, "
           "hloc timestamp_ntz, nhor int, dh int, temp double, probprec double, prec double, hr double, dpt double, "
           "raf double, velvien double, dirvieng double, dirvienc string, desciel string, dsem string, lat double, "
           "lon double")
    return spark.createDataFrame(rows, ddl)


@pytest.fixture
def municipal(spark):
    rows = []
    for i, (ent, mun, v1, v2) in enumerate(MUNICIPAL):
        rows.append((ent, mun, v1, 1, i + 2))
        rows.append((ent, mun, v2, 2, i + 2))
    return spark.createDataFrame(rows, "cve_ent int, cve_mun int, value_mun bigint, file_no int, line_no int")


def test_latest_non_null_by_name(typed):
    t = typed.filter(F.col("nmun").isNotNull())
    got = {r["nmun"]: r for r in latest_non_null_per_key(t, ["nmun"], "hloc", ["hloc", "pos"], ["ides", "temp", "probprec"]).collect()}
    assert set(got) == {"Alba", "Brisa", "Peñón"}
    assert (got["Alba"]["hloc"], got["Alba"]["temp"], got["Alba"]["probprec"]) == (h(12), 22.0, 50.0)
    assert (got["Peñón"]["ides"], got["Peñón"]["temp"]) == (7, 16.0)


def test_run_hour_label_follows_the_zone_rules(spark):
    from skyledger.functions.clock import run_hour_label

    df = spark.createDataFrame([(dt.datetime(2023, 9, 5, 18, tzinfo=dt.timezone.utc),),
                                (dt.datetime(2022, 7, 5, 18, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert [r[0] for r in df.select(run_hour_label(F.col("t"))).collect()] == ["2023-09-05T12", "2022-07-05T13"]


def test_filter_by_key(spark):
    from skyledger.operators.common import filter_by_key

    log = spark.createDataFrame([("d", "load", 1), ("d", "join", 2), ("e", "load", 3)], "dag string, task string, id int")
    assert [r["id"] for r in filter_by_key(log, dag="d", task="load").collect()] == [1]


def test_latest_row_respects_as_of(spark, sf001):
    from skyledger.plans import forecasts

    as_of = dt.datetime(2024, 5, 10, 6)
    got = forecasts.latest_row_per_municipality(spark, sf001, as_of)
    assert got.count() > 0
    assert got.filter(F.col("hloc") > F.lit("2024-05-10 06:00:00").cast("timestamp_ntz")).count() == 0
    assert got.groupBy("ides", "idmun").count().filter("count > 1").count() == 0
