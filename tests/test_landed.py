"""Loads of landed files and of whole payloads.  File bodies and their
contents are made up for the tests."""

import datetime as dt
import gzip
import json

import pandas as pd
from pyspark.sql import functions as F

from skyledger.plans import history, landed, timelines
from skyledger.sources.tables import read_table
from tests.compare import multiset, rows_of_spark


def test_verdicts_on_file_bytes():
    body = gzip.compress(json.dumps([{"ides": 9, "temp": "2.5", "x": [1]}, {"ides": 9.50}]).encode())
    verdict, records = landed.unpack(body)
    assert verdict == "ok" and [(r["ides"], r["temp"]) for r in records] == [("9", "2.5"), ("9.5", None)]
    assert landed.unpack(b"[]")[0] == landed.unpack(b"")[0] == landed.unpack(gzip.compress(b" [ ]"))[0] == "no_rows"
    deep = gzip.compress(b'[{"x": ' + b"[" * 200_000 + b"]" * 200_000 + b"}]")
    assert landed.unpack(deep) == ("corrupt", [])
    half = gzip.compress(b'[{"nmun": "a\\ud800b", "nes": "\\ud83d\\ude00"}]')
    assert [(r["nmun"], r["nes"]) for r in landed.unpack(half)[1]] == [("a\ufffdb", "\U0001f600")]
    for bad in (body[:-5], body[:12], gzip.compress(b"{}"), gzip.compress(b"[{}"), gzip.compress(b"[1]"), gzip.compress(b"[{\"a\": NaN}]"), gzip.compress(b"\xff")):
        assert landed.unpack(bad) == ("corrupt", [])


def test_landed_files(spark, sf001, tmp_path):
    verdicts = landed.landed_file_verdicts(spark, sf001)
    assert verdicts.count() == spark.read.parquet(f"{sf001}/landed_files.parquet").count()
    assert {r[0] for r in verdicts.select("verdict").distinct().collect()} == {"ok", "no_rows", "corrupt", "http_error"}
    out = str(tmp_path / "out")
    first = landed.landed_files_load(spark, sf001, out)
    n = first.count()
    assert n > 0 and first.select("ides", "idmun", "hloc").distinct().count() == n
    earlier = history.history_load_intended(spark, sf001).select("ides", "idmun", "hloc")
    assert first.join(earlier, ["ides", "idmun", "hloc"], "left_semi").count() == 0
    assert landed.landed_files_load(spark, sf001, out).count() == n
    assert {tuple(r) for r in first.select("file_id").distinct().collect()} <= {tuple(r) for r in verdicts.where("verdict = 'ok'").select("file_id").collect()}


def made_up_tables(spark, sf001, tmp_path, **tables):
    """The tables of a folder, with some made up here in place of its own."""
    for name in ("payloads", "forecast_records", "forecast_history", "municipal_values"):
        if name not in tables:
            tables[name] = read_table(spark, sf001, name)
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/tables/{name}.parquet")
    return f"{tmp_path}/tables"


def test_odd_files_do_not_touch_others(spark, sf001, tmp_path):
    """Files are made up: half of a surrogate pair, deep nesting, a cut body."""
    at = dt.datetime(2024, 6, 2, tzinfo=dt.timezone.utc)
    record = {"ides": "3", "idmun": 7, "hloc": "20240601T05", "nmun": "Alba", "temp": 20.5}
    rows = [json.dumps([record | {"hloc": f"20240601T0{i}"}]) for i in range(4)]
    bodies = [rows[0], rows[1].replace("Alba", "Al\\ud800ba"), rows[2].replace("}]", ', "x": ' + "[" * 150_000 + "]" * 150_000 + "}]"), rows[3]]
    packed = [gzip.compress(b.encode()) for b in bodies]
    packed[3] = packed[3][:-12]
    files = spark.createDataFrame([(i, f"f{i}", 200, at, bytearray(b)) for i, b in enumerate(packed)],
                                  "file_id long, file string, status int, fetched_at timestamp, body binary")
    tables = made_up_tables(spark, sf001, tmp_path, landed_files=files)
    assert [r.verdict for r in landed.landed_file_verdicts(spark, tables).orderBy("file_id").collect()] == ["ok", "ok", "corrupt", "corrupt"]
    got = landed.landed_files_load(spark, tables).orderBy("file_id").select("file_id", "pos", "ides", "idmun", "hloc", "nmun", "temp").collect()
    assert [tuple(r) for r in got] == [
        (0, 0, 3, 7, dt.datetime(2024, 6, 1, 0), "Alba", 20.5), (1, 0, 3, 7, dt.datetime(2024, 6, 1, 1), "Al\ufffdba", 20.5)]


def test_municipal_files_by_hand(spark, sf001, tmp_path):
    """Files are made up: a very long field, other column orders, a missing column."""
    values = spark.createDataFrame([(1, 1, 10, 1, 1), (1, 1, 11, 2, 1), (1, 2, 20, 1, 2)], read_table(spark, sf001, "municipal_values").schema)
    texts = ["name,value_mun,cve_mun,cve_ent\r\n" + "x" * 200_000 + ',12,01,1\r\n\r\n"a, b",,2,1\r\n', "cve_ent,value_mun\n1,99\n", "cve_ent,cve_mun,value_mun\n1,1,13\n5,5,50\n1,1,14\n"]
    files = spark.createDataFrame([(i, f"m{i}.csv", bytearray(t.encode())) for i, t in enumerate(texts)], "file_id long, file string, body binary")
    tables = made_up_tables(spark, sf001, tmp_path, municipal_values=values, municipal_files=files)
    want = {(1, 1, 14, 2, 3), (1, 2, None, 0, 1), (5, 5, 50, 2, 1)}
    for _ in range(2):  # a second run has the same result
        got = landed.municipal_values_update(spark, tables, str(tmp_path / "out"))
        assert {(r.cve_ent, r.cve_mun, r.value_mun, r.file_id, r.n_revisions) for r in got.collect()} == want


def test_payloads_load_whole_or_not_at_all(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    got = landed.all_or_nothing_load(spark, sf001, out)
    rows = got.collect()
    assert {r.outcome for r in rows} == {"loaded", "aborted"}
    assert all((r.outcome == "aborted") == (r.n_bad > 0) and (r.n_bad == 0 or r.n_added == 0) for r in rows)
    stored = spark.read.parquet(f"{out}/history")
    assert stored.count() == sum(r.n_added for r in rows)
    aborted = [r.payload_id for r in rows if r.outcome == "aborted"]
    assert stored.where(F.col("payload_id").isin(aborted)).count() == 0
    assert {r.payload_id for r in spark.read.parquet(f"{out}/bad_records").collect()} == set(aborted)
    assert landed.all_or_nothing_load(spark, sf001, out).agg(F.sum("n_added")).first()[0] == 0


def test_municipal_values_update(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    got = {(r.cve_ent, r.cve_mun): r for r in landed.municipal_values_update(spark, sf001, out).collect()}
    want = {}
    for r in sorted(read_table(spark, sf001, "municipal_values").collect(), key=lambda r: (r.file_no, r.line_no)):
        want[r.cve_ent, r.cve_mun] = [r.value_mun, None, 0]
    for f in sorted(spark.read.parquet(f"{sf001}/municipal_files.parquet").collect(), key=lambda f: f.file_id):
        missing, lines = landed._csv_rows(pd.Series([bytes(f.body)])).iloc[0]
        for r in lines:
            key = int(r["cve_ent"]), int(r["cve_mun"])
            want[key] = [int(r["value_mun"]) if r["value_mun"] else None, f.file_id, want.get(key, [0, 0, 0])[2] + 1]
    assert {k: [r.value_mun, r.file_id, r.n_revisions] for k, r in got.items()} == want
    assert all("cve_mun" in r.missing for r in spark.read.parquet(f"{out}/*/rejected_files").collect())


def test_directory(spark, sf001, odd):
    for tables in (sf001, odd):
        got = timelines.municipality_directory(spark, tables)
        assert got.count() == got.select("ides", "idmun").distinct().count()
        typed = timelines.typed_feed(spark, tables).where("ides is not null and idmun is not null")
        assert got.agg(F.sum("n_records")).first()[0] == typed.count()
        assert got.where("n_records = 0 and (name is not null or n_names > 0)").count() == 0


def test_hourly_summary_update(spark, sf001, tmp_path):
    """The stored summary with the changed rows equals one of all records."""
    out = str(tmp_path / "out")
    got = landed.hourly_summary_update(spark, sf001, out)
    judged = landed._judged(spark, sf001, with_records=True)
    new = landed.keyed(landed.type_records(landed._records(judged))).select("ides", "idmun", "hloc", "temp", "prec", "probprec")
    old = landed.keyed(landed.typed_feed(spark, sf001)).select(new.columns)
    both = old.withColumn("new", F.lit(0)).unionByName(new.withColumn("new", F.lit(1))).groupBy("ides", "idmun", "hloc").agg(
        F.when(F.min("new") == 1, "new").otherwise("updated").alias("change"), F.avg("temp"), F.avg("probprec"), F.avg("prec"),
        F.count("*"), F.sum("new").alias("n_added")).where("n_added > 0")
    assert multiset(rows_of_spark(got)) == multiset(rows_of_spark(both)) and {r.change for r in got.select("change").distinct().collect()} == {"new", "updated"}
    stored = spark.read.parquet(f"{out}/hourly_summary")
    n = stored.count()
    assert landed.hourly_summary_update(spark, sf001, out).count() == 0
    assert stored.where("inserted_at is null").isEmpty() and spark.read.parquet(f"{out}/hourly_summary").count() == n
