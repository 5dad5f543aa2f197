"""Round trip of landed payload files through the reader and the gate.
Every payload here is made up for the test."""

import datetime as dt
import gzip
import json
import os
import tempfile

from pyspark.sql import functions as F

from skyledger.operators.feed import payload_gate, type_records, accepted_records
from skyledger.schemas import PAYLOADS_SCHEMA
from skyledger.sources.payload_files import attach_payload_ids, read_payload_files

def land(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_payload_files_round_trip(spark):
    root = tempfile.mkdtemp(prefix="skyledger-landing-")
    good = [
        {"ides": "09", "idmun": "15", "nmun": "Ciudad", "hloc": "20230905T14", "temp": "2.5", "probprec": 10},
        {"ides": 9, "idmun": "15.0", "nmun": "Ciudad", "hloc": "2023-09-05 15:00:00", "temp": 2.5, "prec": ""},
        {"ides": "9", "idmun": "16", "nmun": "Otra ", "hloc": "--", "temp": None},
    ]
    land(root, "feed/a.json.gz", gzip.compress(json.dumps(good).encode()))
    land(root, "feed/empty.json.gz", gzip.compress(b"[]"))
    land(root, "feed/notgzip.json.gz", b"<html>error page</html>")
    land(root, "feed/trunc.json.gz", gzip.compress(json.dumps(good).encode()[:-25]))
    land(root, "feed/cut.json.gz", gzip.compress(json.dumps(good * 50).encode())[:-20])
    t = dt.datetime(2023, 9, 5, 20, tzinfo=dt.timezone.utc)
    manifest = spark.createDataFrame([
        (1, "feed/a.json.gz", 200, t, 10), (2, "feed/empty.json.gz", 200, t, 10),
        (3, "feed/notgzip.json.gz", 200, t, 10), (4, "feed/trunc.json.gz", 200, t, 10),
        (5, "feed/missing.json.gz", 503, t, None), (6, "feed/cut.json.gz", 200, t, 10),
    ], PAYLOADS_SCHEMA)
    records = attach_payload_ids(read_payload_files(spark, root), manifest)
    verdicts = {r["payload_id"]: r["verdict"] for r in payload_gate(manifest, records).collect()}
    assert verdicts == {1: "ok", 2: "no_rows", 3: "no_rows", 4: "corrupt", 5: "http_error", 6: "corrupt"}
    typed = type_records(accepted_records(records, payload_gate(manifest, records), 10))
    rows = sorted(typed.select("pos", "ides", "idmun", "temp", "hloc", "nmun").collect())
    assert [tuple(r) for r in rows] == [
        (0, 9, 15, 2.5, dt.datetime(2023, 9, 5, 14), "Ciudad"),
        (1, 9, 15, 2.5, dt.datetime(2023, 9, 5, 15), "Ciudad"),
        (2, 9, 16, None, None, "Otra "),
    ]
    assert typed.filter(F.col("probprec") == 10.0).count() == 1
