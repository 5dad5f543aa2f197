"""Re-sent payloads found by MinHash banding, against a brute-force answer
over every pair of payloads."""

from pyspark.sql import functions as F

from skyledger.plans import feed
from tests.compare import duck

# Brute force: the exact Jaccard similarity of the distinct raw records of
# every pair of status-200 payloads, the later against the earlier.
BRUTE_FORCE_SQL = """
WITH r AS (
  SELECT DISTINCT f.payload_id, hash(desciel, dh, dirvienc, dirvieng, dpt, dsem, hloc, hr, ides, idmun, lat, lon, nes,
                  nhor, nmun, prec, probprec, raf, temp, velvien, corrupt_record) AS h
  FROM forecast_records f JOIN payloads p USING (payload_id) WHERE p.status = 200
), n AS (SELECT payload_id, count(*) AS n FROM r GROUP BY payload_id),
pairs AS (
  SELECT a.payload_id AS later, b.payload_id AS earlier, count(*) AS shared
  FROM r a JOIN r b ON a.h = b.h AND a.payload_id <> b.payload_id GROUP BY 1, 2
)
SELECT later, earlier, shared / (na.n + nb.n - shared) AS jaccard
FROM pairs JOIN n na ON na.payload_id = later JOIN n nb ON nb.payload_id = earlier
JOIN payloads pl ON pl.payload_id = later JOIN payloads pe ON pe.payload_id = earlier
WHERE (pe.fetched_at, pe.payload_id) < (pl.fetched_at, pl.payload_id)
"""


def test_resends_match_brute_force(spark, sf001):
    got = feed.payload_resends(spark, sf001).collect()
    truth = duck(sf001).execute(BRUTE_FORCE_SQL).fetchall()
    best = {}
    for later, earlier, jac in truth:
        best[later] = max(best.get(later, 0.0), jac)
    want = {p for p, j in best.items() if j >= 0.9}
    exact = {(later, earlier): jac for later, earlier, jac in truth}
    found = {r["payload_id"] for r in got}
    assert want, "the tables promise re-sent payloads"
    # Every reported pair is real and its similarity exact.
    for r in got:
        assert abs(exact[(r["payload_id"], r["original_payload_id"])] - r["jaccard"]) < 1e-9
        assert r["jaccard"] >= 0.9 and r["original_fetched_at"] <= r["fetched_at"]
    assert found <= want
    assert len(found) >= 0.95 * len(want)


def test_no_resends_among_distinct_payloads(spark, sf001):
    got = feed.payload_resends(spark, sf001)
    assert got.groupBy("payload_id").count().filter(F.col("count") > 1).count() == 0


def test_copies_are_found_behind_a_partly_similar_payload(spark):
    """Made-up payloads: 1 shares most records with 2, and 3 copies 2."""
    import datetime as dt

    from skyledger.operators.feed import resends
    from skyledger.schemas import RECORDS_SCHEMA

    def record(payload, n):
        return {f.name: None for f in RECORDS_SCHEMA.fields} | {"payload_id": payload, "pos": n, "nmun": f"place {n}"}

    rows = [record(10 * g + 1, 1000 * g + n) for g in range(20) for n in range(20, 130)]
    rows += [record(10 * g + k, 1000 * g + n) for g in range(20) for k in (2, 3) for n in range(115)]
    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    payloads = spark.createDataFrame([(10 * g + k, at + dt.timedelta(hours=k)) for g in range(20) for k in (1, 2, 3)],
                                     "payload_id long, fetched_at timestamp")
    got = resends(spark.createDataFrame(rows, RECORDS_SCHEMA), payloads).collect()
    assert {(r["payload_id"], r["original_payload_id"], r["jaccard"]) for r in got} == {(10 * g + 3, 10 * g + 2, 1.0) for g in range(20)}


def test_originals_are_found_behind_many_partly_similar_payloads(spark):
    """Made-up payloads: 1 to 12 share most records with 13, and 14 re-sends 13
    with a few records changed."""
    import datetime as dt
    import random

    from skyledger.operators.feed import resends
    from skyledger.schemas import RECORDS_SCHEMA

    rng, empty, rows = random.Random(5), {f.name: None for f in RECORDS_SCHEMA.fields}, []
    for g in range(20):
        for k in range(1, 15):
            changed = set(rng.sample(range(200), {13: 0, 14: 8}.get(k, 30)))
            rows += [empty | {"payload_id": 100 * g + k, "pos": n, "nmun": f"place {g} {n} {k if n in changed else ''}"} for n in range(200)]
    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    payloads = spark.createDataFrame([(100 * g + k, at + dt.timedelta(hours=k)) for g in range(20) for k in range(1, 15)],
                                     "payload_id long, fetched_at timestamp")
    got = resends(spark.createDataFrame(rows, RECORDS_SCHEMA), payloads).collect()
    assert {(r["payload_id"], r["original_payload_id"], r["shared_records"]) for r in got} == {(100 * g + 14, 100 * g + 13, 192) for g in range(20)}


def test_record_hash_tells_nulls_apart(spark):
    from skyledger.operators.feed import record_hashes
    from skyledger.schemas import RECORDS_SCHEMA

    empty = {f.name: None for f in RECORDS_SCHEMA.fields} | {"payload_id": 1, "pos": 1}
    rows = [empty | {"dh": "0"}, empty | {"hr": "0"}, empty]
    assert record_hashes(spark.createDataFrame(rows, RECORDS_SCHEMA)).select("h").distinct().count() == 3
