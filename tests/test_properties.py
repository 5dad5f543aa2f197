"""Properties checked on generated rows against brute-force answers.  All
rows are made up by the test."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
import pandas as pd

from skyledger.operators.aggregates import rolling_avg
from skyledger.operators.latest import latest_non_null_per_key

BASE = dt.datetime(2024, 5, 1)

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c"]),                       # key (few keys: hot groups)
        st.integers(0, 30),                                     # hour offset
        st.one_of(st.none(), st.integers(-5, 40)),              # value that may be missing
    ),
    min_size=1, max_size=60,
)


@settings(max_examples=15, deadline=None)
@given(rows_strategy)
def test_last_non_null_matches_pandas(spark, rows):
    # Distinct times per key, as the operator requires a total order.
    seen, data = set(), []
    for i, (k, h, v) in enumerate(rows):
        if (k, h) not in seen:
            seen.add((k, h))
            data.append((k, BASE + dt.timedelta(hours=h), i, None if v is None else float(v)))
    df = spark.createDataFrame(data, "k string, t timestamp_ntz, seq int, v double").repartition(3)
    got = {r["k"]: (r["t"], r["v"]) for r in latest_non_null_per_key(df, ["k"], "t", ["t", "seq"], ["v"]).collect()}
    pdf = pd.DataFrame(data, columns=["k", "t", "seq", "v"]).sort_values("t")
    want = pdf.groupby("k").agg(t=("t", "max"), v=("v", "last"))
    for k, r in want.iterrows():
        v = None if pd.isna(r["v"]) else float(r["v"])
        assert got[k] == (r["t"].to_pydatetime(), v)


@settings(max_examples=10, deadline=None)
@given(rows_strategy)
def test_rolling_avg_matches_brute_force(spark, rows):
    data = [(k, BASE + dt.timedelta(hours=h), None if v is None else float(v)) for k, h, v in rows]
    df = spark.createDataFrame(data, "k string, t timestamp_ntz, v double")
    got = {(r["k"], r["t"]): (r["m"], r["n_rows"]) for r in
           rolling_avg(df, ["k"], "t", {"m": "v"}, dt.timedelta(hours=2)).collect()}
    for (k, t), (m, n) in got.items():
        window = [v for kk, tt, v in data if kk == k and t - dt.timedelta(hours=2) <= tt <= t]
        vals = [v for v in window if v is not None]
        assert n == len(window)
        assert (m is None and not vals) or abs(m - sum(vals) / len(vals)) < 1e-9
    assert set(got) == {(k, t) for k, t, _ in data}


def test_results_do_not_depend_on_partitioning(spark, odd):
    """The same input split into different partitions gives the same rows."""
    from skyledger.operators.feed import accepted_records, payload_gate, type_records
    from skyledger.plans.history import MEASURES, intended_additions
    from skyledger.sources.tables import read_table
    from tests.compare import multiset, rows_of_spark

    payloads = read_table(spark, odd, "payloads")
    history = read_table(spark, odd, "forecast_history")

    def run(records):
        gate = payload_gate(payloads, records)
        typed = type_records(accepted_records(records, gate, 10**6))
        adds = intended_additions(typed, history, value_cols=["payload_id", "temp", "prec"])
        rolled = rolling_avg(typed.filter("ides is not null and idmun is not null and hloc is not null"),
                             ["ides", "idmun"], "hloc", MEASURES, dt.timedelta(hours=2))
        return [multiset(rows_of_spark(df)) for df in (gate, adds, rolled)]

    records = read_table(spark, odd, "forecast_records")
    base = run(records)
    assert run(records.repartition(7)) == base
    assert run(records.repartition(3, "pos").sortWithinPartitions("hloc")) == base


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([200, 200, 200, 404, 503]),
                          st.lists(st.booleans(), max_size=4)), min_size=1, max_size=12))
def test_gate_verdicts_match_the_rules(spark, payloads):
    from skyledger.operators.feed import payload_gate
    from skyledger.schemas import PAYLOADS_SCHEMA, RECORDS_SCHEMA

    manifest, records = [], []
    for pid, (status, corrupt_flags) in enumerate(payloads):
        manifest.append((pid, f"f{pid}.json.gz", status, dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc), None))
        for pos, bad in enumerate(corrupt_flags):
            # Made-up records: a corrupt one keeps only its raw text.
            fields = [None] * 20 if bad else ["x"] * 20
            records.append((pid, pos, *fields, "{broken" if bad else None))
    got = {r["payload_id"]: (r["verdict"], r["n_records"], r["n_corrupt"]) for r in
           payload_gate(spark.createDataFrame(manifest, PAYLOADS_SCHEMA),
                        spark.createDataFrame(records, RECORDS_SCHEMA)).collect()}
    for pid, (status, flags) in enumerate(payloads):
        n_bad = sum(flags)
        n_ok = len(flags) - n_bad
        want = ("http_error" if status != 200 else "no_rows" if not flags else "corrupt" if n_bad else "ok")
        assert got[pid] == (want, n_ok, n_bad)
