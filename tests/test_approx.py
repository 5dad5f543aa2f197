"""Approximate answers checked against exact ones, within their error bounds."""

import math

from skyledger.plans.inputs import TYPED_FEED_SQL
from skyledger.plans import forecasts
from tests.compare import duck

def test_approx_distinct_places_per_hour(spark, sf001):
    approx = {r["hloc"]: (r["approx_municipalities"], r["n_records"])
              for r in forecasts.approx_municipalities_per_hour(spark, sf001).collect()}
    exact = {r["hloc"]: (r["n_municipalities"], r["n_records"])
             for r in forecasts.forecast_coverage_by_hour(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    close = 0
    for h, (a, n) in approx.items():
        e, n_exact = exact[h]
        assert n == n_exact
        err = abs(a - e) / max(e, 1)
        assert err <= 0.15
        close += err <= 0.05
    assert close >= 0.95 * len(approx)


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    got = forecasts.approx_temperature_quantiles(spark, sf001).collect()
    temps = {}
    for ides, day, t in duck(sf001).execute(
        TYPED_FEED_SQL + "SELECT ides, CAST(hloc AS DATE), temp FROM newest WHERE temp IS NOT NULL"
    ).fetchall():
        temps.setdefault((ides, day), []).append(t)
    assert {(r["ides"], r["day"]) for r in got} == set(temps)
    for r in got:
        values = sorted(temps[(r["ides"], r["day"])])
        n = len(values)
        assert r["n"] == n
        tol = max(1, math.floor(0.01 * n))
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks, (col, r[col])
            assert min(abs(k - target) for k in ranks) <= tol, (col, target, ranks[:3], n)
