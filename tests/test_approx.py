"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import math

import pytest

from oracle import duckdb_result
from waitlens.plans import analysis
from waitlens.plans.analysis_sql import CLEAN_CTE

EXACT_DISTINCT_SQL = """
SELECT park_name, local_date, count(*) AS n_rows, count(DISTINCT ride_id) AS rides
FROM wait_history WHERE ride_id <> 0 GROUP BY park_name, local_date"""

SORTED_WAITS_SQL = f"""
WITH {CLEAN_CTE}
SELECT park_name, ride_name, list_sort(list(wait_time)) AS waits
FROM clean WHERE ride_name IS NOT NULL GROUP BY park_name, ride_name"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_rides_within_five_percent(spark, request, folder):
    source = request.getfixturevalue(folder)
    got = {(r.park_name, r.local_date): r for r in analysis.approx_distinct_rides_per_park_day(spark, source).collect()}
    _, exact = duckdb_result(EXACT_DISTINCT_SQL, source)
    assert len(got) == len(exact)
    for park, day, n_rows, rides in exact:
        row = got[(park, day)]
        assert row.n_rows == n_rows
        assert row.approx_rides >= 1 and abs(row.approx_rides - rides) <= 0.05 * rides


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quantiles_within_rank_tolerance(spark, request, folder):
    source = request.getfixturevalue(folder)
    got = {(r.park_name, r.ride_name): r for r in analysis.approx_ride_wait_quantiles(spark, source).collect()}
    _, exact = duckdb_result(SORTED_WAITS_SQL, source)
    assert len(got) == len(exact)
    for park, ride, waits in exact:
        row = got[(park, ride)]
        n = len(waits)
        assert row.n_obs == n
        for p, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(p * n)
            tolerance = 0.01 * n + 1
            ranks = [i + 1 for i, w in enumerate(waits) if w == value]
            assert ranks and min(abs(r - target) for r in ranks) <= tolerance
