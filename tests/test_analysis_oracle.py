"""Every analysis report equals its reference SQL, on regular and on dirty tables."""

from __future__ import annotations

import pytest

from oracle import assert_same
from waitlens.plans import analysis
from waitlens.plans.analysis_sql import ANALYSIS_SQL


@pytest.mark.parametrize("name", sorted(ANALYSIS_SQL))
def test_report_matches_sql(spark, sf001, name):
    df = getattr(analysis, name)(spark, sf001)
    assert_same(df, ANALYSIS_SQL[name], sf001)


@pytest.mark.parametrize("name", sorted(ANALYSIS_SQL))
def test_report_matches_sql_on_dirty_tables(spark, odd, name):
    df = getattr(analysis, name)(spark, odd)
    assert_same(df, ANALYSIS_SQL[name], odd)
