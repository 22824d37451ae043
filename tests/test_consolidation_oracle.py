"""Consolidation jobs equal their reference SQL, on regular and on dirty tables."""

from __future__ import annotations

import pytest

from oracle import assert_same
from waitlens.plans import consolidation
from waitlens.plans.consolidation_sql import CONSOLIDATION_SQL


@pytest.mark.parametrize("name", sorted(CONSOLIDATION_SQL))
def test_job_matches_sql(spark, sf001, name):
    assert_same(getattr(consolidation, name)(spark, sf001), CONSOLIDATION_SQL[name], sf001)


@pytest.mark.parametrize("name", sorted(CONSOLIDATION_SQL))
def test_job_matches_sql_on_dirty_tables(spark, odd, name):
    assert_same(getattr(consolidation, name)(spark, odd), CONSOLIDATION_SQL[name], odd)
