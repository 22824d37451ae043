"""Plan shape of the reports: JVM-only expressions, no pair-producing joins, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from waitlens.plans import analysis, collection, consolidation, dimensions
from waitlens.plans.analysis_sql import ANALYSIS_SQL
from waitlens.plans.consolidation_sql import CONSOLIDATION_SQL
from waitlens.plans.dimensions_sql import DIMENSIONS_SQL

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
MODULES = (analysis, consolidation, collection, dimensions)
REPORTS = sorted(set(ANALYSIS_SQL) | set(CONSOLIDATION_SQL) | set(DIMENSIONS_SQL))


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation_and_no_pair_joins(spark, sf0001, name):
    plan = plan_text(job(name)(spark, sf0001))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_flagship_reads_only_the_columns_it_needs(spark, sf0001):
    plan = plan_text(analysis.park_wait_stats(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(len(s.split(",")) <= 5 for s in schemas)
    assert "local_time" not in plan.split("ReadSchema")[1]


def test_dimension_lookups_are_broadcast(spark, sf0001):
    plan = plan_text(consolidation.consolidate_wait_history(spark, sf0001))
    assert "BroadcastHashJoin" in plan
