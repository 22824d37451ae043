"""Collection and dimension jobs equal their reference SQL, on regular and on dirty tables."""

from __future__ import annotations

import pytest

from oracle import assert_same
from waitlens.plans import collection, dimensions
from waitlens.plans.dimensions_sql import DIMENSIONS_SQL


def job(name):
    return getattr(collection, name, None) or getattr(dimensions, name)


@pytest.mark.parametrize("name", sorted(DIMENSIONS_SQL))
@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    assert_same(job(name)(spark, source), DIMENSIONS_SQL[name], source)
