"""Busy days, visit plans, missed polls, renamed parks and consumed files. Small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from waitlens.operators import crowds, dimensions
from waitlens.plans import analysis, consolidation, retirement
from waitlens.plans.consolidation_sql import RETIRE_LANDED_FILES_SQL
from waitlens.schemas import TABLES
from waitlens.session import new_work_dir


def dense_levels(slot, day, n, total):
    """Adjusted means from the whole least-squares problem, one row for each reading group."""
    slots, days = slot.max() + 1, day.max() + 1
    design = np.zeros((len(slot), slots + days))
    design[np.arange(len(slot)), slot] = design[np.arange(len(slot)), slots + day] = 1
    weight = np.sqrt(n)
    effect = np.linalg.lstsq(design * weight[:, None], total / n * weight, rcond=None)[0][slots:]
    out, left = np.zeros(days), set(range(days))
    while left:
        group = {left.pop()}
        while grown := {int(d) for d in day[np.isin(slot, slot[np.isin(day, list(group))])]} - group:
            group |= grown
        left -= group
        rows, members = np.isin(day, list(group)), sorted(group)
        share = np.bincount(day, n, days)[members]
        out[members] = total[rows].sum() / n[rows].sum() + effect[members] - (share * effect[members]).sum() / share.sum()
    return out


@pytest.mark.parametrize("seed", range(12))
def test_day_levels_equal_the_whole_least_squares_problem(seed):
    rng = np.random.default_rng(seed)
    pairs = np.unique(rng.integers(0, (3 + 3 * seed, 12), (10 + 8 * seed, 2)), axis=0)
    slot, day = (np.unique(pairs[:, i], return_inverse=True)[1] for i in (0, 1))
    n = rng.integers(1, 9, len(slot)).astype(float)
    total = n * rng.integers(0, 40, len(slot)) * 5
    assert crowds.day_levels(slot, day, n, total) == pytest.approx(dense_levels(slot, day, n, total), abs=1e-6)


def test_day_levels_of_a_long_chain_of_days():
    """Each day shares one slot with the next only, so errors could add up."""
    days = 2_000
    day, slot = np.repeat(np.arange(days), 2), np.repeat(np.arange(days + 1), 2)[1:-1]
    effect = np.random.default_rng(3).normal(0, 20, days)
    levels = crowds.day_levels(slot, day, np.ones(2 * days), 50 + effect[day] + slot % 7)
    assert levels - levels.mean() == pytest.approx(effect - effect.mean(), abs=1e-3)


def test_crowd_index_of_dirty_tables(spark, odd):
    waits = crowds.observed_waits(analysis.clean_history(spark, odd))
    parks = defaultdict(list)
    for r in waits.select("park_name", "ride_name", "local_hour", "local_date", "wait_time").collect():
        parks[r.park_name].append(((r.ride_name, r.local_hour), r.local_date, r.wait_time))
    found = {(r.park_name, r.local_date): r for r in crowds.crowd_index(waits).collect()}
    n_days = 0
    for park, rows in parks.items():
        slots, days = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
        slot, day = np.array([slots.index(r[0]) for r in rows]), np.array([days.index(r[1]) for r in rows])
        wait = np.array([float(r[2]) for r in rows])
        for i, want in enumerate(dense_levels(slot, day, np.ones(len(rows)), wait)):
            row = found[park, days[i]]
            assert (row.n_obs, row.avg_wait_time, row.adjusted_wait_time) == (
                (day == i).sum(), pytest.approx(wait[day == i].mean()), pytest.approx(want, rel=1e-3, abs=1e-3))
            n_days += 1
    assert n_days == len(found) > 0
    assert crowds.crowd_index(waits.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_best_pairs_equal_all_orders(seed):
    rng = np.random.default_rng(seed)
    rows, columns = 1 + seed % 4, 4 + seed % 3
    gain = rng.integers(-5, 9, (rows, columns)).astype(float)
    chosen = crowds.best_pairs(gain)
    assert len(set(chosen)) == rows
    assert gain[np.arange(rows), chosen].sum() == max(gain[np.arange(rows), list(p)].sum() for p in permutations(range(columns), rows))


def test_visit_plans_fill_hours_and_save_most(spark):
    days = [dt.date(2026, 5, 4), dt.date(2026, 5, 11), dt.date(2026, 5, 18)]
    # Both rides at 10, only the first at 11; 22 was read on one of three dates.
    waits = {("A", 10): 10, ("A", 11): 60, ("B", 10): 50, ("A", 22): 0}
    rows = [("pier", "Monday", h, ride, w, d) for (ride, h), w in waits.items() for d in (days if h < 22 else days[:1])]
    rows.append(("quay", "Monday", 9, "C", 5, days[0]))
    df = spark.createDataFrame(rows, "park_name string, local_weekday string, local_hour int, ride_name string, wait_time long, local_date date")
    plans = {(r.park_name, r.local_hour): tuple(r)[3:] for r in crowds.visit_plans(df).collect()}
    # Two hours are filled, although A alone at 10 would save more.
    assert plans == {("pier", 10): ("B", 50, 50, -25), ("pier", 11): ("A", 60, 35, -25), ("quay", 9): ("C", 5, 5, 0)}


def test_visit_plans_of_the_history(spark, sf0001):
    waits = crowds.observed_waits(analysis.clean_history(spark, sf0001)).cache()
    plans = crowds.visit_plans(waits).collect()
    means = {tuple(r)[:4]: r[4] for r in waits.groupBy(*crowds.PLAN, "local_hour", "ride_name").avg("wait_time").collect()}
    by_plan = defaultdict(list)
    for r in plans:
        assert r.expected_wait == pytest.approx(means[r.park_name, r.local_weekday, r.local_hour, r.ride_name])
        by_plan[r.park_name, r.local_weekday].append(r)
    assert len(by_plan) == waits.select(*crowds.PLAN).distinct().count()
    for rows in by_plan.values():
        assert len({r.local_hour for r in rows}) == len({r.ride_name for r in rows}) == len(rows)
        assert rows[0].total_saved == pytest.approx(sum(r.usual_wait - r.expected_wait for r in rows), abs=1e-6)
    waits.unpersist()


def test_renamed_and_disputed_parks(spark):
    catalog = lambda *parks: '[{"name":"C","parks":[' + ",".join(f'{{"id":{i},"name":"{name}"}}' for i, name in parks) + "]}]"
    responses = spark.createDataFrame([
        ("u", dt.datetime(2026, 1, 1), 200, catalog((1, "Old Pier"), (2, "Quay"), (3, "Quay"), (4, ""))),
        ("u", dt.datetime(2026, 2, 1), 200, catalog((1, "New Pier"))), ("u", dt.datetime(2026, 3, 1), 500, None)], TABLES["catalog_responses"])
    rows = spark.createDataFrame([(n,) for n in ("OLDPIER", "newpier", "Quay", "lake", "lake")], "park_name string")
    found = dimensions.with_current_parks(rows, dimensions.slug_owners(responses))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("newpier", 1, "OLDPIER"), ("newpier", 1, "newpier"), ("quay", None, "Quay"), ("lake", None, "lake"), ("lake", None, "lake")], key=str)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_consumed_files_equal_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same(retirement.retire_landed_files(spark, source), RETIRE_LANDED_FILES_SQL, source)


def test_list_of_consumed_files(spark, sf0001):
    work = new_work_dir(spark, "consumed")
    consolidation.write_consolidated(consolidation.consolidate_wait_history(spark, sf0001), f"{work}/history")
    judged = retirement.list_consumed_files(spark, sf0001, f"{work}/history", f"{work}/list")
    listed = {r[0] for r in spark.read.parquet(f"{work}/list").collect()}
    assert listed and listed == {r.source_file for r in judged.filter(F.col("retire")).collect()}
    # Against an empty history nothing counts as stored.
    assert retirement.list_consumed_files(spark, sf0001, f"{work}/none", f"{work}/list2").agg(F.sum("n_stored")).first()[0] == 0
