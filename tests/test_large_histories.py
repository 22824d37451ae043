"""Jobs on the whole history: how much a task holds, and that nothing is read or moved more often than needed."""

from __future__ import annotations

from collections import Counter

from waitlens.operators import cleaning
from waitlens.plans import consolidation, forecast
from waitlens.session import new_work_dir
from waitlens.sources import read_table


def test_more_readings_are_compared_by_more_tasks(spark, sf0001, monkeypatch):
    want = Counter(map(str, consolidation.conflicting_readings(spark, sf0001).collect()))
    monkeypatch.setattr(consolidation, "ROWS_A_TASK", 500)
    found = consolidation.conflicting_readings(spark, sf0001)
    assert found.rdd.getNumPartitions() == read_table(spark, sf0001, "wait_history").count() // 500 + 1
    assert Counter(map(str, found.collect())) == want


def test_stored_history_equals_the_consolidated_one(spark, sf0001):
    path = f"{new_work_dir(spark, 'stored')}/history"
    consolidation.store_consolidated(spark, sf0001, path)
    want = Counter(consolidation.consolidate_wait_history(spark, sf0001).collect())
    assert Counter(consolidation.read_consolidated(spark, path).collect()) == want
    date = max(r.last_update.date() for r in want)
    some = consolidation.read_consolidated(spark, path, [date]).collect()
    assert Counter(some) == Counter(r for r in want.elements() if r.last_update.date() == date)


def test_forecast_reads_the_cleaned_rows_once_written(spark, sf0001):
    files = forecast.ride_wait_forecast(spark, sf0001).inputFiles()
    assert files and not any("wait_history" in f for f in files)


def test_first_start_stores_the_history_at_once(spark, sf0001, monkeypatch):
    """Nothing is stored yet, so there is nothing to compare the history with."""
    monkeypatch.setattr(consolidation, "append_observations", None)
    work, hist = new_work_dir(spark, "first"), read_table(spark, sf0001, "wait_history")
    zones = consolidation.usable_zones(spark, sf0001)
    consolidation.seed_history(spark, f"{work}/store", f"{work}/table", hist, zones)
    want = consolidation.consolidate_observations(hist.select(*consolidation.OBSERVATION_COLUMNS).distinct(), zones)
    assert Counter(consolidation.read_consolidated(spark, f"{work}/table").collect()) == Counter(want.collect())


def test_observations_move_once_and_long_dates_are_cut(spark, sf0001, monkeypatch):
    """Comparing with the store, judging snapshots and writing by date share one shuffle, however long a date is."""
    monkeypatch.setattr(consolidation, "ROWS_A_TASK", 200)
    work, hist = new_work_dir(spark, "gathered"), read_table(spark, sf0001, "wait_history")
    zones, polls = consolidation.usable_zones(spark, sf0001), consolidation.typed_poll_rows(spark, sf0001)
    consolidation.seed_history(spark, f"{work}/store", f"{work}/table", hist, zones)
    merged = consolidation._merge_with_store(spark, f"{work}/store", polls)
    judged = cleaning.drop_closed_gathered_snapshots(merged, (consolidation.UTC_DATE, consolidation.DATE_PART, "last_update", "park_name"))
    assert judged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert merged.select(consolidation.DATE_PART).distinct().count() > 1
    consolidation.fold_observations(spark, f"{work}/store", f"{work}/table", zones, polls)
    want = Counter(consolidation.consolidate_wait_history(spark, sf0001).collect())
    assert Counter(consolidation.read_consolidated(spark, f"{work}/table").collect()) == want
