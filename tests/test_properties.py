"""Whole-job properties: exact splits, idempotent reruns, replay equals one-shot, round trips."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from waitlens.operators import closures
from waitlens.operators.features import exact_split
from waitlens.plans import analysis, consolidation, pilot
from waitlens.schemas import HISTORY_COLUMNS
from waitlens.session import new_work_dir


def test_exact_split_sizes_and_independence_from_partitioning(spark):
    df = spark.range(1937).select(F.col("id"), (F.col("id") % 7).alias("g"))
    a = exact_split(df, ["id", "g"], seed=42, bucket_bits=4)
    sizes = Counter(r.split for r in a.collect())
    assert sizes == {"train": 1239, "validation": 310, "test": 388}
    assert pilot.split_sizes(1937) == {"test": 388, "validation": 310, "train": 1239}
    b = exact_split(df.repartition(13).orderBy(F.rand(1)), ["id", "g"], seed=42, bucket_bits=9)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    c = exact_split(df, ["id", "g"], seed=7, bucket_bits=4)
    assert sorted(tuple(r) for r in a.collect()) != sorted(tuple(r) for r in c.collect())


def test_exact_split_of_empty_and_single_row(spark):
    empty = spark.range(0)
    assert exact_split(empty, ["id"], seed=42).count() == 0
    one = exact_split(spark.range(1), ["id"], seed=42).collect()
    assert [r.split for r in one] == ["test"]


def test_pilot_split_is_exact_on_dirty_polls(spark, odd):
    rows = pilot.pilot_feature_split(spark, odd).collect()
    sizes = Counter(r.split for r in rows)
    assert dict(sizes) == {k: v for k, v in pilot.split_sizes(len(rows)).items() if v}
    assert all(r.month is not None for r in rows)


def test_closed_and_open_rows_partition_the_history(spark, odd):
    hist = analysis.history(spark, odd)
    assert closures.closed_rows(hist).count() + closures.open_rows(hist).count() == hist.count()


def test_daily_replay_equals_one_shot_and_reruns_are_no_ops(spark, sf0001):
    work = new_work_dir(spark, "replay-test")
    progress = consolidation.daily_replay_consolidation(spark, sf0001, work_dir=work)
    counts = sorted(progress.collect())
    one_shot = consolidation.consolidate_wait_history(spark, sf0001)
    replayed = consolidation.read_consolidated(spark, f"{work}/consolidated")
    assert counts[-1].rows_after == one_shot.count()
    assert Counter(map(tuple, replayed.collect())) == Counter(map(tuple, one_shot.collect()))
    # Restarting over the same folder changes nothing and adds no progress rows.
    again = consolidation.daily_replay_consolidation(spark, sf0001, work_dir=work)
    assert sorted(again.collect()) == counts


def test_consolidated_write_is_idempotent(spark, sf0001):
    out = f"{new_work_dir(spark, 'consolidated-test')}/table"
    df = consolidation.consolidate_wait_history(spark, sf0001)
    consolidation.write_consolidated(df, out)
    first = spark.read.parquet(out).select(*HISTORY_COLUMNS)
    n = first.count()
    consolidation.write_consolidated(df, out)
    second = spark.read.parquet(out).select(*HISTORY_COLUMNS)
    assert second.count() == n
    assert Counter(map(tuple, second.collect())) == Counter(map(tuple, df.collect()))


def test_closure_reports_are_written_under_the_run_date(spark, sf001):
    root = new_work_dir(spark, "reports-test")
    folder = analysis.save_closure_reports(analysis.history(spark, sf001), root, dt.date(2026, 4, 12))
    clean = spark.read.option("header", "true").csv(f"{folder}/clean_dataset")
    assert clean.count() == analysis.build_clean_dataset(spark, sf001).count()
    for name in ("closed_rides", "opened_rides", "closed_rides_all_day"):
        assert spark.read.option("header", "true").csv(f"{folder}/{name}").columns


def test_pilot_wait_regression_beats_the_mean(spark, sf001):
    scored = pilot.pilot_wait_regression(spark, sf001)
    train_mean = (
        pilot.pilot_feature_split(spark, sf001)
        .filter("split = 'train' AND wait_time IS NOT NULL")
        .agg(F.avg("wait_time")).first()[0]
    )
    rows = scored.collect()
    mae = sum(abs(r.wait_time - r.predicted_wait) for r in rows) / len(rows)
    base = sum(abs(r.wait_time - train_mean) for r in rows) / len(rows)
    assert all(r.predicted_wait >= 0 for r in rows)
    assert mae <= 0.8 * base


def test_pilot_open_classifier_beats_majority(spark, sf001):
    rows = pilot.pilot_open_classifier(spark, sf001).collect()
    accuracy = sum(r.is_open == r.predicted_open for r in rows) / len(rows)
    share_open = sum(r.is_open for r in rows) / len(rows)
    assert accuracy > max(share_open, 1 - share_open)
    assert all(0.0 <= r.open_probability <= 1.0 for r in rows)


def test_keyed_history_append_twice_adds_nothing(spark, sf0001):
    path = f"{new_work_dir(spark, 'keyed')}/keyed"
    typed = consolidation.typed_poll_rows(spark, sf0001)
    first = consolidation.append_keyed_history(typed, path)
    assert first == spark.read.parquet(path).count() > 0
    assert consolidation.append_keyed_history(typed, path) == 0
    keys = spark.read.parquet(path).select("land_id", "ride_id", "last_update")
    assert keys.distinct().count() == keys.count()


def test_daily_jobs_write_their_tables_and_reports(spark, sf001):
    from waitlens.plans import collection

    work = new_work_dir(spark, "daily-jobs")
    consolidation.run_consolidation(spark, sf001, f"{work}/history", f"{work}/reports")
    history = spark.read.parquet(f"{work}/history")
    assert history.count() == consolidation.consolidate_wait_history(spark, sf001).count()
    assert "utc_date" in history.columns
    assert spark.read.parquet(f"{work}/reports/stage_counts").count() == 6
    collection.run_collection(spark, sf001, f"{work}/raw", f"{work}/reports")
    raw = spark.read.parquet(f"{work}/raw")
    assert raw.count() == collection.collect_queue_observations(spark, sf001).count()
    assert {"park_name", "poll_date"} <= set(raw.columns)


def test_dimension_exports(spark, sf001):
    import json
    from pathlib import Path

    from waitlens.plans import dimensions

    out = new_work_dir(spark, "dimensions")
    dimensions.export_dimensions(spark, sf001, out)

    def one_object(name):
        files = [p for p in Path(out, name).glob("part-*") if p.stat().st_size]
        assert len(files) == 1
        return json.loads(files[0].read_text(encoding="utf-8"))

    holidays = one_object("holidays")
    assert list(holidays) == sorted(holidays)
    for dates in holidays.values():
        assert list(dates) == sorted(dates) and all(d.startswith("2026-") for d in dates)
    assert len(holidays) == dimensions.build_holiday_calendar(spark, sf001).count()
    routes = one_object("poll_routes")
    assert all(v.startswith("database_") and v.endswith(".json") for v in routes.values())
    ids = one_object("park_id_map")
    assert list(ids) == sorted(ids)
    catalog = spark.read.option("header", "true").csv(f"{out}/park_catalog")
    assert catalog.count() == dimensions.build_park_catalog(spark, sf001).count()


def test_partitioned_history_write_makes_few_files(spark, sf001):
    from pathlib import Path

    out = f"{new_work_dir(spark, 'files')}/history"
    consolidation.write_consolidated(consolidation.consolidate_wait_history(spark, sf001), out)
    dates = [p for p in Path(out).iterdir() if p.name.startswith("utc_date=")]
    files = [f for p in dates for f in p.glob("part-*.parquet")]
    # Range partitioning keeps each task on a contiguous run of dates: about one file per date.
    assert dates and len(files) <= len(dates) + spark.sparkContext.defaultParallelism
