"""The daily run, the files it reads, and jobs over single rides and days. Small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from waitlens.functions import instant_from_text, int_from_text
from waitlens.operators import closures
from waitlens.plans import analysis, collection, consolidation, dimensions, forecast, pilot
from waitlens.schemas import HISTORY_COLUMNS, TABLES
from waitlens.session import new_work_dir
from waitlens.sources import read_table

UTC = dt.timezone.utc


def rows(df):
    return Counter(map(tuple, df.collect()))


def response(hour, wait, url="https://x/1", rides=None, status=200):
    body = rides if rides is not None else f'{{"lands":[{{"id":7,"name":"Land","rides":[{{"id":1,"name":"Ride","is_open":true,"wait_time":1,"wait_time":{wait},"last_updated":"2026-05-01T{hour:02d}:00:00.000Z"}}]}}]}}'
    return url, dt.datetime(2026, 5, 1, hour), status, body


def test_existing_table_stays_and_untouched_dates_keep_their_files(spark):
    root, out = new_work_dir(spark, "source"), new_work_dir(spark, "history")
    line = lambda day, wait: (f"queutimes_database_pier_202604{day:02d}.csv", 2, "7", "Land", "1", "Ride", "True", str(wait), f"2026-04-{day:02d}T10:00:00.000Z", "pier")
    write = lambda name, data: spark.createDataFrame(data, TABLES[name]).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    write("park_zones", [("pier", "Europe/Paris")])
    write("wait_history", [])
    write("ride_polls", [line(1, 10), line(2, 20)])
    consolidation.write_consolidated(consolidation.consolidate_wait_history(spark, root), f"{out}/table")
    waits = lambda: sorted(r.wait_time for r in consolidation.read_consolidated(spark, f"{out}/table").collect())
    write("ride_polls", [line(3, 30)])
    consolidation.run_consolidation(spark, root, f"{out}/table", f"{out}/reports")
    assert waits() == [10, 20, 30]
    files = lambda: {str(p) for p in Path(out.removeprefix("file:")).glob("table/*/*.parquet")}
    before = files()
    write("ride_polls", [line(1, 10), line(2, 20), line(3, 35)])
    consolidation.run_consolidation(spark, root, f"{out}/table", f"{out}/reports")
    assert waits() == [10, 20, 30, 35]
    assert {p.split("/")[-2] for p in before ^ files()} == {"utc_date=2026-04-03"}


def test_dates_of_an_interrupted_run_are_rebuilt(spark, monkeypatch):
    out = new_work_dir(spark, "interrupted")
    zones = spark.createDataFrame([("pier", "UTC")], "park_name string, timezone string")
    seen = spark.createDataFrame([(1, "L", 1, "R", True, 5, dt.datetime(2026, 4, 1, 9), "pier")], consolidation.STORE_SCHEMA[:8])
    with monkeypatch.context() as patch:
        patch.setattr(consolidation, "rebuild_consolidated", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            consolidation.fold_observations(spark, f"{out}/store", f"{out}/table", zones, seen)
    for changed in ([dt.date(2026, 4, 1)], []):
        assert consolidation.fold_observations(spark, f"{out}/store", f"{out}/table", zones, seen) == changed
        assert consolidation.read_consolidated(spark, f"{out}/table").count() == 1


def test_files_of_both_collectors_and_broken_ones(spark):
    root = Path(new_work_dir(spark, "files").removeprefix("file:"))
    columns = ["land_id", "land_name", "ride_id", "ride_name", "is_open", "wait_time", "last_update", "park_name"]
    value = ["1", '"Two\nlines, ""quoted"""', "2", " Ré ", "True", "5", "2026-04-08T00:00:00.000Z", "pier"]
    text = lambda order, end="\n": end.join(",".join(x[i] for i in order) for x in (columns, value, columns, value)) + end
    (root / "queutimes_database_a_20260408.csv").write_text(text(range(8)), newline="")
    (root / "queutimes_database_b_20260408.csv").write_text(text(range(7, -1, -1), "\r\n"), newline="")
    (root / "queutimes_database_d'é % +1_20260409.csv").write_text(text(range(7)), newline="")
    (root / "queutimes_database_c_20260408.csv").write_text(text([0, 1, 2, 3, 4, 6, 7]), newline="")
    (root / "noise.csv").write_text("\x01\x02,\x03\n4\n")
    found, rejected = collection.import_collector_files(spark, str(root))
    found = found.collect()
    assert Counter((r.source_file[19:-13], r.park_name, str(r.poll_date)) for r in found) == {("a", "pier", "2026-04-08"): 2, ("b", "pier", "2026-04-08"): 2, ("d'é % +1", "d'é % +1", "2026-04-09"): 2}
    assert {(r.land_name, r.ride_name, r.wait_time) for r in found} == {('Two\nlines, "quoted"', " Ré ", "5")}
    assert {Path(r.source_file).name: len(r.missing_columns) for r in rejected.collect()} == {"queutimes_database_c_20260408.csv": 1, "noise.csv": 7}


def test_outages_equal_a_plain_loop(spark, odd):
    history = analysis.history(spark, odd)
    days = defaultdict(dict)
    for r in history.filter("ride_name is not null").select("park_name", "ride_id", "ride_name", "local_date", "last_update", "is_open", "wait_time").collect():
        day = days[r.park_name.lower(), r.ride_id, r.ride_name, r.local_date]
        day[r.last_update] = day.get(r.last_update, True) and not r.is_open and r.wait_time == 0
    want = Counter()
    for key, day in days.items():
        run, opened = [], False
        for at, closed in sorted(day.items()):
            if closed:
                run.append(at)
                continue
            if run and opened:
                want[(*key, run[0], at, len(run), (at - run[0]).total_seconds() / 60)] += 1
            run, opened = [], True
    assert want and rows(closures.ride_outages(history)) == want


def test_forecast_beats_the_ride_mean_however_rows_are_dealt(spark, sf001):
    clean = analysis.clean_history(spark, sf001).filter("ride_name is not null")
    found = forecast.forecast_hours(clean.repartition(4)).collect()
    assert Counter(found) == rows(forecast.forecast_hours(clean.repartition(16)))
    last = max(r.local_date for r in found)
    assert min(r.local_date for r in found) == last - dt.timedelta(days=6)
    train = clean.filter(F.col("local_date") < last - dt.timedelta(days=6))
    means = {(r[0], r[1]): r[2] for r in train.groupBy(F.lower("park_name"), "ride_name").avg("wait_time").collect()}
    other = train.agg(F.avg("wait_time")).first()[0]
    error = sum(abs(r.predicted_wait - r.actual_wait) for r in found)
    assert error <= 0.8 * sum(abs(means.get((r.park_name, r.ride_name), other) - r.actual_wait) for r in found)
    assert forecast.forecast_hours(clean.filter(F.col("local_date") == last)).count() == 0


def test_zone_table_is_completed_and_feeds_the_consolidation(spark):
    root = new_work_dir(spark, "zones")
    park = lambda name, zone: f'{{"id":1,"name":"{name}","timezone":{zone}}}'
    body = '[{"name":"C","parks":[' + ",".join([park("Pier", '"UTC"'), park("New Quay", '"Europe/Rome"'), park("NEW quay", "null"), park("Two", '"UTC"'), park("two", '"Asia/Tokyo"'), park("None", '"Mars/Base"'), park(" ", '"UTC"')]) + "]}]"
    spark.createDataFrame([("u", dt.datetime(2026, 1, 1), 200, body)], TABLES["catalog_responses"]).write.parquet(f"{root}/catalog_responses.parquet")
    spark.createDataFrame([("pier", "Europe/Paris"), ("none", "Nowhere")], TABLES["park_zones"]).write.parquet(f"{root}/park_zones.parquet")
    completed = dimensions.build_park_zones(spark, root)
    assert rows(completed) == Counter([("pier", "Europe/Paris", "table"), ("newquay", "Europe/Rome", "catalog")])
    assert {r.park_name: r.named_zones for r in dimensions.unresolved_park_zones(spark, root).collect()} == {"two": ["Asia/Tokyo", "UTC"], "none": ["Mars/Base"]}
    dimensions.write_park_zones(completed, f"{root}/next")
    assert consolidation.usable_zones(spark, f"{root}/next").count() == 2


def test_pilot_files_and_splits(spark, sf0001):
    work = new_work_dir(spark, "pilot")
    line = ("2026-02-01 10:00:00", "1", 'a,"b"\nc', "2", "", "True", "N/A", " x ")
    polls = spark.createDataFrame([line, line], TABLES["pilot_polls"])
    polls.coalesce(1).write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{work}/in")
    for _ in range(2):
        database = pilot.add_pilot_files(spark, f"{work}/in", f"{work}/alone")
        joined = pilot.add_pilot_files(spark, f"{work}/in", f"{work}/joined", polls)
    stored = (*line[:4], None, "True", None, " x ")
    assert (rows(database), rows(joined)) == (Counter({stored: 2}), Counter({stored: 4}))
    features = pilot.pilot_feature_split(spark, sf0001)
    pilot.write_splits(features, f"{work}/splits")
    for name, n in features.groupBy("split").count().collect():
        back = spark.read.option("header", True).option("sep", ";").csv(f"{work}/splits/{name}")
        assert (back.count(), back.columns) == (n, pilot.FEATURE_COLUMNS)


def test_long_fractions_and_strict_times(spark):
    df = spark.createDataFrame([("12.9999999999999999999",), ("-0.99999999999999999999",), ("7",), ("x",)], "v string")
    assert [r[0] for r in df.select(int_from_text("v")).collect()] == [12, 0, 7, 0]
    assert df.limit(0).select(instant_from_text("v", strict=True)).count() == 0
    with pytest.raises(Exception, match="no update time"):
        df.select(instant_from_text("v", strict=True)).collect()


def test_history_columns_of_the_daily_run(spark, sf0001):
    assert consolidation.read_consolidated(spark, f"{new_work_dir(spark, 'none')}/history").columns == HISTORY_COLUMNS
