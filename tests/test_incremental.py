"""The daily jobs across runs: cold starts, interrupted starts, repeats and changed zones. All rows are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from waitlens.plans import collection, consolidation
from waitlens.schemas import HISTORY_COLUMNS, TABLES
from waitlens.session import new_work_dir
from waitlens.sources import read_table


def rows(df):
    return Counter(map(tuple, df.select(*HISTORY_COLUMNS).collect()))


def poll(day, wait, park="pier", ride="1"):
    stamp = f"2026-04-{day:02d}T10:00:00.000Z"
    return (f"in/queutimes_database_{park}_202604{day:02d}.csv", 2, "7", "Land", ride, "Ride", "True", str(wait), stamp, park)


@pytest.fixture
def landing(spark):
    """Three poll dates, no earlier history."""
    root = new_work_dir(spark, "landing")

    def write(name, data):
        spark.createDataFrame(data, TABLES[name]).write.mode("overwrite").parquet(f"{root}/{name}.parquet")

    write("ride_polls", [poll(1, 10), poll(2, 20), poll(3, 30), poll(3, 5, "quay")])
    write("wait_history", [])
    write("park_zones", [("pier", "Europe/Paris"), ("quay", "UTC")])
    return root, write


def test_replay_from_nothing_and_after_an_interrupted_start(spark, landing, sf0001):
    root, _ = landing
    assert [r.rows_after for r in sorted(consolidation.daily_replay_consolidation(spark, root).collect())] == [1, 2, 4]
    # The first start stopped after it had seeded part of the history.
    work = new_work_dir(spark, "half")
    hist = read_table(spark, sf0001, "wait_history")
    consolidation.append_observations(spark, f"{work}/observations", hist.limit(50))
    consolidation.rebuild_consolidated(spark, f"{work}/observations", f"{work}/consolidated", consolidation.usable_zones(spark, sf0001))
    consolidation.daily_replay_consolidation(spark, sf0001, work)
    assert rows(consolidation.read_consolidated(spark, f"{work}/consolidated")) == rows(consolidation.consolidate_wait_history(spark, sf0001))


def drain(query):
    query.awaitTermination()
    assert query.exception() is None


def test_collect_consolidate_and_report_on_two_landings(spark, landing):
    root, write = landing
    out = new_work_dir(spark, "daily")
    write("poll_routes", [("https://x/1", "database_pier.json")])

    def response(day, wait):
        body = f'{{"lands":[{{"id":7,"name":"Land","rides":[{{"id":1,"name":"Ride","is_open":true,"wait_time":{wait},"last_updated":"2026-05-{day:02d}T09:00:00.000Z"}}]}}]}}'
        return ("https://x/1", dt.datetime(2026, 5, day, 9), 200, body)

    def run(*landed):
        write("queue_responses", list(landed))
        collection.run_collection(spark, root, f"{out}/raw", f"{out}/reports")
        consolidation.run_consolidation(spark, root, f"{out}/history", f"{out}/reports", collected_dir=f"{out}/raw")
        return rows(consolidation.read_consolidated(spark, f"{out}/history"))

    first = run(response(1, 40))
    assert sum(first.values()) == 5
    second = run(response(1, 40), response(2, 45))
    assert sum(second.values()) == 6 and not first - second
    assert run(response(1, 40), response(2, 45)) == second
    assert spark.read.parquet(f"{out}/raw").count() == 2
    assert spark.read.parquet(f"{out}/reports/stage_counts").count() == 6


def test_csv_lines_and_removed_zones(spark, landing):
    root, write = landing
    out = new_work_dir(spark, "csv")
    lines = spark.createDataFrame([poll(8, 25)[2:]], "land_id string, land_name string, ride_id string, ride_name string, is_open string, wait_time string, last_update string, park_name string")
    lines.write.option("header", True).csv(f"{out}/landed/deep")
    run = lambda csv=None: consolidation.run_consolidation(spark, root, f"{out}/history", f"{out}/reports", csv_dir=csv)
    run()
    run(f"{out}/landed")
    waits = lambda: sorted(r.wait_time for r in consolidation.read_consolidated(spark, f"{out}/history").collect())
    assert waits() == [5, 10, 20, 25, 30]
    write("park_zones", [("quay", "UTC")])
    run()
    assert waits() == [5]
    # A date of which no row is left keeps none when it alone is rebuilt.
    none = spark.createDataFrame([], "park_name string, timezone string")
    consolidation.rebuild_consolidated(spark, f"{out}/history_observations", f"{out}/history", none, [dt.date(2026, 4, 3)])
    assert waits() == []
