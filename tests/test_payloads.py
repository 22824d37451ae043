"""Odd elements and wrong kinds in JSON responses cost only themselves. All responses are made up."""

from __future__ import annotations

import datetime as dt

from waitlens.operators import dimensions
from waitlens.plans import collection, consolidation, dimensions as dimension_jobs
from waitlens.schemas import RESPONSE, TABLES
from waitlens.session import new_work_dir

T0 = dt.datetime(2026, 4, 1, 12)


def responses(spark, *bodies, status=200):
    return spark.createDataFrame([(f"u{i}", T0, status, b) for i, b in enumerate(bodies)], RESPONSE)


def test_catalog_and_calendar_keep_good_elements(spark):
    catalog = '["x", {"name": "C", "parks": [3, {"id": 9, "name": "P", "latitude": "1.5", "longitude": 2}]}, {"name": "D"}]'
    found, rejected = dimensions.flatten_catalog(responses(spark, catalog, "{}", "[] trailing"))
    assert sorted((r.company, r.park_id, r.park, r.latitude, r.longitude) for r in found.filter("park_id is not null").collect()) == [("C", 9, "P", 1.5, 2.0)]
    assert rejected.count() == 2
    items = '{"items": ["x", {"start": "2026-01-01"}, {"start": {"date": "2026-05-01"}, "summary": "May"}, {"start": {"date": 7}}]}'
    calendars = responses(spark, items).withColumnRenamed("url", "calendar_id")
    holidays, _ = dimensions.calendar_holidays(calendars, 2026)
    assert [(r.holiday_date, r.name) for r in holidays.collect()] == [(dt.date(2026, 5, 1), "May")]


def test_reports_of_what_was_left_out(spark):
    root = new_work_dir(spark, "audits")
    tables = {
        "queue_responses": [("a", T0, 200, '{"lands":[{"id":1,"name":"L","rides":[{"id":2,"name":"R"}]}]}'), ("b", T0, 500, "error"), ("c", T0, 200, "{"), ("d", T0, 500, "no route")],
        "poll_routes": [("a", "database_a.json"), ("b", "database_b.json"), ("c", "database_c.json")],
        "catalog_responses": [("x", T0, 200, '[{"name":"C","parks":[{"name":"no id"},{"id":1,"name":""},{"id":2,"name":"P"}]}]'), ("y", T0, 404, None)],
        "park_zones": [("a", "UTC"), ("b", "Mars/Base"), (None, "UTC"), ("c", "UTC"), ("c", "Europe/Rome")],
    }
    for name, data in tables.items():
        spark.createDataFrame(data, TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    pick = lambda df, *columns: sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)
    assert pick(collection.quarantined_queue_responses(spark, root), "url", "status", "reason") == [("b", 500, "status"), ("c", 200, "unparseable")]
    assert pick(collection.silent_poll_routes(spark, root), "url") == [("b",), ("c",)]
    assert pick(dimension_jobs.quarantined_catalog_responses(spark, root), "url", "reason") == [("y", "status")]
    assert pick(dimension_jobs.rejected_catalog_rows(spark, root), "park_id", "park") == [(1, ""), (None, "no id")]
    assert pick(consolidation.invalid_park_zones(spark, root), "park_name", "timezone") == [("b", "Mars/Base"), ("c", "Europe/Rome"), ("c", "UTC"), (None, "UTC")]
