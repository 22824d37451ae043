"""Operators on small hand-built tables, including odd rows (NULLs, repeats, markers)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from waitlens.functions import (
    closed_flag,
    flag_from_text,
    instant_from_text,
    int_from_text,
    null_marker,
    park_from_file_name,
    park_slug,
)
from waitlens.operators import cleaning, closures, history, waits
from waitlens.operators.dimensions import calendar_holidays
from waitlens.schemas import OBSERVATION

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def obs(spark, rows):
    return spark.createDataFrame(rows, OBSERVATION)


def test_flag_from_text(spark):
    df = spark.createDataFrame([("True",), ("False",), ("N/A",), ("is_open",), (None,)], "v string")
    got = [r[0] for r in df.select(flag_from_text(null_marker("v"))).collect()]
    assert got == [True, False, True, True, True]


def test_int_from_text_truncates_and_defaults(spark):
    df = spark.createDataFrame([("12.7",), ("-3.9",), ("1e2",), ("N/A",), (None,), ("35.0",), ("wait_time",)], "v string")
    got = [r[0] for r in df.select(int_from_text(null_marker("v"))).collect()]
    assert got == [12, -3, 100, 0, 0, 35, 0]


def test_instant_layouts(spark):
    df = spark.createDataFrame(
        [("2025-01-21T10:00:00.000Z",), ("2025-01-21 11:00:00+01:00",), ("last_update",), ("N/A",), (None,)],
        "v string",
    )
    got = [r[0] for r in df.select(instant_from_text("v")).collect()]
    assert got[0] == got[1] == dt.datetime(2025, 1, 21, 10, 0)
    assert got[2:] == [None, None, None]


def test_type_poll_lines_drops_headers_and_keeps_text(spark):
    # Made-up collector lines for the test: a repeated header and N/A markers.
    raw = spark.createDataFrame(
        [
            ("f", 2, "16", " Dragon Row ", "7", "Falcon", "True", "35.0", "2026-04-07T23:55:23.000Z", "PARK"),
            ("f", 3, "land_id", "land_name", "ride_id", "ride_name", "is_open", "wait_time", "last_update", "park_name"),
            ("f", 4, "N/A", None, "N/A", "N/A", "N/A", "N/A", "2026-04-07 23:55:23+02:00", "N/A"),
        ],
        "source_file string, line_no bigint, land_id string, land_name string, ride_id string, ride_name string, "
        "is_open string, wait_time string, last_update string, park_name string",
    )
    rows = cleaning.type_poll_lines(raw).orderBy("line_no").collect()
    assert len(rows) == 2
    assert (rows[0].land_id, rows[0].land_name, rows[0].wait_time, rows[0].park_name) == (16, " Dragon Row ", 35, "PARK")
    assert (rows[1].land_id, rows[1].ride_name, rows[1].is_open, rows[1].wait_time, rows[1].park_name) == (0, None, True, 0, None)
    assert rows[1].last_update == dt.datetime(2026, 4, 7, 21, 55, 23)


def test_drop_closed_lands_is_case_sensitive_and_keeps_null(spark):
    df = spark.createDataFrame([("Pier (Closed)",), ("Pier (closed)",), ("(Closed) Pier",), (None,)], "land_name string")
    kept = [r[0] for r in cleaning.drop_closed_lands(df).collect()]
    assert kept == ["Pier (closed)", "(Closed) Pier", None]


def test_closed_predicate(spark):
    df = spark.createDataFrame([(False, 0), (False, 10), (True, 0), (None, 0)], "is_open boolean, wait_time bigint")
    assert [r[0] for r in df.select(closed_flag()).collect()] == [True, False, False, False]


def test_closed_snapshots_are_dropped_whole(spark):
    rows = [
        (1, "L", 1, "A", False, 0, ts("2025-01-21T10:00:00"), "p"),
        (1, "L", 2, "B", False, 0, ts("2025-01-21T10:00:00"), "p"),
        (1, "L", 1, "A", True, 10, ts("2025-01-21T10:05:00"), "p"),
        (1, "L", 2, "B", False, 0, ts("2025-01-21T10:05:00"), "p"),
        (1, "L", 3, "C", True, 5, ts("2025-01-21T10:05:00"), None),
    ]
    kept = cleaning.drop_closed_snapshots(obs(spark, rows)).collect()
    assert sorted(r.ride_id for r in kept) == [1, 2]
    assert all(r.last_update == dt.datetime(2025, 1, 21, 10, 5) for r in kept)


def test_open_ride_in_closed_land_keeps_its_snapshot(spark):
    rows = [
        (1, "Pier (Closed)", 1, "A", True, 10, ts("2025-01-21T10:00:00"), "p"),
        (2, "Main", 2, "B", False, 0, ts("2025-01-21T10:00:00"), "p"),
    ]
    out = cleaning.drop_closed_lands(cleaning.drop_closed_snapshots(obs(spark, rows))).collect()
    assert [r.ride_id for r in out] == [2]


def test_trim_edge_days_needs_three_dates(spark):
    two = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 1, 2),)], "local_date date")
    assert closures.trim_edge_days(two).count() == 0
    assert closures.trim_edge_days(two.limit(0)).columns == ["local_date"]
    three = two.union(spark.createDataFrame([(dt.date(2025, 1, 3),), (dt.date(2025, 1, 2),)], "local_date date"))
    assert closures.trim_edge_days(three).count() == 2


def test_keyed_merge_keeps_existing_row_and_row_merge_keeps_both(spark):
    key = (1, "L", 7, "A", True)
    hist = obs(spark, [(*key, 10, ts("2025-01-21T10:00:00"), "p")])
    new = spark.createDataFrame(
        [("f2", 3, *key, 20, ts("2025-01-21T10:00:00"), "p"), ("f1", 9, *key, 30, ts("2025-01-21T11:00:00"), "p"),
         ("f1", 2, *key, 40, ts("2025-01-21T11:00:00"), "p")],
        "source_file string, line_no bigint, land_id bigint, land_name string, ride_id bigint, ride_name string, "
        "is_open boolean, wait_time bigint, last_update timestamp, park_name string",
    )
    appended = history.merge_history_keyed(hist, new).collect()
    assert [(r.source_file, r.line_no, r.wait_time) for r in appended] == [("f1", 2, 40)]
    merged = history.merge_history_rows(hist, new.select(*OBSERVATION.names))
    assert merged.count() == 4
    # Merging the appended rows again appends nothing.
    again = hist.unionByName(history.merge_history_keyed(hist, new).select(*OBSERVATION.names))
    assert history.merge_history_keyed(again, new).count() == 0


def test_never_open_matches_names_across_parks(spark):
    day = dt.date(2025, 1, 2)
    counts = spark.createDataFrame(
        [("A", day, "p1", 3, 3), ("A", day, "p2", 0, 2), ("B", day, "p1", 2, 2), (None, day, "p1", 0, 0)],
        "ride_name string, local_date date, park_name string, closed_count bigint, total_count bigint",
    )
    assert [tuple(r) for r in closures.never_open_rides(counts).collect()] == [("B", "p1")]
    removed = sorted(tuple(r) for r in closures.removed_ride_days(counts).collect())
    assert removed == [("A", day, "p1"), ("B", day, "p1")]


def test_peak_hour_merges_names_and_breaks_ties_by_hour(spark):
    stats = spark.createDataFrame(
        [("p1", "A", 15, 50.0, 90), ("p1", "A", 11, 50.0, 90), ("p2", "A", 9, 10.0, 20)],
        "park_name string, ride_name string, local_hour int, avg_wait_time double, max_wait_time bigint",
    )
    peaks = waits.ride_peak_hour(stats, "max_wait_time").collect()
    assert [(r.park_name, r.local_hour) for r in peaks] == [("p1", 11)]


def test_holidays_last_event_of_a_date_wins(spark):
    body = ('{"items": [{"start": {"date": "2026-05-01"}, "summary": "First"}, '
            '{"start": {"dateTime": "2026-05-02T10:00:00Z"}, "summary": "Timed"}, '
            '{"start": {}, "summary": "No date"}, '
            '{"start": {"date": "2026-05-01"}, "summary": "Second"}, '
            '{"start": {"date": "2025-12-31"}, "summary": "Other year"}]}')
    responses = spark.createDataFrame(
        [("c", ts("2026-01-01T00:00:00"), 200, body), ("c", ts("2026-01-02T00:00:00"), 500, None)],
        "calendar_id string, fetched_at timestamp, status int, body string",
    )
    holidays, rejected = calendar_holidays(responses, 2026)
    assert [(r.holiday_date, r.name) for r in holidays.collect()] == [(dt.date(2026, 5, 1), "Second")]
    assert rejected.count() == 1


def test_slug_and_file_name_round_trip(spark):
    df = spark.createDataFrame([("St. Émile's Pier, North",)], "park string")
    row = df.select(
        park_slug("park").alias("slug"),
        park_from_file_name(F.concat(F.lit("database_"), park_slug("park"), F.lit(".json"))).alias("back"),
    ).first()
    assert row.slug == "st.émile'spier,north"
    assert row.back == row.slug
