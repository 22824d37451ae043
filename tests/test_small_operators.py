"""Small operators checked directly on hand-built rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from waitlens.operators import cleaning, history, profiling, waits


def test_sort_by_weekday_and_date(spark):
    df = spark.createDataFrame(
        [("p2", "Sunday", dt.date(2026, 1, 4)), ("p1", "Monday", dt.date(2026, 1, 5)),
         ("p1", "Sunday", dt.date(2026, 1, 4)), ("p0", "Friday", dt.date(2026, 1, 2))],
        "park_name string, local_weekday string, local_date date",
    )
    assert [(r.local_weekday, r.park_name) for r in waits.sort_by_weekday(df).collect()] == [
        ("Monday", "p1"), ("Friday", "p0"), ("Sunday", "p1"), ("Sunday", "p2")]
    assert [r.local_date.day for r in waits.sort_by_date(df).collect()] == [2, 4, 4, 5]
    assert [r.park_name for r in waits.sort_by_date(df, per_park=True).collect()] == ["p0", "p1", "p1", "p2"]


def test_union_by_name_pads_missing_columns_and_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "id long, name string")
    b = spark.createDataFrame([("x", 1.5), ("x", 1.5)], "name string, score double")
    out = history.union_by_name([a, b])
    assert out.columns == ["id", "name", "score"]
    assert Counter(tuple(r) for r in out.collect()) == Counter([(1, "x", None), (None, "x", 1.5), (None, "x", 1.5)])


def test_keep_last_takes_the_latest_entry(spark):
    df = spark.createDataFrame(
        [("100", "Old name", 1, 0), ("100", "New name", 2, 0), ("110", "Only", 1, 3), ("100", "Earlier", 1, 9)],
        "park_id string, park string, fetched int, pos int",
    )
    got = dict(tuple(r) for r in history.keep_last(df, "park_id", "park", ["fetched", "pos"]).collect())
    assert got == {"100": "New name", "110": "Only"}


def test_require_fields_and_row_filters(spark):
    df = spark.createDataFrame(
        [(1, "A"), (None, "B"), (2, ""), (3, None)], "park_id long, park string")
    good, rejected = cleaning.require_fields(df, ["park_id", "park"])
    assert [tuple(r) for r in good.collect()] == [(1, "A")]
    assert rejected.count() == 3
    lands = spark.createDataFrame([("25",), ("26",), (None,)], "land_id string")
    assert [r.land_id for r in cleaning.drop_land_id(lands, "25").collect()] == ["26", None]


def test_keep_year_is_a_half_open_range(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 12, 31, 23, 59, 59),), (dt.datetime(2026, 1, 1, 0, 0),),
         (dt.datetime(2026, 12, 31, 23, 59, 59),), (dt.datetime(2027, 1, 1, 0, 0),), (None,)],
        "fecha timestamp_ntz",
    )
    kept = [r.fecha.year for r in cleaning.keep_year(df, "fecha", 2026).collect()]
    assert kept == [2026, 2026]


def test_projections_and_profiles(spark):
    df = spark.createDataFrame([(1, "a", 2.0, True)], "a long, b string, c double, d boolean")
    assert cleaning.select_numeric(df).columns == ["a", "c"]
    assert cleaning.project_columns(df, keep=["b", "a"], drop=["a"]).columns == ["b"]
    assert profiling.row_count(df).first().n_rows == 1
    counts = {r.d: r.n_rows for r in profiling.value_counts(df, "d").collect()}
    assert counts == {True: 1}
