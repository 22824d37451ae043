"""Pilot features against a plain pandas computation over the raw polls."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

from waitlens.plans import pilot

RAW = ["fecha", "land_id", "land_name", "ride_id", "ride_name", "is_open", "wait_time", "last_update"]


def brute_force(path: str) -> list[tuple]:
    df = pq.read_table(path).to_pandas()[RAW].drop_duplicates()
    poll = pd.to_datetime(df["fecha"], format="%Y-%m-%d %H:%M:%S.%f", errors="coerce")
    df = df[(poll >= "2026-01-01") & (poll < "2027-01-01")]
    poll = poll[df.index]
    df = df[df["land_id"].ne("25") | df["land_id"].isna()]
    poll = poll[df.index]
    text = df.where(df != "N/A")
    upd = pd.to_datetime(text["last_update"], format="%Y-%m-%dT%H:%M:%S.%fZ", errors="coerce")
    wait = pd.to_numeric(text["wait_time"], errors="coerce")

    def part(x, unit):
        return None if pd.isna(x) else int(getattr(x, unit) if unit != "weekday" else x.weekday())

    rows = []
    for i in df.index:
        flag = text.at[i, "is_open"]
        rows.append((
            text.at[i, "land_name"] if pd.notna(text.at[i, "land_name"]) else None,
            text.at[i, "ride_name"] if pd.notna(text.at[i, "ride_name"]) else None,
            True if flag == "True" else False if flag == "False" else None,
            None if pd.isna(wait[i]) else int(wait[i]),
            *[part(poll[i], u) for u in ("month", "day", "hour", "minute", "weekday")],
            *[part(upd[i], u) for u in ("month", "day", "hour", "minute", "weekday")],
        ))
    return rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_features_equal_pandas(spark, request, folder):
    source = request.getfixturevalue(folder)
    got = pilot.pilot_feature_split(spark, source).collect()
    expected = brute_force(f"{source}/pilot_polls.parquet")
    assert Counter(tuple(r)[:-1] for r in got) == Counter(expected)
    assert Counter(r.split for r in got) == Counter(
        {k: v for k, v in pilot.split_sizes(len(expected)).items() if v}
    )
