"""Typing and filtering of raw observations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from waitlens.functions import (
    closed_flag,
    flag_from_text,
    instant_from_text,
    int_from_text,
    null_marker,
)
from waitlens.schemas import OBSERVATION_COLUMNS

TEXT_COLUMNS = ("land_name", "ride_name", "park_name")
NUMBER_COLUMNS = ("land_id", "ride_id", "wait_time")


def type_observations(raw: DataFrame) -> DataFrame:
    """Type the eight text columns of raw collector lines.

    ``N/A`` becomes NULL; the flag is false only for ``False``; ids and waits
    are truncated numbers with 0 for junk; the update time parses from either
    collector layout or is NULL. Text keeps its exact spelling. Any other
    columns (file name, line number) are carried through.
    """
    typed = {
        "land_id": int_from_text(null_marker("land_id")),
        "ride_id": int_from_text(null_marker("ride_id")),
        "wait_time": int_from_text(null_marker("wait_time")),
        "is_open": flag_from_text(null_marker("is_open")),
        "last_update": instant_from_text(null_marker("last_update")),
        **{c: null_marker(c) for c in TEXT_COLUMNS},
    }
    return raw.withColumns(typed)


def drop_bad_timestamps(df: DataFrame, col: str = "last_update") -> DataFrame:
    """Drop rows whose update time did not parse; this also drops repeated header lines."""
    return df.filter(F.col(col).isNotNull())


def type_poll_lines(raw: DataFrame) -> DataFrame:
    """Typed collector lines, without the lines whose update time does not parse."""
    return drop_bad_timestamps(type_observations(raw))


def drop_closed_lands(df: DataFrame, suffix: str = "(Closed)") -> DataFrame:
    """Drop lands whose name ends with ``suffix`` (case-sensitive); NULL names stay."""
    return df.filter(~F.coalesce(F.col("land_name").endswith(F.lit(suffix)), F.lit(False)))


def drop_land_id(df: DataFrame, land_id: str | int, col: str = "land_id") -> DataFrame:
    """Drop one retired land; rows with a NULL id stay."""
    return df.filter(~F.coalesce(F.col(col) == F.lit(land_id), F.lit(False)))


def keep_year(df: DataFrame, col: str, year: int) -> DataFrame:
    """Keep rows whose timestamp falls in ``year``, as a half-open range that can be pushed down."""
    start, end = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    c = F.col(col)
    return df.filter((c >= F.lit(start).cast(df.schema[col].dataType)) & (c < F.lit(end).cast(df.schema[col].dataType)))


def open_snapshot_keys(df: DataFrame, keys: tuple[str, ...] = ("last_update", "park_name")) -> DataFrame:
    """Keys of the snapshots (same update time and park) that have at least one open row.

    An aggregate with map-side partial aggregation, so a snapshot holding a
    very large share of the rows (a park whose update time never advances)
    is reduced before the shuffle.
    """
    has_open = F.max((~closed_flag()).cast("int")).alias("_has_open")
    return df.groupBy(*keys).agg(has_open).filter(F.col("_has_open") == 1).select(*keys)


def drop_closed_snapshots(df: DataFrame, keys: tuple[str, ...] = ("last_update", "park_name")) -> DataFrame:
    """Drop every snapshot (same update time and park) in which all rows are closed.

    Rows with a NULL key go too. A row that isn't closed shows by itself that its
    snapshot is open, so only the closed ones are joined with the open snapshot
    keys: adaptive execution broadcasts the keys when they are small and
    otherwise splits a hot key across tasks. The keys are unique, so an inner
    join keeps each row once; unlike a semi-join, the optimizer does not copy it
    (and the key aggregate) below the merge's union.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    rows = df.filter(not_null)
    kept = rows.filter(closed_flag()).join(open_snapshot_keys(rows, keys), list(keys), "inner").select(*df.columns)
    return rows.filter(~closed_flag()).unionByName(kept)


def drop_closed_gathered_snapshots(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The same for rows that are gathered by some of ``keys`` already: a window looks at each snapshot where it is.

    Meant for rows without copies, of which a snapshot has few.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    has_open = F.max(~closed_flag()).over(Window.partitionBy(*keys))
    return df.filter(not_null).withColumn("_has_open", has_open).filter("_has_open").drop("_has_open")


def require_fields(df: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with every column non-NULL and non-empty, and the rejected rest."""
    ok = F.lit(True)
    for c in cols:
        value = F.col(c)
        ok = ok & value.isNotNull() & (value.cast("string") != F.lit(""))
    ok = F.coalesce(ok, F.lit(False))
    return df.filter(ok), df.filter(~ok)


def project_columns(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None) -> DataFrame:
    """Keep or drop named columns."""
    if keep is not None:
        df = df.select(*keep)
    if drop:
        df = df.drop(*drop)
    return df


def select_numeric(df: DataFrame) -> DataFrame:
    """Keep the numeric columns."""
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)])


def observation_columns(df: DataFrame) -> DataFrame:
    """The eight observation columns, in collector order."""
    return df.select(*OBSERVATION_COLUMNS)
