"""De-duplication and merges of observation history.

"First" and "last" always come from explicit order columns, never from file
or partition order, and are computed as aggregates (``min`` of a struct,
``max_by``) so that a key with very many copies is reduced map-side instead of
landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitlens.schemas import OBSERVATION_COLUMNS

HISTORY_KEY = ["land_id", "ride_id", "last_update"]


def dedup_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove rows equal in every column (or in ``cols``); NULLs compare equal."""
    return df.dropDuplicates(list(cols)) if cols else df.dropDuplicates()


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the row that is smallest under ``order`` (ascending, then the remaining columns).

    NULL keys form one group. Output columns keep the input order.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*[F.col(k) if k in keys else F.col(f"_best.{k}").alias(k) for k in df.columns])


def keep_last(df: DataFrame, key: str, value: str, order: Sequence[str]) -> DataFrame:
    """Lookup ``key -> value`` in which a later entry (under ``order``) replaces an earlier one."""
    return df.groupBy(key).agg(F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias(value))


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates and padding missing columns with NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def anti_join_null_safe(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key (NULLs equal) does not occur in ``other``."""
    other_keys = other.select(*keys).distinct()
    return df.join(other_keys, null_safe_match(df, other_keys, keys), "left_anti")


def merge_history_keyed(
    history: DataFrame,
    new: DataFrame,
    keys: Sequence[str] = tuple(HISTORY_KEY),
    order: Sequence[str] = ("source_file", "line_no"),
) -> DataFrame:
    """Insert-only merge: the new rows to append, where the existing row always wins.

    New rows whose key is already in ``history`` are dropped; of the rest the
    first per key under ``order`` is kept. Merging the same batch again
    appends nothing.
    """
    unseen = anti_join_null_safe(new, history, keys)
    return keep_first(unseen, keys, order)


def merge_history_rows(history: DataFrame, new: DataFrame, cols: Sequence[str] = tuple(OBSERVATION_COLUMNS)) -> DataFrame:
    """Merge on whole typed rows: two different readings of one key both stay."""
    return dedup_rows(history.select(*cols).unionByName(new.select(*cols)))
