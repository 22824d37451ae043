"""Landed API responses: status filtering, JSON decoding and quarantine.

Responses are rows ``(url or calendar_id, fetched_at, status, body)``. Bodies
are decoded to variants, so each element of an array keeps its own kind and an
odd one costs only itself. A body that is not one whole JSON value of the
expected kind is quarantined, never dropped silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def decode(body: Column, kind: str) -> tuple[Column, Column]:
    """Decode JSON text; returns (value, ok).

    ``kind`` is ``object`` or ``array``. ``ok`` is false for NULL, truncated or
    other bodies, and for those followed by more text: the parser would ignore
    that, so the body is parsed between brackets with a mark behind it.
    """
    framed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(', "end"]')))
    whole = (F.try_variant_get(framed, "$[1]", "string") == "end") & F.try_variant_get(framed, "$[2]", "variant").isNull()
    shape = {"object": "map<string,variant>", "array": "array<variant>"}[kind]
    ok = F.coalesce(whole & F.try_variant_get(framed, "$[0]", shape).isNotNull(), F.lit(False))
    return F.try_variant_get(framed, "$[0]", "variant"), ok


def json_elements(value: Column, path: str) -> Column:
    """Elements of an array inside a decoded value; NULL if there is no array at ``path``."""
    return F.try_variant_get(value, path, "array<variant>")


def _of_kind(value: Column, path: str, kinds: str) -> Column:
    """The scalar at ``path`` as text if its kind matches the pattern, else NULL."""
    kind = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.when(kind.rlike(f"^(?:{kinds})"), F.try_variant_get(value, path, "string"))


def json_text(value: Column, path: str) -> Column:
    """A string; values of other kinds are NULL."""
    return _of_kind(value, path, "STRING")


def json_long(value: Column, path: str) -> Column:
    """A whole number, also one given as quoted text; anything else is NULL."""
    text = _of_kind(value, path, "BIGINT|STRING")
    return F.when(F.trim(text).rlike(r"^-?[0-9]+$"), text.try_cast("long"))


def json_double(value: Column, path: str) -> Column:
    """A number, also one given as quoted text; anything else is NULL."""
    return _of_kind(value, path, "BIGINT|DECIMAL|DOUBLE|FLOAT|STRING").try_cast("double")


def json_flag(value: Column, path: str) -> Column:
    """A boolean; values of other kinds are NULL."""
    return _of_kind(value, path, "BOOLEAN") == "true"


def split_responses(
    responses: DataFrame,
    kind: str,
    key: str = "url",
    value: str = "payload",
) -> tuple[DataFrame, DataFrame]:
    """Decode status-200 bodies (``kind``: ``object`` or ``array``) into ``value``; return (decoded, quarantined).

    Quarantined rows keep ``key``, ``fetched_at`` and ``status`` plus a
    ``reason``: ``status`` for non-200 responses, ``unparseable`` for bodies that
    fail to decode.
    """
    decoded, ok = decode(F.col("body"), kind)
    is_200 = F.coalesce(F.col("status") == 200, F.lit(False))
    flagged = responses.withColumn(value, decoded).withColumn("_ok", ok)
    good = flagged.filter(is_200 & F.col("_ok")).drop("_ok", "body")
    bad = flagged.filter(~(is_200 & F.col("_ok"))).select(
        key, "fetched_at", "status",
        F.when(~is_200, F.lit("status")).otherwise(F.lit("unparseable")).alias("reason"),
    )
    return good, bad


def latest_per_key(decoded: DataFrame, key: str, cols: Sequence[str], order: str = "fetched_at") -> DataFrame:
    """Per ``key``, the values of ``cols`` from the row with the largest ``order``.

    An aggregate (``max_by``) rather than a window, so each task keeps only
    its current best per key.
    """
    best = F.max_by(F.struct(*[F.col(c) for c in [order, *cols]]), F.col(order)).alias("_best")
    return decoded.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in [order, *cols]])
