"""Park slugs, route file names and route urls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of every route file name; the park slug follows it.
FILE_PREFIX = "database_"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def park_slug(name: str | Column) -> Column:
    """Slug of a park display name: spaces removed, lower-cased; accents and punctuation stay."""
    return F.lower(F.replace(_col(name), F.lit(" "), F.lit("")))


def park_from_file_name(file_name: str | Column) -> Column:
    """Park slug of a route file: drop the last extension, then every ``database_``.

    Only the final ``.`` starts the extension, so slugs may contain dots.
    """
    stem = F.regexp_replace(_col(file_name), r"\.[^.]*$", "")
    return F.replace(stem, F.lit(FILE_PREFIX), F.lit(""))


def collector_file_name(path: str | Column) -> Column:
    """The name at the end of a file's path, as it was given; Spark writes spaces and ``%`` as codes in paths."""
    name = F.regexp_extract(_col(path), r"([^/]*)$", 1)
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def park_of_collector_file(path: str | Column) -> Column:
    """Park slug between ``queutimes_database_`` and the poll date of a collector file; NULL for other files."""
    slug = F.regexp_extract(collector_file_name(path), r"(?s)^queutimes_database_(.*)_[0-9]{8}\.csv$", 1)
    return F.nullif(slug, F.lit(""))


def park_id_from_url(url: str | Column) -> Column:
    """Integer between ``/parks/`` and the next ``/`` of a route url; NULL when absent."""
    text = F.regexp_extract(_col(url), r"/parks/([^/]*)/", 1)
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("long"))
