"""Park catalog, id map, polling routes and holiday calendars.

These are dimensions: a few hundred parks and at most a year of holidays per
calendar, so per-key lists and one-object JSON exports are bounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.functions import park_slug
from waitlens.operators.history import keep_last
from waitlens.operators.payloads import (
    json_double,
    json_elements,
    json_long,
    json_text,
    latest_per_key,
    split_responses,
)
from waitlens.operators.cleaning import require_fields

CATALOG_COLUMNS = ["url", "company", "park_id", "park", "country", "continent", "latitude", "longitude", "timezone"]

# Address of a park's queue endpoint and of its collector file.
ROUTE_URL_TEMPLATE = "https://waits.example.net/parks/%s/queue_times.json"
ROUTE_FILE_TEMPLATE = "database_%s.json"


def flatten_catalog(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per park of each url's latest usable catalog response, and the quarantined responses.

    Rows carry ``fetched_at`` and the company and park positions, which give
    later steps their order.
    """
    decoded, rejected = split_responses(responses, "array")
    return catalog_parks(latest_per_key(decoded, "url", ["payload"])), rejected


def catalog_parks(decoded: DataFrame) -> DataFrame:
    """One row per park of decoded catalog responses (``url``, ``fetched_at``, ``payload``)."""
    companies = decoded.select("url", "fetched_at", F.posexplode(json_elements(F.col("payload"), "$")).alias("company_pos", "_company"))
    parks = companies.select("*", F.posexplode(json_elements(F.col("_company"), "$.parks")).alias("park_pos", "_park"))
    park = F.col("_park")
    return parks.select(
        "url",
        json_text(F.col("_company"), "$.name").alias("company"),
        json_long(park, "$.id").alias("park_id"),
        json_text(park, "$.name").alias("park"),
        json_text(park, "$.country").alias("country"),
        json_text(park, "$.continent").alias("continent"),
        json_double(park, "$.latitude").alias("latitude"),
        json_double(park, "$.longitude").alias("longitude"),
        json_text(park, "$.timezone").alias("timezone"),
        "fetched_at", "company_pos", "park_pos",
    )


def park_id_map(catalog_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``park_id -> park`` where later rows replace earlier ones; and the rejected rows.

    Rows without an id or with an empty name are rejected. "Later" is the
    response time, then company position, then park position.
    """
    good, rejected = require_fields(catalog_rows, ["park_id", "park"])
    order = ["fetched_at", "company_pos", "park_pos", "url"]
    latest = keep_last(good, "park_id", "park", order)
    return latest.select(F.col("park_id").cast("string").alias("park_id"), "park"), rejected


def poll_routes(id_map: DataFrame, url_template: str = ROUTE_URL_TEMPLATE,
                file_template: str = ROUTE_FILE_TEMPLATE) -> DataFrame:
    """Route per park: API url from the id, collector file name from the park's slug."""
    return id_map.select(
        F.format_string(url_template, F.col("park_id")).alias("url"),
        F.format_string(file_template, park_slug("park")).alias("file_name"),
    )


def calendar_holidays(responses: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """All-day events of ``year`` per calendar: ``(calendar_id, holiday_date, name)``; and rejects.

    Uses each calendar's latest usable response. Timed or dateless items are
    skipped; for a date with several events the last in item order wins.
    """
    decoded, rejected = split_responses(responses, "object", key="calendar_id")
    latest = latest_per_key(decoded, "calendar_id", ["payload"])
    items = latest.select("calendar_id", F.posexplode(json_elements(F.col("payload"), "$.items")).alias("pos", "_item"))
    start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    dated = items.select(
        "calendar_id", "pos",
        F.try_to_date(json_text(F.col("_item"), "$.start.date"), "yyyy-MM-dd").alias("holiday_date"),
        json_text(F.col("_item"), "$.summary").alias("name"),
    ).filter((F.col("holiday_date") >= F.lit(start)) & (F.col("holiday_date") < F.lit(end)))
    last = dated.groupBy("calendar_id", "holiday_date").agg(F.max_by("name", "pos").alias("name"))
    return last, rejected


def park_holidays(park_calendars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Each park's holidays; a park whose calendar has none keeps one row with NULL date and name."""
    return park_calendars.select("park", "calendar_id").join(holidays, "calendar_id", "left").select(
        "park", "calendar_id", "holiday_date", "name"
    )


def holiday_maps(park_calendars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per park: its calendar and a date-sorted map from ``yyyy-MM-dd`` to holiday name.

    The map of one calendar holds at most one year of dates.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.date_format("holiday_date", "yyyy-MM-dd"), F.col("name"))))
    per_calendar = holidays.groupBy("calendar_id").agg(F.map_from_entries(entries).alias("_holidays"))
    empty = F.create_map().cast("map<string,string>")
    joined = park_calendars.select("park", "calendar_id").join(per_calendar, "calendar_id", "left")
    holidays_col = F.coalesce(F.col("_holidays"), empty)
    return joined.select(
        "park", "calendar_id", holidays_col.alias("holidays"), F.size(holidays_col).cast("int").alias("n_holidays")
    )


def slug_owners(responses: DataFrame) -> DataFrame:
    """Every slug a catalog park ever had: ``slug``, ``n_owners`` and, with one owner, its ``park_id`` and ``current_slug``.

    All usable responses count, not only the latest, since parks get new names.
    A park's current slug is that of its last entry by response time, url and
    position.
    """
    decoded, _ = split_responses(responses, "array")
    named, _ = require_fields(catalog_parks(decoded), ["park_id", "park"])
    entries = named.withColumn("slug", park_slug("park"))
    last = F.max_by("slug", F.struct("fetched_at", "url", "company_pos", "park_pos"))
    current = entries.groupBy("park_id").agg(last.alias("current_slug"))
    owners = entries.groupBy("slug").agg(F.count_distinct("park_id").alias("n_owners"), F.min("park_id").alias("park_id"))
    owners = owners.withColumn("park_id", F.when(F.col("n_owners") == 1, F.col("park_id")))
    return owners.join(current, "park_id", "left").select("slug", "n_owners", "park_id", "current_slug")


def with_current_parks(rows: DataFrame, owners: DataFrame) -> DataFrame:
    """``rows`` with ``park_name`` as the catalog has it now, the ``park_id`` that owns it, and the name it was ``polled_as``.

    A name without exactly one owner is only lower-cased and has no ``park_id``.
    """
    known = owners.filter("n_owners = 1").drop("n_owners")
    joined = rows.join(known, F.lower(rows["park_name"]) == known["slug"], "left")
    name = F.coalesce("current_slug", F.lower("park_name")).alias("park_name")
    columns = [name if c == "park_name" else F.col(c) for c in rows.columns]
    return joined.select(*columns, "park_id", F.col("park_name").alias("polled_as"))
