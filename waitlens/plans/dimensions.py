"""Side jobs: park catalog, id map, polling routes and holiday calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.operators import dimensions, zones
from waitlens.session import ensure_utc
from waitlens.sources import read_table, table_path
from waitlens.sources.sinks import write_csv, write_json_object

# Year of the holiday calendars the parks use.
HOLIDAY_YEAR = 2026


def _catalog_rows(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    return dimensions.flatten_catalog(read_table(spark, source_dir, "catalog_responses"))


def build_park_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per park of the latest usable catalog response of each url."""
    rows, _ = _catalog_rows(spark, source_dir)
    return rows.select(*dimensions.CATALOG_COLUMNS)


def quarantined_catalog_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed or unparseable catalog responses."""
    _, rejected = _catalog_rows(spark, source_dir)
    return rejected


def build_park_id_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Park id (as text) to name; later catalog entries replace earlier ones."""
    rows, _ = _catalog_rows(spark, source_dir)
    id_map, _ = dimensions.park_id_map(rows)
    return id_map


def rejected_catalog_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog rows skipped by the id map (no id, or empty name)."""
    rows, _ = _catalog_rows(spark, source_dir)
    _, rejected = dimensions.park_id_map(rows)
    return rejected.select(*dimensions.CATALOG_COLUMNS)


def build_poll_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Polling route per park id: API url and collector file name from the park's slug."""
    return dimensions.poll_routes(build_park_id_map(spark, source_dir))


def _holidays(spark: SparkSession, source_dir: str, year: int) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    holidays, _ = dimensions.calendar_holidays(read_table(spark, source_dir, "calendar_responses"), year)
    return read_table(spark, source_dir, "park_calendars"), holidays


def holiday_long_table(spark: SparkSession, source_dir: str, year: int = HOLIDAY_YEAR) -> DataFrame:
    """One row per park and holiday of ``year``; parks without holidays keep one empty row."""
    park_calendars, holidays = _holidays(spark, source_dir, year)
    return dimensions.park_holidays(park_calendars, holidays)


def build_holiday_calendar(spark: SparkSession, source_dir: str, year: int = HOLIDAY_YEAR) -> DataFrame:
    """Per park, a date-sorted map of its calendar's all-day holidays of ``year``."""
    park_calendars, holidays = _holidays(spark, source_dir, year)
    return dimensions.holiday_maps(park_calendars, holidays)


def export_dimensions(spark: SparkSession, source_dir: str, out_dir: str, year: int = HOLIDAY_YEAR) -> None:
    """Write the catalog (CSV with header), the id map, routes and holidays (one JSON object each)."""
    out = out_dir.rstrip("/")
    write_csv(build_park_catalog(spark, source_dir), f"{out}/park_catalog")
    write_json_object(build_park_id_map(spark, source_dir), "park_id", "park", f"{out}/park_id_map")
    write_json_object(build_poll_routes(spark, source_dir), "url", "file_name", f"{out}/poll_routes")
    write_json_object(build_holiday_calendar(spark, source_dir, year), "park", "holidays", f"{out}/holidays")


def _completed_zones(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return zones.complete_zones(read_table(spark, source_dir, "park_zones"), build_park_catalog(spark, source_dir))


def build_park_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone table, completed from the catalog, with where each park's zone comes from."""
    return _completed_zones(spark, source_dir)[0]


def unresolved_park_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog parks without a zone in the table for which the catalog names no known zone, or several."""
    return _completed_zones(spark, source_dir)[1]


def write_park_zones(completed: DataFrame, target_dir: str) -> None:
    """Write a completed zone table as the ``park_zones`` table that the consolidation reads."""
    completed.select("park_name", "timezone").write.mode("overwrite").parquet(table_path(target_dir, "park_zones"))


def _owned_history(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    owners = dimensions.slug_owners(read_table(spark, source_dir, "catalog_responses"))
    return read_table(spark, source_dir, "wait_history"), owners


def unify_renamed_parks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history with each park under its current name, whatever the catalog called it when it was polled."""
    return dimensions.with_current_parks(*_owned_history(spark, source_dir))


def disputed_park_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Park names of the history that no catalog park owns, or several do, with their number of rows."""
    rows, owners = _owned_history(spark, source_dir)
    names = rows.groupBy(F.lower("park_name").alias("slug")).agg(F.count(F.lit(1)).alias("n_rows"))
    n_owners = F.coalesce("n_owners", F.lit(0).cast("long"))
    return names.join(owners, "slug", "left").filter(n_owners != 1).select(F.col("slug").alias("park_name"), n_owners.alias("n_owners"), "n_rows")
