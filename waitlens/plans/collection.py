"""Hourly collection: landed queue responses to raw observations.

Reads the landed responses and the deployed routes, keeps status-200 bodies
of routed urls (each response once), flattens ``lands[].rides[]`` and labels
each row with its park and daily collector file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.functions import null_marker, text
from waitlens.operators import ingest
from waitlens.schemas import OBSERVATION_COLUMNS
from waitlens.session import ensure_utc
from waitlens.sources import read_table, table_exists
from waitlens.sources.files import read_csv_tolerant
from waitlens.sources.sinks import write_partitioned


def _collect(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    ensure_utc(spark)
    responses = read_table(spark, source_dir, "queue_responses")
    routes = read_table(spark, source_dir, "poll_routes")
    observations, rejected = ingest.collect_observations(responses, routes)
    return observations, rejected, routes


def collect_queue_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ride observations, one per ride per poll, labelled with park and daily file name."""
    observations, _, _ = _collect(spark, source_dir)
    return observations


def quarantined_queue_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-200 and unparseable responses of deployed routes, with url, time, status and reason."""
    _, rejected, _ = _collect(spark, source_dir)
    return rejected


def silent_poll_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deployed routes whose park returned no observation."""
    observations, _, routes = _collect(spark, source_dir)
    return ingest.silent_routes(routes, observations)


def missed_polls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of hours in which a deployed route gave no usable response, and how many failed ones landed."""
    ensure_utc(spark)
    return ingest.missed_hours(read_table(spark, source_dir, "queue_responses"), read_table(spark, source_dir, "poll_routes"))


def append_observations(observations: DataFrame, root: str) -> None:
    """Append raw observations to a folder partitioned by park and UTC poll date.

    Polls that the folder has already are skipped, so a landing may be
    collected again.
    """
    spark = observations.sparkSession
    dated = observations.withColumn("poll_date", F.to_date("poll_time"))
    if table_exists(spark, root):
        dates = [r[0] for r in dated.select("poll_date").distinct().collect()]
        written = spark.read.parquet(root).filter(F.col("poll_date").isin(dates)).select(F.col("park_name").cast("string"), "poll_time").distinct()
        dated = dated.join(written, ["park_name", "poll_time"], "left_anti").select(*dated.columns)
    write_partitioned(dated, root, ["park_name", "poll_date"], "append")


def run_collection(spark: SparkSession, source_dir: str, out_root: str, reports_path: str) -> None:
    """The hourly job: append the new observations and write the quarantine and silent-route reports.

    Observations are appended under ``out_root`` partitioned by park and poll
    date; run it on each new landing of responses.
    """
    observations, rejected, routes = _collect(spark, source_dir)
    append_observations(observations, out_root)
    reports = reports_path.rstrip("/")
    rejected.write.mode("overwrite").parquet(f"{reports}/quarantined_responses")
    ingest.silent_routes(routes, observations).write.mode("overwrite").parquet(f"{reports}/silent_routes")


def park_from_file_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each route's park slug as the collector derives it, and the park id from the url."""
    routes = read_table(spark, source_dir, "poll_routes")
    return routes.select(
        "url", "file_name",
        text.park_from_file_name("file_name").alias("park_name"),
        text.park_id_from_url("url").alias("park_id"),
    )


def import_collector_files(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The lines of both collectors' text files under ``root`` as one raw table; and the files that can't be used.

    ``source_file`` is the file's name and ``poll_date`` the date in it. ``N/A``
    and empty text become NULL; repeated headers are dropped.
    """
    rows, rejected = read_csv_tolerant(spark, root)
    rows = rows.filter(~F.coalesce(F.col("last_update") == "last_update", F.lit(False)))
    name = text.collector_file_name("source_file")
    poll_date = F.try_to_date(F.regexp_extract(name, r"_([0-9]{8})\.csv$", 1), "yyyyMMdd")
    values = [F.nullif(null_marker(c), F.lit("")).alias(c) for c in OBSERVATION_COLUMNS]
    return rows.select(name.alias("source_file"), poll_date.alias("poll_date"), *values), rejected
