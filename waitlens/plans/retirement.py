"""Which landed collector files have been consumed, so that they can be archived.

A file is judged against the stored history, after its lines were consolidated.
As long as one of its readings waits for its park to be known or to get a time
zone, the file is still needed. Files themselves are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.operators import cleaning, history
from waitlens.plans import consolidation
from waitlens.schemas import OBSERVATION_COLUMNS
from waitlens.session import checkpoint_root, ensure_utc, new_work_dir
from waitlens.sources import read_table


def judge_files(lines: DataFrame, stored_history: DataFrame, zone_table: DataFrame) -> DataFrame:
    """Per file of raw ``lines``: its lines, its usable ones by what became of them, and whether to ``retire`` it.

    Usable lines are stored in the history, waiting for a park or its zone, or
    were filtered for good. A file without usable lines stays, since its fault
    may be mended.
    """
    # Equal lines of a file are one row from here on, which also splits readings that very many lines repeat.
    readings = cleaning.type_poll_lines(lines).groupBy("source_file", *OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    stored = stored_history.select(*OBSERVATION_COLUMNS).distinct().withColumn("is_stored", F.lit(True))
    zoned = zone_table.select(F.col("park_name").alias("zoned_park")).distinct()
    found = readings.join(stored, history.null_safe_match(readings, stored, OBSERVATION_COLUMNS), "left").select(
        "source_file", "n", readings["park_name"], F.col("is_stored").isNotNull().alias("is_stored"))
    found = found.join(zoned, F.lower("park_name") == F.col("zoned_park"), "left")
    waiting = ~F.col("is_stored") & F.col("zoned_park").isNull()
    total = lambda which: F.sum(F.when(which, F.col("n")).otherwise(0))
    usable = found.groupBy("source_file").agg(
        total(F.col("is_stored")).alias("n_stored"),
        total(waiting).alias("n_waiting"),
        total(~F.col("is_stored") & ~waiting).alias("n_filtered"),
    )
    kinds = ["n_stored", "n_waiting", "n_filtered"]
    files = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_lines")).join(usable, "source_file", "left").fillna(0, kinds)
    retire = (F.col("n_waiting") == 0) & (F.col("n_stored") + F.col("n_filtered") > 0)
    return files.select("source_file", "n_lines", *kinds, retire.alias("retire"))


def list_consumed_files(spark: SparkSession, source_dir: str, table_path: str, list_path: str) -> DataFrame:
    """Judge the landed files by the history stored at ``table_path``; write the names of those to archive to ``list_path``."""
    ensure_utc(spark)
    lines = read_table(spark, source_dir, "ride_polls")
    # Equal readings are of one date, so the rest of the history stays unread.
    dates = [d[0] for d in cleaning.type_poll_lines(lines).select(F.to_date("last_update")).distinct().collect()]
    stored = consolidation.read_consolidated(spark, table_path, dates)
    checkpoint_root(spark)
    judged = judge_files(lines, stored, consolidation.usable_zones(spark, source_dir)).checkpoint()
    judged.filter("retire").select("source_file").write.mode("overwrite").parquet(list_path)
    return judged


def retire_landed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consolidate and store the history, then say of each landed file whether anything in it is still needed."""
    work = new_work_dir(spark, "retirement")
    consolidation.store_consolidated(spark, source_dir, f"{work}/history")
    return list_consumed_files(spark, source_dir, f"{work}/history", f"{work}/to_archive")
