"""Reading the corpus tables, and fixed folds for held-out scores."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.sources.tables import table_path


#: Rows and bytes that Spark hands to a Python worker at once. Texts can be long, so fewer than usual.
BATCH_ROWS, BATCH_BYTES = 1_000, 8 << 20


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One corpus table; columns are picked by name, so extra ones do no harm.

    Also bounds the batches of texts that the session sends to Python.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(table_path(source_dir, name))


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, which cuts its lineage, and let go of the shuffle files behind it.

    Spark deletes those when the driver's JVM collects its garbage, which in a
    large heap may be long after the disks are full.
    """
    spark = df.sparkSession
    df.write.parquet(path)
    del df
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return spark.read.parquet(path)


def fold(key: str, folds: int) -> Column:
    """A row's fold, from the CRC-32 of its key as text; null keys are in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))
