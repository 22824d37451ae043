"""Read the landed Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waitlens.schemas import TABLES


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` under ``source_dir`` (one ``<name>.parquet`` each)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed table without schema inference."""
    return spark.read.schema(TABLES[name]).parquet(table_path(source_dir, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except Exception as exc:  # only a missing or empty folder means "no table"
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise
