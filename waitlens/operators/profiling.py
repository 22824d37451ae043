"""Table profiles: sizes, ranges, per-column statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from waitlens.functions import MISSING_MARKER


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def date_range(df: DataFrame) -> DataFrame:
    """First and last local date and update instant."""
    return df.agg(
        F.min("local_date").alias("min_local_date"),
        F.max("local_date").alias("max_local_date"),
        F.min("last_update").alias("min_last_update"),
        F.max("last_update").alias("max_last_update"),
    )


def removed_share(df: DataFrame, kept: F.Column) -> DataFrame:
    """Rows before, rows where ``kept`` holds, and the percentage removed (NULL on empty input).

    Both counts come from one pass over ``df``.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count(F.when(kept, F.lit(1))).alias("rows_after"),
    )
    pct = F.try_divide(F.col("rows_before") - F.col("rows_after"), F.col("rows_before")) * F.lit(100.0)
    return counts.withColumn("pct_removed", pct.cast("double"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def describe_numeric(df: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each numeric column.

    One aggregate computes all of them; the result is unpivoted into one row per
    column. Boolean, date, time and text columns are skipped.
    """
    cols = numeric_columns(df)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__n").alias("n"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__stddev").alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in cols
        ]
    )
    return wide.select(F.inline(rows))


def column_profile(df: DataFrame, marker: str = MISSING_MARKER) -> DataFrame:
    """Per column: its Spark type name, non-NULL count and count of the missing-value marker."""
    aggs = []
    for f in df.schema.fields:
        aggs.append(F.count(f.name).alias(f"{f.name}__nn"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count(F.when(F.col(f.name) == F.lit(marker), F.lit(1))).alias(f"{f.name}__na"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{f.name}__na"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("dtype"),
                F.col(f"{f.name}__nn").alias("non_null"),
                F.col(f"{f.name}__na").alias("na_marker"),
            )
            for f in df.schema.fields
        ]
    )
    return wide.select(F.inline(rows))


def distinct_count(df: DataFrame, col: str, alias: str) -> DataFrame:
    """Number of distinct non-NULL values of ``col`` (0 for empty input)."""
    return df.agg(F.count_distinct(col).alias(alias))


def value_counts(df: DataFrame, col: str, alias: str = "n_rows") -> DataFrame:
    """Rows per value of ``col``."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(alias))


def describe_columns(df: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, smallest and largest value of each numeric or text column.

    Text has no mean; it is compared by its bytes. Other columns are left out.
    """
    parts = []
    for field in df.schema.fields:
        number = isinstance(field.dataType, NumericType)
        if number or isinstance(field.dataType, StringType):
            c, none = F.col(field.name), F.lit(None).cast("double")
            parts.append(F.struct(
                F.lit(field.name).alias("column"), F.count(c).alias("n"),
                (F.avg(c) if number else none).alias("mean"), (F.stddev_samp(c) if number else none).alias("stddev"),
                F.min(c).cast("string").alias("min"), F.max(c).cast("string").alias("max"),
            ))
    return df.agg(F.array(*parts).alias("_columns")).select(F.inline("_columns"))
