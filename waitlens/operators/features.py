"""Date-part features and an exact, reproducible train/validation/test split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def date_parts(ts: Column, suffix: str = "") -> dict[str, Column]:
    """Month, day, hour, minute and weekday (Monday 0) of ``ts``, named with ``suffix``."""
    return {
        f"month{suffix}": F.month(ts),
        f"day{suffix}": F.dayofmonth(ts),
        f"hour{suffix}": F.hour(ts),
        f"minute{suffix}": F.minute(ts),
        f"day_week{suffix}": F.weekday(ts),
    }


def _ceil_div(n: Column, num: int, den: int) -> Column:
    return F.floor((n * num + (den - 1)) / den).cast("long")


def exact_split(
    df: DataFrame,
    key_cols: Sequence[str],
    seed: int,
    holdout: tuple[int, int] = (1, 5),
    bucket_bits: int = 16,
    name: str = "split",
) -> DataFrame:
    """Assign every row to ``test``, ``validation`` or ``train`` with exact sizes.

    With ``n`` rows and ``holdout = (a, b)``: test gets ``ceil(n*a/b)`` rows,
    validation ``ceil((n - test)*a/b)``, train the rest (64/16/20 for 1/5).
    Rows are ranked by a seeded hash of ``key_cols`` (ties broken by the
    values themselves), so membership depends only on the values and the seed,
    never on partitioning or input order.

    The rank is computed without a global sort in one task: rows fall into
    ``2**bucket_bits`` hash-range buckets, bucket sizes are summed into offsets
    and the total (a table of at most ``2**bucket_bits`` rows, broadcast), and
    rows are numbered within their bucket. Nothing passes through the driver.
    """
    num, den = holdout
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    keyed = df.withColumn("_h", h).withColumn("_bucket", F.shiftright(F.col("_h"), 64 - bucket_bits))
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    ordered = Window.orderBy("_bucket")
    n = F.sum("_size").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    offsets = (
        sizes.select(
            "_bucket",
            F.coalesce(F.sum("_size").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
            n.alias("_n"),
        )
        .withColumn("_n_test", _ceil_div(F.col("_n"), num, den))
        .withColumn("_n_val", _ceil_div(F.col("_n") - F.col("_n_test"), num, den))
    )
    order = [F.col("_h")] + [F.col(c).asc_nulls_first() for c in key_cols]
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)) - 1
    # offsets has one row per bucket, at most 2**bucket_bits rows.
    ranked = keyed.join(F.broadcast(offsets), "_bucket").withColumn("_pos", F.col("_offset") + within)
    split = (
        F.when(F.col("_pos") < F.col("_n_test"), F.lit("test"))
        .when(F.col("_pos") < F.col("_n_test") + F.col("_n_val"), F.lit("validation"))
        .otherwise(F.lit("train"))
    )
    return ranked.withColumn(name, split).drop("_h", "_bucket", "_offset", "_pos", "_n", "_n_test", "_n_val")
