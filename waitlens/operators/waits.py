"""Wait statistics, top-1-per-group and ranked top-k reports.

Statistics aggregate fact rows with partial (map-side) aggregation; the
ranking steps then run on the small aggregated tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlens.functions import park_slug, weekday_ordinal


def wait_stats(df: DataFrame, keys: Sequence[str], with_max: bool = True) -> DataFrame:
    """Mean and longest wait per group; zeros and repeated rows count."""
    aggs = [F.avg("wait_time").alias("avg_wait_time")]
    if with_max:
        aggs.append(F.max("wait_time").alias("max_wait_time"))
    return df.groupBy(*keys).agg(*aggs)


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each group under ``order`` (the order lists its own tie-breakers)."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows under ``order``, numbered 1 to k in a leading column.

    Plans as a take-ordered step (each task keeps its own k best), so only k
    rows per task move; the numbering then runs over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(position, *df.columns)


def first_row(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The single first row under ``order``; no row for empty input."""
    return df.orderBy(*order).limit(1)


def asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def weekday_first(c: str = "local_weekday") -> Column:
    """Weekday ascending, Monday first."""
    return weekday_ordinal(c).asc()


# Per-group peaks. Ties go to the earliest weekday, date or hour.

def park_peak_weekday(weekday_stats: DataFrame, measure: str) -> DataFrame:
    return top_per_group(weekday_stats, ["park_name"], [desc(measure), weekday_first()])


def ride_peak_weekday(ride_weekday_stats: DataFrame, measure: str) -> DataFrame:
    return top_per_group(ride_weekday_stats, ["park_name", "ride_name"], [desc(measure), weekday_first()])


def park_peak_date(daily_avg: DataFrame) -> DataFrame:
    return top_per_group(daily_avg, ["park_name"], [desc("avg_wait_time"), asc("local_date")])


def park_peak_hour(hour_stats: DataFrame, measure: str) -> DataFrame:
    return top_per_group(hour_stats, ["park_name"], [desc(measure), asc("local_hour")])


def ride_peak_hour(ride_hour_stats: DataFrame, measure: str) -> DataFrame:
    """Peak per ride *name* across parks: same-named rides in different parks form one group."""
    return top_per_group(ride_hour_stats, ["ride_name"], [desc(measure), asc("park_name"), asc("local_hour")])


def weekday_mean_of_peaks(peaks: DataFrame, measure: str) -> DataFrame:
    """Unweighted mean of ``measure`` over the rides peaking on each (park, weekday)."""
    return peaks.groupBy("park_name", "local_weekday").agg(F.avg(measure).alias(measure))


def park_summary(clean: DataFrame) -> DataFrame:
    """Per park: mean and longest wait plus the peak weekday, date and hour by mean wait."""
    base = clean.groupBy("park_name", "local_date", "local_hour", "local_weekday").agg(
        F.sum("wait_time").alias("_sum"), F.count(F.lit(1)).alias("_n"), F.max("wait_time").alias("_max")
    )
    levels = base.groupingSets(
        [["park_name"], ["park_name", "local_weekday"], ["park_name", "local_date"], ["park_name", "local_hour"]],
        "park_name", "local_weekday", "local_date", "local_hour",
    ).agg(
        (F.sum("_sum") / F.sum("_n")).alias("_avg"),
        F.max("_max").alias("_max"),
        F.grouping_id().alias("_level"),
    )
    # grouping_id bits follow the column list: weekday, date, hour (1 = rolled up).
    park_level, weekday_level, date_level, hour_level = 0b111, 0b011, 0b101, 0b110
    level = F.col("_level")

    def peak(value: str, lvl: int, tie: Column) -> Column:
        key = F.when(level == lvl, F.struct(F.col("_avg"), tie))
        return F.max_by(F.col(value), key)

    return levels.groupBy("park_name").agg(
        F.max(F.when(level == park_level, F.col("_avg"))).alias("avg_wait_time"),
        F.max(F.when(level == park_level, F.col("_max"))).alias("max_wait_time"),
        peak("local_weekday", weekday_level, -weekday_ordinal("local_weekday")).alias("peak_weekday"),
        peak("local_date", date_level, -F.unix_date("local_date")).alias("peak_date"),
        peak("local_hour", hour_level, -F.col("local_hour")).alias("peak_hour"),
    )


def sort_by_weekday(df: DataFrame, col: str = "local_weekday") -> DataFrame:
    """Order Monday to Sunday, then by park (for charts and exports)."""
    return df.orderBy(weekday_first(col), asc("park_name"))


def sort_by_date(df: DataFrame, col: str = "local_date", per_park: bool = False) -> DataFrame:
    """Order by date, or by park and then date."""
    return df.orderBy(*([asc("park_name")] if per_park else []), asc(col))


def holiday_effect(clean: DataFrame, holidays: DataFrame) -> DataFrame:
    """Waits on each park's holidays (``park``, ``holiday_date``, ``name``) against its other days of that weekday.

    Means are over rows. Both sides are taken from the sums of each park's days.
    A park that had no ordinary day of that weekday has no usual wait.
    """
    dated = holidays.filter(F.col("holiday_date").isNotNull()).select(park_slug("park").alias("park_name"), "holiday_date", "name").distinct()
    days = clean.groupBy(F.lower("park_name").alias("park_name"), "local_date", "local_weekday").agg(
        F.count(F.lit(1)).alias("n_obs"), F.sum("wait_time").alias("total"), F.count("wait_time").alias("n_waits"))
    is_holiday = (days["park_name"] == dated["park_name"]) & (days["local_date"] == dated["holiday_date"])
    ordinary = days.join(dated, is_holiday, "left_anti").groupBy("park_name", "local_weekday").agg(
        (F.sum("total") / F.sum("n_waits")).alias("usual_wait_time"))
    on_day = days.withColumnRenamed("local_date", "holiday_date").join(dated, ["park_name", "holiday_date"])
    return on_day.join(ordinary, ["park_name", "local_weekday"], "left").select(
        "park_name", "holiday_date", "name", "n_obs", (F.col("total") / F.col("n_waits")).alias("avg_wait_time"), "usual_wait_time")
