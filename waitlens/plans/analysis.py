"""Closure and wait reports over the consolidated history.

Every job reads ``wait_history`` under ``source_dir`` and returns a lazy
DataFrame. The pipeline is: trim the first and last local dates (incomplete
days), remove ride-days closed all day and rides never seen open (the *clean*
dataset), then aggregate. Reports that rank run on the aggregated tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.operators import closures, crowds, profiling, waits
from waitlens.operators.waits import asc, desc
from waitlens.plans.dimensions import HOLIDAY_YEAR, holiday_long_table
from waitlens.session import ensure_utc
from waitlens.sources import read_table
from waitlens.sources.sinks import write_csv

# The numeric columns of the history that the describe report covers.
DESCRIBED_COLUMNS = ["land_id", "ride_id", "wait_time", "local_hour", "local_minute", "local_day_of_week"]


def history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The consolidated history as landed (session time zone set to UTC)."""
    ensure_utc(spark)
    return read_table(spark, source_dir, "wait_history")


def trimmed_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history without its first and last local date (incomplete days)."""
    return closures.trim_edge_days(history(spark, source_dir))


def clean_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean dataset every wait statistic reads."""
    return closures.clean_dataset(history(spark, source_dir))


# ---- profile of the history ------------------------------------------------

def data_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last local date and update instant of the whole history."""
    return profiling.date_range(history(spark, source_dir))


def trimmed_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows before and after trimming the edge days, and the percentage removed."""
    df = history(spark, source_dir)
    lo, hi = closures.edge_day_bounds(df)
    kept = (F.col("local_date") > lo) & (F.col("local_date") < hi)
    return profiling.removed_share(df, kept)


def describe_waits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each numeric column after trimming."""
    return profiling.describe_numeric(trimmed_history(spark, source_dir).select(*DESCRIBED_COLUMNS))


def days_studied(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of local dates left after trimming."""
    return profiling.distinct_count(trimmed_history(spark, source_dir), "local_date", "n_days")


def parks_present(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct park spellings after trimming."""
    return trimmed_history(spark, source_dir).select("park_name").distinct()


def open_flag_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trimmed rows per operating-flag value."""
    return profiling.value_counts(trimmed_history(spark, source_dir), "is_open")


# ---- closures ----------------------------------------------------------------

def ride_day_closure_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed and total observations per ride, local date and park after trimming."""
    return closures.ride_day_counts(trimmed_history(spark, source_dir))


def closed_all_day_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ride-days on which every observation was closed."""
    return closures.closed_all_day(ride_day_closure_counts(spark, source_dir))


def never_open_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides closed somewhere and never seen open under that name in any park."""
    return closures.never_open_rides(ride_day_closure_counts(spark, source_dir))


def closed_rides_by_park(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each park's never-open rides as one sorted list."""
    return closures.closed_rides_by_park(never_open_rides(spark, source_dir))


def build_clean_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean dataset: trimmed rows minus closed ride-days and never-open rides."""
    return clean_history(spark, source_dir)


def save_closure_reports(history_df: DataFrame, root: str, run_date: dt.date) -> str:
    """Write the dated closure reports and the clean dataset under ``root/<run_date>``.

    Writes ``closed_rides`` and ``opened_rides`` (trimmed rows split by the
    closure predicate), ``closed_rides_all_day`` (with both counts) and
    ``clean_dataset`` as CSV with a header. A rerun replaces only that date's
    folders. Returns the folder.
    """
    folder = f"{root.rstrip('/')}/{run_date.isoformat()}"
    trimmed = closures.trim_edge_days(history_df)
    counts = closures.ride_day_counts(trimmed)
    write_csv(closures.closed_rows(trimmed), f"{folder}/closed_rides")
    write_csv(closures.open_rows(trimmed), f"{folder}/opened_rides")
    write_csv(closures.closed_all_day(counts), f"{folder}/closed_rides_all_day")
    write_csv(closures.drop_closed_days(trimmed, closures.removed_ride_days(counts)), f"{folder}/clean_dataset")
    return folder


def park_hour_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations and closed observations per park, local date and hour of the clean data."""
    return closures.park_hour_counts(clean_history(spark, source_dir))


def park_closed_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Park hours of the clean data in which every observation was closed."""
    return closures.park_closed_hours(park_hour_closure(spark, source_dir))


def ride_closure_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ride, the share of its trimmed observations that were closed."""
    return closures.ride_closure_share(ride_day_closure_counts(spark, source_dir))


def daily_closure_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per park and local date: rides seen and rides closed all day."""
    return closures.daily_closure_calendar(ride_day_closure_counts(spark, source_dir))


# ---- wait statistics -----------------------------------------------------------

def park_wait_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and longest wait per park over the clean data (the flagship report)."""
    return waits.wait_stats(clean_history(spark, source_dir), ["park_name"])


def park_weekday_wait_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and longest wait per park and local weekday of the clean data."""
    return waits.wait_stats(clean_history(spark, source_dir), ["park_name", "local_weekday"])


def ride_wait_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and longest wait per ride name in each park (a NULL name is one group)."""
    return waits.wait_stats(clean_history(spark, source_dir), ["park_name", "ride_name"])


def ride_weekday_wait_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and longest wait per ride and local weekday of the clean data."""
    return waits.wait_stats(clean_history(spark, source_dir), ["park_name", "ride_name", "local_weekday"])


def park_daily_avg_wait(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily mean wait per park; days without rows are not filled."""
    return waits.wait_stats(clean_history(spark, source_dir), ["park_name", "local_date"], with_max=False)


def park_hour_wait_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hour-of-day wait profile per park: mean and longest wait per local hour."""
    return waits.wait_stats(clean_history(spark, source_dir), ["park_name", "local_hour"])


def ride_hour_wait_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hour-of-day wait profile per ride: mean and longest wait per local hour."""
    return waits.wait_stats(clean_history(spark, source_dir), ["park_name", "ride_name", "local_hour"])


# ---- peaks -----------------------------------------------------------------------

def park_peak_weekday_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per park, the weekday with the highest mean wait (ties to the earliest weekday)."""
    return waits.park_peak_weekday(park_weekday_wait_stats(spark, source_dir), "avg_wait_time")


def park_peak_weekday_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per park, the weekday with the longest wait (ties to the earliest weekday)."""
    return waits.park_peak_weekday(park_weekday_wait_stats(spark, source_dir), "max_wait_time")


def ride_peak_weekday_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ride in each park, the weekday with the highest mean wait."""
    peaks = waits.ride_peak_weekday(ride_weekday_wait_stats(spark, source_dir), "avg_wait_time")
    return peaks.select("park_name", "ride_name", "local_weekday", "avg_wait_time")


def ride_peak_weekday_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ride in each park, the weekday with the longest wait."""
    peaks = waits.ride_peak_weekday(ride_weekday_wait_stats(spark, source_dir), "max_wait_time")
    return peaks.select("park_name", "ride_name", "local_weekday", "max_wait_time")


def park_peak_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per park, the busiest local date by mean wait (ties to the earliest date)."""
    return waits.park_peak_date(park_daily_avg_wait(spark, source_dir))


def park_peak_hour_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per park, the hour of day with the highest mean wait (ties to the smallest hour)."""
    peaks = waits.park_peak_hour(park_hour_wait_stats(spark, source_dir), "avg_wait_time")
    return peaks.select("park_name", "local_hour", "avg_wait_time")


def park_peak_hour_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per park, the hour of day with the longest wait (ties to the smallest hour)."""
    peaks = waits.park_peak_hour(park_hour_wait_stats(spark, source_dir), "max_wait_time")
    return peaks.select("park_name", "local_hour", "max_wait_time")


def ride_peak_hour_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ride name across parks, the park and hour with the highest mean wait."""
    peaks = waits.ride_peak_hour(ride_hour_wait_stats(spark, source_dir), "avg_wait_time")
    return peaks.select("park_name", "ride_name", "local_hour", "avg_wait_time")


def ride_peak_hour_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ride name across parks, the park and hour with the longest wait."""
    peaks = waits.ride_peak_hour(ride_hour_wait_stats(spark, source_dir), "max_wait_time")
    return peaks.select("park_name", "ride_name", "local_hour", "max_wait_time")


def weekday_mean_peak_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per park and weekday, the plain mean of the average waits of rides peaking that day."""
    return waits.weekday_mean_of_peaks(ride_peak_weekday_avg(spark, source_dir), "avg_wait_time")


def weekday_mean_peak_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per park and weekday, the mean (not the maximum) of the longest waits of rides peaking that day."""
    return waits.weekday_mean_of_peaks(ride_peak_weekday_max(spark, source_dir), "max_wait_time")


# ---- single-row extremes and ranked lists ----------------------------------------

def park_lowest_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """The park with the lowest mean wait (ties to the smallest name); no row without data."""
    return waits.first_row(park_wait_stats(spark, source_dir), [asc("avg_wait_time"), asc("park_name")])


def park_highest_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """The park with the highest mean wait (ties to the smallest name)."""
    return waits.first_row(park_wait_stats(spark, source_dir), [desc("avg_wait_time"), asc("park_name")])


def park_highest_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """The park with the longest single wait (ties to the smallest name)."""
    return waits.first_row(park_wait_stats(spark, source_dir), [desc("max_wait_time"), asc("park_name")])


def ride_highest_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ride with the highest mean wait (ties by park, then ride name)."""
    order = [desc("avg_wait_time"), asc("park_name"), asc("ride_name")]
    return waits.first_row(ride_wait_stats(spark, source_dir), order)


def ride_highest_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ride with the longest single wait (ties by park, then ride name)."""
    order = [desc("max_wait_time"), asc("park_name"), asc("ride_name")]
    return waits.first_row(ride_wait_stats(spark, source_dir), order)


def top_rides_by_avg_wait(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` rides with the highest mean wait, numbered from 1."""
    order = [desc("avg_wait_time"), asc("park_name"), asc("ride_name")]
    return waits.top_k(ride_wait_stats(spark, source_dir), order, k)


def top_ride_peak_hours(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` ride names whose peak hour has the longest wait, numbered from 1."""
    order = [desc("max_wait_time"), asc("ride_name"), asc("park_name"), asc("local_hour")]
    return waits.top_k(ride_peak_hour_max(spark, source_dir), order, k)


def park_wait_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One dashboard row per park: mean and longest wait, busiest weekday, date and hour.

    The clean rows are aggregated once to (park, date, hour, weekday) sums,
    counts and maxima; grouping sets then roll that small table up to the
    park, weekday, date and hour levels, and ``max_by`` picks each peak (ties
    to the earliest weekday, date or hour). One pass over the facts, no joins.
    """
    return waits.park_summary(clean_history(spark, source_dir))


def ride_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ride names used in two or more parks, which the cross-park peak-hour reports merge."""
    pairs = (
        clean_history(spark, source_dir)
        .filter(F.col("ride_name").isNotNull())
        .select("ride_name", "park_name")
        .distinct()
    )
    return (
        pairs.groupBy("ride_name")
        .agg(F.count(F.lit(1)).alias("n_parks"), F.array_sort(F.collect_list("park_name")).alias("parks"))
        .filter(F.col("n_parks") >= 2)
    )


def park_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Park-days on which one park appears under more than one spelling (they differ only in case).

    The reports keep exact spellings apart, so such days split a park's
    statistics; this lists them with the spellings and the rows per day.
    """
    spellings = (
        history(spark, source_dir)
        .groupBy(F.lower("park_name").alias("park"), "local_date", "park_name")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        spellings.groupBy("park", "local_date")
        .agg(
            F.array_sort(F.collect_list("park_name")).alias("spellings"),
            F.sum("_n").alias("n_rows"),
        )
        .filter(F.size("spellings") >= 2)
    )


# ---- approximate reports for very large histories -------------------------------

def approx_distinct_rides_per_park_day(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct rides reporting per park and local date (HyperLogLog++)."""
    return (
        history(spark, source_dir)
        .filter(F.col("ride_id") != 0)
        .groupBy("park_name", "local_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("ride_id", rsd).alias("approx_rides"),
        )
    )


def approx_ride_wait_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 1_000) -> DataFrame:
    """Approximate median and 90th percentile wait per ride of the clean data.

    Uses mergeable quantile summaries, so each task summarises its rows and
    only the summaries are shuffled; rank error is at most n / ``accuracy``.
    """
    quantiles = F.percentile_approx("wait_time", [0.5, 0.9], accuracy)
    return (
        clean_history(spark, source_dir)
        .filter(F.col("ride_name").isNotNull())
        .groupBy("park_name", "ride_name")
        .agg(F.count(F.lit(1)).alias("n_obs"), quantiles.alias("_q"))
        .select(
            "park_name", "ride_name", "n_obs",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        )
    )


# ---- single rides and days -----------------------------------------------------

def ride_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each interruption of a ride during its operating day: start, end, readings and minutes."""
    return closures.ride_outages(history(spark, source_dir))


def describe_clean_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min and max of the clean dataset's columns, text included."""
    return profiling.describe_columns(clean_history(spark, source_dir))


def holiday_wait_effect(spark: SparkSession, source_dir: str, year: int = HOLIDAY_YEAR) -> DataFrame:
    """Each park's mean wait on its holidays, beside that of ordinary days of the same weekday."""
    clean = clean_history(spark, source_dir).filter(F.year("local_date") == year)
    return waits.holiday_effect(clean, holiday_long_table(spark, source_dir, year))


def park_crowd_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """How busy each day was in each park, adjusted for the rides and hours that were observed."""
    return crowds.crowd_index(crowds.observed_waits(clean_history(spark, source_dir)))


def plan_park_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each park and weekday, which ride to take in which hour to save the most waiting."""
    return crowds.visit_plans(crowds.observed_waits(clean_history(spark, source_dir)))
