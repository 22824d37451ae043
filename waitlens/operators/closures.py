"""Edge-day trimming, closure counts and the clean analysis dataset.

All closure logic runs on per-group counts: the fact rows are aggregated once
(with map-side partial aggregation, so a hot park or ride costs nothing extra)
and only the small set of ride-days to remove is joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlens.functions import closed_flag

RIDE_DAY = ["ride_name", "local_date", "park_name"]
PARK_HOUR = ["park_name", "local_date", "local_hour"]


def edge_day_bounds(df: DataFrame, col: str = "local_date") -> tuple[Column, Column]:
    """Smallest and largest ``col`` of the whole table, as scalar subqueries.

    Spark merges the two into one aggregate, runs it once, and inlines the
    values into the filter of the main plan; nothing passes through Python.
    """
    return df.agg(F.min(col)).scalar(), df.agg(F.max(col)).scalar()


def trim_edge_days(df: DataFrame, col: str = "local_date") -> DataFrame:
    """Drop the first and last date of the whole table (all parks together) as incomplete.

    With two distinct dates or fewer nothing remains.
    """
    lo, hi = edge_day_bounds(df, col)
    return df.filter((F.col(col) > lo) & (F.col(col) < hi))


def closed_rows(df: DataFrame) -> DataFrame:
    """Observations of closed rides (not operating and no wait)."""
    return df.filter(closed_flag())


def open_rows(df: DataFrame) -> DataFrame:
    """Every observation that is not closed."""
    return df.filter(~closed_flag())


def ride_day_counts(trimmed: DataFrame) -> DataFrame:
    """Closed and total observations per (ride_name, local_date, park_name).

    A NULL ride name forms its own group with both counts 0, since only rows
    with a name are counted. Repeated rows count each time.
    """
    return trimmed.groupBy(*RIDE_DAY).agg(
        F.count(F.when(closed_flag(), F.col("ride_name"))).alias("closed_count"),
        F.count("ride_name").alias("total_count"),
    )


def closed_all_day(counts: DataFrame) -> DataFrame:
    """Ride-days with a name on which every observation was closed, with both counts."""
    return counts.filter(F.col("ride_name").isNotNull() & (F.col("closed_count") == F.col("total_count")))


def _name_ever_open(counts: DataFrame) -> F.Column:
    """1 when some ride-day of this ride *name* (any park) has an open observation, else 0.

    A window over the aggregated counts: a name has at most one row per park
    and day there, so no partition grows with the number of observations.
    """
    any_open = (F.col("total_count") > F.col("closed_count")).cast("int")
    return F.max(any_open).over(Window.partitionBy("ride_name"))


def never_open_rides(counts: DataFrame) -> DataFrame:
    """(ride_name, park_name) pairs closed in that park whose name is never open in any park.

    Names match exactly; a name open in one park and closed in another is not
    reported.
    """
    named = counts.filter(F.col("ride_name").isNotNull())
    return (
        named.withColumn("_name_open", _name_ever_open(named))
        .filter((F.col("_name_open") == 0) & (F.col("closed_count") > 0))
        .select("ride_name", "park_name")
        .distinct()
    )


def drop_closed_days(df: DataFrame, closed_days: DataFrame) -> DataFrame:
    """Remove the observations of the given ride-days; rows without a ride name stay."""
    return df.join(closed_days.select(*RIDE_DAY), RIDE_DAY, "left_anti").select(*df.columns)


def removed_ride_days(counts: DataFrame) -> DataFrame:
    """Ride-days the clean dataset drops: closed all day, or of a never-open ride in that park.

    Both rules read one reference to the counts, so the fact rows are
    aggregated once and need a single anti-join. (Every ride-day of a
    never-open name is also closed all day; the second rule is kept so the
    definition reads as stated.)
    """
    named = counts.filter(F.col("ride_name").isNotNull())
    all_closed = F.col("closed_count") == F.col("total_count")
    never_open = (F.col("_name_open") == 0) & (F.col("closed_count") > 0)
    return (
        named.withColumn("_name_open", _name_ever_open(named))
        .filter(all_closed | never_open)
        .select(*RIDE_DAY)
    )


def clean_dataset(history: DataFrame) -> DataFrame:
    """The input of every wait statistic.

    Trim the edge days, then remove ride-days closed all day and the rows of
    rides never seen open. All columns pass unchanged; repeated rows and rows
    without a ride name stay.
    """
    trimmed = trim_edge_days(history)
    return drop_closed_days(trimmed, removed_ride_days(ride_day_counts(trimmed)))


def park_hour_counts(clean: DataFrame) -> DataFrame:
    """Observations and closed observations per park, local date and hour.

    Counts rows with a ride name (observations, not distinct rides), in one
    pass instead of two counts and a join.
    """
    return clean.groupBy(*PARK_HOUR).agg(
        F.count("ride_name").alias("total_rides"),
        F.count(F.when(closed_flag(), F.col("ride_name"))).alias("closed_rides"),
    )


def park_closed_hours(hour_counts: DataFrame) -> DataFrame:
    """Park hours in which every counted observation was closed."""
    return hour_counts.filter(F.col("closed_rides") == F.col("total_rides")).select(*PARK_HOUR)


def closed_rides_by_park(never_open: DataFrame) -> DataFrame:
    """Each park's never-open rides as one list, sorted in binary order, without repeats."""
    return never_open.groupBy("park_name").agg(
        F.array_sort(F.collect_set("ride_name")).alias("closed_rides")
    )


def ride_closure_share(counts: DataFrame) -> DataFrame:
    """Per (park, ride): observations, closed observations and the closed share."""
    return (
        counts.filter(F.col("ride_name").isNotNull())
        .groupBy("park_name", "ride_name")
        .agg(F.sum("total_count").alias("n_obs"), F.sum("closed_count").alias("closed_obs"))
        .withColumn("closed_share", F.col("closed_obs") / F.col("n_obs"))
    )


def daily_closure_calendar(counts: DataFrame) -> DataFrame:
    """Per park and local date: distinct named rides seen and ride-days closed all day."""
    all_day = F.col("ride_name").isNotNull() & (F.col("closed_count") == F.col("total_count"))
    return counts.groupBy("park_name", "local_date").agg(
        F.count("ride_name").alias("rides_seen"),
        F.count(F.when(all_day, F.lit(1))).alias("rides_closed_all_day"),
    )


def ride_outages(history: DataFrame) -> DataFrame:
    """Interruptions of each ride within its operating day.

    An outage is a run of closed instants with an open one of the same ride and
    local date on either side. Rows of one instant count once: it is closed if
    all of them are. Spellings of a park that differ in case are one park.
    """
    day = ["park_name", "ride_id", "ride_name", "local_date"]
    named = history.filter(F.col("ride_name").isNotNull()).withColumn("park_name", F.lower("park_name"))
    instants = named.groupBy(*day, "last_update").agg(F.bool_and(closed_flag()).alias("closed"))
    # The number of open instants so far is the same for an open one and all closed ones after it.
    opened = F.count_if(~F.col("closed")).over(Window.partitionBy(*day).orderBy("last_update"))
    runs = instants.withColumn("run", opened).groupBy(*day, "run").agg(
        F.min(F.when(~F.col("closed"), F.col("last_update"))).alias("opened_at"),
        F.min(F.when(F.col("closed"), F.col("last_update"))).alias("started_at"),
        F.count_if("closed").alias("n_readings"),
    )
    ended = F.lead("opened_at").over(Window.partitionBy(*day).orderBy("run"))
    found = runs.withColumn("ended_at", ended).filter("run > 0 AND n_readings > 0 AND ended_at IS NOT NULL")
    minutes = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 60e6
    return found.select(*day, "started_at", "ended_at", "n_readings", minutes.alias("minutes"))
