"""How busy a day was, and how to plan one: small numeric problems, one for each park.

Spark first reduces the history to sums, so a group holds at most one row for
each ride and hour of a date (crowds) or weekday (plans), however many readings
there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLAN = ["park_name", "local_weekday"]


def observed_waits(clean: DataFrame) -> DataFrame:
    """Readings of named rides that weren't closed, with the park's name in lower case."""
    closed = ~F.col("is_open") & (F.col("wait_time") == 0)
    return clean.filter(F.col("ride_name").isNotNull() & ~closed).withColumn("park_name", F.lower("park_name"))


def connected_days(slot: np.ndarray, day: np.ndarray) -> np.ndarray:
    """A number for each day that days share if they have a slot in common, directly or through others."""
    days = np.arange(day.max() + 1)
    while True:
        lowest = np.full(slot.max() + 1, len(days))
        np.minimum.at(lowest, slot, days[day])
        joined = days.copy()
        np.minimum.at(joined, day, lowest[slot])
        joined = joined[joined]
        if (joined == days).all():
            return days
        days = joined


def day_levels(slot: np.ndarray, day: np.ndarray, n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Each day's mean wait as it would be if all days of its set had been observed alike.

    Rows say that ``n`` waits with the sum ``total`` were read in a ``slot`` (a
    ride's hour) on a ``day``. A wait is the level of its slot plus the effect of
    its day, by least squares. With the slots' levels written in terms of the
    days, one equation for each day is left; conjugate gradients solve them
    without a matrix.
    """
    by_slot = lambda x: np.bincount(slot, x)
    by_day = lambda x: np.bincount(day, x)
    slot_rows, day_rows = by_slot(n), by_day(n)
    unexplained = lambda sums: by_day(sums) - by_day(n * (by_slot(sums) / slot_rows)[slot])

    effect = np.zeros(len(day_rows))
    rest = unexplained(total)
    step = scaled = rest / day_rows
    size = rest @ scaled
    for _ in range(4 * len(effect) + 20):
        if np.abs(scaled).max() < 1e-11:
            break
        change = unexplained(n * step[day])
        length = size / (step @ change)
        effect, rest = effect + length * step, rest - length * change
        scaled = rest / day_rows
        before, size = size, rest @ scaled
        step = scaled + size / before * step

    group = connected_days(slot, day)
    mean = lambda sums: (np.bincount(group, sums) / np.maximum(np.bincount(group, day_rows), 1))[group]
    return mean(by_day(total)) + effect - mean(day_rows * effect)


def crowd_index(waits: DataFrame) -> DataFrame:
    """Per park and date: readings, their mean wait, and the mean adjusted for the rides and hours that were read."""
    sums = waits.groupBy("park_name", "local_date", "ride_name", "local_hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum("wait_time").alias("total"))

    def of_park(rows: pd.DataFrame) -> pd.DataFrame:
        slot = rows.groupby(["ride_name", "local_hour"]).ngroup().to_numpy()
        day, dates = pd.factorize(rows["local_date"])
        n, total = rows["n"].to_numpy(float), rows["total"].to_numpy(float)
        n_obs = np.bincount(day, n)
        return pd.DataFrame({
            "park_name": rows["park_name"].iloc[0], "local_date": dates, "n_obs": n_obs.astype(np.int64),
            "avg_wait_time": np.bincount(day, total) / n_obs, "adjusted_wait_time": day_levels(slot, day, n, total),
        })

    schema = "park_name string, local_date date, n_obs long, avg_wait_time double, adjusted_wait_time double"
    return sums.groupBy("park_name").applyInPandas(of_park, schema)


def best_pairs(gain: np.ndarray) -> np.ndarray:
    """The column given to each row: every column at most once, with the largest sum of gains.

    There must be at least as many columns as rows. Rows come in one by one;
    each takes the cheapest way to a free column, on which earlier rows may move.
    """
    n_rows, n_columns = gain.shape
    cost = gain.max(initial=0) - gain
    row_price, column_price = np.zeros(n_rows), np.zeros(n_columns)
    row_of, column_of = np.full(n_columns, -1), np.full(n_rows, -1)
    for new in range(n_rows):
        way, source, done = np.full(n_columns, np.inf), np.full(n_columns, -1), np.zeros(n_columns, bool)
        row, reached = new, 0.0
        while True:
            through = reached + cost[row] - row_price[row] - column_price
            shorter = ~done & (through < way)
            way[shorter], source[shorter] = through[shorter], row
            column = int(np.argmin(np.where(done, np.inf, way)))
            reached = way[column]
            if row_of[column] < 0:
                break
            done[column] = True
            row = row_of[column]
        spare = reached - way[done]
        row_price[new] += reached
        row_price[row_of[done]] += spare
        column_price[done] -= spare
        while column >= 0:
            row = source[column]
            row_of[column], column_of[row], column = row, column, column_of[row]
    return column_of


def visit_plans(waits: DataFrame) -> DataFrame:
    """Per park and weekday: the ride to take in each hour, so that most hours are used and most waiting is saved.

    An hour is planned if it was read on half of the weekday's dates or more.
    What a ride saves in an hour is its usual wait less the one expected then.
    """
    sums = waits.groupBy(*PLAN, "local_hour", "ride_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("wait_time").alias("total"), F.collect_set("local_date").alias("dates"))
    dates_over = lambda *keys: F.size(F.array_distinct(F.flatten(F.collect_set("dates").over(Window.partitionBy(*PLAN, *keys)))))
    regular = sums.withColumns({"hour_dates": dates_over("local_hour"), "all_dates": dates_over()}).filter("2 * hour_dates >= all_dates")
    of_ride = Window.partitionBy(*PLAN, "ride_name")
    choices = regular.select(
        *PLAN, "local_hour", "ride_name", (F.col("total") / F.col("n")).alias("expected_wait"),
        (F.sum("total").over(of_ride) / F.sum("n").over(of_ride)).alias("usual_wait"))

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["local_hour", "ride_name"], ignore_index=True)
        hour, hours = pd.factorize(rows["local_hour"])
        ride, rides = pd.factorize(rows["ride_name"])
        saved = (rows["usual_wait"] - rows["expected_wait"]).to_numpy()
        # A filled hour outweighs all that can be saved. Columns without a ride leave hours free.
        gain = np.zeros((len(hours), len(rides) + len(hours)))
        gain[hour, ride] = saved + 1 + 2 * len(hours) * np.abs(saved).max()
        chosen = rows[best_pairs(gain)[hour] == ride]
        return chosen.assign(total_saved=(chosen["usual_wait"] - chosen["expected_wait"]).sum())

    schema = "park_name string, local_weekday string, local_hour int, ride_name string, expected_wait double, usual_wait double, total_saved double"
    return choices.groupBy(*PLAN).applyInPandas(plan, schema)
