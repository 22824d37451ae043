"""Forecast of each ride's hourly wait, learned from the history of all parks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.plans.analysis import clean_history
from waitlens.plans.pilot import predict_from_groups
from waitlens.session import new_work_dir

FORECAST_DAYS = 7
HOUR_KEY = ["park_name", "ride_name", "local_date", "local_hour"]
# Groups whose earlier means predict a wait, from coarse to fine. Unseen rides have the first ones.
WAIT_GROUPS = [
    ["local_hour"], ["park_name"], ["park_name", "local_hour"], ["park_name", "ride_name"],
    ["park_name", "ride_name", "local_hour"], ["park_name", "ride_name", "local_hour", "local_day_of_week"],
]
# Rows that a group needs to weigh as much as the coarser ones.
PRIOR_ROWS = 8


def forecast_hours(clean: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Every ride hour of the last ``days`` dates with its mean wait and the one predicted from all earlier rows."""
    spark, path = clean.sparkSession, f"{new_work_dir(clean.sparkSession, 'forecast')}/rows"
    # Written once, since cleaning is the expensive part and the rows are read several times.
    named = clean.filter(F.col("ride_name").isNotNull()).withColumn("park_name", F.lower("park_name"))
    named.select(*HOUR_KEY, "local_day_of_week", "wait_time").write.parquet(path)
    rows = spark.read.parquet(path)
    from_date = F.date_sub(rows.agg(F.max("local_date")).scalar(), days - 1)
    train = rows.filter(F.col("local_date") < from_date).select(*HOUR_KEY, "local_day_of_week", "wait_time").withColumn("split", F.lit("train"))
    hours = rows.filter(F.col("local_date") >= from_date).groupBy(*HOUR_KEY).agg(
        F.count(F.lit(1)).alias("n_obs"), F.avg("wait_time").alias("actual_wait"), F.weekday("local_date").alias("local_day_of_week"))
    if not train.take(1):
        hours = hours.limit(0)
    scored = predict_from_groups(train.unionByName(hours.withColumn("split", F.lit("test")), allowMissingColumns=True), "wait_time", WAIT_GROUPS, PRIOR_ROWS)
    return scored.select(*HOUR_KEY, "n_obs", "actual_wait", F.greatest("prediction", F.lit(0.0)).alias("predicted_wait"))


def ride_wait_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast of the latest week's hourly waits per ride, beside what happened."""
    return forecast_hours(clean_history(spark, source_dir))
