"""Results stay whole and right when one key holds a third of the rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from waitlens.operators import cleaning, closures, history

N = 90_000
HOT_INSTANT = dt.datetime(2026, 3, 10, 12, 0)


def skewed_observations(spark):
    """A third of the rows share one (update time, park) snapshot and one ride-day; many are copies."""
    i = F.col("id")
    hot = i % 3 == 0
    return spark.range(N).select(
        (i % 7).alias("land_id"),
        F.lit("Main").alias("land_name"),
        F.when(hot, F.lit(1)).otherwise(i % 50).alias("ride_id"),
        F.when(hot, F.lit("Hot Ride")).otherwise(F.concat(F.lit("Ride "), (i % 50).cast("string"))).alias("ride_name"),
        # Hot rows: half are exact copies of one open reading, half closed readings.
        F.when(hot, (i % 2 == 0)).otherwise(i % 5 != 0).alias("is_open"),
        F.when(hot & (i % 2 == 0), F.lit(30)).when(hot, F.lit(0)).otherwise((i % 5) * 10).alias("wait_time"),
        F.when(hot, F.lit(HOT_INSTANT)).otherwise(
            F.lit(HOT_INSTANT) + F.make_interval(mins=(i % 3000).cast("int"))).alias("last_update"),
        F.when(hot, F.lit("bigpark")).otherwise(F.concat(F.lit("park"), (i % 11).cast("string"))).alias("park_name"),
    )


def test_snapshot_filter_with_a_hot_snapshot(spark):
    df = skewed_observations(spark).cache()
    kept = cleaning.drop_closed_snapshots(df)
    # The hot snapshot has open rows, so all of its rows stay.
    hot = F.col("park_name") == "bigpark"
    assert kept.filter(hot).count() == df.filter(hot).count() == N // 3
    closed = F.coalesce(~F.col("is_open") & (F.col("wait_time") == 0), F.lit(False))
    snapshots = df.groupBy("last_update", "park_name").agg(F.max((~closed).cast("int")).alias("o"))
    expected = df.join(snapshots.filter("o = 1"), ["last_update", "park_name"]).count()
    assert kept.count() == expected
    df.unpersist()


def test_first_per_key_and_clean_rows_with_a_hot_key(spark):
    df = skewed_observations(spark).withColumn("source_file", F.lit("f")).withColumn("line_no", F.col("land_id"))
    firsts = history.keep_first(df, history.HISTORY_KEY, ["source_file", "line_no"])
    assert firsts.count() == df.select(*history.HISTORY_KEY).distinct().count()
    hist = df.withColumn("local_date", F.to_date("last_update"))
    counts = closures.ride_day_counts(hist)
    hot = counts.filter(F.col("ride_name") == "Hot Ride").collect()
    assert len(hot) == 1 and hot[0].total_count == N // 3 and hot[0].closed_count == N // 6
