"""Single-park pilot: features, an exact 64/16/20 split, and two learned models.

The pilot collector records the poll's wall-clock time (``fecha``, park-local,
no zone) and each ride's reading with its UTC update time. The feature job
de-duplicates polls, keeps one year of poll time, drops a retired land, turns
both times into date parts and splits rows into train, validation and test.
The models predict from the means of ever finer groups of train rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from waitlens.functions import instant_from_text, int_from_text, null_marker
from waitlens.operators.cleaning import drop_land_id, keep_year
from waitlens.operators.features import date_parts, exact_split
from waitlens.schemas import PILOT_POLLS
from waitlens.session import ensure_utc
from waitlens.sources import read_table
from waitlens.sources.files import read_collector_csv, read_optional_table
from waitlens.sources.sinks import write_csv

PILOT_YEAR = 2026
RETIRED_LAND = "25"
SPLIT_SEED = 42
# A poll exactly on a second is written without a fraction.
POLL_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss.SSSSSS", "yyyy-MM-dd HH:mm:ss")

FEATURE_COLUMNS = [
    "land_name", "ride_name", "is_open", "wait_time",
    "month", "day", "hour", "minute", "day_week",
    "month_update", "day_update", "hour_update", "minute_update", "day_week_update",
]
RAW_COLUMNS = ["fecha", "land_id", "land_name", "ride_id", "ride_name", "is_open", "wait_time", "last_update"]


def pilot_features(polls: DataFrame, year: int = PILOT_YEAR, retired_land: str = RETIRED_LAND,
                   seed: int = SPLIT_SEED) -> DataFrame:
    """Feature rows of the pilot polls, each with its split."""
    deduped = polls.select(*RAW_COLUMNS).dropDuplicates()
    poll_time = F.coalesce(*[F.try_to_timestamp("fecha", F.lit(f)) for f in POLL_TIME_FORMATS]).cast("timestamp_ntz")
    timed = keep_year(deduped.withColumn("_poll_time", poll_time), "_poll_time", year)
    kept = drop_land_id(timed.withColumn("_land", null_marker("land_id")), retired_land, "_land")
    flag = null_marker("is_open")
    typed = kept.withColumns({
        "land_name": null_marker("land_name"),
        "ride_name": null_marker("ride_name"),
        "is_open": F.when(flag == "True", F.lit(True)).when(flag == "False", F.lit(False)),
        "wait_time": int_from_text(null_marker("wait_time"), default=None),
        **date_parts(F.col("_poll_time")),
        **date_parts(instant_from_text(null_marker("last_update")), "_update"),
    })
    split = exact_split(typed, RAW_COLUMNS, seed)
    return split.select(*FEATURE_COLUMNS, "split")


def pilot_feature_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pilot features split 64/16/20 into train, validation and test."""
    ensure_utc(spark)
    return pilot_features(read_table(spark, source_dir, "pilot_polls"))


def write_splits(features: DataFrame, root: str) -> None:
    """Write each split as ``;``-separated text with a header under ``root/<split>``."""
    for name in ("train", "validation", "test"):
        write_csv(features.filter(F.col("split") == name).drop("split"), f"{root.rstrip('/')}/{name}", sep=";")


def add_pilot_files(spark: SparkSession, files_dir: str, database_path: str, earlier: DataFrame | None = None) -> DataFrame:
    """Add the landed pilot text files to the database at ``database_path``, each file once; return the database.

    The first run starts it from an ``earlier`` database, if there is one. Rows
    keep the file they came from, which tells what was taken in; repeated rows
    all stay. ``N/A`` and empty text become NULL. The files are only read.
    """
    lines = read_collector_csv(spark, files_dir, PILOT_POLLS, recursive=True)
    if earlier is not None:
        lines = lines.unionByName(earlier.select(*RAW_COLUMNS, F.lit("").alias("source_file")))
    stored = read_optional_table(spark, database_path, StructType([*PILOT_POLLS.fields, StructField("source_file", StringType())]))
    new = lines.join(stored.select("source_file").distinct(), "source_file", "left_anti")
    new.withColumns({c: F.nullif(null_marker(c), F.lit("")) for c in RAW_COLUMNS}).write.mode("append").parquet(database_path)
    return spark.read.schema(PILOT_POLLS).parquet(database_path)


# ---- models ------------------------------------------------------------------------

TIME_INPUTS = ["month", "day", "hour", "minute", "day_week"]
# Groups whose train means predict a row, from coarse to fine.
WAIT_GROUPS = [["is_open"], ["is_open", "ride_name"], ["is_open", "ride_name", "hour"], ["is_open", "ride_name", "hour", "day_week"]]
OPEN_GROUPS = [["hour"], ["hour", "ride_name"], ["month", "day", "hour"], ["month", "day", "hour", "ride_name"]]
# How many rows of a group weigh as much as the estimate of the coarser groups.
PRIOR_ROWS = 2


def predict_from_groups(features: DataFrame, label: str, groups: list[list[str]], prior_rows: int = PRIOR_ROWS) -> DataFrame:
    """Test rows with ``prediction``, the mean of ``label`` over the train rows of their groups.

    Each finer group corrects the estimate of the coarser ones by as much as
    it has rows, so rides with few or no train rows fall back on the others.
    Sums of whole numbers do not depend on how rows are partitioned, nor does
    the number of rides matter.
    """
    train = features.filter(F.col("split") == "train")
    scored = features.filter(F.col("split") == "test")
    total, n = train.agg(F.coalesce(F.sum(label), F.lit(0)), F.count(label)).first()
    estimate = F.lit(total / max(n, 1))
    # All groups add up the sums of the finest ones.
    finest = train.groupBy(*dict.fromkeys(k for keys in groups for k in keys)).agg(F.sum(label).alias("_sum"), F.count(label).alias("_n"))
    for level, keys in enumerate(groups):
        names = [f"_{level}_{k}" for k in keys]
        means = finest.groupBy(*[F.col(k).alias(a) for k, a in zip(keys, names)]).agg(F.sum("_sum").alias(f"_sum{level}"), F.sum("_n").alias(f"_n{level}"))
        same = reduce(and_, [scored[k].eqNullSafe(means[a]) for k, a in zip(keys, names)])
        scored = scored.join(means, same, "left").drop(*names)
        seen, rows = F.coalesce(f"_sum{level}", F.lit(0)), F.coalesce(f"_n{level}", F.lit(0))
        estimate = (seen + prior_rows * estimate) / (rows + prior_rows)
    return scored.withColumn("prediction", estimate)


def pilot_wait_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the wait of each test row from its ride, operating flag and time."""
    features = pilot_feature_split(spark, source_dir).filter(F.col("wait_time").isNotNull())
    scored = predict_from_groups(features, "wait_time", WAIT_GROUPS)
    return scored.select(
        "land_name", "ride_name", "is_open", *TIME_INPUTS, "wait_time",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_wait"),
    )


def pilot_open_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score whether each test ride is operating, from ride and time features only.

    The output carries the observed flag, the predicted flag and the
    probability of open.
    """
    features = pilot_feature_split(spark, source_dir).filter(F.col("is_open").isNotNull())
    scored = predict_from_groups(features.withColumn("_open", F.col("is_open").cast("long")), "_open", OPEN_GROUPS)
    return scored.select(
        "land_name", "ride_name", *TIME_INPUTS, "is_open",
        (F.col("prediction") >= 0.5).alias("predicted_open"),
        F.col("prediction").alias("open_probability"),
    )


def split_sizes(n: int, holdout: tuple[int, int] = (1, 5)) -> dict[str, int]:
    """Exact split sizes for ``n`` rows (test, validation, train)."""
    a, b = holdout
    test = -(-n * a // b)
    validation = -(-(n - test) * a // b)
    return {"test": test, "validation": validation, "train": n - test - validation}
