"""Daily consolidation of collector lines into the typed wait history.

The job types the landed lines, merges them with the existing history on whole
rows, drops snapshots in which every ride is closed, drops closed lands, keeps
parks with a known zone and adds the park-local calendar. Filters run in that
order: a snapshot whose only open ride sits in a closed land is kept.

For incremental runs the history is kept as two Parquet tables, both
partitioned by the UTC date of ``last_update``:

- the *observation store*: typed, de-duplicated, unfiltered observations;
- the *consolidated table*: the filtered, zoned result derived from the store.

A batch appends its unseen rows to the store and rebuilds only the UTC dates it
touches in the consolidated table. The snapshot key contains ``last_update``,
so no snapshot spans two dates, and the result after any sequence of batches
equals a one-shot consolidation of everything. Replaying a batch is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waitlens.functions import instant_from_text, null_marker
from waitlens.operators import cleaning, history, profiling, zones
from waitlens.operators.closures import clean_dataset
from waitlens.operators.waits import wait_stats
from waitlens.schemas import HISTORY_COLUMNS, OBSERVATION_COLUMNS, TYPED_POLL, WAIT_HISTORY
from waitlens.session import checkpoint_root, ensure_utc, new_work_dir
from waitlens.sources import read_table, table_exists
from waitlens.sources.files import read_collector_csv, read_optional_table
from waitlens.sources.sinks import write_partitioned
from waitlens.sources.tables import table_path as table_path_of

UTC_DATE = "utc_date"
HEADER_TEXT = "last_update"
#: Part of a UTC date; all readings of a snapshot are in one.
DATE_PART = "date_part"
#: Rows that one task compares at once, about 200 MB.
ROWS_A_TASK = 500_000
STORE_SCHEMA = T.StructType([*[WAIT_HISTORY[c] for c in OBSERVATION_COLUMNS], T.StructField(UTC_DATE, T.DateType())])
TABLE_SCHEMA = T.StructType([*WAIT_HISTORY.fields, T.StructField(UTC_DATE, T.DateType())])


# ---- building blocks -----------------------------------------------------------

def consolidate_observations(observations: DataFrame, zone_table: DataFrame, by_date: bool = False) -> DataFrame:
    """Filter and enrich de-duplicated observations into history rows.

    Steps, in order: drop all-closed snapshots (and rows without a park), drop
    closed lands, keep parks with a zone, add the local calendar. Rows to be
    stored ``by_date`` are gathered by UTC date before they get the calendar,
    as they are half as large then.
    """
    open_snapshots = cleaning.drop_closed_snapshots(observations)
    open_lands = cleaning.drop_closed_lands(open_snapshots)
    if by_date:
        open_lands = _with_utc_date(open_lands).hint("rebalance", UTC_DATE).sortWithinPartitions(UTC_DATE, "park_name", "last_update")
    zoned = zones.attach_timezone(open_lands, zone_table)
    extra = [c for c in open_lands.columns if c not in OBSERVATION_COLUMNS]
    return zones.add_local_calendar(zoned).select(*HISTORY_COLUMNS, *extra)


def consolidate(typed_lines: DataFrame, history_df: DataFrame, zone_table: DataFrame, by_date: bool = False) -> DataFrame:
    """One consolidation run: typed new lines plus the existing history, merged on whole rows."""
    merged = history.merge_history_rows(history_df, typed_lines)
    return consolidate_observations(merged, zone_table, by_date)


def usable_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone table without unusable rows (unknown zone, missing park, park with two zones)."""
    good, _ = zones.validate_zones(read_table(spark, source_dir, "park_zones"))
    return good


def invalid_park_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone-table rows the consolidation cannot use: unknown IANA zone, missing park, or a park with two zones."""
    _, bad = zones.validate_zones(read_table(spark, source_dir, "park_zones"))
    return bad


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    ensure_utc(spark)
    return (
        read_table(spark, source_dir, "ride_polls"),
        read_table(spark, source_dir, "wait_history"),
        usable_zones(spark, source_dir),
    )


# ---- reports ---------------------------------------------------------------------

def typed_poll_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed collector lines with their file and line number; unparseable update times dropped."""
    ensure_utc(spark)
    raw = read_table(spark, source_dir, "ride_polls")
    return cleaning.type_poll_lines(raw).select("source_file", "line_no", *OBSERVATION_COLUMNS)


def consolidate_wait_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The consolidated history: new collector lines merged into ``wait_history``."""
    raw, hist, zone_table = _inputs(spark, source_dir)
    return consolidate(cleaning.type_poll_lines(raw), hist, zone_table)


def write_consolidated(df: DataFrame, path: str) -> None:
    """Replace the history at ``path``, partitioned by the UTC date of ``last_update``.

    ``df`` is the complete history, so dates without rows go. Rows that were
    gathered by date while they were consolidated are not gathered again.
    """
    if UTC_DATE in df.columns:
        df.write.mode("overwrite").partitionBy(UTC_DATE).parquet(path)
    else:
        write_partitioned(_with_utc_date(df), path, [UTC_DATE], "overwrite")


def store_consolidated(spark: SparkSession, source_dir: str, path: str) -> None:
    """Merge the new collector lines into ``wait_history`` and write the result to ``path``."""
    raw, hist, zone_table = _inputs(spark, source_dir)
    write_consolidated(consolidate(cleaning.type_poll_lines(raw), hist, zone_table, by_date=True), path)


def read_landed_lines(spark: SparkSession, source_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Untyped collector lines: the ``ride_polls`` table, or every CSV file under ``csv_dir``."""
    return read_collector_csv(spark, csv_dir, recursive=True) if csv_dir else read_table(spark, source_dir, "ride_polls")


def type_collected(rows: DataFrame) -> DataFrame:
    """Typed observations from what the collection job wrote, as typing its CSV lines would give them."""
    typed = rows.withColumns({
        "last_update": instant_from_text("last_update"),
        "is_open": F.coalesce("is_open", F.lit(True)),
        **{c: F.coalesce(c, F.lit(0).cast("long")) for c in cleaning.NUMBER_COLUMNS},
    })
    return cleaning.drop_bad_timestamps(typed).select(*OBSERVATION_COLUMNS)


def run_consolidation(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    reports_path: str,
    csv_dir: str | None = None,
    collected_dir: str | None = None,
) -> None:
    """The daily job: fold newly landed lines into the history and write the audit reports.

    New lines are the ``ride_polls`` table of ``source_dir`` or the CSV files
    under ``csv_dir``, and the rows that the collection job wrote to
    ``collected_dir``. The first run starts from the table at ``table_path`` and
    from ``wait_history``, as far as there are any; later ones continue from
    the observations kept beside the table, and rewrite only the UTC dates with
    new rows, or all if the zone table changed. Lines seen before change nothing.
    ``reports_path`` gets the quarantined files, the parks without a zone, the
    unusable zone rows and the stage counts. Input files are only read.
    """
    ensure_utc(spark)
    raw = read_landed_lines(spark, source_dir, csv_dir)
    typed = cleaning.type_poll_lines(raw).select(*OBSERVATION_COLUMNS)
    if collected_dir:
        typed = typed.unionByName(type_collected(spark.read.parquet(collected_dir)))
    zone_table = usable_zones(spark, source_dir)
    store = f"{table_path.rstrip('/')}_observations"
    seed_history(spark, store, table_path, read_optional_table(spark, table_path_of(source_dir, "wait_history"), WAIT_HISTORY), zone_table)
    touched = fold_observations(spark, store, table_path, zone_table, typed)
    reports = {
        "quarantined_files": quarantined_files(raw).filter("quarantined"),
        "unmapped_parks": unmapped_rows(typed, read_table(spark, source_dir, "park_zones")),
        "invalid_zones": invalid_park_zones(spark, source_dir),
        "stage_counts": stage_counts(raw, _read_store(spark, store, touched), zone_table),
    }
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{reports_path.rstrip('/')}/{name}")


def raw_to_park_wait_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship end to end: consolidate new lines, clean, mean and longest wait per park.

    The five columns that the analysis needs are checkpointed: it reads them
    three times, and the consolidation is the expensive part.
    """
    checkpoint_root(spark)
    needed = ["park_name", "ride_name", "local_date", "is_open", "wait_time"]
    consolidated = consolidate_wait_history(spark, source_dir).select(*needed).checkpoint()
    return wait_stats(clean_dataset(consolidated), ["park_name"])


def consolidation_stage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts before and after each consolidation stage."""
    raw, hist, zone_table = _inputs(spark, source_dir)
    return stage_counts(raw, history.merge_history_rows(hist, cleaning.type_poll_lines(raw)), zone_table)


def stage_counts(raw: DataFrame, merged: DataFrame, zone_table: DataFrame) -> DataFrame:
    """Rows after each stage, from the raw lines and the observations they were merged into.

    Two aggregates cover all six stages: one over the raw lines, one over the
    merged rows with a flag per later stage.
    """
    parsed = instant_from_text(null_marker("last_update"))
    raw_counts = raw.agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count(F.when(parsed.isNotNull(), F.lit(1))).alias("typed"),
    )
    snapshots = cleaning.open_snapshot_keys(merged).withColumn("_snapshot_ok", F.lit(True))
    snapshot_ok = F.coalesce(F.col("_snapshot_ok"), F.lit(False))
    land_ok = ~F.coalesce(F.col("land_name").endswith(F.lit("(Closed)")), F.lit(False))
    z = zone_table.select(F.col("park_name").alias("_zone_park"), "timezone")
    flagged = (
        merged.join(snapshots, ["last_update", "park_name"], "left")
        .join(z, F.lower(F.col("park_name")) == z["_zone_park"], "left")
    )
    later = flagged.agg(
        F.count(F.lit(1)).alias("merged"),
        F.count(F.when(snapshot_ok, F.lit(1))).alias("open_snapshots"),
        F.count(F.when(snapshot_ok & land_ok, F.lit(1))).alias("open_lands"),
        F.count(F.when(snapshot_ok & land_ok & F.col("timezone").isNotNull(), F.lit(1))).alias("zoned"),
    )

    def stages(df: DataFrame, names: list[tuple[int, str]]) -> DataFrame:
        rows = F.array(*[F.struct(F.lit(n).cast("int").alias("stage_no"), F.lit(s).alias("stage"),
                                  F.col(s).alias("n_rows")) for n, s in names])
        return df.select(F.inline(rows))

    return stages(raw_counts, [(1, "raw_lines"), (2, "typed")]).unionByName(
        stages(later, [(3, "merged"), (4, "open_snapshots"), (5, "open_lands"), (6, "zoned")])
    )


def poll_file_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed file: lines, repeated headers, unusable lines, and whether to quarantine it.

    A file is quarantined when no line carries a park or no line has a usable
    update time; such files contribute nothing to the consolidation. Input
    files are only read.
    """
    ensure_utc(spark)
    return quarantined_files(read_table(spark, source_dir, "ride_polls"))


def quarantined_files(raw: DataFrame) -> DataFrame:
    """The same for any collector lines with their ``source_file``."""
    text = F.col("last_update")
    header = F.coalesce(text == F.lit(HEADER_TEXT), F.lit(False))
    parsed = instant_from_text(null_marker("last_update")).isNotNull()
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(header, F.lit(1))).alias("header_lines"),
        F.count(F.when(~header & ~parsed, F.lit(1))).alias("bad_time_lines"),
        (F.count("park_name") == 0).alias("missing_park"),
        F.count(F.when(parsed, F.lit(1))).alias("_usable"),
    )
    return per_file.withColumn("quarantined", F.col("missing_park") | (F.col("_usable") == 0)).drop("_usable")


def unmapped_park_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Polled park spellings without a time zone, with their usable row counts and time span."""
    return unmapped_rows(typed_poll_rows(spark, source_dir), read_table(spark, source_dir, "park_zones"))


def unmapped_rows(typed: DataFrame, zone_table: DataFrame) -> DataFrame:
    """The same for any typed observations."""
    missing = zones.unmapped_parks(typed.filter(F.col("park_name").isNotNull()), zone_table)
    return missing.groupBy("park_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("last_update").alias("first_update"),
        F.max("last_update").alias("last_update_max"),
    )


def stale_readings(spark: SparkSession, source_dir: str, max_age_days: int = 1) -> DataFrame:
    """Per park and poll date: usable lines, lines whose reading is older than the poll, and the oldest.

    A reading is stale when its update date (UTC) is more than ``max_age_days``
    before the poll date in its file name: the API kept returning an old value.
    Only lines with a park and a parseable update time count.
    """
    typed = typed_poll_rows(spark, source_dir).filter(F.col("park_name").isNotNull())
    dated = typed.withColumn("poll_date", poll_date_of_file()).filter(F.col("poll_date").isNotNull())
    age = F.datediff(F.col("poll_date"), F.to_date("last_update"))
    return dated.groupBy("park_name", "poll_date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(age > max_age_days, F.lit(1))).alias("stale_lines"),
        F.min("last_update").alias("oldest_update"),
    )


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw column: type, non-NULL count and count of the ``N/A`` marker."""
    return profiling.column_profile(read_table(spark, source_dir, "ride_polls"))


def conflicting_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """History keys (land, ride, update time) that carry more than one distinct reading."""
    ensure_utc(spark)
    rows = read_table(spark, source_dir, "wait_history").select(*OBSERVATION_COLUMNS)
    # Gathered by key first, so that nothing moves twice; with more rows there are more tasks, not larger ones.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // ROWS_A_TASK + 1)
    readings = rows.repartition(tasks, *history.HISTORY_KEY).distinct()
    return (
        readings.groupBy(*history.HISTORY_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.min("wait_time").alias("min_wait"),
            F.max("wait_time").alias("max_wait"),
            F.array_sort(F.collect_set("park_name")).alias("parks"),
        )
        .filter(F.col("n_readings") >= 2)
    )


def keyed_history_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earlier weekly job: first raw line per (land, ride, update time) text key, untyped.

    Repeated header lines are dropped; ``N/A`` stays text; the first line is the
    smallest file name, then line number.
    """
    raw = read_table(spark, source_dir, "ride_polls")
    lines = raw.filter(~F.coalesce(F.col("last_update") == F.lit(HEADER_TEXT), F.lit(False)))
    return history.keep_first(lines, history.HISTORY_KEY, ["source_file", "line_no"])


def append_keyed_history(typed_lines: DataFrame, keyed_path: str) -> int:
    """Append to the keyed history at ``keyed_path`` the lines whose key it lacks.

    The existing row of a key always wins; of new lines the first by file
    name and line number is kept. Appending the same lines again adds
    nothing. Returns the number of rows appended.
    """
    spark = typed_lines.sparkSession
    checkpoint_root(spark)
    lines = _with_utc_date(typed_lines.select(*TYPED_POLL.names))
    dates = [r[0] for r in lines.select(UTC_DATE).distinct().collect()]
    dated = T.StructType([*TYPED_POLL.fields, T.StructField(UTC_DATE, T.DateType())])
    existing = read_optional_table(spark, keyed_path, dated).filter(F.col(UTC_DATE).isin(dates))
    new = history.merge_history_keyed(existing, lines).checkpoint(eager=True)
    n = new.count()
    if n:
        write_partitioned(new, keyed_path, [UTC_DATE])
    return n


def merge_history_keyed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed new lines to append to the history: keys already present are skipped, first line per key wins."""
    ensure_utc(spark)
    new = typed_poll_rows(spark, source_dir)
    hist = read_table(spark, source_dir, "wait_history")
    return history.merge_history_keyed(hist, new)


# ---- incremental consolidation -----------------------------------------------------

def _with_utc_date(df: DataFrame) -> DataFrame:
    return df.withColumn(UTC_DATE, F.to_date("last_update"))


def _read_store(spark: SparkSession, store_path: str, dates: list | None = None) -> DataFrame:
    """Stored observations, of some UTC dates only if given; none if nothing was stored yet."""
    store = read_optional_table(spark, store_path, STORE_SCHEMA)
    return store if dates is None else store.filter(F.col(UTC_DATE).isin(dates))


def _gather(dated: DataFrame, rows_of_date: dict) -> DataFrame:
    """Rows moved to where their date is gathered, once for all that follows.

    Removing copies, judging snapshots and writing by date need no further
    shuffle. Dates with very many rows are cut into parts.
    """
    spark = dated.sparkSession
    large = [F.lit(x) for d, n in rows_of_date.items() if n > ROWS_A_TASK for x in (d, n // ROWS_A_TASK + 1)]
    parts = F.coalesce(F.create_map(*large)[F.col(UTC_DATE)], F.lit(1)) if large else F.lit(1)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), sum(rows_of_date.values()) // ROWS_A_TASK + 1)
    return dated.withColumn(DATE_PART, F.pmod(F.xxhash64("last_update", "park_name"), parts)).repartition(tasks, UTC_DATE, DATE_PART)


def _rows_of_date(dated: DataFrame) -> dict:
    return dict(dated.groupBy(UTC_DATE).count().collect())


def _merge_with_store(spark: SparkSession, store_path: str, observations: DataFrame, also: set = frozenset()) -> DataFrame:
    """Stored and given observations, each once and gathered by date; ``is_new`` tells those that the store lacks.

    Only the dates of the given ones, and those in ``also``, are read from the
    store. Rows are compared whole, NULLs equal.
    """
    batch = _with_utc_date(observations.select(*OBSERVATION_COLUMNS).filter(F.col("last_update").isNotNull()))
    rows_of_date = _rows_of_date(batch)
    stored = _read_store(spark, store_path, sorted(also.union(rows_of_date)))
    for date, n in _rows_of_date(stored).items():
        rows_of_date[date] = rows_of_date.get(date, 0) + n
    both = stored.withColumn("is_new", F.lit(False)).unionByName(batch.withColumn("is_new", F.lit(True)))
    return _gather(both, rows_of_date).groupBy(*STORE_SCHEMA.names, DATE_PART).agg(F.min("is_new").alias("is_new"))


def _append_gathered(gathered: DataFrame, store_path: str) -> None:
    gathered.select(*STORE_SCHEMA.names).write.mode("append").partitionBy(UTC_DATE).parquet(store_path)


def append_observations(spark: SparkSession, store_path: str, observations: DataFrame) -> None:
    """Append the typed observations that the store lacks, so a repeated batch appends nothing."""
    _append_gathered(_merge_with_store(spark, store_path, observations).filter("is_new"), store_path)


def fold_observations(spark: SparkSession, store_path: str, table_path: str, zone_table: DataFrame, observations: DataFrame) -> list:
    """Add typed observations to the store and rebuild the table's dates that got new rows; return those dates.

    A journal beside the store counts two steps for each date, one before
    anything is written and one after the table and the store have its rows. A
    date at an odd count belongs to a run that was interrupted, and is rebuilt
    as well. The store is written last: until then the rows count as new.
    """
    journal = f"{store_path}_journal"
    entry = T.StructType([T.StructField(UTC_DATE, T.DateType()), T.StructField("step", T.LongType())])
    steps = dict(read_optional_table(spark, journal, entry).groupBy(UTC_DATE).agg(F.max("step")).collect())
    unfinished = {d for d, step in steps.items() if step % 2}

    def advance(dates: list) -> None:
        rows = [(d, steps.get(d, 0) + 1) for d in dates]
        steps.update(rows)
        spark.createDataFrame(rows, entry).coalesce(1).write.mode("append").parquet(journal)

    merged = _merge_with_store(spark, store_path, observations, unfinished).persist()
    try:
        found = {r[0] for r in merged.filter("is_new").select(UTC_DATE).distinct().collect()}
        if new := sorted(found - unfinished):
            advance(new)
        due = sorted(found | unfinished)
        if due:
            rebuild_consolidated(spark, store_path, table_path, zone_table, due, merged)
        if found:
            _append_gathered(merged.filter("is_new"), store_path)
        if due:
            advance(due)
    finally:
        merged.unpersist()
    return due


def rebuild_consolidated(spark: SparkSession, store_path: str, table_path: str, zone_table: DataFrame,
                         dates: list | None = None, gathered: DataFrame | None = None) -> None:
    """Recompute the consolidated table for ``dates`` (all dates when None), from the store or from rows ``gathered`` by date.

    A date that has no rows any more keeps one blank row, which
    :func:`read_consolidated` leaves out: a partition can be replaced but not
    removed.
    """
    if gathered is None:
        stored = _read_store(spark, store_path, dates)
        gathered = _gather(stored, _rows_of_date(stored))
    elif dates is not None:
        gathered = gathered.filter(F.col(UTC_DATE).isin(dates))
    open_lands = cleaning.drop_closed_lands(cleaning.drop_closed_gathered_snapshots(gathered, (UTC_DATE, DATE_PART, "last_update", "park_name")))
    # A row for each park, so it goes to where the dates are gathered.
    zoned = zones.attach_timezone(open_lands, F.broadcast(zone_table))
    rebuilt = zones.add_local_calendar(zoned).select(*HISTORY_COLUMNS, UTC_DATE)
    if dates is None:
        write_consolidated(rebuilt, table_path)
    elif dates:
        left = {r[0] for r in zoned.select(UTC_DATE).distinct().collect()}
        if blank := [(d,) for d in dates if d not in left]:
            rebuilt = rebuilt.unionByName(spark.createDataFrame(blank, f"{UTC_DATE} date").coalesce(1), allowMissingColumns=True)
        rebuilt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(UTC_DATE).parquet(table_path)


def seed_history(spark: SparkSession, store_path: str, table_path: str, history_df: DataFrame, zone_table: DataFrame) -> None:
    """Start the store from an earlier history and from the table if there is one, once; rebuild the table when the zones changed.

    A marker beside the store, written last, tells that this is done and for
    which zones. A start that was interrupted is repeated, which changes
    nothing that was finished.
    """
    marker = f"{store_path}_seeded"
    zones_now = zone_table.agg(F.count(F.lit(1)).alias("parks"), F.coalesce(F.sum(F.xxhash64("park_name", "timezone") % (1 << 32)), F.lit(0)).alias("digest")).first()
    seeded = read_optional_table(spark, marker, T.StructType([T.StructField(c, T.LongType()) for c in ("parks", "digest")])).first()
    if seeded == zones_now:
        return
    rebuilt = False
    if seeded is None:
        # A table written before there was a store holds history as well.
        earlier, has_table = history_df.select(*OBSERVATION_COLUMNS), table_exists(spark, table_path)
        if has_table:
            earlier = earlier.unionByName(read_consolidated(spark, table_path).select(*OBSERVATION_COLUMNS))
        if table_exists(spark, store_path):
            append_observations(spark, store_path, earlier)
        else:
            dated = _with_utc_date(earlier.filter(F.col("last_update").isNotNull()))
            gathered = _gather(dated, _rows_of_date(dated)).dropDuplicates().persist()
            try:
                _append_gathered(gathered, store_path)
                if not has_table:
                    rebuild_consolidated(spark, store_path, table_path, zone_table, None, gathered)
            finally:
                gathered.unpersist()
            rebuilt = not has_table
    if not rebuilt:
        rebuild_consolidated(spark, store_path, table_path, zone_table)
    spark.createDataFrame([tuple(zones_now)], "parks long, digest long").write.mode("overwrite").parquet(marker)


def read_consolidated(spark: SparkSession, table_path: str, dates: list | None = None) -> DataFrame:
    """The consolidated table written by the incremental jobs, in history column order; of some UTC dates only if given."""
    table = read_optional_table(spark, table_path, TABLE_SCHEMA).filter("last_update IS NOT NULL")
    return (table if dates is None else table.filter(F.col(UTC_DATE).isin(dates))).select(*HISTORY_COLUMNS)


def poll_date_of_file(source_file: str = "source_file"):
    """Poll date (UTC) from a collector file name ``..._<yyyyMMdd>.csv``."""
    digits = F.regexp_extract(F.col(source_file), r"_([0-9]{8})\.csv$", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def replay_daily(
    spark: SparkSession,
    raw_lines: DataFrame,
    history_df: DataFrame,
    zone_table: DataFrame,
    work_dir: str,
) -> DataFrame:
    """Run the consolidation once per poll date, each run feeding the next.

    The typed lines are written once, partitioned by poll date, and each run
    reads its own. Progress is recorded per date in ``work_dir/progress``; a
    restarted replay skips the dates already done, and re-running a date
    changes nothing. Only lists of dates reach the driver. Returns
    ``(poll_date, rows_after)``.
    """
    store, table, progress, landed = (f"{work_dir}/{x}" for x in ("observations", "consolidated", "progress", "lines"))
    seed_history(spark, store, table, history_df, zone_table)
    recorded = T.StructType([T.StructField("poll_date", T.DateType()), T.StructField("rows_after", T.LongType())])
    done = {r.poll_date for r in read_optional_table(spark, progress, recorded).collect()}
    dated = raw_lines.withColumn("poll_date", poll_date_of_file())
    poll_dates = sorted((r[0] for r in dated.select("poll_date").distinct().collect()), key=lambda d: (d is None, d))
    left = [day for day in poll_dates if day not in done]
    if left:
        typed = cleaning.type_poll_lines(dated).select(*OBSERVATION_COLUMNS, "poll_date")
        write_partitioned(typed, landed, ["poll_date"], "overwrite")
    lines = read_optional_table(spark, landed, T.StructType([*STORE_SCHEMA.fields[:-1], recorded["poll_date"]]))
    rows = read_consolidated(spark, table).count() if left else 0
    for day in left:
        batch = lines.filter(F.col("poll_date").eqNullSafe(F.lit(day)))
        touched = [r[0] for r in batch.select(F.to_date("last_update")).distinct().collect()]
        rows_of = lambda: read_optional_table(spark, table, TABLE_SCHEMA).filter(F.col(UTC_DATE).isin(touched) & F.col("last_update").isNotNull()).count()
        before = rows_of()
        fold_observations(spark, store, table, zone_table, batch)
        rows += rows_of() - before
        spark.createDataFrame([(day, rows)], recorded).write.mode("append").parquet(progress)
    return read_optional_table(spark, progress, recorded)


def daily_replay_consolidation(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Replay the daily consolidation one poll date at a time; rows in the table after each date."""
    raw, hist, zone_table = _inputs(spark, source_dir)
    work_dir = work_dir or new_work_dir(spark, "daily-replay")
    return replay_daily(spark, raw, hist, zone_table, work_dir)
