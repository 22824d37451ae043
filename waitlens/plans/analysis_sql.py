"""Reference SQL (DuckDB dialect) for the analysis reports.

Each constant is an independent statement of what one report returns, written
directly from the report's definition over a view named ``wait_history``.
The tests run them with DuckDB and compare with the Spark jobs. They are
deliberately naive (correlated ``NOT EXISTS``, one pass per statistic): they
state the result, not a plan.
"""

from waitlens.plans.dimensions_sql import HOLIDAY_LONG_TABLE_SQL

CLOSED = "coalesce(NOT is_open AND wait_time = 0, false)"
WEEKDAY_ORDER = "list_position(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'], local_weekday)"


def trimmed_cte(source: str = "wait_history") -> str:
    """Rows of ``source`` without its first and last local date (all parks together)."""
    return f"""trimmed AS (
  SELECT * FROM {source}
  WHERE local_date > (SELECT min(local_date) FROM {source})
    AND local_date < (SELECT max(local_date) FROM {source}))"""


TRIMMED_CTE = trimmed_cte()

COUNTS_CTE = f"""counts AS (
  SELECT ride_name, local_date, park_name,
         count(CASE WHEN {CLOSED} THEN ride_name END) AS closed_count,
         count(ride_name) AS total_count
  FROM trimmed GROUP BY ride_name, local_date, park_name)"""

NEVER_OPEN_CTE = f"""never_open AS (
  SELECT DISTINCT t.ride_name, t.park_name FROM trimmed t
  WHERE t.ride_name IS NOT NULL AND {CLOSED}
    AND NOT EXISTS (SELECT 1 FROM trimmed o
                    WHERE o.ride_name = t.ride_name AND NOT coalesce(NOT o.is_open AND o.wait_time = 0, false)))"""


def clean_cte(source: str = "wait_history") -> str:
    """The clean dataset of ``source`` as CTEs ``trimmed``, ``counts``, ``never_open`` and ``clean``."""
    return f"""{trimmed_cte(source)},
{COUNTS_CTE},
{NEVER_OPEN_CTE},
clean AS (
  SELECT t.* FROM trimmed t
  WHERE NOT EXISTS (SELECT 1 FROM counts c
                    WHERE c.ride_name = t.ride_name AND c.local_date = t.local_date
                      AND c.park_name = t.park_name AND c.closed_count = c.total_count)
    AND NOT EXISTS (SELECT 1 FROM never_open n
                    WHERE n.ride_name = t.ride_name AND n.park_name = t.park_name))"""


CLEAN_CTE = clean_cte()

DATA_DATE_RANGE_SQL = """
SELECT min(local_date) AS min_local_date, max(local_date) AS max_local_date,
       min(last_update) AS min_last_update, max(last_update) AS max_last_update
FROM wait_history"""

TRIMMED_SHARE_SQL = f"""
WITH {TRIMMED_CTE}
SELECT b.n AS rows_before, a.n AS rows_after,
       CASE WHEN b.n = 0 THEN NULL ELSE (b.n - a.n)::DOUBLE / b.n * 100 END AS pct_removed
FROM (SELECT count(*) AS n FROM wait_history) b, (SELECT count(*) AS n FROM trimmed) a"""

DESCRIBE_WAITS_SQL = f"""
WITH {TRIMMED_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS n, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM trimmed"
    for c in ["land_id", "ride_id", "wait_time", "local_hour", "local_minute", "local_day_of_week"]
)

DAYS_STUDIED_SQL = f"""
WITH {TRIMMED_CTE}
SELECT count(DISTINCT local_date) AS n_days FROM trimmed"""

PARKS_PRESENT_SQL = f"""
WITH {TRIMMED_CTE}
SELECT DISTINCT park_name FROM trimmed"""

OPEN_FLAG_COUNTS_SQL = f"""
WITH {TRIMMED_CTE}
SELECT is_open, count(*) AS n_rows FROM trimmed GROUP BY is_open"""

RIDE_DAY_CLOSURE_COUNTS_SQL = f"""
WITH {TRIMMED_CTE}, {COUNTS_CTE}
SELECT * FROM counts"""

CLOSED_ALL_DAY_RIDES_SQL = f"""
WITH {TRIMMED_CTE}, {COUNTS_CTE}
SELECT * FROM counts WHERE ride_name IS NOT NULL AND closed_count = total_count"""

NEVER_OPEN_RIDES_SQL = f"""
WITH {TRIMMED_CTE}, {NEVER_OPEN_CTE}
SELECT ride_name, park_name FROM never_open"""

CLOSED_RIDES_BY_PARK_SQL = f"""
WITH {TRIMMED_CTE}, {NEVER_OPEN_CTE}
SELECT park_name, list_sort(list(DISTINCT ride_name)) AS closed_rides FROM never_open GROUP BY park_name"""

BUILD_CLEAN_DATASET_SQL = f"""
WITH {CLEAN_CTE}
SELECT land_id, land_name, ride_id, ride_name, is_open, wait_time, last_update, park_name, timezone,
       local_time, local_date, local_hour, local_minute, local_day_of_week, local_weekday
FROM clean"""

PARK_HOUR_CLOSURE_SQL = f"""
WITH {CLEAN_CTE}
SELECT park_name, local_date, local_hour, count(ride_name) AS total_rides,
       count(CASE WHEN {CLOSED} THEN ride_name END) AS closed_rides
FROM clean GROUP BY park_name, local_date, local_hour"""

PARK_CLOSED_HOURS_SQL = f"""
WITH {CLEAN_CTE}
SELECT park_name, local_date, local_hour FROM clean
GROUP BY park_name, local_date, local_hour
HAVING count(ride_name) = count(CASE WHEN {CLOSED} THEN ride_name END)"""

RIDE_CLOSURE_SHARE_SQL = f"""
WITH {TRIMMED_CTE}
SELECT park_name, ride_name, count(*) AS n_obs, count(*) FILTER (WHERE {CLOSED}) AS closed_obs,
       (count(*) FILTER (WHERE {CLOSED}))::DOUBLE / count(*) AS closed_share
FROM trimmed WHERE ride_name IS NOT NULL GROUP BY park_name, ride_name"""

DAILY_CLOSURE_CALENDAR_SQL = f"""
WITH {TRIMMED_CTE}, {COUNTS_CTE}
SELECT p.park_name, p.local_date,
       (SELECT count(DISTINCT ride_name) FROM trimmed t
        WHERE t.park_name = p.park_name AND t.local_date = p.local_date) AS rides_seen,
       (SELECT count(*) FROM counts c WHERE c.park_name = p.park_name AND c.local_date = p.local_date
          AND c.ride_name IS NOT NULL AND c.closed_count = c.total_count) AS rides_closed_all_day
FROM (SELECT DISTINCT park_name, local_date FROM trimmed) p"""


def _stats(keys: str, with_max: bool = True) -> str:
    measures = "avg(wait_time) AS avg_wait_time" + (", max(wait_time) AS max_wait_time" if with_max else "")
    return f"SELECT {keys}, {measures} FROM clean GROUP BY {keys}"


PARK_WAIT_STATS_SQL = f"WITH {CLEAN_CTE}\n{_stats('park_name')}"
PARK_WEEKDAY_WAIT_STATS_SQL = f"WITH {CLEAN_CTE}\n{_stats('park_name, local_weekday')}"
RIDE_WAIT_STATS_SQL = f"WITH {CLEAN_CTE}\n{_stats('park_name, ride_name')}"
RIDE_WEEKDAY_WAIT_STATS_SQL = f"WITH {CLEAN_CTE}\n{_stats('park_name, ride_name, local_weekday')}"
PARK_DAILY_AVG_WAIT_SQL = f"WITH {CLEAN_CTE}\n{_stats('park_name, local_date', with_max=False)}"
PARK_HOUR_WAIT_STATS_SQL = f"WITH {CLEAN_CTE}\n{_stats('park_name, local_hour')}"
RIDE_HOUR_WAIT_STATS_SQL = f"WITH {CLEAN_CTE}\n{_stats('park_name, ride_name, local_hour')}"

PARK_PEAK_WEEKDAY_AVG_SQL = f"""
WITH {CLEAN_CTE}, s AS ({_stats('park_name, local_weekday')})
SELECT park_name, local_weekday, avg_wait_time, max_wait_time FROM s
QUALIFY row_number() OVER (PARTITION BY park_name ORDER BY avg_wait_time DESC, {WEEKDAY_ORDER}) = 1"""

PARK_PEAK_WEEKDAY_MAX_SQL = f"""
WITH {CLEAN_CTE}, s AS ({_stats('park_name, local_weekday')})
SELECT park_name, local_weekday, avg_wait_time, max_wait_time FROM s
QUALIFY row_number() OVER (PARTITION BY park_name ORDER BY max_wait_time DESC, {WEEKDAY_ORDER}) = 1"""

RIDE_PEAK_WEEKDAY_AVG_SQL = f"""
WITH {CLEAN_CTE}, s AS ({_stats('park_name, ride_name, local_weekday')})
SELECT park_name, ride_name, local_weekday, avg_wait_time FROM s
QUALIFY row_number() OVER (PARTITION BY park_name, ride_name ORDER BY avg_wait_time DESC, {WEEKDAY_ORDER}) = 1"""

RIDE_PEAK_WEEKDAY_MAX_SQL = f"""
WITH {CLEAN_CTE}, s AS ({_stats('park_name, ride_name, local_weekday')})
SELECT park_name, ride_name, local_weekday, max_wait_time FROM s
QUALIFY row_number() OVER (PARTITION BY park_name, ride_name ORDER BY max_wait_time DESC, {WEEKDAY_ORDER}) = 1"""

PARK_PEAK_DATE_SQL = f"""
WITH {CLEAN_CTE}, s AS ({_stats('park_name, local_date', with_max=False)})
SELECT park_name, local_date, avg_wait_time FROM s
QUALIFY row_number() OVER (PARTITION BY park_name ORDER BY avg_wait_time DESC, local_date) = 1"""

PARK_PEAK_HOUR_AVG_SQL = f"""
WITH {CLEAN_CTE}, s AS ({_stats('park_name, local_hour')})
SELECT park_name, local_hour, avg_wait_time FROM s
QUALIFY row_number() OVER (PARTITION BY park_name ORDER BY avg_wait_time DESC, local_hour) = 1"""

PARK_PEAK_HOUR_MAX_SQL = f"""
WITH {CLEAN_CTE}, s AS ({_stats('park_name, local_hour')})
SELECT park_name, local_hour, max_wait_time FROM s
QUALIFY row_number() OVER (PARTITION BY park_name ORDER BY max_wait_time DESC, local_hour) = 1"""

RIDE_PEAK_HOUR_AVG_SQL = f"""
WITH {CLEAN_CTE}, s AS ({_stats('park_name, ride_name, local_hour')})
SELECT park_name, ride_name, local_hour, avg_wait_time FROM s
QUALIFY row_number() OVER (PARTITION BY ride_name ORDER BY avg_wait_time DESC, park_name, local_hour) = 1"""

RIDE_PEAK_HOUR_MAX_SQL = f"""
WITH {CLEAN_CTE}, s AS ({_stats('park_name, ride_name, local_hour')})
SELECT park_name, ride_name, local_hour, max_wait_time FROM s
QUALIFY row_number() OVER (PARTITION BY ride_name ORDER BY max_wait_time DESC, park_name, local_hour) = 1"""

WEEKDAY_MEAN_PEAK_AVG_SQL = f"""
WITH {CLEAN_CTE}, s AS ({_stats('park_name, ride_name, local_weekday')}),
peak AS (SELECT * FROM s
  QUALIFY row_number() OVER (PARTITION BY park_name, ride_name ORDER BY avg_wait_time DESC, {WEEKDAY_ORDER}) = 1)
SELECT park_name, local_weekday, avg(avg_wait_time) AS avg_wait_time FROM peak GROUP BY park_name, local_weekday"""

WEEKDAY_MEAN_PEAK_MAX_SQL = f"""
WITH {CLEAN_CTE}, s AS ({_stats('park_name, ride_name, local_weekday')}),
peak AS (SELECT * FROM s
  QUALIFY row_number() OVER (PARTITION BY park_name, ride_name ORDER BY max_wait_time DESC, {WEEKDAY_ORDER}) = 1)
SELECT park_name, local_weekday, avg(max_wait_time) AS max_wait_time FROM peak GROUP BY park_name, local_weekday"""

PARK_LOWEST_AVG_SQL = f"""
WITH {CLEAN_CTE}, s AS ({_stats('park_name')})
SELECT * FROM s ORDER BY avg_wait_time ASC, park_name ASC LIMIT 1"""

PARK_HIGHEST_AVG_SQL = f"""
WITH {CLEAN_CTE}, s AS ({_stats('park_name')})
SELECT * FROM s ORDER BY avg_wait_time DESC, park_name ASC LIMIT 1"""

PARK_HIGHEST_MAX_SQL = f"""
WITH {CLEAN_CTE}, s AS ({_stats('park_name')})
SELECT * FROM s ORDER BY max_wait_time DESC, park_name ASC LIMIT 1"""

RIDE_HIGHEST_AVG_SQL = f"""
WITH {CLEAN_CTE}, s AS ({_stats('park_name, ride_name')})
SELECT * FROM s ORDER BY avg_wait_time DESC, park_name ASC NULLS LAST, ride_name ASC NULLS LAST LIMIT 1"""

RIDE_HIGHEST_MAX_SQL = f"""
WITH {CLEAN_CTE}, s AS ({_stats('park_name, ride_name')})
SELECT * FROM s ORDER BY max_wait_time DESC, park_name ASC NULLS LAST, ride_name ASC NULLS LAST LIMIT 1"""

TOP_RIDES_BY_AVG_WAIT_SQL = f"""
WITH {CLEAN_CTE}, s AS ({_stats('park_name, ride_name')})
SELECT CAST(row_number() OVER (ORDER BY avg_wait_time DESC, park_name ASC NULLS LAST, ride_name ASC NULLS LAST) AS INTEGER)
         AS position, park_name, ride_name, avg_wait_time, max_wait_time
FROM s ORDER BY position LIMIT 20"""

TOP_RIDE_PEAK_HOURS_SQL = f"""
WITH {CLEAN_CTE}, s AS ({_stats('park_name, ride_name, local_hour')}),
peak AS (SELECT park_name, ride_name, local_hour, max_wait_time FROM s
  QUALIFY row_number() OVER (PARTITION BY ride_name ORDER BY max_wait_time DESC, park_name, local_hour) = 1)
SELECT CAST(row_number() OVER (ORDER BY max_wait_time DESC, ride_name ASC NULLS LAST, park_name ASC NULLS LAST,
                                local_hour ASC NULLS LAST) AS INTEGER) AS position,
       park_name, ride_name, local_hour, max_wait_time
FROM peak ORDER BY position LIMIT 20"""

PARK_WAIT_SUMMARY_SQL = f"""
WITH {CLEAN_CTE},
s AS ({_stats('park_name')}),
w AS (SELECT park_name, local_weekday FROM ({_stats('park_name, local_weekday')})
  QUALIFY row_number() OVER (PARTITION BY park_name ORDER BY avg_wait_time DESC, {WEEKDAY_ORDER}) = 1),
d AS (SELECT park_name, local_date FROM ({_stats('park_name, local_date', with_max=False)})
  QUALIFY row_number() OVER (PARTITION BY park_name ORDER BY avg_wait_time DESC, local_date) = 1),
h AS (SELECT park_name, local_hour FROM ({_stats('park_name, local_hour')})
  QUALIFY row_number() OVER (PARTITION BY park_name ORDER BY avg_wait_time DESC, local_hour) = 1)
SELECT s.park_name, s.avg_wait_time, s.max_wait_time, w.local_weekday AS peak_weekday,
       d.local_date AS peak_date, h.local_hour AS peak_hour
FROM s LEFT JOIN w USING (park_name) LEFT JOIN d USING (park_name) LEFT JOIN h USING (park_name)"""

RIDE_NAME_COLLISIONS_SQL = f"""
WITH {CLEAN_CTE}
SELECT ride_name, count(DISTINCT park_name) AS n_parks, list_sort(list(DISTINCT park_name)) AS parks
FROM clean WHERE ride_name IS NOT NULL GROUP BY ride_name HAVING count(DISTINCT park_name) >= 2"""

PARK_SPELLING_VARIANTS_SQL = """
SELECT lower(park_name) AS park, local_date, list_sort(list(DISTINCT park_name)) AS spellings,
       count(*) AS n_rows
FROM wait_history GROUP BY lower(park_name), local_date HAVING count(DISTINCT park_name) >= 2"""

RIDE_OUTAGES_SQL = f"""
WITH instants AS (
  SELECT lower(park_name) AS park_name, ride_id, ride_name, local_date, last_update, bool_and({CLOSED}) AS closed
  FROM wait_history WHERE ride_name IS NOT NULL
  GROUP BY lower(park_name), ride_id, ride_name, local_date, last_update),
sides AS (
  SELECT *, max(CASE WHEN NOT closed THEN last_update END) OVER (
              PARTITION BY park_name, ride_id, ride_name, local_date ORDER BY last_update) AS open_before,
            min(CASE WHEN NOT closed THEN last_update END) OVER (
              PARTITION BY park_name, ride_id, ride_name, local_date ORDER BY last_update
              ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS open_after
  FROM instants)
SELECT park_name, ride_id, ride_name, local_date, min(last_update) AS started_at, open_after AS ended_at,
       count(*) AS n_readings, date_diff('microsecond', min(last_update), open_after) / 60e6 AS minutes
FROM sides WHERE closed AND open_before IS NOT NULL AND open_after IS NOT NULL
GROUP BY park_name, ride_id, ride_name, local_date, open_before, open_after"""


NUMBER_COLUMNS = ["land_id", "ride_id", "wait_time", "local_hour", "local_minute", "local_day_of_week"]
TEXT_COLUMNS = ["land_name", "ride_name", "park_name", "timezone", "local_weekday"]


def _described(column: str, number: bool) -> str:
    mean = f"avg({column}), stddev_samp({column})" if number else "CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)"
    return f"SELECT '{column}', count({column}), {mean}, CAST(min({column}) AS VARCHAR), CAST(max({column}) AS VARCHAR) FROM clean"


DESCRIBE_CLEAN_DATASET_SQL = f"""
WITH {CLEAN_CTE}, described("column", n, mean, stddev, min, max) AS (
{" UNION ALL ".join([_described(c, True) for c in NUMBER_COLUMNS] + [_described(c, False) for c in TEXT_COLUMNS])})
SELECT * FROM described"""

HOLIDAY_WAIT_EFFECT_SQL = f"""
WITH {CLEAN_CTE}, long_table AS ({HOLIDAY_LONG_TABLE_SQL}),
dated AS (
  SELECT DISTINCT lower(replace(park, ' ', '')) AS park_name, holiday_date, name
  FROM long_table WHERE holiday_date IS NOT NULL),
of_year AS (SELECT * REPLACE (lower(park_name) AS park_name) FROM clean WHERE year(local_date) = 2026)
SELECT d.park_name, d.holiday_date, d.name, count(*) AS n_obs, avg(r.wait_time) AS avg_wait_time,
       (SELECT avg(o.wait_time) FROM of_year o
        WHERE o.park_name = d.park_name AND o.local_weekday = dayname(d.holiday_date)
          AND NOT EXISTS (SELECT 1 FROM dated x WHERE x.park_name = o.park_name AND x.holiday_date = o.local_date)) AS usual_wait_time
FROM dated d JOIN of_year r ON r.park_name = d.park_name AND r.local_date = d.holiday_date
GROUP BY d.park_name, d.holiday_date, d.name"""

# Report name -> reference SQL.
ANALYSIS_SQL = {
    "data_date_range": DATA_DATE_RANGE_SQL,
    "trimmed_share": TRIMMED_SHARE_SQL,
    "describe_waits": DESCRIBE_WAITS_SQL,
    "days_studied": DAYS_STUDIED_SQL,
    "parks_present": PARKS_PRESENT_SQL,
    "open_flag_counts": OPEN_FLAG_COUNTS_SQL,
    "ride_day_closure_counts": RIDE_DAY_CLOSURE_COUNTS_SQL,
    "closed_all_day_rides": CLOSED_ALL_DAY_RIDES_SQL,
    "never_open_rides": NEVER_OPEN_RIDES_SQL,
    "closed_rides_by_park": CLOSED_RIDES_BY_PARK_SQL,
    "build_clean_dataset": BUILD_CLEAN_DATASET_SQL,
    "park_hour_closure": PARK_HOUR_CLOSURE_SQL,
    "park_closed_hours": PARK_CLOSED_HOURS_SQL,
    "ride_closure_share": RIDE_CLOSURE_SHARE_SQL,
    "daily_closure_calendar": DAILY_CLOSURE_CALENDAR_SQL,
    "park_wait_stats": PARK_WAIT_STATS_SQL,
    "park_weekday_wait_stats": PARK_WEEKDAY_WAIT_STATS_SQL,
    "ride_wait_stats": RIDE_WAIT_STATS_SQL,
    "ride_weekday_wait_stats": RIDE_WEEKDAY_WAIT_STATS_SQL,
    "park_daily_avg_wait": PARK_DAILY_AVG_WAIT_SQL,
    "park_hour_wait_stats": PARK_HOUR_WAIT_STATS_SQL,
    "ride_hour_wait_stats": RIDE_HOUR_WAIT_STATS_SQL,
    "park_peak_weekday_avg": PARK_PEAK_WEEKDAY_AVG_SQL,
    "park_peak_weekday_max": PARK_PEAK_WEEKDAY_MAX_SQL,
    "ride_peak_weekday_avg": RIDE_PEAK_WEEKDAY_AVG_SQL,
    "ride_peak_weekday_max": RIDE_PEAK_WEEKDAY_MAX_SQL,
    "park_peak_date": PARK_PEAK_DATE_SQL,
    "park_peak_hour_avg": PARK_PEAK_HOUR_AVG_SQL,
    "park_peak_hour_max": PARK_PEAK_HOUR_MAX_SQL,
    "ride_peak_hour_avg": RIDE_PEAK_HOUR_AVG_SQL,
    "ride_peak_hour_max": RIDE_PEAK_HOUR_MAX_SQL,
    "weekday_mean_peak_avg": WEEKDAY_MEAN_PEAK_AVG_SQL,
    "weekday_mean_peak_max": WEEKDAY_MEAN_PEAK_MAX_SQL,
    "park_lowest_avg": PARK_LOWEST_AVG_SQL,
    "park_highest_avg": PARK_HIGHEST_AVG_SQL,
    "park_highest_max": PARK_HIGHEST_MAX_SQL,
    "ride_highest_avg": RIDE_HIGHEST_AVG_SQL,
    "ride_highest_max": RIDE_HIGHEST_MAX_SQL,
    "top_rides_by_avg_wait": TOP_RIDES_BY_AVG_WAIT_SQL,
    "top_ride_peak_hours": TOP_RIDE_PEAK_HOURS_SQL,
    "park_wait_summary": PARK_WAIT_SUMMARY_SQL,
    "ride_name_collisions": RIDE_NAME_COLLISIONS_SQL,
    "park_spelling_variants": PARK_SPELLING_VARIANTS_SQL,
    "ride_outages": RIDE_OUTAGES_SQL,
    "describe_clean_dataset": DESCRIBE_CLEAN_DATASET_SQL,
    "holiday_wait_effect": HOLIDAY_WAIT_EFFECT_SQL,
}
