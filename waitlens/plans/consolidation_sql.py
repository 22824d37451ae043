"""Reference SQL (DuckDB dialect) for the consolidation jobs.

Views are named after the landed tables (``ride_polls``, ``wait_history``,
``park_zones``). Each constant states what one job returns.
"""

from waitlens.plans.analysis_sql import CLOSED, clean_cte
from waitlens.plans.dimensions_sql import COLLECT_QUEUE_OBSERVATIONS_SQL

# Update time as an instant, for the two collector layouts only.
PARSED_UPDATE = r"""CASE
  WHEN regexp_full_match(nullif(last_update, 'N/A'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})')
    OR regexp_full_match(nullif(last_update, 'N/A'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})')
  THEN try_cast(last_update AS TIMESTAMPTZ) END"""


def _number(col: str) -> str:
    return f"coalesce(try_cast(trunc(try_cast(nullif({col}, 'N/A') AS DOUBLE)) AS BIGINT), 0)"


TYPED_CTE = f"""typed AS (
  SELECT source_file, line_no,
         {_number('land_id')} AS land_id,
         nullif(land_name, 'N/A') AS land_name,
         {_number('ride_id')} AS ride_id,
         nullif(ride_name, 'N/A') AS ride_name,
         NOT coalesce(nullif(is_open, 'N/A') = 'False', false) AS is_open,
         {_number('wait_time')} AS wait_time,
         {PARSED_UPDATE} AS last_update,
         nullif(park_name, 'N/A') AS park_name
  FROM ride_polls)"""

OBS = "land_id, land_name, ride_id, ride_name, is_open, wait_time, last_update, park_name"

CONSOLIDATED_CTES = f"""{TYPED_CTE},
merged AS (
  SELECT DISTINCT * FROM (
    SELECT {OBS} FROM typed WHERE last_update IS NOT NULL
    UNION ALL
    SELECT {OBS} FROM wait_history)),
snap AS (
  SELECT * FROM merged WHERE park_name IS NOT NULL AND last_update IS NOT NULL
  QUALIFY bool_or(NOT {CLOSED}) OVER (PARTITION BY last_update, park_name)),
lands AS (
  SELECT * FROM snap WHERE NOT coalesce(suffix(land_name, '(Closed)'), false)),
consolidated AS (
  SELECT l.land_id, l.land_name, l.ride_id, l.ride_name, l.is_open, l.wait_time, l.last_update, l.park_name,
         z.timezone,
         timezone(z.timezone, l.last_update) AS local_time,
         CAST(timezone(z.timezone, l.last_update) AS DATE) AS local_date,
         CAST(hour(timezone(z.timezone, l.last_update)) AS INTEGER) AS local_hour,
         CAST(minute(timezone(z.timezone, l.last_update)) AS INTEGER) AS local_minute,
         CAST(isodow(timezone(z.timezone, l.last_update)) - 1 AS INTEGER) AS local_day_of_week,
         dayname(timezone(z.timezone, l.last_update)) AS local_weekday
  FROM lands l JOIN park_zones z ON lower(l.park_name) = z.park_name)"""

TYPED_POLL_ROWS_SQL = f"""
WITH {TYPED_CTE}
SELECT * FROM typed WHERE last_update IS NOT NULL"""

CONSOLIDATE_WAIT_HISTORY_SQL = f"""
WITH {CONSOLIDATED_CTES}
SELECT * FROM consolidated"""

RAW_TO_PARK_WAIT_STATS_SQL = f"""
WITH {CONSOLIDATED_CTES},
{clean_cte('consolidated')}
SELECT park_name, avg(wait_time) AS avg_wait_time, max(wait_time) AS max_wait_time FROM clean GROUP BY park_name"""

CONSOLIDATION_STAGE_COUNTS_SQL = f"""
WITH {CONSOLIDATED_CTES}
SELECT 1::INTEGER AS stage_no, 'raw_lines' AS stage, count(*) AS n_rows FROM ride_polls
UNION ALL SELECT 2, 'typed', count(*) FROM typed WHERE last_update IS NOT NULL
UNION ALL SELECT 3, 'merged', count(*) FROM merged
UNION ALL SELECT 4, 'open_snapshots', count(*) FROM snap
UNION ALL SELECT 5, 'open_lands', count(*) FROM lands
UNION ALL SELECT 6, 'zoned', count(*) FROM consolidated"""

POLL_FILE_QUARANTINE_SQL = f"""
WITH p AS (SELECT source_file, last_update AS text, park_name, {PARSED_UPDATE} AS ts FROM ride_polls)
SELECT source_file,
       count(*) AS n_lines,
       count(*) FILTER (WHERE text = 'last_update') AS header_lines,
       count(*) FILTER (WHERE text IS DISTINCT FROM 'last_update' AND ts IS NULL) AS bad_time_lines,
       count(park_name) = 0 AS missing_park,
       (count(park_name) = 0 OR count(ts) = 0) AS quarantined
FROM p GROUP BY source_file"""

UNMAPPED_PARK_ROWS_SQL = f"""
WITH {TYPED_CTE}
SELECT park_name, count(*) AS n_rows, min(last_update) AS first_update, max(last_update) AS last_update_max
FROM typed
WHERE last_update IS NOT NULL AND park_name IS NOT NULL
  AND lower(park_name) NOT IN (SELECT park_name FROM park_zones)
GROUP BY park_name"""

RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{t}' AS dtype, count({c}) AS non_null, "
    + (f"count(*) FILTER (WHERE {c} = 'N/A')" if t == "string" else "0::BIGINT")
    + " AS na_marker FROM ride_polls"
    for c, t in [
        ("source_file", "string"), ("line_no", "bigint"), ("land_id", "string"), ("land_name", "string"),
        ("ride_id", "string"), ("ride_name", "string"), ("is_open", "string"), ("wait_time", "string"),
        ("last_update", "string"), ("park_name", "string"),
    ]
)

CONFLICTING_READINGS_SQL = f"""
WITH r AS (SELECT DISTINCT {OBS} FROM wait_history)
SELECT land_id, ride_id, last_update, count(*) AS n_readings, min(wait_time) AS min_wait,
       max(wait_time) AS max_wait,
       list_sort(list(DISTINCT park_name) FILTER (WHERE park_name IS NOT NULL)) AS parks
FROM r GROUP BY land_id, ride_id, last_update HAVING count(*) >= 2"""

KEYED_HISTORY_APPEND_SQL = f"""
SELECT source_file, line_no, {OBS} FROM ride_polls
WHERE last_update IS DISTINCT FROM 'last_update'
QUALIFY row_number() OVER (PARTITION BY land_id, ride_id, last_update ORDER BY source_file, line_no) = 1"""

MERGE_HISTORY_KEYED_SQL = f"""
WITH {TYPED_CTE},
unseen AS (
  SELECT * FROM typed t
  WHERE t.last_update IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM wait_history h
                    WHERE h.land_id IS NOT DISTINCT FROM t.land_id AND h.ride_id IS NOT DISTINCT FROM t.ride_id
                      AND h.last_update IS NOT DISTINCT FROM t.last_update))
SELECT * FROM unseen
QUALIFY row_number() OVER (PARTITION BY land_id, ride_id, last_update ORDER BY source_file, line_no) = 1"""

STALE_READINGS_SQL = f"""
WITH {TYPED_CTE},
dated AS (
  SELECT *, CAST(try_strptime(regexp_extract(source_file, '_([0-9]{{8}})\\.csv$', 1), '%Y%m%d') AS DATE)
              AS poll_date
  FROM typed WHERE last_update IS NOT NULL AND park_name IS NOT NULL)
SELECT park_name, poll_date, count(*) AS n_lines,
       count(*) FILTER (WHERE date_diff('day', CAST(last_update AS DATE), poll_date) > 1) AS stale_lines,
       min(last_update) AS oldest_update
FROM dated WHERE poll_date IS NOT NULL GROUP BY park_name, poll_date"""

# Replay: after the run of poll date d the table holds the consolidation of the history plus
# every line whose file is dated d or earlier (lines of undated files come last).
DAILY_REPLAY_CONSOLIDATION_SQL = f"""
WITH {TYPED_CTE},
dated AS (
  SELECT *, CAST(try_strptime(regexp_extract(source_file, '_([0-9]{{8}})\\.csv$', 1), '%Y%m%d') AS DATE)
              AS poll_date
  FROM typed WHERE last_update IS NOT NULL),
runs AS (SELECT DISTINCT poll_date FROM dated),
merged AS (
  SELECT DISTINCT * FROM (
    SELECT r.poll_date AS run, {', '.join('d.' + c for c in OBS.split(', '))}
    FROM runs r JOIN dated d ON d.poll_date <= r.poll_date OR r.poll_date IS NULL
    UNION ALL
    SELECT r.poll_date AS run, {OBS} FROM runs r, wait_history)),
snap AS (
  SELECT * FROM merged WHERE park_name IS NOT NULL AND last_update IS NOT NULL
  QUALIFY bool_or(NOT {CLOSED}) OVER (PARTITION BY run, last_update, park_name)),
lands AS (SELECT * FROM snap WHERE NOT coalesce(suffix(land_name, '(Closed)'), false))
SELECT l.run AS poll_date, count(*) AS rows_after
FROM lands l JOIN park_zones z ON lower(l.park_name) = z.park_name
GROUP BY l.run"""

RETIRE_LANDED_FILES_SQL = f"""
WITH {CONSOLIDATED_CTES},
stored AS (SELECT DISTINCT {OBS}, true AS is_stored FROM consolidated),
usable AS (
  SELECT t.source_file, coalesce(s.is_stored, false) AS is_stored,
         t.park_name IS NULL OR lower(t.park_name) NOT IN (SELECT park_name FROM park_zones) AS waits
  FROM typed t LEFT JOIN stored s
    ON {' AND '.join(f't.{c} IS NOT DISTINCT FROM s.{c}' for c in OBS.split(', '))}
  WHERE t.last_update IS NOT NULL),
counts AS (
  SELECT source_file, count(*) FILTER (WHERE is_stored) AS n_stored,
         count(*) FILTER (WHERE NOT is_stored AND waits) AS n_waiting,
         count(*) FILTER (WHERE NOT is_stored AND NOT waits) AS n_filtered
  FROM usable GROUP BY source_file)
SELECT source_file, count(*) AS n_lines, coalesce(any_value(n_stored), 0) AS n_stored,
       coalesce(any_value(n_waiting), 0) AS n_waiting, coalesce(any_value(n_filtered), 0) AS n_filtered,
       coalesce(any_value(n_waiting) = 0, false) AS retire
FROM ride_polls LEFT JOIN counts USING (source_file) GROUP BY source_file"""

# The same over the collector lines and the rows collected from API responses, as text.
COLLECT_TO_HISTORY_SQL = CONSOLIDATE_WAIT_HISTORY_SQL.replace("FROM ride_polls", f"""FROM (
  SELECT * FROM ride_polls
  UNION ALL BY NAME
  SELECT source_file, CAST(land_id AS VARCHAR) AS land_id, land_name, CAST(ride_id AS VARCHAR) AS ride_id, ride_name,
         CASE WHEN is_open THEN 'True' WHEN NOT is_open THEN 'False' END AS is_open,
         CAST(wait_time AS VARCHAR) AS wait_time, last_update, park_name
  FROM ({COLLECT_QUEUE_OBSERVATIONS_SQL}))""")

# Job name -> reference SQL.
CONSOLIDATION_SQL = {
    "typed_poll_rows": TYPED_POLL_ROWS_SQL,
    "consolidate_wait_history": CONSOLIDATE_WAIT_HISTORY_SQL,
    "raw_to_park_wait_stats": RAW_TO_PARK_WAIT_STATS_SQL,
    "consolidation_stage_counts": CONSOLIDATION_STAGE_COUNTS_SQL,
    "poll_file_quarantine": POLL_FILE_QUARANTINE_SQL,
    "unmapped_park_rows": UNMAPPED_PARK_ROWS_SQL,
    "raw_column_profile": RAW_COLUMN_PROFILE_SQL,
    "conflicting_readings": CONFLICTING_READINGS_SQL,
    "keyed_history_append": KEYED_HISTORY_APPEND_SQL,
    "merge_history_keyed": MERGE_HISTORY_KEYED_SQL,
    "daily_replay_consolidation": DAILY_REPLAY_CONSOLIDATION_SQL,
    "stale_readings": STALE_READINGS_SQL,
}
