"""Reference SQL (DuckDB dialect) for the collection and dimension jobs.

Bodies are decoded with DuckDB's JSON functions, independently of Spark's
parser. A JSON leaf read "as a number" accepts integer tokens and integer
text; "as a flag" accepts ``true``/``false``.
"""


def _json_long(doc: str, path: str) -> str:
    text = f"trim(json_extract_string({doc}, '{path}'))"
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def _json_flag(doc: str, path: str) -> str:
    return f"CASE json_extract_string({doc}, '{path}') WHEN 'true' THEN true WHEN 'false' THEN false END"


PARK_FROM_FILE = "replace(regexp_replace(file_name, '\\.[^.]*$', ''), 'database_', '')"

COLLECT_QUEUE_OBSERVATIONS_SQL = f"""
WITH routed AS (
  SELECT DISTINCT q.url, q.fetched_at, q.body, {PARK_FROM_FILE} AS park_name
  FROM queue_responses q JOIN poll_routes p ON q.url = p.url
  WHERE q.status = 200 AND json_valid(q.body) AND json_type(q.body) = 'OBJECT'),
lands AS (
  SELECT park_name, fetched_at, unnest(CAST(json_extract(body, '$.lands') AS JSON[])) AS land
  FROM routed WHERE json_type(body, '$.lands') = 'ARRAY'),
rides AS (
  SELECT park_name, fetched_at, land, unnest(CAST(json_extract(land, '$.rides') AS JSON[])) AS ride
  FROM lands WHERE json_type(land, '$.rides') = 'ARRAY')
SELECT {_json_long('land', '$.id')} AS land_id,
       json_extract_string(land, '$.name') AS land_name,
       {_json_long('ride', '$.id')} AS ride_id,
       json_extract_string(ride, '$.name') AS ride_name,
       {_json_flag('ride', '$.is_open')} AS is_open,
       {_json_long('ride', '$.wait_time')} AS wait_time,
       json_extract_string(ride, '$.last_updated') AS last_update,
       park_name,
       fetched_at AS poll_time,
       'queutimes_database_' || park_name || '_' || strftime(fetched_at, '%Y%m%d') || '.csv' AS source_file
FROM rides"""

PARK_FROM_FILE_NAME_SQL = f"""
SELECT url, file_name, {PARK_FROM_FILE} AS park_name,
       CASE WHEN regexp_full_match(regexp_extract(url, '/parks/([^/]*)/', 1), '-?[0-9]+')
            THEN try_cast(regexp_extract(url, '/parks/([^/]*)/', 1) AS BIGINT) END AS park_id
FROM poll_routes"""

CATALOG_CTES = f"""usable AS (
  SELECT url, fetched_at, body FROM catalog_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
latest AS (
  SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1),
companies AS (
  SELECT url, fetched_at, unnest(CAST(body AS JSON[])) AS company,
         generate_subscripts(CAST(body AS JSON[]), 1) AS company_pos
  FROM latest),
parks AS (
  SELECT url, fetched_at, company, company_pos,
         unnest(CAST(json_extract(company, '$.parks') AS JSON[])) AS park,
         generate_subscripts(CAST(json_extract(company, '$.parks') AS JSON[]), 1) AS park_pos
  FROM companies WHERE json_type(company, '$.parks') = 'ARRAY'),
catalog AS (
  SELECT url,
         json_extract_string(company, '$.name') AS company,
         {_json_long('park', '$.id')} AS park_id,
         json_extract_string(park, '$.name') AS park,
         json_extract_string(park, '$.country') AS country,
         json_extract_string(park, '$.continent') AS continent,
         try_cast(json_extract_string(park, '$.latitude') AS DOUBLE) AS latitude,
         try_cast(json_extract_string(park, '$.longitude') AS DOUBLE) AS longitude,
         json_extract_string(park, '$.timezone') AS timezone,
         fetched_at, company_pos, park_pos
  FROM parks),
id_map AS (
  SELECT CAST(park_id AS VARCHAR) AS park_id, park FROM catalog
  WHERE park_id IS NOT NULL AND park IS NOT NULL AND park <> ''
  QUALIFY row_number() OVER (PARTITION BY park_id
                             ORDER BY fetched_at DESC, company_pos DESC, park_pos DESC, url DESC) = 1)"""

BUILD_PARK_CATALOG_SQL = f"""
WITH {CATALOG_CTES}
SELECT url, company, park_id, park, country, continent, latitude, longitude, timezone FROM catalog"""

BUILD_PARK_ID_MAP_SQL = f"""
WITH {CATALOG_CTES}
SELECT * FROM id_map"""

BUILD_POLL_ROUTES_SQL = f"""
WITH {CATALOG_CTES}
SELECT 'https://waits.example.net/parks/' || park_id || '/queue_times.json' AS url,
       'database_' || lower(replace(park, ' ', '')) || '.json' AS file_name
FROM id_map"""

HOLIDAY_CTES = """usable AS (
  SELECT calendar_id, fetched_at, body FROM calendar_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
latest AS (
  SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY calendar_id ORDER BY fetched_at DESC) = 1),
items AS (
  SELECT calendar_id, unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item,
         generate_subscripts(CAST(json_extract(body, '$.items') AS JSON[]), 1) AS pos
  FROM latest WHERE json_type(body, '$.items') = 'ARRAY'),
dated AS (
  SELECT calendar_id, pos, CAST(try_strptime(json_extract_string(item, '$.start.date'), '%Y-%m-%d') AS DATE)
           AS holiday_date,
         json_extract_string(item, '$.summary') AS name
  FROM items),
holidays AS (
  SELECT calendar_id, holiday_date, name FROM dated
  WHERE holiday_date >= DATE '2026-01-01' AND holiday_date < DATE '2027-01-01'
  QUALIFY row_number() OVER (PARTITION BY calendar_id, holiday_date ORDER BY pos DESC) = 1)"""

HOLIDAY_LONG_TABLE_SQL = f"""
WITH {HOLIDAY_CTES}
SELECT pc.park, pc.calendar_id, h.holiday_date, h.name
FROM park_calendars pc LEFT JOIN holidays h ON pc.calendar_id = h.calendar_id"""

BUILD_HOLIDAY_CALENDAR_SQL = f"""
WITH {HOLIDAY_CTES},
maps AS (
  SELECT calendar_id,
         map_from_entries(list(struct_pack(k := strftime(holiday_date, '%Y-%m-%d'), v := name)
                               ORDER BY holiday_date)) AS holidays
  FROM holidays GROUP BY calendar_id)
SELECT pc.park, pc.calendar_id, coalesce(m.holidays, MAP {{}}::MAP(VARCHAR, VARCHAR)) AS holidays,
       CAST(coalesce(cardinality(m.holidays), 0) AS INTEGER) AS n_holidays
FROM park_calendars pc LEFT JOIN maps m ON pc.calendar_id = m.calendar_id"""

BUILD_PARK_ZONES_SQL = f"""
WITH {CATALOG_CTES},
zones AS (SELECT name FROM pg_timezone_names()),
stated AS (SELECT park_name, timezone FROM park_zones WHERE timezone IN (SELECT name FROM zones)),
named AS (
  SELECT lower(replace(park, ' ', '')) AS park_name, min(timezone) AS timezone FROM catalog
  WHERE park IS NOT NULL AND replace(park, ' ', '') <> '' AND timezone IN (SELECT name FROM zones)
  GROUP BY 1 HAVING count(DISTINCT timezone) = 1)
SELECT park_name, timezone, 'table' AS source FROM stated
UNION ALL
SELECT park_name, timezone, 'catalog' FROM named WHERE park_name NOT IN (SELECT park_name FROM stated)"""

MISSED_POLLS_SQL = f"""
WITH hours AS (
  SELECT unnest(generate_series(date_trunc('hour', min(fetched_at)), date_trunc('hour', max(fetched_at)), INTERVAL 1 HOUR)) AS hour
  FROM queue_responses),
covered AS (
  SELECT url, date_trunc('hour', fetched_at) AS hour FROM queue_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND len(json_extract(body, '$.lands[*].rides[*]')) > 0),
missed AS (
  SELECT p.url, h.hour, h.hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY p.url ORDER BY h.hour) AS run
  FROM (SELECT DISTINCT url FROM poll_routes) p, hours h
  WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.url = p.url AND c.hour = h.hour)),
gaps AS (
  SELECT url, min(hour) AS gap_start, max(hour) + INTERVAL 1 HOUR AS gap_end, count(*) AS n_hours FROM missed GROUP BY url, run)
SELECT g.url, {PARK_FROM_FILE} AS park_name, gap_start, gap_end, n_hours,
       (SELECT count(DISTINCT fetched_at) FROM queue_responses q
        WHERE q.url = g.url AND q.fetched_at >= g.gap_start AND q.fetched_at < g.gap_end) AS n_failed
FROM gaps g JOIN poll_routes p ON g.url = p.url"""

# The catalog's parks of all usable responses instead of the latest ones.
OWNER_CTES = f"""{CATALOG_CTES.replace(" QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1", "")},
entries AS (
  SELECT *, lower(replace(park, ' ', '')) AS slug FROM catalog WHERE park_id IS NOT NULL AND park <> ''),
owners AS (
  SELECT slug, count(DISTINCT park_id) AS n_owners, min(park_id) AS park_id FROM entries GROUP BY slug),
current_names AS (
  SELECT park_id, slug AS current_slug FROM entries
  QUALIFY row_number() OVER (PARTITION BY park_id ORDER BY fetched_at DESC, url DESC, company_pos DESC, park_pos DESC) = 1)"""

UNIFY_RENAMED_PARKS_SQL = f"""
WITH {OWNER_CTES}
SELECT h.* REPLACE (coalesce(current_slug, lower(park_name)) AS park_name), c.park_id, h.park_name AS polled_as
FROM wait_history h
LEFT JOIN owners o ON o.slug = lower(h.park_name) AND o.n_owners = 1
LEFT JOIN current_names c ON c.park_id = o.park_id"""

DISPUTED_PARK_NAMES_SQL = f"""
WITH {OWNER_CTES}
SELECT lower(park_name) AS park_name, coalesce(any_value(n_owners), 0) AS n_owners, count(*) AS n_rows
FROM wait_history h LEFT JOIN owners o ON o.slug = lower(h.park_name)
GROUP BY 1 HAVING coalesce(any_value(n_owners), 0) <> 1"""

# Job name -> reference SQL.
DIMENSIONS_SQL = {
    "collect_queue_observations": COLLECT_QUEUE_OBSERVATIONS_SQL,
    "park_from_file_name": PARK_FROM_FILE_NAME_SQL,
    "missed_polls": MISSED_POLLS_SQL,
    "unify_renamed_parks": UNIFY_RENAMED_PARKS_SQL,
    "disputed_park_names": DISPUTED_PARK_NAMES_SQL,
    "build_park_catalog": BUILD_PARK_CATALOG_SQL,
    "build_park_id_map": BUILD_PARK_ID_MAP_SQL,
    "build_poll_routes": BUILD_POLL_ROUTES_SQL,
    "holiday_long_table": HOLIDAY_LONG_TABLE_SQL,
    "build_holiday_calendar": BUILD_HOLIDAY_CALENDAR_SQL,
    "build_park_zones": BUILD_PARK_ZONES_SQL,
}
