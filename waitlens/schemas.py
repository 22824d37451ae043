"""Declared schemas of every table and payload the jobs read or write.

Readers never infer types: raw collector lines are all text, and nested API
payloads keep their leaves as text so that quoted numbers survive parsing and
are cast afterwards.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B, D = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.DoubleType()
TS, NTZ, DATE = T.TimestampType(), T.TimestampNTZType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# The eight observation columns, in collector file order.
OBSERVATION_COLUMNS = [
    "land_id", "land_name", "ride_id", "ride_name",
    "is_open", "wait_time", "last_update", "park_name",
]

# The local calendar columns the consolidation adds.
LOCAL_COLUMNS = [
    "timezone", "local_time", "local_date", "local_hour",
    "local_minute", "local_day_of_week", "local_weekday",
]

HISTORY_COLUMNS = OBSERVATION_COLUMNS + LOCAL_COLUMNS

OBSERVATION = _struct(
    ("land_id", L), ("land_name", S), ("ride_id", L), ("ride_name", S),
    ("is_open", B), ("wait_time", L), ("last_update", TS), ("park_name", S),
)

WAIT_HISTORY = _struct(
    *[(f.name, f.dataType) for f in OBSERVATION.fields],
    ("timezone", S), ("local_time", NTZ), ("local_date", DATE), ("local_hour", I),
    ("local_minute", I), ("local_day_of_week", I), ("local_weekday", S),
)

RAW_TEXT = _struct(*[(c, S) for c in OBSERVATION_COLUMNS])

RIDE_POLLS = _struct(("source_file", S), ("line_no", L), *[(c, S) for c in OBSERVATION_COLUMNS])

TYPED_POLL = _struct(("source_file", S), ("line_no", L), *[(f.name, f.dataType) for f in OBSERVATION.fields])

RESPONSE = _struct(("url", S), ("fetched_at", TS), ("status", I), ("body", S))

CALENDAR_RESPONSE = _struct(("calendar_id", S), ("fetched_at", TS), ("status", I), ("body", S))

POLL_ROUTES = _struct(("url", S), ("file_name", S))

PARK_ZONES = _struct(("park_name", S), ("timezone", S))

PARK_CALENDARS = _struct(("park", S), ("calendar_id", S))

PILOT_POLLS = _struct(
    ("fecha", S), ("land_id", S), ("land_name", S), ("ride_id", S), ("ride_name", S),
    ("is_open", S), ("wait_time", S), ("last_update", S),
)

PARK_CATALOG = _struct(
    ("url", S), ("company", S), ("park_id", L), ("park", S), ("country", S),
    ("continent", S), ("latitude", D), ("longitude", D), ("timezone", S),
)

# Schemas of the landed tables, by table name.
TABLES: dict[str, T.StructType] = {
    "wait_history": WAIT_HISTORY,
    "ride_polls": RIDE_POLLS,
    "queue_responses": RESPONSE,
    "poll_routes": POLL_ROUTES,
    "park_zones": PARK_ZONES,
    "catalog_responses": RESPONSE,
    "calendar_responses": CALENDAR_RESPONSE,
    "park_calendars": PARK_CALENDARS,
    "pilot_polls": PILOT_POLLS,
}
