"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from waitlens.functions.coerce import (
    MISSING_MARKER,
    flag_from_text,
    instant_from_text,
    int_from_text,
    null_marker,
)
from waitlens.functions.predicates import closed_flag, open_flag
from waitlens.functions.text import (
    collector_file_name,
    park_from_file_name,
    park_id_from_url,
    park_of_collector_file,
    park_slug,
)

__all__ = [
    "MISSING_MARKER",
    "closed_flag",
    "collector_file_name",
    "flag_from_text",
    "instant_from_text",
    "int_from_text",
    "null_marker",
    "open_flag",
    "park_from_file_name",
    "park_id_from_url",
    "park_of_collector_file",
    "park_slug",
]
