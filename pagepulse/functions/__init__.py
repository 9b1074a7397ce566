"""Column expressions shared by the operators. All of them stay inside the JVM."""

from pagepulse.functions.numeric import percent_text, round_ratio
from pagepulse.functions.text import (canonical_uuid, int_text, is_json_object_text,
                                      json_field_bool, json_field_int, json_field_string,
                                      json_field_type)
from pagepulse.functions.timecols import (ISO_DATETIME_PATTERN, duration_seconds,
                                          floor_time, parse_iso_timestamp)
from pagepulse.functions.windows import sliding_windows, tumbling_window

__all__ = [
    "percent_text", "round_ratio", "canonical_uuid", "int_text", "is_json_object_text",
    "json_field_bool", "json_field_int", "json_field_string", "json_field_type",
    "ISO_DATETIME_PATTERN", "duration_seconds", "floor_time", "parse_iso_timestamp",
    "sliding_windows", "tumbling_window",
]
