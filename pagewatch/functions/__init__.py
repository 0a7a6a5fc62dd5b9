"""Scalar column expressions: time arithmetic, argument parsing, versions and
report-list ordering."""

from pagewatch.functions.columns import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    add_hours,
    ascii_long,
    bot_flag,
    ceil_to,
    entries_as_maps,
    epoch_millis,
    floor_hour,
    floor_micros,
    floor_to,
    format_epoch_millis,
    format_utc_seconds,
    hour_index,
    hour_labels,
    hour_of_day,
    hourly_labels,
    instant,
    int32,
    latest_non_null,
    micros,
    parse_event_instant,
    parse_id,
    parse_instant,
    payload_text,
    ranked_entries,
    start_of_day,
    to_utc,
    utc_date,
    version,
    version_of_latest,
    window_bounds,
)

__all__ = [
    "MICROS_PER_DAY",
    "MICROS_PER_HOUR",
    "MICROS_PER_MINUTE",
    "MICROS_PER_SECOND",
    "add_hours",
    "ascii_long",
    "bot_flag",
    "ceil_to",
    "entries_as_maps",
    "epoch_millis",
    "floor_hour",
    "floor_micros",
    "floor_to",
    "format_epoch_millis",
    "format_utc_seconds",
    "hour_index",
    "hour_labels",
    "hour_of_day",
    "hourly_labels",
    "instant",
    "int32",
    "latest_non_null",
    "micros",
    "parse_event_instant",
    "parse_id",
    "parse_instant",
    "payload_text",
    "ranked_entries",
    "start_of_day",
    "to_utc",
    "utc_date",
    "version",
    "version_of_latest",
    "window_bounds",
]
