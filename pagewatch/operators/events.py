"""From log records to decoded events, and the projections the tables and
reports are built from.

Decoding parses each value once against a declared schema. A record that the
archive holds twice (same partition and offset) is kept once; a redelivered
event at another position is a separate record, as it is in the log itself.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewatch.functions import (
    ascii_long,
    floor_hour,
    instant,
    int32,
    parse_event_instant,
    payload_text,
    utc_date,
    window_bounds,
)
from pagewatch.model import DECODED_COLUMNS, EVENT_SCHEMA, USED_EVENT_SCHEMA, WINDOW_COLUMNS


_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _typed(kind: T.DataType) -> T.DataType:
    """Text fields are read as variants, which keep the JSON type, as a string
    field would take the text of any value."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _typed(f.dataType)) for f in kind.fields])
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _parse(value: Column, schema: T.StructType) -> Column:
    """The value as the first entry of the list `[value, null]`, which has two
    entries only if the value is one complete JSON text."""
    text = payload_text(value)
    whole = F.is_valid_utf8(value) & F.rtrim(text, F.lit(" \t\r\n")).endswith("}")
    return F.when(whole, F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), T.ArrayType(_typed(schema)),
                                     _JSON_OPTIONS))


def _object_in(parsed: Column) -> Column:
    """The parsed object, null for anything but one complete JSON object."""
    return F.when((F.size(parsed) == 2) & F.get(parsed, F.lit(1)).isNull(), F.get(parsed, F.lit(0)))


def _with_fields(records: DataFrame, schema: T.StructType, fields: list[Column]) -> DataFrame:
    """Adds the struct `d` of `fields`, which are read from the parsed object
    `e` of each `value`. Parse and fields each sit inside a one-element explode:
    filters cannot be pushed below a generator, so each value is parsed, and each
    field converted, once, however often later steps use it."""
    return records.select("*", F.explode(F.array(_parse(F.col("value"), schema))).alias("_parsed")) \
        .select("*", _object_in(F.col("_parsed")).alias("e")) \
        .select(*records.columns, F.explode(F.array(F.struct(*fields))).alias("d"))


def is_event_value(value: Column) -> Column:
    """True when the bytes are valid UTF-8 holding one complete JSON object."""
    return _object_in(_parse(value, T.StructType([T.StructField("page_id", T.StringType())]))).isNotNull()


def _text(field: str) -> Column:
    """A field that is a JSON string, else null."""
    return F.when(F.schema_of_variant(F.col(field)) == "STRING", F.col(field).cast("string"))


def _text_or_number(field: str) -> Column:
    """A JSON string, or the digits of a JSON number, else null."""
    return F.when(F.schema_of_variant(F.col(field)).rlike("^(STRING|BIGINT|DECIMAL|DOUBLE)"),
                  F.col(field).cast("string"))


# Where each decoded column stands in an event.
_PATHS = {
    "event_id": "meta.id", "dt": "meta.dt", "domain": "meta.domain", "uri": "meta.uri", "page_id": "page_id",
    "page_title": "page_title", "page_namespace": "page_namespace", "user_id": "performer.user_id",
    "user_text": "performer.user_text", "user_is_bot": "performer.user_is_bot",
}


def _used_schema(columns: list[str]) -> T.StructType:
    """The part of the event schema that the decoded `columns` need."""
    paths = {_PATHS[c] for c in columns if c in _PATHS} or {"page_id"}

    def part(schema: T.StructType, prefix: str) -> T.StructType:
        kept = []
        for f in schema.fields:
            kind = part(f.dataType, f"{prefix}{f.name}.") if isinstance(f.dataType, T.StructType) else f.dataType
            if f"{prefix}{f.name}" in paths or (isinstance(kind, T.StructType) and kind.fields):
                kept.append(T.StructField(f.name, kind))
        return T.StructType(kept)

    return part(USED_EVENT_SCHEMA, "")


def _decoded(column: str) -> Column:
    path = f"e.{_PATHS[column]}"
    if column == "dt":
        return parse_event_instant(_text(path))
    if column == "page_id":
        return _text_or_number(path)
    return F.col(path) if column in ("page_namespace", "user_id", "user_is_bot") else _text(path)


def unique_records(log: DataFrame) -> DataFrame:
    """Drop archive copies: rows equal in (partition, offset) are one record."""
    return log.dropDuplicates(["partition", "offset"])


def decode_events(log: DataFrame, dedup: bool = True, keep_raw: bool = False,
                  carry: list[str] | None = None, fields: list[str] | None = None) -> DataFrame:
    """Parse every log value against the event schema and lift the used
    fields to flat columns.

    Payload columns are null for values that are not events. A field of the
    wrong JSON type is null while the rest of the event is kept. With
    `keep_raw`, the raw text of values that are not events is kept beside the
    row in `raw_text`, for quarantine. `carry` names log columns passed
    through unchanged. `fields` keeps only those payload columns (besides
    the log position and time), so removing archive copies shuffles no more
    than the caller uses.
    """
    carry = carry or []
    columns = [c for c in DECODED_COLUMNS[3:] if fields is None or c in fields]
    positioned = log.select(
        *[F.col(c).alias(f"_carry_{c}") for c in carry],
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("log_ts"),
        F.col("value"),
    )
    is_event = F.col("e").isNotNull()
    parsed = _with_fields(positioned, _used_schema(columns), [
        is_event.alias("is_event"), *[_decoded(c).alias(c) for c in columns if c != "is_event"]])
    cols = ["log_partition", "log_offset", "log_ts", *[F.col(f"d.{c}").alias(c) for c in columns]]
    if keep_raw:
        cols.append(F.when(~F.col("d.is_event"), payload_text("value")).alias("raw_text"))
    cols += [F.col(f"_carry_{c}").alias(c) for c in carry]
    decoded = parsed.select(*cols)
    if dedup:
        # archive copies are identical rows, so a distinct over every column
        # equals dropping duplicates by (partition, offset); with all columns
        # as grouping keys, later filters (log time, event time, domain) are
        # pushed below this shuffle and the log-time bound reaches the scan
        decoded = decoded.distinct()
    return decoded


def flatten_events(log: DataFrame, dedup: bool = True) -> DataFrame:
    """Every field of the event schema as flat columns, for the event table.

    Meta and performer fields are prefixed (`meta_dt`, `performer_user_id`),
    `$schema` becomes `schema_uri`, and `event_date` is the UTC date of
    `meta_dt`, the partition column of the stored table.
    """
    def lifted(field: T.StructField, parent: str = "e") -> Column:
        path = f"{parent}.`{field.name}`"
        if not isinstance(field.dataType, T.StringType):
            return F.col(path)
        return _text_or_number(path) if field.name in ("page_id", "rev_id") else _text(path)

    cols: list[Column] = [F.col("e").isNotNull().alias("is_event"), lifted(EVENT_SCHEMA["$schema"]).alias("schema_uri")]
    for field in EVENT_SCHEMA["meta"].dataType.fields:
        c = lifted(field, "e.meta")
        cols.append((parse_event_instant(c) if field.name == "dt" else c).alias(f"meta_{field.name}"))
    for field in EVENT_SCHEMA.fields:
        if field.name in ("$schema", "meta", "performer", "page_is_redirect", "comment", "parsedcomment"):
            continue
        cols.append(lifted(field).alias(field.name))
    for field in EVENT_SCHEMA["performer"].dataType.fields:
        c = lifted(field, "e.performer")
        cols.append((parse_event_instant(c) if field.name == "user_registration_dt" else c)
                    .alias(f"performer_{field.name}"))
    for name in ("page_is_redirect", "comment", "parsedcomment"):
        cols.append(lifted(EVENT_SCHEMA[name]).alias(name))
    flat = _with_fields(log.select(
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("log_ts"),
        F.col("value"),
    ), EVENT_SCHEMA, cols).where("d.is_event").select("log_partition", "log_offset", "log_ts", "d.*").drop("is_event") \
        .withColumn("event_date", utc_date("meta_dt"))
    if dedup:
        flat = flat.dropDuplicates(["log_partition", "log_offset", "log_ts"])
    return flat


def conform_types(events: DataFrame) -> DataFrame:
    """Page id to a 64-bit integer (ASCII digits only) and namespace to a
    32-bit integer; values that do not convert become null, never an error."""
    return events.withColumn("page_id_long", ascii_long("page_id")) \
        .withColumn("namespace", int32("page_namespace"))


def trailing_window(events: DataFrame, as_of: str | _dt.datetime, hours: int = 6,
                    closed: str = "neither", any_log_time: bool = False) -> DataFrame:
    """Events of the `hours` full hours before `as_of` that were logged by it.

    upper = as_of floored to the hour, lower = upper - hours. With the
    default `closed='neither'` an event exactly on either bound is dropped;
    `closed='left'` keeps the lower bound. Null event times never match. With
    `any_log_time` events count whenever they were logged, also without a log time.
    """
    if closed not in ("neither", "left"):
        raise ValueError(f"closed must be 'neither' or 'left', not {closed!r}")
    lower, upper = window_bounds(as_of, hours)
    lower_ok = F.col("dt") >= instant(lower) if closed == "left" else F.col("dt") > instant(lower)
    logged = F.lit(True) if any_log_time else F.col("log_ts") <= instant(as_of)
    kept = events.where(logged & lower_ok & (F.col("dt") < instant(upper)))
    if "event_date" in events.columns:
        # read from the event table: only the date partitions the window
        # overlaps are scanned
        kept = kept.where(F.col("event_date").between(utc_date(instant(lower)), utc_date(instant(upper))))
    return kept.select(*WINDOW_COLUMNS)


def user_activity_rows(events: DataFrame) -> DataFrame:
    """One activity change row per registered creator's record: id, name,
    converted page id and the log time (not the event time)."""
    return events.where(F.col("user_id").isNotNull()).select(
        "log_partition", "log_offset",
        F.col("user_id").alias("id"),
        F.col("user_text").alias("name"),
        ascii_long("page_id").alias("page_id"),
        F.col("log_ts").alias("timestamp"),
    )


def page_records(events: DataFrame) -> DataFrame:
    """One page change row per record with a convertible page id and a
    domain; all namespaces, redirects and anonymous creations stay."""
    return events.select(
        "log_partition", "log_offset", "log_ts",
        ascii_long("page_id").alias("id"),
        F.col("uri").alias("url"),
        F.col("page_title").alias("title"),
        F.col("domain"),
        int32("page_namespace").alias("namespace"),
    ).where(F.col("id").isNotNull() & F.col("domain").isNotNull())


def hourly_event_counts(events: DataFrame) -> DataFrame:
    """Events per UTC hour and domain over whatever events are given."""
    return events.where(F.col("dt").isNotNull() & F.col("domain").isNotNull()) \
        .groupBy(floor_hour("dt").alias("window_start"), "domain") \
        .agg(F.count(F.lit(1)).alias("created_pages"))


__all__ = [
    "DECODED_COLUMNS", "conform_types", "decode_events", "flatten_events", "hourly_event_counts",
    "is_event_value", "page_records", "trailing_window", "unique_records", "user_activity_rows",
]
