"""The log's values as the feed sent them: which fields and types they hold, and how
to take a creator's personal data out of them."""

from __future__ import annotations

from collections.abc import Iterator
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewatch.functions import payload_text
from pagewatch.model import EVENT_SCHEMA, LOG_SCHEMA
from pagewatch.operators.events import decode_events, is_event_value

# Numbers are never used, so none is too long or too large to read.
_JSON = json.JSONDecoder(strict=False, parse_int=len, parse_float=len)
_BETWEEN = re.compile(r"[ \t\r\n,:]*")
_TYPES = {dict: "object", list: "array", str: "string", int: "number", bool: "boolean", type(None): "null"}


def declared_paths(schema: T.DataType = EVENT_SCHEMA, path: str = "") -> list[str]:
    """Every path of the event schema, as in `performer.user_groups[]`."""
    if isinstance(schema, T.ArrayType):
        return [f"{path}[]", *declared_paths(schema.elementType, f"{path}[]")]
    found = []
    for f in schema.fields if isinstance(schema, T.StructType) else []:
        below = f"{path}.{f.name}" if path else f.name
        found += [below, *declared_paths(f.dataType, below)]
    return found


def _shape(text: str) -> list[tuple[str, str]]:
    """The paths of an object with their JSON types, each pair once, in order."""
    top = _JSON.decode(text)
    found, open_ = set(), [(name, item) for name, item in top.items()]
    while open_:
        path, value = open_.pop()
        found.add((path, _TYPES[type(value)]))
        if isinstance(value, dict):
            open_ += [(f"{path}.{name}", item) for name, item in value.items()]
        elif isinstance(value, list):
            open_ += [(f"{path}[]", item) for item in value]
    # half of a surrogate pair in a name has no UTF-8 form
    return sorted({(path.encode("utf-8", "replace").decode(), kind) for path, kind in found})


def payload_fields(log: DataFrame) -> DataFrame:
    """Each path and JSON type found in the log's events, in how many records, when
    first and last, and whether the event schema declares the path.

    Records are counted by shape (their whole list of paths and types) before the
    lists are taken apart, as most records share a few shapes.
    """
    shapes = "array<struct<path: string, json_type: string>>"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("path", pa.string()), ("json_type", pa.string())]))
        for b in batches:
            found = [[{"path": p, "json_type": t} for p, t in _shape(text)] for text in b.column("text").to_pylist()]
            yield b.drop_columns(["text"]).append_column("shape", pa.array(found, kind))

    records = log.where(is_event_value(F.col("value"))).select("partition", "offset", "timestamp", payload_text("value").alias("text"))
    first, last = F.min("timestamp"), F.max("timestamp")
    return records.mapInArrow(read, f"partition int, offset long, timestamp timestamp, shape {shapes}").distinct() \
        .groupBy("shape").agg(F.count("*").alias("n"), first.alias("first"), last.alias("last")) \
        .select(F.inline("shape"), "n", "first", "last") \
        .groupBy("path", "json_type").agg(F.sum("n").alias("records"), F.min("first").alias("first_log_ts"),
                                          F.max("last").alias("last_log_ts")) \
        .withColumn("declared", F.col("path").isin(declared_paths()))


def _members(text: str, at: int) -> Iterator[tuple[str, int, int]]:
    """Name, start and end of each value of the object that begins at `at`."""
    at = _BETWEEN.match(text, at + 1).end()
    while text[at] != "}":
        name, at = _JSON.raw_decode(text, at)
        start = _BETWEEN.match(text, at).end()
        _, at = _JSON.raw_decode(text, start)
        yield name, start, at
        at = _BETWEEN.match(text, at).end()


def without_performer(text: str) -> str:
    """The text of an event whose performer keeps only `user_is_bot`. All else stays
    as it is, letter by letter."""
    parts, done = [], 0
    for name, start, end in _members(text, text.index("{")):
        if name == "performer":
            own = _members(text, start) if text[start] == "{" else []
            flag = ", ".join(f'"{n}": {text[s:e]}' for n, s, e in own if n == "user_is_bot")
            parts += [text[done:start], "{", flag, "}"]
            done = end
    return "".join(parts) + text[done:]


def erase_performers(log: DataFrame, users: DataFrame) -> DataFrame:
    """The log with the performer taken out of all records of `users` (user_id, each
    once, none negative). Every row stays, archive copies and redelivered events too."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = [without_performer(v.decode()).encode() for v in b.column("value").to_pylist()]
            yield b.set_column(b.schema.get_field_index("value"), "value", pa.array(values, pa.binary()))

    # records without a user get keys of their own, or all of them would meet in one task
    owned = decode_events(log, dedup=False, fields=["user_id"], carry=LOG_SCHEMA.names) \
        .withColumn("user_id", F.coalesce("user_id", -1 - F.col("offset")))
    others = owned.join(users, "user_id", "left_anti").select(*LOG_SCHEMA.names)
    theirs = owned.join(users, "user_id", "left_semi").select(*LOG_SCHEMA.names)
    return others.unionByName(theirs.mapInArrow(clean, LOG_SCHEMA))


__all__ = ["declared_paths", "erase_performers", "payload_fields", "without_performer"]
