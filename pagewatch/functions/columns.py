"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the data path. Time arithmetic is done on
epoch microseconds, which makes every result independent of the session and
host time zone: hours, days and labels are UTC by construction.
"""

from __future__ import annotations

import datetime as _dt
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

UTC = _dt.timezone.utc

# A strict instant as the question endpoints accept it: `YYYY-MM-DDTHH:MM:SSZ`.
STRICT_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
# An event time as the feed writes it, optionally with a fraction of a second.
EVENT_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"
ASCII_DIGITS_PATTERN = r"^[0-9]+\z"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- instants

def to_utc(value: str | _dt.datetime) -> _dt.datetime:
    """A Python instant in UTC; naive values and strings are read as UTC."""
    if isinstance(value, str):
        text = value.strip().replace("T", " ")
        if text.endswith("Z"):
            text = text[:-1]
        value = _dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def instant(value: str | _dt.datetime) -> Column:
    """A timestamp literal for a UTC instant, whatever the session time zone."""
    return F.lit(to_utc(value))


def floor_hour_py(value: str | _dt.datetime) -> _dt.datetime:
    t = to_utc(value)
    return t.replace(minute=0, second=0, microsecond=0)


def window_bounds(as_of: str | _dt.datetime, hours: int = 6) -> tuple[_dt.datetime, _dt.datetime]:
    """(lower, upper) of the trailing window: upper is as_of floored to the
    hour and lower lies `hours` before it."""
    upper = floor_hour_py(as_of)
    return upper - _dt.timedelta(hours=hours), upper


def micros(ts: Column | str) -> Column:
    return F.unix_micros(col_of(ts))


def floor_micros(ts: Column | str, unit_micros: int) -> Column:
    """Epoch microseconds of `ts` floored to a multiple of `unit_micros`."""
    m = micros(ts)
    return m - F.pmod(m, F.lit(unit_micros))


def floor_to(ts: Column | str, unit_micros: int) -> Column:
    return F.timestamp_micros(floor_micros(ts, unit_micros))


def floor_hour(ts: Column | str) -> Column:
    """`ts` floored to the UTC hour."""
    return floor_to(ts, MICROS_PER_HOUR)


def ceil_to(ts: Column | str, unit_micros: int) -> Column:
    m = micros(ts)
    return F.timestamp_micros(m + F.pmod(F.lit(unit_micros) - F.pmod(m, F.lit(unit_micros)), F.lit(unit_micros)))


def hour_index(ts: Column | str) -> Column:
    """Whole hours since the epoch."""
    return (floor_micros(ts, MICROS_PER_HOUR) / F.lit(MICROS_PER_HOUR)).cast("long")


def hour_of_day(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(hour_index(ts), F.lit(24)).cast("int")


def start_of_day(ts: Column | str) -> Column:
    """Midnight UTC of the day of `ts`."""
    return floor_to(ts, MICROS_PER_DAY)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of `ts`."""
    days = (floor_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def add_hours(ts: Column | str, hours: int | Column) -> Column:
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_micros(micros(ts) + h.cast("long") * F.lit(MICROS_PER_HOUR))


def hour_labels(window_start: Column | str, window_end: Column | str) -> tuple[Column, Column]:
    """Report labels: hour of day as unpadded text. An hourly row ending at
    midnight is labelled "24"; a six-hour row uses its bound's own hour."""
    return hour_of_day(window_start).cast("string"), hour_of_day(window_end).cast("string")


def hourly_labels(window_start: Column | str) -> tuple[Column, Column]:
    start = hour_of_day(window_start)
    return start.cast("string"), (start + 1).cast("string")


def epoch_millis(ts: Column | str) -> Column:
    """Whole milliseconds since the epoch, rounded down."""
    return (floor_micros(ts, 1000) / F.lit(1000)).cast("long")


def format_utc_seconds(ts: Column | str) -> Column:
    """`YYYY-MM-DD HH:MM:SS` of the UTC wall clock, fraction dropped."""
    m = floor_micros(ts, MICROS_PER_SECOND)
    sec_of_day = (F.pmod(m, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_SECOND)).cast("long")
    day = F.date_from_unix_date(((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int"))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        day.cast("string"), F.lit(" "),
        two(F.floor(sec_of_day / 3600)), F.lit(":"),
        two(F.pmod(F.floor(sec_of_day / 60), F.lit(60))), F.lit(":"),
        two(F.pmod(sec_of_day, F.lit(60))),
    )


def format_epoch_millis(ms: Column | str) -> Column:
    """Epoch milliseconds rendered as UTC `YYYY-MM-DD HH:MM:SS`."""
    return format_utc_seconds(F.timestamp_millis(col_of(ms)))


def parse_event_instant(text: Column | str) -> Column:
    """An event time `YYYY-MM-DDTHH:MM:SS[.fraction]Z` as a timestamp; null when
    the text has another form or names no real instant."""
    t = col_of(text)
    return F.when(t.rlike(EVENT_INSTANT_PATTERN), t.try_cast("timestamp"))


def parse_instant(text: Column | str) -> Column:
    """A strict `YYYY-MM-DDTHH:MM:SSZ` argument as a timestamp, else null."""
    t = col_of(text)
    return F.when(t.rlike(STRICT_INSTANT_PATTERN), F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


# ---------------------------------------------------------------- numbers

@lru_cache(maxsize=1)
def _decimal_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value, derived
    from the Unicode database rather than listed."""
    digits = [chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) == "Nd"]
    return "".join(digits), "".join(str(unicodedata.digit(c)) for c in digits)


def parse_id(text: Column | str) -> Column:
    """An id argument: non-empty, decimal digits of any script read by value,
    fitting a signed 64-bit integer. Null otherwise."""
    src, dst = _decimal_digit_map()
    ascii_text = F.translate(col_of(text), src, dst)
    return F.when(ascii_text.rlike(ASCII_DIGITS_PATTERN), ascii_text.try_cast("long"))


def ascii_long(text: Column | str) -> Column:
    """Text of ASCII digits (leading zeros allowed) as a 64-bit integer, null
    when it holds anything else or does not fit."""
    t = col_of(text)
    return F.when(t.rlike(ASCII_DIGITS_PATTERN), t.try_cast("long"))


def int32(value: Column | str) -> Column:
    """A 64-bit integer narrowed to 32 bits; null when out of range."""
    v = col_of(value)
    return F.when(v.between(INT32_MIN, INT32_MAX), v.cast("int"))


def bot_flag(flag: Column | str) -> Column:
    """True to 1, false to 0, null to null."""
    return col_of(flag).cast("long")


def payload_text(value: Column | str) -> Column:
    """Log bytes decoded as UTF-8 text."""
    return col_of(value).cast("string")


# ---------------------------------------------------------------- versions

def version(ts: str = "log_ts", partition: str = "log_partition", offset: str = "log_offset") -> Column:
    """The total order of log records: (log time, partition, offset)."""
    return F.struct(F.col(ts).alias("log_ts"), F.col(partition).alias("log_partition"),
                    F.col(offset).alias("log_offset"))


def latest_non_null(value: Column | str, ver: Column) -> Column:
    """Aggregate: the value of the greatest version among rows where the value
    is not null (a null never overwrites)."""
    v = col_of(value)
    return F.max_by(v, F.when(v.isNotNull(), ver))


def version_of_latest(value: Column | str, ver: Column) -> Column:
    v = col_of(value)
    return F.max(F.when(v.isNotNull(), ver))


# ---------------------------------------------------------------- report lists

def ranked_entries(entries: Column, count_field: str, key_fields: list[str], out_fields: list[str]) -> Column:
    """Sort a collected list of report entries by count descending with null
    counts last, then by the key fields ascending, and keep `out_fields`.

    The sort runs inside each collected array, so the order survives any
    shuffle that came before.
    """
    def sort_key(e: Column) -> Column:
        c = e[count_field]
        return F.struct(c.isNull().alias("_n"), (-c).alias("_c"), *[e[k].alias(f"_k{i}") for i, k in enumerate(key_fields)],
                        *[e[f].alias(f) for f in out_fields])

    keyed = F.sort_array(F.transform(entries, sort_key))
    return F.transform(keyed, lambda e: F.struct(*[e[f].alias(f) for f in out_fields]))


def entries_as_maps(entries: Column, key_field: str, value_field: str) -> Column:
    """Each entry rewritten as a one-key map `{key: value}`."""
    return F.transform(entries, lambda e: F.create_map(e[key_field], e[value_field]))
