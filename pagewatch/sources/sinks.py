"""Writers: log records, the report store, JSON bodies and stored tables.

Reports are stored in Parquet partitioned by the hour index of their
`window_start`. A write replaces exactly the partitions it produces (dynamic
partition overwrite) and leaves every other stored window in place, so a rerun
for the same hour is idempotent and a run with no rows removes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewatch.functions import MICROS_PER_HOUR, floor_micros, to_utc
from pagewatch.model import BOT_ENTRY, HOURLY_ENTRY, USER_ENTRY

WINDOW_KEY = "window_hour"

REPORT_SCHEMAS = {
    "hourly": T.StructType([
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("time_start", T.StringType()),
        T.StructField("time_end", T.StringType()),
        T.StructField("statistics", T.ArrayType(HOURLY_ENTRY)),
    ]),
    "bots": T.StructType([
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("time_start", T.StringType()),
        T.StructField("time_end", T.StringType()),
        T.StructField("statistics", T.ArrayType(BOT_ENTRY)),
    ]),
    "top_users": T.StructType([
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("time_start", T.StringType()),
        T.StructField("time_end", T.StringType()),
        T.StructField("users", T.ArrayType(USER_ENTRY)),
    ]),
}


def _window_key(ts: str) -> F.Column:
    return (floor_micros(ts, MICROS_PER_HOUR) / F.lit(MICROS_PER_HOUR)).cast("long")


def write_report(report: DataFrame, path: str) -> None:
    """Store report rows keyed by window_start, replacing stored rows with
    the same window_start and keeping all others."""
    # one task per stored window, so each window partition holds one file
    report.withColumn(WINDOW_KEY, _window_key("window_start")).repartition(WINDOW_KEY) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(WINDOW_KEY).parquet(path)


def read_report_schema(kind: str, keep_key: bool = False) -> T.StructType:
    """The schema of a stored report, with its partition key if asked."""
    fields = REPORT_SCHEMAS[kind].fields + ([T.StructField(WINDOW_KEY, T.LongType())] if keep_key else [])
    return T.StructType(fields)


def read_report(spark: SparkSession, path: str, kind: str, keep_key: bool = False) -> DataFrame:
    """Stored report rows; `kind` is hourly, bots or top_users. With
    `keep_key` the partition column `window_hour` (hours since the epoch of
    window_start) stays, so lookups by window prune whole partitions."""
    schema = T.StructType(REPORT_SCHEMAS[kind].fields + [T.StructField(WINDOW_KEY, T.LongType())])
    stored = spark.read.schema(schema).parquet(path)
    return stored if keep_key else stored.drop(WINDOW_KEY)


def window_key(ts: str) -> F.Column:
    """The stored partition key of a window start."""
    return _window_key(ts)


def reports_between(stored: DataFrame, lower: _dt.datetime, upper: _dt.datetime) -> DataFrame:
    """The stored rows with lower <= window_start < upper, both full hours, read
    by their key: the predicate on the partition column prunes every other
    stored window. `stored` comes from `read_report(..., keep_key=True)`."""
    first, end = (int(to_utc(t).timestamp()) // 3600 for t in (lower, upper))
    return stored.where((F.col(WINDOW_KEY) >= first) & (F.col(WINDOW_KEY) < end)).drop(WINDOW_KEY)


def report_for_window(stored: DataFrame, window_start: str | _dt.datetime) -> DataFrame:
    """The stored row of one window."""
    start = to_utc(window_start)
    return reports_between(stored, start, start + _dt.timedelta(hours=1))


def append_log(records: DataFrame, path: str, order: list[str] | None = None, fmt: str = "parquet",
               **options: str) -> None:
    """Append keyless log records (key null, value bytes) to a log folder,
    or publish them to a topic with `fmt='kafka'` (options such as
    `kafka.bootstrap.servers` and `topic` are passed through). With `order`,
    records are written sorted within each file."""
    out = records
    if order:
        out = out.sortWithinPartitions(*order)
    if fmt == "kafka":
        out.select("key", "value").write.format("kafka").options(**options).save()
        return
    out.write.mode("append").options(**options).format(fmt).save(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def json_body(*cols: F.Column) -> F.Column:
    """A JSON object of the given columns; nulls are written as JSON null and
    non-ASCII text is left unescaped."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def write_json_bodies(bodies: DataFrame, path: str, body_col: str = "body") -> None:
    """One JSON document per line, as text files."""
    bodies.select(body_col).write.mode("overwrite").text(path)
