"""Continuous windowed reports over the decoded log stream.

Event time is `dt`; the watermark trails the largest event time seen by a
fixed delay, and each window is emitted once, in append mode, when the
watermark passes its end. Archive copies of a record (same partition and
offset, hence the same event time) are dropped within the watermark.

Rows without a domain are grouped like any other and dropped from the
output: filtering them before the aggregation would let Spark push the filter
below the watermark, and such rows must still move event time forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagewatch.functions import bot_flag

WATERMARK = "2 hours"


def _timed(decoded: DataFrame, watermark: str) -> DataFrame:
    return decoded.where(F.col("dt").isNotNull()).withWatermark("dt", watermark) \
        .dropDuplicatesWithinWatermark(["log_partition", "log_offset"])


def hourly_domain_counts_stream(decoded: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Pages per domain per event-time hour [h, h + 1)."""
    agg = _timed(decoded, watermark).groupBy(F.window("dt", "1 hour").alias("w"), "domain") \
        .agg(F.count(F.lit(1)).alias("created_pages"))
    return agg.where(F.col("domain").isNotNull()).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "domain", "created_pages")


def sliding_domain_counts_stream(decoded: DataFrame, hours: int = 6, watermark: str = WATERMARK) -> DataFrame:
    """Pages per domain in windows [s, s + hours) for every full hour s."""
    agg = _timed(decoded, watermark).groupBy(F.window("dt", f"{hours} hours", "1 hour").alias("w"), "domain") \
        .agg(F.count(F.lit(1)).alias("created_pages"))
    return agg.where(F.col("domain").isNotNull()).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "domain", "created_pages")


def bot_counts_stream(decoded: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Pages and bot-created pages per domain per event-time hour."""
    agg = _timed(decoded, watermark).groupBy(F.window("dt", "1 hour").alias("w"), "domain").agg(
        F.count(F.lit(1)).alias("created_pages"), F.sum(bot_flag("user_is_bot")).alias("created_by_bots"))
    return agg.where(F.col("domain").isNotNull()).select(
        F.col("w.start").alias("window_start"), "domain", "created_pages", "created_by_bots")


def append_to_folder(stream: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                     name: str | None = None) -> StreamingQuery:
    """Append a stream's rows to Parquet files; the file sink's commit log
    makes the output exactly-once across restarts."""
    w = stream.writeStream.outputMode("append").format("parquet").option("path", path) \
        .option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
