"""Relay of captured feed text into the log, continuously."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagewatch.operators.quality import payload_records, sse_payloads


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition `batch=<id>`; a replay of the
    same batch replaces it, so the folder holds each batch exactly once."""
    df.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def relay_feed(feed_stream: DataFrame, log_root: str, checkpoint: str, available_now: bool = False,
               name: str | None = "feed_relay") -> StreamingQuery:
    """Append each `data:` payload of the feed text stream to the log folder
    as a keyless record, in line order within each capture."""

    def write(batch: DataFrame, batch_id: int) -> None:
        records = payload_records(sse_payloads(batch, keep=["capture_id"]))
        ordered = records.repartitionByRange("capture_id", "line_no").sortWithinPartitions("capture_id", "line_no")
        write_batch_partition(ordered, log_root, batch_id)

    w = feed_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
