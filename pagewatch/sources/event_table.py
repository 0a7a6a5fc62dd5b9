"""The decoded event table: the log decoded once, stored by event date.

Batch reports and lookups can read it instead of the raw log. A trailing
window then reads only the date partitions it overlaps (partition pruning on
`event_date`) and no JSON is parsed again. The table can be written in batch
(`plans.batch.event_table_write_job`) or kept current from the log stream
(`stream_event_table`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagewatch.operators.events import flatten_events

# decoded-event column <- event-table column
DECODED_FROM_TABLE = {
    "event_id": "meta_id", "dt": "meta_dt", "domain": "meta_domain", "uri": "meta_uri", "page_id": "page_id",
    "page_title": "page_title", "page_namespace": "page_namespace", "user_id": "performer_user_id",
    "user_text": "performer_user_text", "user_is_bot": "performer_user_is_bot",
}


def read_event_table(spark: SparkSession, path: str, fields: list[str] | None = None) -> DataFrame:
    """The event table with the decoded-event column names (every row is an
    event), keeping `event_date` so window filters prune partitions. Archive
    copies are removed over the selected columns only."""
    table = spark.read.parquet(path)
    wanted = fields or list(DECODED_FROM_TABLE)
    cols = ["log_partition", "log_offset", "log_ts", F.lit(True).alias("is_event"), "event_date"]
    cols += [F.col(DECODED_FROM_TABLE[f]).alias(f) for f in wanted if f in DECODED_FROM_TABLE]
    # copies share their date, so it can be a key: the date filter of a
    # window is then pushed below this aggregate to the partition scan
    return table.select(*cols).dropDuplicates(["log_partition", "log_offset", "log_ts", "event_date"])


def stream_event_table(log_stream: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                       name: str | None = "event_table") -> StreamingQuery:
    """Keep the event table current from the log stream: each record is
    decoded once and appended under its event date (the file sink's commit
    log makes the append exactly-once across restarts)."""
    w = flatten_events(log_stream, dedup=False).writeStream.format("parquet").outputMode("append") \
        .partitionBy("event_date").option("path", path).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
