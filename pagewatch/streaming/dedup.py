"""Dropping redelivered events from the decoded stream.

Spark's streaming deduplication keeps whichever copy of a key it meets first
inside a micro-batch, which need not be the first in log order. This operator
keeps the rule exact: inside each micro-batch the first record per event id
is chosen by (log time, partition, offset); it passes unless an earlier batch
already passed that id. Seen ids are kept in a state table for as long as the
watermark (the largest event time of earlier batches minus a delay) has not
passed their event time; older state is no longer consulted, and a copy
arriving that late passes again. Everything runs as Spark joins and
aggregates inside `foreachBatch`; each batch writes its outputs under its own
batch id, so replays after a failure overwrite themselves.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pagewatch.functions import utc_date, version
from pagewatch.streaming.feed import write_batch_partition

DEDUP_COLUMNS = ["log_partition", "log_offset", "event_id", "dt", "domain", "page_id", "user_id"]


def read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


class EventDeduplicator:
    """Stateful first-in-log-order deduplication by event id."""

    def __init__(self, spark: SparkSession, root: str, delay: _dt.timedelta = _dt.timedelta(hours=2)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.delay = delay

    @property
    def output_path(self) -> str:
        return f"{self.root}/output"

    @property
    def state_path(self) -> str:
        return f"{self.root}/state"

    @property
    def progress_path(self) -> str:
        return f"{self.root}/progress"

    def _watermark(self, batch_id: int) -> int | None:
        """Watermark of a batch in epoch microseconds: the largest event time
        of earlier batches minus the delay. One scalar reaches the driver."""
        progress = read_or_none(self.spark, self.progress_path,
                                 T.StructType([T.StructField("max_dt", T.TimestampType()),
                                               T.StructField("batch", T.LongType())]))
        if progress is None:
            return None
        latest = progress.where(F.col("batch") < batch_id).agg(F.max(F.unix_micros("max_dt"))).first()[0]
        return None if latest is None else latest - int(self.delay / _dt.timedelta(microseconds=1))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("is_event") & F.col("event_id").isNotNull() & F.col("dt").isNotNull())
        wm = self._watermark(batch_id)
        firsts = rows.groupBy("event_id").agg(F.min_by(F.struct(*DEDUP_COLUMNS), version()).alias("r")) \
            .select("r.*")
        wm_ts = None if wm is None else F.timestamp_micros(F.lit(wm))
        if wm_ts is not None:
            firsts = firsts.where(F.col("dt") >= wm_ts)
        state = read_or_none(self.spark, self.state_path,
                              T.StructType([T.StructField("event_id", T.StringType()),
                                            T.StructField("dt", T.TimestampType()),
                                            T.StructField("dt_day", T.DateType()),
                                            T.StructField("batch", T.LongType())]))
        passed = firsts
        if state is not None:
            live = state.where(F.col("batch") < batch_id)
            if wm_ts is not None:
                live = live.where((F.col("dt_day") >= utc_date(wm_ts)) & (F.col("dt") >= wm_ts))
            passed = firsts.join(live.select("event_id"), "event_id", "left_anti")
        passed = passed.select(*DEDUP_COLUMNS).persist()
        try:
            write_batch_partition(passed, self.output_path, batch_id)
            seen = passed.select("event_id", "dt", utc_date("dt").alias("dt_day"),
                                 F.lit(batch_id).cast("long").alias("batch"))
            seen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                .partitionBy("dt_day", "batch").parquet(self.state_path)
        finally:
            passed.unpersist()
        progress = batch.where(F.col("dt").isNotNull()).agg(F.max("dt").alias("max_dt"))
        write_batch_partition(progress, self.progress_path, batch_id)

    def read_output(self) -> DataFrame:
        schema = T.StructType([
            T.StructField("log_partition", T.IntegerType()), T.StructField("log_offset", T.LongType()),
            T.StructField("event_id", T.StringType()), T.StructField("dt", T.TimestampType()),
            T.StructField("domain", T.StringType()), T.StructField("page_id", T.StringType()),
            T.StructField("user_id", T.LongType()), T.StructField("batch", T.LongType())])
        return self.spark.read.schema(schema).parquet(self.output_path).select(*DEDUP_COLUMNS)


def dedup_stream(decoded: DataFrame, root: str, checkpoint: str, available_now: bool = False,
                 name: str | None = "dedup_redeliveries") -> tuple[StreamingQuery, EventDeduplicator]:
    """Start the deduplicating stream; its output folder holds each event's
    first record once."""
    dedup = EventDeduplicator(decoded.sparkSession, root)
    w = decoded.writeStream.foreachBatch(dedup.process).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start(), dedup
