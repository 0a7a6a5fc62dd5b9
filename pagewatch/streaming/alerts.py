"""Alerts on accounts that begin to create pages en masse, while the log streams in.

An account's load at log time T is the number of its events logged in the last
`window` up to T, redelivered copies left out. An alert is raised at T when the load
reaches `events` and was below that at the account's log time before.

The stream delivers records in log order. Several may carry one log time, and a
micro-batch may end between them, so a batch judges the times before its last
one; that one is judged when a later record arrives. Each batch writes its first
deliveries, alerts and progress under its own batch id, and reads only what earlier
batches wrote: a batch that is replayed after a failure overwrites itself, and no
alert is lost or repeated. A batch reads the event days that its windows and the
memory of copies touch. An account's rows of one batch and the two windows before
it are summed by log time before they are put in order, so the size of a trigger
bounds what one task orders.

Defined results: records without a user or event id are ignored, a record behind
the judged times counts in later loads only, and a copy that arrives later than
`memory` after the first delivery counts again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagewatch.functions import utc_date, version
from pagewatch.streaming.dedup import read_or_none
from pagewatch.streaming.feed import write_batch_partition

FIRSTS_SCHEMA = "event_id string, user_id long, log_ts timestamp, user_is_bot boolean, log_day date, batch long"
ALERTS_SCHEMA = "user_id long, alert_ts timestamp, events long, flagged_bot boolean, batch long"
ALERT_COLUMNS = ["user_id", "alert_ts", "events", "flagged_bot"]


def _micros(span: _dt.timedelta) -> int:
    return span // _dt.timedelta(microseconds=1)


class CreatorAlerts:
    """The alert rule with its tables under `root`: `firsts`, `alerts` and `progress`."""

    def __init__(self, spark: SparkSession, root: str, events: int = 5, window: _dt.timedelta = _dt.timedelta(hours=1),
                 memory: _dt.timedelta = _dt.timedelta(hours=24)):
        self.spark, self.root, self.events = spark, root.rstrip("/"), events
        self.window, self.memory = _micros(window), _micros(memory)

    def _read(self, table: str, schema: str) -> DataFrame:
        found = read_or_none(self.spark, f"{self.root}/{table}", schema)
        return self.spark.createDataFrame([], schema) if found is None else found

    def _firsts(self, since: int) -> DataFrame:
        """First deliveries logged at `since` (epoch microseconds) or later."""
        start = F.timestamp_micros(F.lit(since))
        return self._read("firsts", FIRSTS_SCHEMA).where((F.col("log_day") >= utc_date(start)) & (F.col("log_ts") >= start))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("log_ts", "log_partition", "log_offset", "event_id", "user_id", "user_is_bot").persist()
        try:
            low, high = batch.agg(F.min(F.unix_micros("log_ts")), F.max(F.unix_micros("log_ts"))).first()
            if low is None:
                return
            judged = self._read("progress", "judged long, batch long").where(F.col("batch") < batch_id) \
                .agg(F.max("judged")).first()[0]
            self._keep_firsts(batch, batch_id, low)
            judged = low if judged is None else judged
            write_batch_partition(self._alerts(judged, high, batch_id), f"{self.root}/alerts", batch_id)
            write_batch_partition(self.spark.range(1).select(F.lit(max(judged, high)).alias("judged")),
                                  f"{self.root}/progress", batch_id)
        finally:
            batch.unpersist()

    def _keep_firsts(self, batch: DataFrame, batch_id: int, low: int) -> None:
        seen = self._firsts(low - self.memory).where(F.col("batch") < batch_id).select("event_id")
        firsts = batch.where("user_id is not null and event_id is not null").groupBy("event_id") \
            .agg(F.min_by(F.struct("user_id", "log_ts", "user_is_bot"), version()).alias("first")) \
            .join(seen, "event_id", "left_anti").select("event_id", "first.*")
        firsts.withColumn("log_day", utc_date("log_ts")).withColumn("batch", F.lit(batch_id).cast("long")) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("log_day", "batch").parquet(f"{self.root}/firsts")

    def _loads(self, firsts: DataFrame) -> DataFrame:
        """For each account and log time `at`: the load, and time and load before."""
        in_order = Window.partitionBy("user_id").orderBy("at")
        last = in_order.rangeBetween(1 - self.window, 0)
        return firsts.groupBy("user_id", F.unix_micros("log_ts").alias("at")) \
            .agg(F.count("*").alias("n"), F.max(F.coalesce("user_is_bot", F.lit(False))).alias("bot")) \
            .select("user_id", "at", F.sum("n").over(last).alias("events"), F.max("bot").over(last).alias("flagged_bot")) \
            .withColumn("at_before", F.lag("at").over(in_order)) \
            .withColumn("events_before", F.lag("events").over(in_order))

    def _alerts(self, judged: int, high: int, batch_id: int) -> DataFrame:
        """Alerts at log times from `judged` up to, but without, `high`."""
        past = judged - self.window  # loads from here on are whole
        firsts = self._firsts(past - self.window).where(F.col("batch") <= batch_id)
        busy = self._loads(firsts).where((F.col("at") >= judged) & (F.col("at") < high) & (F.col("events") >= self.events))
        rising = busy.where((F.col("at_before") >= past) & (F.col("events_before") < self.events))
        # Many events at one log time after a pause: the load before the pause decides.
        paused = busy.where("at_before is null or at_before < %d" % past).drop("at_before", "events_before")
        if not paused.isEmpty():
            history = self._read("firsts", FIRSTS_SCHEMA).where(F.col("batch") <= batch_id) \
                .join(paused.select("user_id").distinct(), "user_id", "left_semi")
            before = self._loads(history).select("user_id", "at", "events_before")
            rising = rising.select(*paused.columns).unionByName(
                paused.join(before, ["user_id", "at"]).where(F.coalesce("events_before", F.lit(0)) < self.events)
                .select(*paused.columns))
        return rising.select("user_id", F.timestamp_micros("at").alias("alert_ts"), "events", "flagged_bot")

    def read_alerts(self) -> DataFrame:
        return self._read("alerts", ALERTS_SCHEMA).select(*ALERT_COLUMNS)


def alert_stream(decoded: DataFrame, root: str, checkpoint: str, available_now: bool = False,
                 name: str | None = "creator_alerts") -> tuple[StreamingQuery, CreatorAlerts]:
    """Start the alerts; started again on the same folders, they go on where they stopped."""
    alerts = CreatorAlerts(decoded.sparkSession, root)
    w = decoded.writeStream.foreachBatch(alerts.process).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start(), alerts
