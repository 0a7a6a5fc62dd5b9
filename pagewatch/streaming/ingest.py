"""Continuous ingest of the log into the users and pages tables.

One decoded stream feeds two queries. Each micro-batch is resolved per key
and appended to its table's change log under its batch id, so a batch that
is replayed after a failure overwrites itself, and the upsert rule (the latest
non-null value per column wins) makes the result independent of batching,
order and redelivery. Each query keeps its own fixed checkpoint folder, so a
restart resumes at the committed position instead of the newest offset.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagewatch.operators.events import decode_events, page_records, user_activity_rows
from pagewatch.sources.log import read_log_stream
from pagewatch.streaming.store import ChangeLogStore


def decoded_log_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                       starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """The log as a stream of decoded events. Archive copies of a record are
    not removed here: the tables' upsert rule absorbs them."""
    return decode_events(read_log_stream(spark, source, fmt, starting_offsets, **options), dedup=False)


def _start(df: DataFrame, write, checkpoint: str, name: str | None, available_now: bool) -> StreamingQuery:
    w = df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def _writer(batch: DataFrame) -> str:
    """The id of the running query, which its checkpoint keeps over restarts: a
    new checkpoint is a new writer and cannot replace the batches of an old one."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "stream"


def users_ingest(decoded: DataFrame, table_root: str, checkpoint: str, name: str | None = "users_ingest",
                 available_now: bool = False) -> StreamingQuery:
    """Keep the users activity table current from the decoded stream."""
    store = ChangeLogStore(decoded.sparkSession, table_root, "users")

    def write(batch: DataFrame, batch_id: int) -> None:
        store.append(user_activity_rows(batch), batch_id=batch_id, writer=_writer(batch))

    return _start(decoded, write, checkpoint, name, available_now)


def pages_ingest(decoded: DataFrame, table_root: str, checkpoint: str, name: str | None = "pages_ingest",
                 available_now: bool = False) -> StreamingQuery:
    """Keep the pages table current from the decoded stream."""
    store = ChangeLogStore(decoded.sparkSession, table_root, "pages")

    def write(batch: DataFrame, batch_id: int) -> None:
        store.append(page_records(batch), batch_id=batch_id, writer=_writer(batch))

    return _start(decoded, write, checkpoint, name, available_now)


def ingest_paths(root: str) -> dict[str, str]:
    """Fixed locations of the two tables and their checkpoints under a root."""
    root = root.rstrip("/")
    return {
        "users": f"{root}/tables/users", "pages": f"{root}/tables/pages",
        "users_checkpoint": f"{root}/checkpoints/users", "pages_checkpoint": f"{root}/checkpoints/pages",
    }


def ingest(decoded: DataFrame, root: str, available_now: bool = False, name: str = "ingest") -> list[StreamingQuery]:
    """Fan one decoded stream out to the users and pages ingests, each with a
    fixed checkpoint under `root`. Calling it again on the same root resumes
    both from their committed positions. The queries are named
    `<name>_users` and `<name>_pages`; give each concurrent fan-out its own
    name, as a session allows one active query per name."""
    p = ingest_paths(root)
    return [
        users_ingest(decoded, p["users"], p["users_checkpoint"], name=f"{name}_users", available_now=available_now),
        pages_ingest(decoded, p["pages"], p["pages_checkpoint"], name=f"{name}_pages", available_now=available_now),
    ]


def _await(queries: list[StreamingQuery], until) -> None:
    """Wait until `until(queries)`, then stop all of them and raise the failure
    of any that failed."""
    try:
        while not until(queries):
            time.sleep(0.2)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err


def await_either(queries: list[StreamingQuery]) -> None:
    """Wait on queries that run on and stop them all as soon as one stops."""
    _await(queries, lambda qs: not all(q.isActive for q in qs))


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries that end on their own (available-now runs); one that
    fails stops the others."""
    _await(queries, lambda qs: not any(q.isActive for q in qs) or any(q.exception() is not None for q in qs))
