"""Readers of the raw inputs: the message log, captured feed text and the API
access log, in batch and as streams.

The log is read either from Kafka (format and options as parameters) or from
Parquet folders holding the columns a Kafka read yields; downstream operators
see the same columns either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagewatch.model import API_CALLS_SCHEMA, FEED_SCHEMA, LOG_SCHEMA

KAFKA_COLUMNS = ["partition", "offset", "timestamp", "key", "value", "topic", "timestamp_type"]


def read_log(spark: SparkSession, source: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Bounded read of the whole log from the earliest record.

    With `fmt='kafka'` the options are passed to the Kafka source (for example
    `kafka.bootstrap.servers` and `subscribe`) and the read starts at the
    earliest offset unless told otherwise.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", **options}
        reader = spark.read.format("kafka").options(**opts)
        df = reader.load()
        return df.select(*[c if c != "timestamp_type" else "timestampType" for c in KAFKA_COLUMNS]) \
            .withColumnRenamed("timestampType", "timestamp_type")
    return spark.read.schema(LOG_SCHEMA).options(**options).format(fmt).load(source)


def read_log_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                    starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """The log as an unbounded stream.

    For Kafka the first start position is a parameter (earliest by default);
    a restart resumes from the checkpointed position, not from it. For a
    folder source, files are taken in arrival order; `maxFilesPerTrigger`
    bounds a micro-batch.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": starting_offsets, **options}
        df = spark.readStream.format("kafka").options(**opts).load()
        return df.withColumnRenamed("timestampType", "timestamp_type").select(*KAFKA_COLUMNS)
    return spark.readStream.schema(LOG_SCHEMA).options(**options).format(fmt).load(source)


def read_feed(spark: SparkSession, source: str) -> DataFrame:
    """Captured server-sent-event text, one row per line."""
    return spark.read.schema(FEED_SCHEMA).parquet(source)


def read_feed_stream(spark: SparkSession, source: str, **options: str) -> DataFrame:
    return spark.readStream.schema(FEED_SCHEMA).options(**options).parquet(source)


def read_api_calls(spark: SparkSession, source: str) -> DataFrame:
    """The access log of the question endpoints."""
    return spark.read.schema(API_CALLS_SCHEMA).parquet(source)


def table_path(root: str, name: str) -> str:
    """The Parquet location of one input table under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"
