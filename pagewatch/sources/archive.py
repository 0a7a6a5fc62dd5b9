"""A clean archive of the log, built from exports that may overlap."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewatch.model import LOG_SCHEMA

# Offsets of a partition are looked at in segments of this length, so that one long
# partition is spread over many tasks.
SEGMENT = 1_000_000
POSITION = ["partition", "offset"]


def read_archive(spark: SparkSession, path: str) -> DataFrame | None:
    """The archived records, or None where nothing is archived yet."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def append_to_archive(log: DataFrame, path: str) -> None:
    """Add the records of an export that the archive lacks, each position once, with
    all columns as logged. An export that is archived already adds nothing."""
    new = log.select(*LOG_SCHEMA.names).dropDuplicates(POSITION)
    held = read_archive(log.sparkSession, path)
    if held is not None:
        new = new.join(held.select(*POSITION), POSITION, "left_anti")
    new.repartitionByRange(*POSITION).sortWithinPartitions(*POSITION).write.mode("append").parquet(path)


def _segments(log: DataFrame) -> DataFrame:
    """Records, rows and bounds of each segment of each partition."""
    return log.groupBy(*POSITION).agg(F.count("*").alias("rows"), F.min("timestamp").alias("first_ts"),
                                      F.max("timestamp").alias("last_ts")) \
        .groupBy("partition", F.floor(F.col("offset") / SEGMENT).alias("segment")).agg(
            F.min("offset").alias("first"), F.max("offset").alias("last"), F.count("*").alias("records"),
            F.sum("rows").alias("rows"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def partition_summary(log: DataFrame) -> DataFrame:
    """Per partition of an export: its bounds, distinct records, repeated rows and how
    many offsets between the bounds are missing."""
    first, last, records = F.min("first"), F.max("last"), F.sum("records")
    return _segments(log).groupBy("partition").agg(
        first.alias("first_offset"), last.alias("last_offset"), records.alias("records"),
        (F.sum("rows") - records).alias("repeated_rows"), (last - first + 1 - records).alias("missing_offsets"),
        F.min("first_ts").alias("first_log_ts"), F.max("last_ts").alias("last_log_ts"))


def missing_ranges(log: DataFrame) -> DataFrame:
    """The gaps: partition, first_missing and last_missing offset. Gaps inside a
    segment are looked for only where records are missing; gaps between segments show
    in the segments' bounds."""
    segments = _segments(log)
    gaps = lambda rows, at, following: rows.where(F.col(following) > F.col(at) + 1).select(
        "partition", (F.col(at) + 1).alias("first_missing"), (F.col(following) - 1).alias("last_missing"))
    along = Window.partitionBy("partition").orderBy("segment")
    between = gaps(segments.withColumn("next", F.lead("first").over(along)), "last", "next")
    holed = segments.where(F.col("records") < F.col("last") - F.col("first") + 1).select("partition", "segment")
    inside = log.select(*POSITION, F.floor(F.col("offset") / SEGMENT).alias("segment")).distinct() \
        .join(holed, ["partition", "segment"], "left_semi")
    along = Window.partitionBy("partition", "segment").orderBy("offset")
    return gaps(inside.withColumn("next", F.lead("offset").over(along)), "offset", "next").unionByName(between)
