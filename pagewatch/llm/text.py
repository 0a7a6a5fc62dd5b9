"""What the text operators share: the definition of a word, the tables they
read and names for helper columns."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewatch.session import checkpoint_root

# A word is a run of characters other than the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
BATCH_BYTES = 4 << 20
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fresh_name(df: DataFrame, stem: str) -> str:
    """A column name that `df` does not have yet, in any letter case."""
    taken = {c.lower() for c in df.columns}
    name = f"_{stem}"
    while name.lower() in taken:
        name = f"_{name}"
    return name


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change a session setting for the time of a `with` block."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def small_batches(spark: SparkSession) -> None:
    """Let texts go to Python in batches of a few megabytes, however long they
    are. Spark reads the setting when a plan runs, so it stays with the session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and go on
    from the files, so that later steps neither recompute it nor depend on
    the executors that made it. The shuffle files behind it go once it is
    written: a loop of many steps needs no more disk than its largest one."""
    checkpoint_root(df.sparkSession)
    with setting(df.sparkSession, FREE_SHUFFLES, "true"):
        last_use = df.select("*")  # takes the setting with it
    return last_use.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """Write a lookup table out and count it: up to `rows` rows are sent to
    every task when it is joined, a larger one is joined by a shuffle."""
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= rows else df


def let(value: Column, body) -> Column:
    """`body(value)` with `value` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]
