"""Dense global ranking without funnelling rows through one task.

`row_number()` over a window with no partition moves every row into a single
partition. Here the rows are range-partitioned on the ranking order instead,
numbered inside each partition, and shifted by the sizes of the partitions
before them. Only one row per partition, the size table, is combined in one
place, and it is broadcast back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewatch.session import checkpoint_root

# monotonically_increasing_id() holds the partition above this many bits and the
# row's place in its partition below them.
PLACE_BITS = 33


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                num_partitions: int | None = None, group: list[str] | None = None) -> DataFrame:
    """Add `rank_col` = 1, 2, ... following `order` (within each `group`
    when given), which must be a total order over the rows of a group (ties
    broken by unique keys) for the ranks to be deterministic. Null group keys
    form one group.

    Rows are range-partitioned on (group, order), so even one group larger
    than a task can hold is spread over several partitions; each row's rank
    is its position in its partition plus the rows of its group in earlier
    partitions."""
    spark = df.sparkSession
    group = group or []
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + order
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # the numbering is written to the shared checkpoint folder: both uses
    # below read the same rows, no executor memory is held, and losing an
    # executor does not lose them
    checkpoint_root(spark)
    numbered = ranged.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    place = F.col("_row").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    numbered = numbered.select("*", F.shiftright("_row", PLACE_BITS).alias("_pid"), place.alias("_local")).drop("_row")
    # per (partition, group): its first local number and its size
    cells = numbered.groupBy("_pid", *group).agg(F.min("_local").alias("_start"), F.count(F.lit(1)).alias("_size"))
    # per group, at most one row for each partition it lies in
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select(F.col("_pid").alias("_cell"), *[F.col(g).alias(f"_group_{g}") for g in group], "_start",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    same = reduce(lambda a, b: a & b, [F.col("_pid") == F.col("_cell"),
                                       *(F.col(g).eqNullSafe(F.col(f"_group_{g}")) for g in group)])
    # without groups there is one row per partition: a bounded table
    joined = numbered.join(offsets if group else F.broadcast(offsets), same)
    return joined.select(*df.columns, (F.col("_offset") + F.col("_local") - F.col("_start") + 1).cast("int")
                         .alias(rank_col))
