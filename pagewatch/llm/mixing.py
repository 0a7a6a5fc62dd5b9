"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated for up to
`max_epochs` passes. A copy of a document finishes at the words its source has
served so far divided by the source's target. All copies are ranged by finish
time and cut where their words reach the total budget, which all sources
therefore reach together. A source takes the document at its cut as well if that
brings it nearer to its target.

Only document sizes take part in the queues. The outcome is one row for each
source (whole passes, and the place in the shuffled order where the last pass
stops), so the texts themselves are never shuffled.

Defined results: a null text has size 0; a null source is a source of its own,
last in order; a source without words has target 0 and none of its documents
is taken; rows that agree in doc_id, source and size are taken together; an
empty table gives an empty mix. Extra columns are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewatch.llm.text import broadcast_if_small, cut_lineage, fresh_name, word_count

ROWS_PER_RANGE = 5000


def _place(seed: int, *columns) -> F.Column:
    """Place of a row in the shuffled order, from 0 to 1, the same in every run."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11).cast("double") / F.lit(float(2 ** 53)))


def running_total(rows: DataFrame, keys: list[str], place: str, size: str, ranges: int) -> DataFrame:
    """Add `total`: the sum of `size` over the rows of the same keys whose
    `place` (0 to 1) is not larger. Rows are dealt to equal ranges of places, so
    a key with most of the rows is spread over tasks; ranges add up first."""
    ranged = rows.withColumn("range", F.least(F.floor(F.col(place) * ranges), F.lit(ranges - 1)))
    before = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*keys, "range").agg(F.sum(size).alias("range_size")) \
        .withColumn("before", F.coalesce(F.sum("range_size").over(before), F.lit(0))) \
        .select(*[F.col(k).alias(f"start_{k}") for k in keys], F.col("range").alias("start_range"), "before")
    same = [F.col(k).eqNullSafe(F.col(f"start_{k}")) for k in keys]
    inside = Window.partitionBy(*keys, "range").orderBy(place)  # equal places are summed together
    return ranged.withColumn("inside", F.sum(size).over(inside)) \
        .join(starts, [F.col("range") == F.col("start_range"), *same]) \
        .withColumn("total", F.col("before") + F.col("inside")) \
        .drop("range", "inside", "before", "start_range", *[f"start_{k}" for k in keys])


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """Each source's size and target. Sources by code point, null last, take
    `weights` in turn and share the total size; a target above `max_epochs`
    times its source is cut to that, and the others share the rest by weight."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")) \
        .withColumn("weight", F.element_at(F.array(*[F.lit(w) for w in weights]),
                                           (((F.row_number().over(order) - 1) % len(weights)) + 1).cast("int"))) \
        .withColumn("most", F.col("source_size") * max_epochs)
    # Sources reach their limit in order of limit / weight: find the first that does not.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    rest = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(earlier), F.lit(0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    return sources.withColumn("level", rest / open_weight) \
        .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"),
                                          F.struct(F.col("most") / F.col("weight"), "level"))).over(whole)["level"]) \
        .select("source", "source_size",
                F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def plan_mix(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """Decide the mix for `sizes` (source, place, size): for each source its
    size and target, the passes taken whole, and the last place taken in the
    pass after them (-1: none)."""
    sizes = cut_lineage(sizes)
    rows = sizes.count()
    ranges = max(1, rows // ROWS_PER_RANGE)
    targets = cut_lineage(source_targets(sizes, weights, max_epochs))
    queue = running_total(sizes, ["source"], "place", "size", ranges)
    served = queue.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))) \
        .where("target > 0") \
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))) \
        .withColumn("finish", (F.col("epoch") * F.col("source_size") + F.col("total")) / F.col("target")) \
        .select("source", "place", "size", "epoch", "finish")  # finish 1: the target is met
    # All sources reach their targets at finish time 1. A document that finishes
    # after 2 would take its source to twice its target and is not considered.
    served = cut_lineage(served.where("finish <= 2").withColumn("time", F.col("finish") / 2))
    budget = targets.agg(F.sum("source_size")).first()[0] or 0
    queue = running_total(served, [], "time", "size", max(1, 3 * ranges))
    at, taken = F.struct("finish", "epoch", "place"), F.col("total") <= budget
    cut = queue.groupBy("source").agg(F.max(F.when(taken, at)).alias("before"), F.min(F.when(~taken, at)).alias("after"))
    off = lambda c: F.abs(F.coalesce(F.col(f"{c}.finish"), F.lit(0.0)) - 1)
    last = cut.select("source", F.when(F.col("after").isNotNull() & (off("after") < off("before")), F.col("after"))
                      .otherwise(F.col("before")).alias("last"))
    # Nothing of a source is taken when its first document alone leads too far beyond its target.
    return targets.join(last.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left") \
        .select("source", "source_size", "target", F.coalesce("last.epoch", F.lit(0)).alias("whole_passes"),
                F.coalesce("last.place", F.lit(-1.0)).alias("last_place"))


def mix(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 11,
        size: F.Column | None = None) -> DataFrame:
    """Add to every document its `size`, `source_size`, `target` and `copies`:
    how often the mix takes it. Columns of those names are replaced."""
    size = word_count(F.col("text")) if size is None else size
    place = fresh_name(documents, "place")
    own = documents.withColumn("size", size) \
        .withColumn(place, _place(seed, F.col("doc_id"), F.col("source"), F.col("size")))
    plan = plan_mix(own.select("source", F.col(place).alias("place"), "size"), weights, max_epochs)
    of, passes, last = (fresh_name(documents, n) for n in ("of", "passes", "last"))
    plan = broadcast_if_small(plan.select(
        F.col("source").alias(of), "source_size", "target",
        F.col("whole_passes").alias(passes), F.col("last_place").alias(last)))
    return own.drop("source_size", "target", "copies") \
        .join(plan, F.col("source").eqNullSafe(F.col(of)), "left") \
        .withColumn("copies", F.when(F.col("target") > 0, F.col(passes) + (F.col(place) <= F.col(last)).cast("int"))
                    .otherwise(0)) \
        .drop(place, of, passes, last)


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with the
    columns of `documents`."""
    own = documents.select(F.struct(*documents.columns).alias("row"), "doc_id", "source", "text")
    mixed = mix(own, **settings).where("copies > 0") \
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return mixed.select("row.*")
