"""The trie of conversation prefixes: which openings conversations share, and how
many words a cache of shared prefixes saves.

A node is a distinct sequence of the first turns of a conversation. Conversations
are cut into blocks of a fixed number of turns. They are grouped by their
successive block digests first: those with the same blocks up to here and the same
next block are one row. Only where siblings differ in that next block are its turn
boundaries compared one by one; elsewhere every boundary in it has the same members.

Sums over subtrees need no walk through the tree. Each node belongs to its smallest
conversation, whose nodes form a chain down to the end of it. A chain's sum goes
once to every node above it, and inside the chain each node takes what lies below.

Conversations of any length are spread over tasks: turns are numbered by ranges, and
only one row for each block meets in the window that follows a conversation.

Defined results: turns are ordered by number, nulls first, ties by a hash of role
and text; a null role or text is read as empty; repeated rows are turns of their
own; a null conversation id is one conversation, above all others, written as empty
text; other columns are ignored; an empty table has no nodes.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewatch.llm.text import cut_lineage, let, small_batches, word_count
from pagewatch.operators.ranking import global_rank

EMPTY_DIGEST = sha256(b"").hexdigest()
# Depths whose sums are added up together before a conversation's window.
STRETCH = 1024


def _digest(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def _start(block: Column, a: Column, b: Column) -> Column:
    """The node at the start of a block, from two sums over the blocks before it."""
    return _digest(*(F.concat(x.cast("decimal(38,0)").cast("string"), F.lit("/")).cast("binary") for x in (block, a, b)))


def _blocks(turns: DataFrame, size: int) -> DataFrame:
    """One row for each block of each conversation: conv_id, block, its `start`
    node and `turns`, each with its node, parent, depth and words."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", _digest(F.concat(F.length(role), F.lit(":"), role, text).cast("binary"))
                        .alias("digest"), word_count(text).alias("words"))
    at = F.col("place") - 1
    numbered = global_rank(rows, [F.col("turn").asc_nulls_first(), F.col("digest")], "place", group=["conv_id"])
    cut = numbered.groupBy("conv_id", F.floor(at / size).alias("block")) \
        .agg(F.sort_array(F.collect_list(F.struct("place", "digest", "words"))).alias("own"))
    whole = F.md5(F.concat(F.col("block").cast("string").cast("binary"), F.array_join(F.transform(
        "own", lambda t: F.hex(t["digest"])), "").cast("binary")))
    number = lambda first: F.conv(F.substring(whole, first, 15), 16, 10).cast("decimal(19,0)")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0)).cast("decimal(38,0)")
    summed = cut.withColumn("a", number(1)).withColumn("b", number(16)) \
        .withColumn("a0", earlier("a")).withColumn("b0", earlier("b")) \
        .withColumn("start", _start(F.col("block"), F.col("a0"), F.col("b0"))) \
        .withColumn("next", _start(F.col("block") + 1, F.col("a0") + F.col("a"), F.col("b0") + F.col("b")))
    inner = lambda i: F.when(i == size, F.col("next")).when(i == 0, F.col("start")).otherwise(_digest(
        F.col("start"), F.array_join(F.transform(F.slice("own", 1, i), lambda t: F.hex(t["digest"])), "").cast("binary")))
    nodes = let(F.transform(F.sequence(F.lit(0), F.size("own")), inner), lambda keys: F.transform("own", lambda t, i: F.struct(
        F.get(keys, i + 1).alias("node"), F.get(keys, i).alias("parent"),
        (F.col("block") * size + i + 1).alias("depth"), t["words"].alias("words"))))
    return summed.select("conv_id", "block", "start", nodes.alias("turns"))


def _nodes(blocks: DataFrame) -> DataFrame:
    """Every node below the root: node, parent, depth, words, n_convs and its
    smallest conversation."""
    last = F.element_at("turns", -1)["node"]
    shared = cut_lineage(blocks.groupBy("start", last.alias("last")).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns")))
    alone = shared.groupBy("start").agg(F.count("*").alias("siblings")).where("siblings = 1").select("start")
    turns = lambda df: df.select("n_convs", "conv_id", F.inline("turns"))
    compared = turns(shared.join(alone, "start", "left_anti")).groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("words").alias("words"),
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return compared.unionByName(turns(shared.join(alone, "start", "left_semi")))


def _ends(last: DataFrame) -> DataFrame:
    """For each node the digest of the conversations that end there. Their ids are
    streamed in order, so their number does not matter."""
    def run(batches):
        rows = ((node, c) for b in batches for node, c in zip(b.column("end").to_pylist(), b.column("id").to_pylist()))
        made = []
        for node, own in groupby(rows, key=lambda r: r[0]):
            digest, comma = sha256(), b""
            for _, c in own:
                digest.update(comma + c.encode())
                comma = b","
            made.append((node, digest.hexdigest()))
            if len(made) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], ["end", "ends_sha256"])
                made = []
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], ["end", "ends_sha256"])

    ordered = last.repartition("end").sortWithinPartitions("end", F.col("conv_id").asc_nulls_last())
    return ordered.select("end", F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("id")) \
        .mapInArrow(run, "end binary, ends_sha256 string")


def _below(nodes: DataFrame) -> DataFrame:
    """Adds `tokens_below` and `leaves_below`: the sums of `saved` and `leaf` over the
    node and the deeper nodes of its chain."""
    stretch = F.floor(F.col("depth") / STRETCH)
    sums = nodes.groupBy("conv_id", stretch.alias("stretch")).agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf"))
    later = Window.partitionBy("conv_id").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    deeper = sums.select(F.col("conv_id").alias("chain_"), F.col("stretch").alias("stretch_"), *(
        F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"{c}_") for c in ("saved", "leaf")))
    inside = Window.partitionBy("conv_id", "stretch").orderBy(F.desc("depth"))
    return nodes.withColumn("stretch", stretch) \
        .withColumn("tokens_below", F.sum("saved").over(inside)).withColumn("leaves_below", F.sum("leaf").over(inside)) \
        .join(deeper, F.col("conv_id").eqNullSafe(F.col("chain_")) & (F.col("stretch") == F.col("stretch_"))) \
        .withColumn("tokens_below", F.col("tokens_below") + F.col("saved_")) \
        .withColumn("leaves_below", F.col("leaves_below") + F.col("leaf_")).drop("chain_", "stretch", "stretch_", "saved_", "leaf_")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = 4) -> DataFrame:
    """One row for each node: conv_id (its smallest conversation), depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (words that the
    subtree's conversations share) and ends_sha256. `conversations` names all ids
    where some have no turns."""
    small_batches(turns.sparkSession)
    blocks = cut_lineage(_blocks(turns, block))
    root = _start(F.lit(0), F.lit(0), F.lit(0))
    ends = F.struct("block", F.element_at("turns", -1)["node"].alias("node"))
    last = blocks.groupBy("conv_id").agg(F.max(ends)["node"].alias("end"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").alias("id_")).distinct()
        last = ids.join(last, F.col("id_").eqNullSafe(F.col("conv_id")), "left") \
            .select(F.col("id_").alias("conv_id"), F.coalesce("end", root).alias("end"))
    last = cut_lineage(last)
    top = last.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        root.alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("words"), "n_convs", "conv_id")
    nodes = cut_lineage(_nodes(blocks).unionByName(top))
    children = nodes.groupBy(F.col("parent").alias("above")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, F.col("node") == F.col("above"), "left").drop("above") \
        .withColumn("n_children", F.coalesce("n_children", F.lit(0))) \
        .withColumn("leaf", (F.col("n_children") == 0).cast("long")) \
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("words"))
    nodes = cut_lineage(_below(nodes))
    chains = nodes.groupBy(F.col("conv_id").alias("chain")).agg(
        F.min("depth").alias("top"), F.sum("saved").alias("tokens"), F.sum("leaf").alias("leaves")).where("top > 0")
    # What a chain passes on to the nodes above it: those of its conversation up to there, and the root.
    passed = blocks \
        .join(chains, F.col("conv_id").eqNullSafe(F.col("chain")) & (F.col("block") * block + 1 < F.col("top"))) \
        .select("tokens", "leaves", "top", F.inline("turns")).where("depth < top").select("node", "tokens", "leaves") \
        .unionByName(chains.select(root.alias("node"), "tokens", "leaves")) \
        .groupBy(F.col("node").alias("to")).agg(F.sum("tokens").alias("tokens"), F.sum("leaves").alias("leaves"))
    above = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(passed, F.col("node") == F.col("to"), "left") \
        .join(above, F.col("parent") == F.col("above"), "left") \
        .join(_ends(last), F.col("node") == F.col("end"), "left") \
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                (F.col("leaves_below") + F.coalesce("leaves", F.lit(0))).alias("n_leaves"),
                (F.col("tokens_below") + F.coalesce("tokens", F.lit(0))).alias("saved_tokens"),
                F.coalesce("ends_sha256", F.lit(EMPTY_DIGEST)).alias("ends_sha256"))
