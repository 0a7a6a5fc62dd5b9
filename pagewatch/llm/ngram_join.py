"""Exact Jaccard self-join of documents on word shingles, by grouped prefixes.

Two documents link when their shingle sets have a Jaccard similarity of 0.8 or
more. Such sets must share a shingle among the first fifth of each in any
common order (the prefix). Frequent shingles, counted over the whole corpus,
come last in that order, so passages that many documents quote stay out of the
prefixes.

1. Documents with the same set are one variant; variants with the same prefix
   and size are one group, which posts its prefix once.
2. Pairs of groups that share a posting are filtered: sizes and ends of prefixes
   say how many shingles the members of both can have in common at most. Each
   group is paired with one centre of the posting first; a large group of near
   copies thus falls into one component after as many comparisons as it has
   members.
3. What is left are postings with more than one component: there, groups are
   paired where they hold different components and each one's size lies within the
   other's reach. Many texts around one common passage thus hardly meet.
4. The pairs of groups that pass are expanded to their variants, once, however
   many postings they share.

A pair of variants is compared by parity sketches first, which never reject a
similar pair: by one of 512 bits while groups are expanded, then by one as long as
the sets need. What passes is compared by its whole sets.

Defined results: a null or empty text has an empty set and links with nothing;
fewer than five words are one shingle; rows that repeat an id are documents of
their own; a row with a null id takes part, but gives its id to no component;
other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from pagewatch.llm.components import components
from pagewatch.llm.shingles import mix, shingle_set
from pagewatch.llm.text import broadcast_if_small, cut_lineage, small_batches

# Similarity is PART / WHOLE = 0.8 or more, in whole numbers.
PART, WHOLE = 4, 5
DOCUMENTS_PER_RANGE = 1000
# Shingles in fewer documents than this are rare; of the others, the table that
# every task gets holds at most so many. It decides the order only, not the result.
FREQUENT_FROM, FREQUENT_MOST = 8, 1_000_000
STAR_ROUNDS = 2
# 64-bit words of the sketch that goes with each member of a posting.
BRIEF_WORDS = 8
# Ranges of sizes for each factor of e.
SIZE_STEPS = 20


@dataclass(frozen=True)
class Frequent:
    """The frequent shingles: their leading bits in order, in how many documents
    each occurs, and how many trailing bits are left out (`drop`)."""

    keys: np.ndarray
    counts: np.ndarray
    drop: int


_LOW = np.uint64(0xFFFFFFFF)


def _range_blocks(keys: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each range of `keys`: the keys' low 32 bits and the other
    columns as packed arrays, in order of the keys."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    ranges, first = np.unique(keys >> np.uint64(32), return_index=True)
    packed = [np.split(c, first[1:])[:len(ranges)] for c in ((keys & _LOW).astype(np.uint32), *(c[order] for c in columns))]
    return pa.RecordBatch.from_arrays(
        [pa.array(ranges.astype(np.int64)), *(pa.array([part.tobytes() for part in c], pa.binary()) for c in packed)],
        ["range", "keys", "values"][:1 + len(packed)])


def _whole_ranges(batches):
    """Blocks arrive in order of their range: yields each range's keys and
    values together. Only one range is held at a time."""
    current, keys, values = None, [], []
    for b in batches:
        packed = b.column("values") if "values" in b.schema.names else [None] * b.num_rows
        for number, k, v in zip(b.column("range").to_pylist(), b.column("keys"), packed):
            if keys and number != current:
                yield (np.uint64(current) << np.uint64(32)) | np.concatenate(keys), np.concatenate(values)
                keys, values = [], []
            current = number
            keys.append(np.frombuffer(k.as_buffer(), np.uint32).astype(np.uint64))
            values.append(np.zeros(0, np.uint64) if v is None else np.frombuffer(v.as_buffer(), np.uint64))
    if keys:
        yield (np.uint64(current) << np.uint64(32)) | np.concatenate(keys), np.concatenate(values)


def frequent_shingles(documents: DataFrame) -> Frequent:
    """Count every shingle of the corpus. Tasks send them in blocks of 32-bit
    values, one for each range of the hash; the ranges grow with the corpus."""
    bits = max(1, int(documents.count() // DOCUMENTS_PER_RANGE).bit_length())
    drop = 32 - bits

    def blocks(batches):
        for b in batches:
            for start in range(0, b.num_rows, 2000):
                texts = set(b.column("text").slice(start, 2000).to_pylist())
                yield _range_blocks(np.concatenate([np.zeros(0, np.uint64), *(shingle_set(t) for t in texts)])
                                    >> np.uint64(drop))

    def count(batches):
        for keys, _ in _whole_ranges(batches):
            keys, n = np.unique(keys, return_counts=True)
            often = n >= FREQUENT_FROM
            yield pa.RecordBatch.from_arrays([pa.array(keys[often].astype(np.int64)), pa.array(n[often], pa.int64())],
                                             ["key", "n"])

    counted = documents.select("text").mapInArrow(blocks, "range long, keys binary") \
        .repartition("range").sortWithinPartitions("range").mapInArrow(count, "key long, n long")
    top = counted.orderBy(F.desc("n"), "key").limit(FREQUENT_MOST).toArrow()
    keys = top.column("key").to_numpy().astype(np.uint64)
    order = np.argsort(keys)
    return Frequent(keys[order], top.column("n").to_numpy()[order], drop)


def prefix(shingles: np.ndarray, frequent: Frequent) -> tuple[np.ndarray, bytes]:
    """The shingles of which a similar set must hold at least one, rare ones
    first, then by rising frequency; and the place of the last in that order."""
    size = len(shingles) - (PART * len(shingles) + WHOLE - 1) // WHOLE + 1
    if len(frequent.keys):
        own = shingles >> np.uint64(frequent.drop)
        at = np.minimum(np.searchsorted(frequent.keys, own), len(frequent.keys) - 1)
        n = np.where(frequent.keys[at] == own, frequent.counts[at], 0)
        if n.any():
            order = np.lexsort((shingles, n))[:size]
            return shingles[order], _place(n[order[-1]], shingles[order[-1]])
    return shingles[:size], _place(0, shingles[size - 1])


def _place(count: int, shingle: int) -> bytes:
    return int(count).to_bytes(8, "big") + int(shingle).to_bytes(8, "big")


def parity_sketch(shingles: np.ndarray, bits: int = 0) -> np.ndarray:
    """Bits that say whether an odd number of shingles falls on them, by default
    about two for each shingle. Sets that differ in d shingles differ in at most
    d bits."""
    bits = bits or max(64, 1 << int(2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool))


def may_be_similar(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int) -> bool:
    """False only if the sketches prove that the sets are not similar."""
    while len(a) != len(b):  # halves of the longer one add up to the shorter length
        if len(a) < len(b):
            a, b = b, a
        a = a[:len(a) // 2] ^ a[len(a) // 2:]
    differ = int(np.bitwise_count(a ^ b).sum())
    return differ * (PART + WHOLE) <= (size_a + size_b) * (WHOLE - PART)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return WHOLE * both >= PART * (len(a) + len(b) - both)


def _digest(values: np.ndarray, size: int) -> bytes:
    return hashlib.blake2b(values.tobytes(), digest_size=16, salt=size.to_bytes(8, "little")).digest()


def _group(posted: np.ndarray, size: int) -> int:
    """Number of the group of sets with this prefix and size. Should two groups
    ever get one number, their members are compared in vain, nothing else."""
    return int.from_bytes(_digest(posted, size)[:8], "little", signed=True)


def measure(documents: DataFrame, frequent: Broadcast) -> DataFrame:
    """For each row its set's size, digest (`variant`), group, end of prefix
    (`last`), sketch and sketch of fixed length (`brief`)."""
    def run(batches):
        for b in batches:
            for start in range(0, b.num_rows, 500):
                part, out = b.slice(start, 500), []
                for text in part.column("text"):
                    s = shingle_set(text.as_py())
                    posted, last = prefix(s, frequent.value) if len(s) else (s, None)
                    out.append((len(s), _digest(s, len(s)), _group(posted, len(s)), last, parity_sketch(s).tobytes(),
                                parity_sketch(s, 64 * BRIEF_WORDS).view(np.int64)))
                n, variant, group, last, sketch, brief = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(variant, pa.binary()),
                     pa.array(group, pa.int64()), pa.array(last, pa.binary()), pa.array(sketch, pa.binary()),
                     pa.array(brief, pa.list_(pa.int64()))],
                    ["doc_id", "size", "variant", "group", "last", "sketch", "brief"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, size long, variant binary, group long, last binary, sketch binary, brief array<long>")


def shared_postings(documents: DataFrame, frequent: Broadcast) -> DataFrame:
    """(posting, group, shingles) for the prefix shingles that two or more groups
    post. Shingles posted by the same groups are one posting, named by the hash of
    those groups; `shingles` says how many they are."""
    def post(batches):
        for b in batches:
            for start in range(0, b.num_rows, 2000):
                groups: dict[int, np.ndarray] = {}  # copies post once
                for text in set(b.column("text").slice(start, 2000).to_pylist()):
                    s = shingle_set(text)
                    if len(s):
                        posted, _ = prefix(s, frequent.value)
                        groups.setdefault(_group(posted, len(s)), posted)
                if groups:
                    keys = np.concatenate(list(groups.values())) >> np.uint64(frequent.value.drop)
                    numbers = np.repeat(np.array(list(groups), np.int64), [len(p) for p in groups.values()])
                    yield _range_blocks(keys, numbers.view(np.uint64))

    def meet(batches):
        for keys, groups in _whole_ranges(batches):
            order = np.lexsort((groups, keys))
            keys, groups = keys[order], groups[order]
            new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (groups[1:] != groups[:-1])])
            keys, groups = keys[new], groups[new]
            _, first, n = np.unique(keys, return_index=True, return_counts=True)
            names = np.repeat(np.add.reduceat(mix(groups), first), n)
            pairs, count = np.unique(np.stack([names, groups])[:, np.repeat(n, n) > 1], axis=1, return_counts=True)
            columns = [*pairs.view(np.int64), count]
            for start in range(0, len(count), 50_000):
                yield pa.RecordBatch.from_arrays([pa.array(c[start:start + 50_000]) for c in columns],
                                                 ["posting", "group", "shingles"])

    return documents.select("text").mapInArrow(post, "range long, keys binary, values binary") \
        .repartition("range").sortWithinPartitions("range") \
        .mapInArrow(meet, "posting long, group long, shingles long") \
        .groupBy("posting", "group").agg(F.sum("shingles").alias("shingles"))


def _mixed(postings: DataFrame, parts: DataFrame) -> DataFrame:
    """Postings that hold more than one component, with the components' parts of
    their groups: posting, inside and the columns of `parts`. A group with several
    components is a posting of its own (`inside`), as its members have the whole
    prefix in common."""
    groups = parts.groupBy("group").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    mixed = postings.join(groups, "group").groupBy("posting") \
        .agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low <> high").select("posting")
    posted = postings.select("posting", "group", F.lit(False).alias("inside")).join(mixed, "posting")
    own = groups.where("low <> high").select(F.col("group").alias("posting"), "group", F.lit(True).alias("inside"))
    return cut_lineage(posted.unionByName(own).join(parts, "group"))


def _parts(variants: DataFrame, turn: int) -> DataFrame:
    """One row for each component of each group: what its variants have in common,
    how many they are, one of them (`chosen`), and its sketch if it is alone."""
    return variants.groupBy("group", "label").agg(
        *(F.first(c).alias(c) for c in ("size", "most", "last", "degree")), F.count("*").alias("n"),
        F.when(F.count("*") == 1, F.first("brief")).alias("brief"),
        F.min_by("variant", F.struct(F.xxhash64("variant", F.lit(turn)), "variant")).alias("chosen"))


def _other() -> list[F.Column]:
    """The columns of a group as the second one of a pair."""
    return [F.col(c).alias(f"{c}_b") for c in ("group", "label", "size", "most", "last", "brief")]


def _groups_possible() -> F.Column:
    """Whether two groups may have similar members. Groups of one member each are
    told apart by their sketches. Where one prefix ends before
    the other, its shingles are in both sets only if both post them, so its members
    have no more than `most` shingles in common with any other."""
    common = F.least(F.when(F.col("last") <= F.col("last_b"), F.col("most")).otherwise(F.col("most_b")),
                     "size", "size_b")
    sizes = F.col("inside") | ((PART + WHOLE) * common >= PART * (F.col("size") + F.col("size_b")))
    return sizes & F.coalesce(_sketches_possible(), F.lit(True))


def _sketches_possible() -> F.Column:
    """Sketches of similar sets differ in no more bits than the sets do in shingles."""
    differ = sum(F.bit_count(F.col("brief")[i].bitwiseXOR(F.col("brief_b")[i])) for i in range(BRIEF_WORDS))
    return (PART + WHOLE) * differ <= (WHOLE - PART) * (F.col("size") + F.col("size_b"))


def _star_pairs(mixed: DataFrame, variants: DataFrame, turn: int) -> DataFrame:
    """Every group with one centre of its posting, expanded to pairs of variants. The
    first turn takes the variant with the most postings in common with others: the
    text from which a group of near copies was made. Later turns take any other one."""
    first = -F.col("degree") if turn == 0 else F.lit(0)
    centre = mixed.groupBy("posting").agg(F.min_by(
        F.struct(F.col("chosen").alias("b"), *_other()),
        F.struct(first, F.xxhash64("chosen", F.lit(turn)), "chosen")).alias("c")).select("posting", "c.*")
    pairs = mixed.join(centre, "posting").where((F.col("label") != F.col("label_b")) & _groups_possible()) \
        .select("group", "label", "b").distinct()
    ends = variants.select(F.col("variant").alias("b"), F.col("size").alias("size_b"), F.col("brief").alias("brief_b"))
    return pairs.join(ends, "b").join(variants.select("group", "label", "variant", "size", "brief"), ["group", "label"]) \
        .where(_sketches_possible()).select(F.col("variant").alias("a"), "b")


def _size_step(size: F.Column) -> F.Column:
    """Number of the range of sizes that holds `size`; each is a twentieth wider than the last."""
    return F.floor(F.log(size) * SIZE_STEPS)


def _reach() -> F.Column:
    """The ranges of sizes in which a group can have similar partners whose prefix
    ends no earlier than its own: it has at most `most` shingles in common with them."""
    least = F.ceil(PART * F.col("size") / WHOLE)
    largest = F.floor((PART + WHOLE) * F.col("most") / PART - F.col("size"))
    return F.when(F.col("inside"), F.array(_size_step(F.col("size")))) \
        .when(least <= largest, F.sequence(_size_step(least), _size_step(largest))) \
        .otherwise(F.array().cast("array<bigint>"))


def _meetings(reaches_first: bool) -> F.Column:
    """Rows (first, step) on which the groups of a posting meet: `first` says which
    side's prefix ends first. That side goes to all sizes in its reach, the other
    to its own. Texts that only share a frequent passage reach few sizes or none."""
    def at(steps, first):
        return F.transform(steps, lambda step: F.struct(F.lit(first).alias("first"), step.alias("step")))

    own = F.array(_size_step(F.col("size")))
    return F.inline(F.concat(at(_reach(), reaches_first), at(own, not reaches_first)))


def _cross_pairs(mixed: DataFrame, variants: DataFrame) -> DataFrame:
    """All pairs of groups from different components of a posting that sizes allow,
    expanded to pairs of variants. The largest component is met by the others only,
    never by itself."""
    largest = mixed.groupBy("posting", "label").agg(F.sum("n").alias("n")) \
        .groupBy("posting").agg(F.max_by("label", F.struct("n", "label")).alias("largest"))
    mixed = mixed.join(largest, "posting")
    others = mixed.where("label <> largest").select("posting", _meetings(False), *_other())
    pairs = mixed.select("*", _meetings(True)).join(others, ["posting", "first", "step"]).where(
        (F.col("first") == (F.col("last") <= F.col("last_b")))
        & (F.col("label") != F.col("label_b")) & _groups_possible()
        & ((F.col("label") == F.col("largest")) | (F.col("label") < F.col("label_b")))) \
        .select("group", "label", "group_b", "label_b").distinct()
    own = variants.select("group", "label", "variant", "size", "brief")
    other = own.select(*(F.col(c).alias(f"{c}_b") for c in own.columns))
    return pairs.join(own, ["group", "label"]).join(other, ["group_b", "label_b"]).where(_sketches_possible()) \
        .select(F.col("variant").alias("a"), F.col("variant_b").alias("b"))


def _sketch_filter(pairs: DataFrame, variants: DataFrame) -> DataFrame:
    side = lambda c: variants.select(F.col("variant").alias(c), F.col("sketch").alias(f"sketch_{c}"),
                                     F.col("size").alias(f"size_{c}"))

    def run(batches):
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("sketch_a", "sketch_b", "size_a", "size_b")]
            keep = [may_be_similar(np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8), m, n)
                    for a, b, m, n in zip(*columns)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    distinct = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return distinct.join(side("a"), "a").join(side("b"), "b") \
        .select("a", "b", "sketch_a", "sketch_b", "size_a", "size_b").mapInArrow(run, "a binary, b binary")


def _verify(pairs: DataFrame, variants: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs whose whole sets are similar; sets are made anew from the texts."""
    pairs = cut_lineage(pairs)
    needed = pairs.select(F.explode(F.array("a", "b")).alias("variant")).distinct() \
        .join(variants.select("variant", "example"), "variant")
    needed = broadcast_if_small(needed.select(F.col("variant").alias("wanted"), "example"), 1_000_000)

    def sets(batches):
        for b in batches:
            for start in range(0, b.num_rows, 500):
                part = b.slice(start, 500)
                made = [shingle_set(t.as_py()) for t in part.column("text")]
                keep = [_digest(s, len(s)) == w for s, w in zip(made, part.column("wanted").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("wanted"), pa.array([s.tobytes() for s in made], pa.binary())],
                    ["variant", "shingles"]).filter(pa.array(keep, pa.bool_()))

    # An id may stand on several rows: the digest says which text is meant.
    found = documents.select("doc_id", "text").join(needed, F.col("doc_id").eqNullSafe(F.col("example"))) \
        .select("wanted", "text").mapInArrow(sets, "variant binary, shingles binary")
    found = cut_lineage(found.dropDuplicates(["variant"]))

    def run(batches):
        for b in batches:
            keep = [similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64))
                    for x, y in zip(b.column("x").to_pylist(), b.column("y").to_pylist())]
            yield b.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(found.select(F.col("variant").alias("a"), F.col("shingles").alias("x")), "a") \
        .join(found.select(F.col("variant").alias("b"), F.col("shingles").alias("y")), "b") \
        .select("a", "b", "x", "y").mapInArrow(run, "a binary, b binary")


def link_components(documents: DataFrame) -> DataFrame:
    """One row for each document: doc_id, n_shingles, component_id, the smallest
    id that it reaches by links, the digest of its set (`variant`) and the one
    that names its component (`label`; null for a text without words)."""
    small_batches(documents.sparkSession)
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_shingles(documents))
    measured = cut_lineage(measure(documents, frequent))
    postings = cut_lineage(shared_postings(documents, frequent))
    own = measured.where("size > 0").groupBy("variant").agg(
        F.min("doc_id").alias("example"), F.first("group").alias("group"), F.first("size").alias("size"),
        F.first("last").alias("last"), F.first("sketch").alias("sketch"), F.first("brief").alias("brief"))
    degrees = postings.groupBy("group").agg(F.count("*").alias("degree"), F.sum("shingles").alias("shared"))
    rest = F.floor((PART * F.col("size") + WHOLE - 1) / WHOLE) - 1  # what follows the prefix
    own = cut_lineage(own.join(degrees, "group", "left").withColumn("degree", F.coalesce("degree", F.lit(0)))
                      .withColumn("most", rest + F.coalesce("shared", F.lit(0))).drop("shared"))
    variants, links = own.withColumn("label", F.col("variant")), None
    for turn in range(STAR_ROUNDS + 1):
        mixed = _mixed(postings, _parts(variants, turn))
        pairs = _star_pairs(mixed, variants, turn) if turn < STAR_ROUNDS else _cross_pairs(mixed, variants)
        found = _verify(_sketch_filter(pairs, own), own, documents)
        links = found if links is None else links.unionByName(found)
        links = components(links).select(F.col("node").alias("a"), F.col("label").alias("b"))
        variants = own.join(links.withColumnRenamed("a", "variant"), "variant", "left") \
            .withColumn("label", F.coalesce("b", "variant")).drop("b")
    labels = links.select(F.col("a").alias("variant"), F.col("b").alias("label"))
    smallest = own.join(labels, "variant", "left").withColumn("label", F.coalesce("label", "variant"))
    least = smallest.groupBy("label").agg(F.min("example").alias("component_id"))
    named = smallest.join(least, "label").select("variant", "component_id", "label")
    return measured.select("doc_id", "size", "variant").join(named, "variant", "left") \
        .select("doc_id", F.col("size").alias("n_shingles"),
                F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
                "variant", "label")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The rows of `documents` without near copies: of each component the
    document with the smallest id, once; a document without an id only where none
    has one. Different texts under one id are documents of their own. Texts
    without words are copies only under the same id."""
    linked = cut_lineage(link_components(documents))
    rows = linked.groupBy("doc_id").agg(F.count("*").alias("rows"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "variant")).alias("first")
    kept = linked.where("label is not null").groupBy("label").agg(first).select("first.doc_id", "first.variant") \
        .unionByName(linked.where("label is null").select("doc_id", "variant").distinct())
    single = rows.where("rows = 1 and doc_id is not null").join(kept, "doc_id").select("doc_id")
    # Ids on several rows need the text itself to tell which row is meant.
    several = rows.where("rows > 1 or doc_id is null").select(F.col("doc_id").alias("several"))
    again = documents.join(broadcast_if_small(several), F.col("doc_id").eqNullSafe(F.col("several")), "left_semi")

    def add_variant(batches):
        for b in batches:
            made = (shingle_set(t.as_py()) for t in b.column("text"))
            yield b.append_column("variant_", pa.array([_digest(s, len(s)) for s in made], pa.binary()))

    schema = StructType([*documents.schema.fields, StructField("variant_", BinaryType())])
    chosen = kept.select(F.col("doc_id").alias("id_"), F.col("variant").alias("wanted_"))
    again = again.mapInArrow(add_variant, schema).join(
        chosen, F.col("doc_id").eqNullSafe(F.col("id_")) & (F.col("variant_") == F.col("wanted_")), "left_semi")
    again = again.dropDuplicates(["doc_id", "variant_"])
    return documents.join(broadcast_if_small(single, 1_000_000), "doc_id", "left_semi").select(documents.columns) \
        .unionByName(again.select(documents.columns))
