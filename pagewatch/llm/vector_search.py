"""Exact top-k inner products by the three-phase uniform threshold method.

Vectors are cut into slices of components; each slice is a list of partial
scores for every query, spread over all tasks.

1. Every task gathers, for each query and slice, its entries with the highest
   partial scores. The k best totals among them give a score that the true
   top k must reach: the safe cutoff.
2. The cutoff is broadcast. An entry whose total reaches it must reach the
   uniform share, cutoff divided by the number of slices, in at least one
   slice, so each task collects the entries that do.
3. Only these are resolved to exact totals, and the k best remain.

Queries go in blocks of bounded size, each against all vectors. Scores are
integers, computed without rounding.

Defined results: vectors that are null or hold null or non-finite components
take no part; a shorter vector counts as filled up with zeros; ties go to the
smaller id; rows with the query's id are never among its results; of several
rows with one query id the first by component order asks; repeated rows are
entries of their own; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EXACT = 2.0 ** 53


def scaled_vectors(embeddings: DataFrame, id_column: str = "vec_id", vector: str = "embedding",
                   scale: int = 256) -> DataFrame:
    """vec_id and `v`, the components as floor(scale * x); unusable rows drop out."""
    x = F.transform(vector, lambda c: c.cast("double"))
    bad = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return embeddings.select(F.col(id_column).cast("long").alias("vec_id"), x.alias("x")) \
        .where(F.col("vec_id").isNotNull() & F.col("x").isNotNull() & ~F.exists("x", bad)) \
        .select("vec_id", F.transform("x", lambda c: F.floor(c * scale)).alias("v"))


def _matrix(rows: list, width: int) -> np.ndarray:
    """Rows as a matrix of `width` columns: longer ones cut, shorter ones filled
    with zeros (queries set the width, so what is cut has no partner)."""
    out = np.zeros((len(rows), width), np.int64)
    for i, r in enumerate(rows):
        part = r[:width]
        out[i, :len(part)] = part
    return out


def _products(q: np.ndarray, v: np.ndarray) -> np.ndarray:
    """q times v transposed: in floating point where that is exact, else in integers."""
    if not q.size or not v.size:
        return np.zeros((len(q), len(v)), np.int64)
    if float(np.abs(q).max()) * float(np.abs(v).max()) * q.shape[1] < EXACT:
        return (q.astype(np.float64) @ v.T.astype(np.float64)).astype(np.int64)
    return q @ v.T


def _blocks(batches: Iterator[pa.RecordBatch], width: int, rows: int = 1000):
    for b in batches:
        for start in range(0, b.num_rows, rows):
            part = b.slice(start, rows)
            yield part.column("vec_id").to_numpy(), _matrix(part.column("v").to_pylist(), width)


_ENTRIES = ["query_id", "vec_id", "score"]
_SCHEMA = "query_id long, vec_id long, score long"


def _batch(query_ids, vec_ids, scores) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (query_ids, vec_ids, scores)], _ENTRIES)


def _k_best(at: np.ndarray, score: np.ndarray, vec_ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best entries of each query `at`, ties to the smaller id."""
    order = np.lexsort((vec_ids, -score, at))
    starts = np.searchsorted(at[order], at[order])
    return order[np.arange(len(order)) - starts < k]


def _best(entries: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return entries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, slices: int) -> DataFrame:
    cuts = [c for c in np.array_split(np.arange(queries.shape[1]), slices) if len(c)] or [np.arange(0)]
    shared = vectors.sparkSession.sparkContext.broadcast((ids, queries))

    def local_lists(batches):
        """The entries with the k highest partial scores of each slice, by task and block."""
        ids, q = shared.value
        for vec_ids, v in _blocks(batches, q.shape[1]):
            partial = [_products(q[:, c], v[:, c]) for c in cuts]
            total, take = sum(partial), min(k + 1, len(vec_ids))
            chosen = np.unique(np.concatenate([
                (np.argpartition(-p, take - 1, axis=1)[:, :take] + np.arange(len(ids))[:, None] * len(vec_ids)).ravel()
                for p in partial]))
            at, entry = np.divmod(chosen, len(vec_ids))
            other = ids[at] != vec_ids[entry]
            at, entry = at[other], entry[other]
            yield _batch(ids[at], vec_ids[entry], total[at, entry])

    def kth_best(batches):
        """Of the entries a task has seen, only the k highest scores of each query matter."""
        held: dict[int, list[int]] = {}
        for b in batches:
            for query, score in zip(b.column("query_id").to_pylist(), b.column("score").to_pylist()):
                held.setdefault(query, []).append(score)
            held = {q: sorted(s, reverse=True)[:k] for q, s in held.items()}
        pairs = [(q, s) for q, scores in held.items() for s in scores]
        yield _batch([p[0] for p in pairs], [0] * len(pairs), [p[1] for p in pairs])

    gathered = vectors.mapInArrow(local_lists, _SCHEMA).mapInArrow(kth_best, _SCHEMA)
    cutoffs = {r["query_id"]: r["score"] for r in _best(gathered, k).where(F.col("rank") == k).collect()}
    # A query with fewer than k other vectors has no cutoff: everything may be in its result.
    lowest = np.iinfo(np.int64).min
    safe = vectors.sparkSession.sparkContext.broadcast(np.array([cutoffs.get(i, lowest) for i in ids.tolist()]))

    def sufficient(batches):
        ids, q = shared.value
        cutoff = safe.value[:, None]
        for vec_ids, v in _blocks(batches, q.shape[1]):
            partial = [_products(q[:, c], v[:, c]) for c in cuts]
            enough = np.zeros(partial[0].shape, bool)
            for p in partial:
                enough |= p >= cutoff // len(cuts)
            at, entry = np.nonzero(enough)
            score = sum(p[at, entry] for p in partial)
            keep = (score >= safe.value[at]) & (ids[at] != vec_ids[entry])
            at, entry, score = at[keep], entry[keep], score[keep]
            best = _k_best(at, score, vec_ids[entry], k)
            yield _batch(ids[at[best]], vec_ids[entry[best]], score[best])

    return _best(vectors.mapInArrow(sufficient, _SCHEMA), k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, slices: int = 4, block: int = 2048) -> DataFrame:
    """For each row of `queries` its k vectors of highest inner product:
    query_id, rank from 1, vec_id, score. Both tables hold vec_id and `v`."""
    found, last = None, None
    while True:
        rest = queries if last is None else queries.where(F.col("vec_id") > last)
        rows = rest.groupBy("vec_id").agg(F.min("v").alias("v")).orderBy("vec_id").limit(block).collect()
        if rows or found is None:
            ids = np.array([r["vec_id"] for r in rows], np.int64)
            q = _matrix([r["v"] for r in rows], max([len(r["v"]) for r in rows], default=0))
            part = _search_block(vectors, ids, q, k, slices)
            found = part if found is None else found.unionByName(part)
        if len(rows) < block:
            return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
        last = rows[-1]["vec_id"]
