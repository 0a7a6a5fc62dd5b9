"""Quality classifier: random-indexing word vectors and a two-layer network.

A word's vector is the sum of the sparse random index vectors of the words
around it in a labelled sample (random indexing). Words outside the sample's
vocabulary share the vector of their shape, such as `Aa.` or `A!`, so unseen
words still carry signal. A document is pooled twice, over its words and over
its distinct words, and a small numpy network turns the pooled vectors into a
score. A temperature fitted on rows the network did not see calibrates it.

Defined results: a null or empty text is scored like any other (it pools to
zeros); repeated rows get equal scores; an empty table gives an empty result;
columns other than the id and the text are never read. With no labelled rows
every score is 0.5, with one class only the score is that class's smoothed
share.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewatch.llm.text import small_batches

SHAPES = 1024


@dataclass(frozen=True)
class Settings:
    """`sample_rows` bounds the labelled rows the model is fitted on; the
    vocabulary size bounds what is sent to the executors (about 4 MB)."""

    sample_rows: int = 8000
    vocabulary: int = 15000
    dimensions: int = 48
    nonzero: int = 6
    window: int = 2
    hidden: int = 32
    epochs: int = 60
    learning_rate: float = 0.01
    weight_decay: float = 1e-4
    calibration_share: float = 0.2
    seed: int = 7
    partitions: int = 8


class _Classes(dict):
    """Character to character class, filled as characters are met."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = "0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        return self[code]


_CLASSES = _Classes()
_RUN = re.compile(r"(.)\1+", re.S)


def shape(word: str) -> str:
    """Letters, capitals and digits by class, runs shortened: `THE!!` is `A!`."""
    return _RUN.sub(r"\1", word.translate(_CLASSES))[:12]


@dataclass
class WordIds:
    """Word to row of the vector table: known words first, then shapes."""

    known: dict[str, int]
    shapes: dict[str, int] = field(default_factory=dict)

    def __call__(self, word: str) -> int:
        row = self.known.get(word)
        if row is None:
            s = shape(word)
            row = self.shapes.get(s)
            if row is None:
                row = len(self.known) + zlib.crc32(s.encode("utf-8", "replace")) % SHAPES
                if len(self.shapes) < 100_000:
                    self.shapes[s] = row
        return row


def index_vectors(rows: int, s: Settings) -> np.ndarray:
    """One sparse vector of +1 and -1 entries for each row, the same in every task."""
    rng = np.random.default_rng(s.seed)
    out = np.zeros((rows, s.dimensions), np.float32)
    at = rng.integers(0, s.dimensions, (rows, s.nonzero))
    out[np.arange(rows)[:, None], at] = rng.choice(np.float32([-1, 1]), (rows, s.nonzero))
    return out


def context_sums(texts: Iterator[str], ids: WordIds, s: Settings) -> np.ndarray:
    """For each word, the sum of its neighbours' index vectors over `texts`."""
    rows = len(ids.known) + SHAPES
    index, out = index_vectors(rows, s), np.zeros((rows, s.dimensions), np.float32)
    for text in texts:
        a = np.fromiter(map(ids, (text or "").split()), np.int64)
        for start in range(0, len(a), 100_000):
            part = a[start:start + 100_000 + s.window]
            for gap in range(1, s.window + 1):
                left, right = part[:-gap], part[gap:]
                for to, other in ((left, right), (right, left)):
                    if len(to):
                        order = np.argsort(to, kind="stable")
                        words, first = np.unique(to[order], return_index=True)
                        out[words] += np.add.reduceat(index[other[order]], first)
    return out


def pool(text: str | None, ids: WordIds, vectors: np.ndarray) -> np.ndarray:
    """A document's features: mean vector over words, mean over distinct words,
    length and share of distinct words."""
    counts = Counter((text or "").split())
    n, d = sum(counts.values()), vectors.shape[1]
    out = np.zeros(2 * d + 2, np.float32)
    if n:
        rows = np.fromiter(map(ids, counts), np.int64, len(counts))
        weights = np.fromiter(counts.values(), np.float32, len(counts))
        size = rows.max() + 1
        if len(rows) > 20_000:  # very long texts: sum by table row, not by word
            out[:d] = np.bincount(rows, weights, size) @ vectors[:size] / n
            out[d:2 * d] = np.bincount(rows, minlength=size) @ vectors[:size] / len(rows)
        else:
            own = vectors[rows]
            out[:d], out[d:2 * d] = weights @ own / n, own.mean(0)
        out[2 * d:] = np.log1p(n) / 10, len(counts) / n
    return out


@dataclass
class Network:
    """Inputs standardised, one hidden layer, one output divided by a temperature."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.w1 + self.b1) @ self.w2 + self.b2

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def _log_loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - y * logits))


def train_network(x: np.ndarray, y: np.ndarray, s: Settings) -> Network:
    """Fit by Adam in small batches; the last share of the rows sets the temperature."""
    x, y = x.astype(np.float64), y.astype(np.float64)
    rng = np.random.default_rng(s.seed)
    order = rng.permutation(len(y))
    held = order[:int(len(y) * s.calibration_share)]
    fit = order[len(held):]
    share = (y.sum() + 1) / (len(y) + 2)
    d = x.shape[1]
    net = Network(x[fit].mean(0) if len(fit) else np.zeros(d), x[fit].std(0) + 1e-3 if len(fit) else np.ones(d),
                  rng.normal(0, d ** -0.5, (d, s.hidden)), np.zeros(s.hidden),
                  np.zeros(s.hidden), float(np.log(share / (1 - share))))
    if len(set(y[fit])) < 2:
        return net
    net.w2 = rng.normal(0, s.hidden ** -0.5, s.hidden)
    z, b2 = (x - net.mean) / net.scale, np.array([net.b2])
    params = [net.w1, net.b1, net.w2, b2]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(s.epochs):
        for rows in np.array_split(rng.permutation(fit), max(1, len(fit) // 128)):
            step += 1
            h = np.tanh(z[rows] @ net.w1 + net.b1)
            error = (1 / (1 + np.exp(-(h @ net.w2 + b2[0]))) - y[rows]) / len(rows)
            back = np.outer(error, net.w2) * (1 - h * h)
            slopes = [z[rows].T @ back + s.weight_decay * net.w1, back.sum(0),
                      h.T @ error + s.weight_decay * net.w2, np.array([error.sum()])]
            for p, g, m, v in zip(params, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= s.learning_rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    net.b2 = float(b2[0])
    if len(held):
        logits = net.logits(x[held])
        net.temperature = float(min(np.geomspace(0.25, 8, 61), key=lambda t: _log_loss(logits / t, y[held])))
    return net


@dataclass
class QualityModel:
    known: dict[str, int]
    vectors: np.ndarray
    network: Network


def fit(labelled: DataFrame, settings: Settings = Settings()) -> QualityModel:
    """Fit on `labelled` (text, label 0 or 1), which holds a bounded sample.

    Counting words, summing contexts and pooling run in tasks; the driver gets
    the vocabulary, one table of sums for each of a fixed number of
    partitions, and one feature row for each sampled document.
    """
    s = settings
    small_batches(labelled.sparkSession)
    sample = labelled.select("text", F.col("label").cast("int").alias("label")) \
        .repartition(s.partitions).persist()
    words = sample.select(F.explode(F.split(F.coalesce("text", F.lit("")), r"\s+")).alias("word")) \
        .where("word <> ''").groupBy("word").count() \
        .orderBy(F.desc("count"), "word").limit(s.vocabulary).collect()
    known = {r["word"]: i for i, r in enumerate(words)}

    def sums(batches):
        texts = (t for b in batches for t in b.column("text").to_pylist())
        out = context_sums(texts, WordIds(known), s)
        yield pa.RecordBatch.from_pydict({"sums": pa.array([out.tobytes()], pa.binary())})

    vectors = np.zeros((len(known) + SHAPES, s.dimensions), np.float32)
    for row in sample.mapInArrow(sums, "sums binary").toLocalIterator():
        vectors += np.frombuffer(row["sums"], np.float32).reshape(vectors.shape)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)

    def features(batches):
        ids = WordIds(known)
        for b in batches:
            made = [pool(t, ids, vectors).tobytes() for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"x": pa.array(made, pa.binary()), "label": b.column("label")})

    rows = sorted((r["x"], r["label"]) for r in sample.mapInArrow(features, "x binary, label int").collect())
    sample.unpersist()
    x = np.array([np.frombuffer(r[0], np.float32) for r in rows]).reshape(len(rows), 2 * s.dimensions + 2)
    return QualityModel(known, vectors, train_network(x, np.array([r[1] for r in rows]), s))


def score(documents: DataFrame, model: QualityModel, id_column: str = "doc_id") -> DataFrame:
    """Score every whole text: the id, `score` from 0 to 1, `predicted` 0 or 1."""
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col("text").cast("string").alias("text"))
    small_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        m = shared.value
        ids = WordIds(m.known)
        for b in batches:
            x = [pool(t.as_py(), ids, m.vectors) for t in b.column("text")]
            p = m.network.scores(np.array(x)) if x else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(p, pa.float64()), pa.array(p >= 0.5).cast(pa.int32())],
                ["doc_id", "score", "predicted"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, score double, predicted int")


def keep_good(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The rows whose text scores 0.5 or more, as they are."""
    small_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        m = shared.value
        ids = WordIds(m.known)
        for b in batches:
            x = [pool(t.as_py(), ids, m.vectors) for t in b.column("text")]
            yield b.filter(pa.array(m.network.scores(np.array(x)) >= 0.5)) if x else b

    return documents.mapInArrow(run, documents.schema)


def held_out(doc_id) -> F.Column:
    """Rows kept from training: a third of the ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Texts and labels of at most `sample_rows` labelled documents outside the
    held-out third. A document with conflicting labels counts as label 0."""
    chosen = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))) \
        .groupBy("doc_id").agg(F.min("quality").cast("int").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.sample_rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
