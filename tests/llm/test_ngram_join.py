"""The join against a comparison of all pairs of word tuples."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from pagewatch.llm import ngram_join
from pagewatch.llm.ngram_join import keep_one_of_each, link_components, may_be_similar, parity_sketch, similar
from pagewatch.llm.shingles import shingle_set, word_hashes


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets, parent = [shingles(t) for _, t in rows], list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                parent[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return sorted(((d, len(s), least.get(root(i))) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=str)


def made_rows(seed):
    """Invented texts: near copies at all distances, chains, quoted passages, copies."""
    r = random.Random(seed)
    word = lambda: r.choice("abcdefghij") + str(r.randrange(60))
    passage = [word() for _ in range(40)]
    texts = []
    for _ in range(12):
        base = [word() for _ in range(r.choice([3, 5, 6, 20, 60, 150]))]
        if r.random() < 0.5:
            base[2:2] = passage
        for _ in range(r.choice([1, 2, 8])):
            texts.append(" ".join(base))
            for _ in range(r.randrange(3)):
                base = list(base)
                base[r.randrange(len(base))] = word()
    texts += [None, "", " \n\t", "One", "one", "ONE two", "é É", "É é", "a b c", "x " * 50, "x " * 90]
    r.shuffle(texts)
    return list(enumerate(texts, 10)) + [(10, "repeated id " * 9), (None, texts[0]), (None, "no id at all here")]


# Without star rounds, every link has to come from the pairs of groups.
@pytest.mark.parametrize("seed,frequent_from,star_rounds", [(1, 8, 2), (2, 2, 2), (3, 3, 2), (4, 3, 0), (5, 8, 0)])
def test_components_equal_all_pairs(spark, monkeypatch, seed, frequent_from, star_rounds):
    monkeypatch.setattr(ngram_join, "FREQUENT_FROM", frequent_from)
    monkeypatch.setattr(ngram_join, "STAR_ROUNDS", star_rounds)
    rows = made_rows(seed)
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("text", "TEXT")
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in link_components(df).collect()]
    want = expected(rows)
    assert sorted(got, key=str) == want


def test_one_document_of_each_component_stays(spark):
    rows = [(5, "a b c d e f g", "x"), (3, "A b c d e f g", "y"), (7, "other words", "z"), (7, "other words", "z"),
            (7, "a b c d e f g", "q"), (None, "lonely", "n"), (None, "lonely", "m"), (9, None, "e")]
    out = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, variant string"))
    assert out.columns == ["doc_id", "text", "variant"]
    assert sorted((str(r.doc_id), str(r.text)) for r in out.collect()) == [
        ("3", "A b c d e f g"), ("7", "other words"), ("9", "None"), ("None", "lonely")]


def test_different_texts_under_one_id_stay(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(7, "one text"), (7, "another text"), (7, "another text"), (8, "third text"), (None, long), (None, long + " end"),
            (None, "fourth text")]
    out = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = sorted(r.text for r in out if not r.text.startswith("w0"))
    assert texts == ["another text", "fourth text", "one text", "third text"] and len(out) == 5


def test_empty_table(spark):
    assert link_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_words_and_sketches():
    text = "Ab  cd\tEF\x0b gh   x" + " y" * 3000
    assert len(word_hashes(text)) == len(re.findall(r"[^\x20\x09-\x0D]+", text))
    assert (shingle_set("ONE two") == shingle_set(" one\nTwo ")).all()
    r = np.random.default_rng(1)
    for n, changed in ((40, 3), (900, 80), (900, 700), (5000, 500)):
        a = np.unique(r.integers(0, 2 ** 63, n).astype(np.uint64))
        b = np.unique(np.concatenate([a[changed:], r.integers(0, 2 ** 63, changed // 2).astype(np.uint64)]))
        if similar(a, b):
            assert may_be_similar(parity_sketch(a), parity_sketch(b), len(a), len(b))
