"""Fill-in-middle and licence scans against plain versions of their rules."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from pagewatch.llm import fill_in_middle as fim
from pagewatch.llm import license_scan

WORDS = ["word", "é", "日本", "a", "<", "<P", "S>", "don't", "𝄞x", "x" * 300]
GAPS = [" ", "\n", "\t \r", "  ", "\x0b\x0c"]


def random_text(r, n):
    """Invented text with odd white space and characters of one to four bytes."""
    text = "".join(r.choice(GAPS) + r.choice(WORDS) for _ in range(n))
    return text.strip() if r.random() < 0.5 else text + r.choice(["", " ", "\n\n"])


def expected_cut(doc_id, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest, n = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest(), len(units)
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", text, None, None
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return n, "spm", f"<S>{s}<P>{p}<M>{m}", len(p), len(m)
    return n, "psm", f"<P>{p}<S>{s}<M>{m}", len(p), len(m)


@pytest.mark.parametrize("block", [1, 7, 4096])
def test_cuts_equal_the_plain_rule(spark, block):
    r = random.Random(block)
    rows = [(i, random_text(r, r.choice([1, 3, 20, 400]))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, " "), (203, "has <M> inside"), (204, "one"), (204, "one"), (205, "w " * 60_000)]
    df = spark.createDataFrame([(*x, "other") for x in rows], "doc_id long, text string, output string")
    out = fim.fill_in_middle(df, fim.Layout(block=block))
    got = out.withColumn("back", fim.restored(out["output"], out["form"])).collect()
    assert sorted((x.doc_id, *x[1:6]) for x in got if x.doc_id != 205) == \
        sorted((i, *expected_cut(i, t)) for i, t in rows if i != 205)
    assert {(x.doc_id, x.back) for x in got} == {(i, t or "") for i, t in rows}
    assert {"plain", "psm", "spm"} == {x.form for x in got}
    assert fim.fill_in_middle(df.limit(0)).count() == 0


def test_phrases_are_found_wherever_their_words_stand(spark):
    r = random.Random(3)
    parts = ["mit", "License", "MIT", "apache", "general", "Public", "license", "x", "é", "42"]
    rows = [(i, r.choice(["", "- "]).join(r.choice(parts) + r.choice([" ", ", ", "\n", "_"]) for _ in range(r.randrange(60))))
            for i in range(120)]
    rows += [(500, None), (501, ""), (None, "the MIT License"), (502, "mit license " * 30_000), (7, "mit license"), (7, "mit license")]
    df = spark.createDataFrame([(*x, "other") for x in rows], "doc_id long, text string, labels string")
    got = license_scan.scan_licenses(df).collect()

    def expected(doc_id, text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for label, phrase in license_scan.PHRASES for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        return (doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
                ",".join(sorted({label for _, label in places})))

    assert sorted((tuple(x[:6]) for x in got), key=str) == sorted((expected(*x) for x in rows), key=str)
    assert all(set(x.base_labels.split(",")) <= set(x.labels.split(",")) or not x.base_labels for x in got)
    assert license_scan.scan_licenses(df.limit(0)).count() == 0


def test_changed_notices_are_found_and_mentions_are_not(spark):
    isc = license_scan.NOTICES[7][1]
    rows = [(1, f"intro {isc} end"), (2, isc.replace("any purpose", "any good purpose").upper()),
            (3, "a permit to use this software for any purpose"), (4, "Licensed under CC BY-NC 4.0."),
            (5, "The licence of the house was lost."), (6, isc.replace(" ", "\n") + "\n" + isc)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {x.doc_id: (x.labels, x.score) for x in license_scan.scan_licenses(df).collect()}
    assert got[1] == ("isc", 1.0) and got[2][0] == "isc" and 0.7 <= got[2][1] <= 1
    assert got[3] == ("", 0.0) and got[5] == ("", 0.0) and got[4] == ("cc", 1.0) and got[6][0] == "isc"
    assert license_scan.license_spans(df).where("doc_id = 6").count() == 2
