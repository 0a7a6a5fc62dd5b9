"""The trie against a plain dictionary of prefixes."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from pagewatch.llm.prefix_trie import prefix_trie


def expected(conversations):
    """conversations: id to list of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        child = lambda n: [m for m in members if len(m) == len(n) + 1 and m[:len(n)] == n]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(child(node)),
                     sum(not child(n) for n in below), saved, sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("seed,block", [(1, 1), (2, 2), (3, 4), (4, 4)])
def test_nodes_equal_a_dictionary_of_prefixes(spark, seed, block):
    r = random.Random(seed)  # invented chat turns: few texts, so that openings are shared
    turn = lambda: (r.choice(["user", "assistant", ""]), r.choice(["hi", "hi there", "", "a b c"]))
    conversations = {100 - c: [] if r.random() < 0.1 else [turn() for _ in range(r.choice([1, 2, 4, 5, 9]))]
                     for c in range(40)}
    long = [turn() for _ in range(30)]
    conversations |= {1: long, 2: long[:29], 3: long[:4], 4: list(long), 5: long[:12] + [turn()]}
    rows = [(c, t, role or None, text or None, "x") for c, turns in conversations.items()
            for t, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted((tuple(x) for x in prefix_trie(df, ids, block).collect()), key=str) == expected(conversations)


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    same = (7, None, "user", "a b")
    df = spark.createDataFrame([same, same, (None, 1, "user", "a b"), (9, 0, None, None)], schema)
    got = {(x.conv_id, x.depth): x for x in prefix_trie(df).collect()}
    assert set(got) == {(7, 0), (7, 1), (7, 2), (9, 1)}
    assert got[7, 0].n_convs == 3 and got[7, 0].n_leaves == 2 and got[7, 0].saved_tokens == 2
    assert got[7, 1].ends_sha256 == sha256(b"").hexdigest()  # the conversation without an id ends here
    assert prefix_trie(df.limit(0)).count() == 0
