"""The prefix trie against one built in plain Python. All conversations are made up for the tests."""

import random
from hashlib import sha256

import pytest

from romiflow.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, n_convs string"  # the last two clash with names used inside


def plain_trie(conversations):
    members = {}
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(key)
    out = []
    for path, keys in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = sum(len(p) == len(path) + 1 for p in below)
        leaves = sum(not any(q != p and q[: len(p)] == p for q in below) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(map(str, sorted(k for k in keys if len(conversations[k]) == len(path))))
        parent = min(members[path[:-1]]) if path else None
        out.append((min(keys), len(path), parent, len(keys), children, leaves, saved, sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def table(spark, conversations):
    rows = [(key, k, role or None, text or None, "x", "y") for key, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(9).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def nodes(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("shard", [3, 4096])
def test_trie_equals_plain_python(spark, monkeypatch, shard):
    monkeypatch.setattr(trie, "SHARD_CONVERSATIONS", shard)
    rng = random.Random(shard)
    made = {k: [(rng.choice("ua"), rng.choice(["", "é", "hello"])) for _ in range(rng.randrange(6))] for k in range(-3, 60)}
    made |= {100 + k: [("s", "the same opening")] * 2 + [("u", str(k // 2))] for k in range(30)}
    made |= {200: [("u", "on and on")] * 300, 201: [("u", "on and on")] * 299}
    ids = spark.createDataFrame([(k,) for k in made], "conv_id long")
    df = trie.prefix_trie(table(spark, made), ids)
    assert df.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert nodes(df) == plain_trie(made)


def test_odd_rows(spark):
    rows = [(1, None, None, "a", "", ""), (1, 0, "u", "b", "", ""), (1, 0, "u", "b", "", ""), (2, None, "", "a", "", ""), (None, 1, "u", "b", "", "")]
    got = nodes(trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)))
    assert got == plain_trie({1: [("", "a"), ("u", "b"), ("u", "b")], 2: [("", "a")]})
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
