"""The trie of conversation beginnings against a plain count of every beginning."""

import hashlib
import random

import pytest

from folioscope.llm import prefix_trie


def plain_trie(conversations):
    """Rows of the trie from whole conversations: ``{conv_id: [(role, text), ...]}``."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for start, convs in members.items():
        below = [s for s in members if s[:len(start)] == start]
        parents = {s[:-1] for s in members if s}
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(start))
        rows.append((
            min(convs), len(start), min(members[start[:-1]]) if start else None, len(convs),
            sum(len(s) == len(start) + 1 for s in below), sum(s not in parents for s in below),
            sum((len(members[s]) - 1) * len(s[-1][1]) for s in below if s), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(rng, n):
    """Invented conversations with common beginnings, copies, beginnings of others and none at all."""
    texts = ["hi", "héllo 漢", "", "tell me more", "ok"]
    found = {}
    for conv in range(n):
        base = found[rng.choice(list(found))] if found and rng.random() < 0.6 else []
        tail = [(rng.choice(["user", "assistant", ""]), rng.choice(texts)) for _ in range(rng.randint(0, 4))]
        found[conv * 37 % 1009] = base[:rng.randint(0, 6)] + tail
    return found


@pytest.mark.parametrize("block", [prefix_trie.BLOCK_BYTES, 100, 0])
def test_trie_matches_a_count_of_all_beginnings(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK_BYTES", block)
    conversations = made_up(random.Random(block), 250)
    conversations[5000] = conversations[5001] = [("user", f"turn {i}") for i in range(300)]
    rows = [(c, t, *turn, 0) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted((tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()), key=str) == plain_trie(conversations)


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 0, "user", "a"), (1, None, None, "z"), (2, None, "", "z"), (2, 4, "user", "a"), (2, 4, "user", "a"),
            (None, 0, "user", "a"), (3, None, None, None)]
    want = plain_trie({1: [("", "z"), ("user", "a")], 2: [("", "z"), ("user", "a"), ("user", "a")], 3: [("", "")]})
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, schema))
    assert sorted((tuple(r) for r in found.collect()), key=str) == want
    assert prefix_trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0
