"""Ranked search against a plain scoring of every document."""

import math
import random
import re
from collections import Counter

import pytest

from folioscope.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, k):
    bags = [(d, Counter(terms(t))) for d, t in docs]
    bags = [(d, b) for d, b in bags if b]
    count, total = len(bags), sum(sum(b.values()) for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    rows = []
    for item, text in items:
        scored = []
        for doc, bag in bags:
            m = 10 + 90 * sum(bag.values()) * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in set(terms(text)) if t in bag)
            if score > 0:
                scored.append((-score, doc is None, doc))
        rows += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows, key=str)


@pytest.fixture
def made_up():
    """Invented texts with copies, ties, odd characters, null rows and a very long text."""
    rng = random.Random(3)
    words = ["river", "Mill", "ÉTÉ", "été", "x1", "漢字", "a", "town", "Old", "bridge", "lamp", "stone"]
    docs = [(i, rng.choice(" ,-\n").join(rng.choices(words, k=rng.randint(1, 9)))) for i in range(150)]
    docs += [(1000 - i, "same old river town") for i in range(60)] + [(7, "same old river town")] * 2
    docs += [(None, "lamp lamp stone"), (None, None), (300, None), (301, ""), (302, "?!"), (303, "river mill " * 20000)]
    items = [(1, "The OLD river"), (2, "été x1 x1, stone"), (3, None), (4, "unheard"), (5, ""), (None, "lamp"), (6, "漢字-a")]
    return docs, items


@pytest.mark.parametrize("block", [ranked_search.BLOCK_BYTES, 12])
def test_ranking_matches_scores_of_all_documents(spark, monkeypatch, made_up, block):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(ranked_search, "CELLS", 100)
    docs, items = made_up
    found = ranked_search.rank_documents(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, m int").repartition(3),
        spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, score string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_ranking(docs, items, 10)


def test_empty_tables_give_no_ranking(spark, made_up):
    docs = spark.createDataFrame(made_up[0], "doc_id long, text string")
    items = spark.createDataFrame(made_up[1], "item_id long, text string")
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0
