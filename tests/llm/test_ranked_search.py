"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from flightlens.llm import ranked_search
from flightlens.llm.ranked_search import ImpactIndex, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected_ranking(texts, items, most=10):
    held = {i: Counter(TERM.findall((t or "").translate(LOWER))) for i, t in texts}
    held = {i: c for i, c in held.items() if c}
    n_docs, n_terms = len(held), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    ranked = {}
    for item, text in items:
        scores = []
        for doc_id, c in held.items():
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(TERM.findall((text or "").translate(LOWER))) if c[t])
            if score > 0:
                scores.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1):
            ranked[item, rank] = doc_id, -score
    return ranked


def found_ranking(docs, items):
    return {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in rank_documents(docs, items).collect()}


@pytest.mark.parametrize("index_docs", [4096, 100])
def test_ranking_equals_scoring_every_document(spark, sf001, documents, texts, monkeypatch, index_docs):
    monkeypatch.setattr(ranked_search, "INDEX_DOCS", index_docs)
    items = spark.read.parquet(os.path.join(sf001, "benchmark.parquet"))
    asked = [(r["item_id"], r["text"]) for r in items.collect()]
    assert found_ranking(documents, items) == expected_ranking(texts.items(), asked)


def test_items_in_blocks_ties_and_odd_rows(spark, make_docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEMS", 2)
    rows = [None, "", "--- !", "a b c", "A b c", "É a", "é a", "a\0b", "b " * 50_000, *["x y z"] * 30]
    asked = [(1, "x, Y!"), (2, None), (3, ""), (4, "É"), (5, "b a c a"), (6, "nowhere")]
    items = spark.createDataFrame(asked, "item_id int, text string")
    assert found_ranking(make_docs(rows), items) == expected_ranking(list(enumerate(rows)), asked)
    assert rank_documents(make_docs([]), items).count() == 0
    assert rank_documents(make_docs(rows), items.limit(0)).count() == 0


def test_interval_bounds_are_the_greatest_impacts():
    random = np.random.default_rng(4)
    impact = random.integers(0, 1000, (5, 300)) * (random.random((5, 300)) < 0.3)
    term, owner = np.nonzero(impact)
    index = ImpactIndex(owner, term, impact[term, owner], 300)
    low = random.integers(0, 299, 200)
    high = np.minimum(low + random.integers(1, 200, 200), 300)
    weight = np.array([3, 1, 4, 1, 5])
    bound, split = index.bounds(*index.ranges(np.arange(5), low, high), weight)
    for a, b, top, place in zip(low, high, bound, split):
        assert top == (impact[:, a:b].max(axis=1) * weight).sum()
        assert a <= place < b or top == 0
