"""Ranked search against scores worked out for every document.  All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from shelfcast.llm import ranked_search
from shelfcast.llm.ranked_search import search_ranked

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("a", "é", "io", "UN", "7")]


def brute_force(docs, items, k):
    def terms(text):
        return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]

    held = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_all = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    result = []
    for item, text in items:
        scored = []
        for i, c in held:
            m = 50 + 50 * sum(c.values()) * n_docs // max(1, n_all)
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in set(terms(text)) if c[t]}
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items())
            if score > 0:
                scored.append((-score, i is None, i or 0))
        result += [(item, r, None if none else i, -s) for r, (s, none, i) in enumerate(sorted(scored)[:k], start=1)]
    return sorted(result, key=str)


@pytest.mark.parametrize("bucket", [3, 1024])
def test_search_matches_scores_of_all_documents(spark, monkeypatch, bucket):
    monkeypatch.setattr(ranked_search, "BUCKET", bucket)
    rng = random.Random(4)
    weights = [1 / (k + 1) for k in range(len(WORDS))]
    docs = [(i, " ".join(rng.choices(WORDS, weights, k=int(rng.paretovariate(0.7) * 4) % 500 + 1))) for i in range(400)]
    docs += [(1000, docs[5][1]), (1001, docs[5][1].upper()), (7, "ba, ba! ba_ba"), (None, docs[5][1]), (8, None), (9, ""), (10, " .\n-"), (11, "ba " * 30000)]
    items = [(k, " ".join(rng.choices(WORDS, k=k + 1))) for k in range(12)]
    items += [(3, docs[5][1]), (None, "ba"), (20, None), (21, "?"), (22, "unknown words"), (23, "ba-UNKNOWN ba")]
    found = search_ranked(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int").repartition(5),
        spark.createDataFrame(items, "item_id long, text string"), k=20,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(docs, items, 20)


def test_more_items_than_one_pass_serves_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES", 2)
    docs = spark.createDataFrame([(1, "red fish"), (2, "blue fish"), (3, "a bird")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red"), (2, "fish"), (3, "blue bird")], "item_id long, text string")
    found = search_ranked(docs, items)
    assert sorted((r["item_id"], r["doc_id"]) for r in found.collect()) == [(1, 1), (2, 1), (2, 2), (3, 2), (3, 3)]
    assert search_ranked(docs.limit(0), items).collect() == []
    assert search_ranked(docs, items.limit(0)).collect() == []
