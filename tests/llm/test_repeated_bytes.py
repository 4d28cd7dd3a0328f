"""Removal of repeated passages against a search for every string.  All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import repeated_bytes
from shelfcast.llm.repeated_bytes import difference_cover, remove_repeats


def brute_force(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[p : p + length] for t in raw for p in range(len(t) - length + 1))
    rows = []
    for t in raw:
        gone = np.zeros(len(t) + 1, bool)
        for p in range(len(t) - length + 1):
            if seen[t[p : p + length]] > 1:
                gone[p : p + length] = True
        edges = np.flatnonzero(np.diff(gone, prepend=False))
        rows.append((len(t), list(zip(edges[::2].tolist(), edges[1::2].tolist())), bytes(b for b, g in zip(t, gone) if not g)))
    return rows


def result(found):
    return [(r["n_bytes"], [tuple(s) for s in r["removed"]], bytes(r["kept"])) for r in found]


def test_cover_has_every_difference():
    for order in (2, 3, 5, 7, 13):
        v, cover = order * order + order + 1, difference_cover(order)
        assert {(a - b) % v for a in cover for b in cover} == set(range(v)) and len(cover) == order + 1


@pytest.mark.parametrize(("length", "block", "bucket"), [(400, 1 << 21, 1 << 24), (400, 3000, 9000), (200, 20_000, 50_000), (9, 700, 2000)])
def test_removal_matches_search_for_every_string(spark, monkeypatch, length, block, bucket):
    monkeypatch.setattr(repeated_bytes, "BLOCK", block)
    monkeypatch.setattr(repeated_bytes, "BUCKET", bucket)
    rng = random.Random(length)

    def made(n):
        return "".join(rng.choices("abcdefgh é", k=n))

    passages = [made(n) for n in (length - 1, length, length + 1, 2 * length, 3 * length + 7)]
    base = made(5 * length)
    texts = [None, "", "short", base, base, made(length), "z" * (3 * length), made(9)]
    for _ in range(40):
        parts = [made(rng.randrange(0, 2 * length)) for _ in range(3)]
        texts.append(rng.choice(passages).join(parts))
    for _ in range(25):
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = "#"
        texts.append("".join(copy)[rng.randrange(50) :])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, removed string")
    found = remove_repeats(docs.repartition(3), length).orderBy("doc_id").collect()
    assert result(found) == brute_force(texts, length)


def test_repeated_ids_no_ids_and_no_rows(spark):
    text = "one passage that is long enough"
    docs = spark.createDataFrame([(None, text), (None, text), (1, text[3:]), (1, "other words")], "doc_id long, text string")
    found = remove_repeats(docs, 12).collect()
    assert sorted((r["doc_id"] or 0, bytes(r["kept"])) for r in found) == [(0, b""), (0, b""), (1, b""), (1, b"other words")]
    assert remove_repeats(docs.limit(0), 12).collect() == []
