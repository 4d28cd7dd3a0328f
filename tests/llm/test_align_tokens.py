"""Token alignment against one worked out text by text with both libraries.  All texts are made up."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm.align_tokens import align_tokens, shared_ends

FOLDER = os.environ.get("TOKENIZER_DIR", "")
TEXTS = [
    "The quick brown fox, they said, jumps over 12 lazy dogs.", "the quick brown fox", "Ωmega naïve 中文 ﬁsh… don't WE'LL",
    None, "", " ", "  ", "\n", "a ", " a", "a  b", "a\n b \n c  ", "x,y.z .. , end.", "<|endoftext|> <s> </s>", "has▁mark", "!\x1c! a\x00b",
    "é ​ z　 k", "word " * 3000, "y" * 500, "the quick brown fox",
]


def test_shared_ends_for_pieces_of_any_size():
    rng = np.random.default_rng(3)
    for piece in (1, 7, 64):
        for _ in range(40):
            a, b = (np.unique(rng.integers(0, 300, rng.integers(0, 200))) for _ in range(2))
            in_a, in_b = shared_ends(a, b, piece)
            assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()


def brute_force(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))

    def b_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    rows = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        b = second.encode(text) if text else []
        if not a or b"".join(map(b_bytes, b)) != (" " + text).encode():
            rows.append((0, 0, [], []))
            continue
        # A byte-level entry has one character for each byte.
        a_ends = np.cumsum([len(first.id_to_token(i)) for i in a.ids]).tolist()
        b_ends = np.cumsum([len(b_bytes(i)) for i in b]).tolist()
        i, j, groups, links = 0, 0, [], []
        for end in sorted(set(a_ends) & set(b_ends)):
            k, m = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(map(str, a.ids[i:k])) + "|" + ",".join(map(str, b[j:m])))
            links.append((a.ids[k - 1], b[m - 1]))
            i, j = k, m
        rows.append((len(a.ids), len(b), groups, links))
    counts = Counter(link for r in rows for link in r[3])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return [
        (a, b, len(g), len(g), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), ";".join(g))
        for a, b, g, links in rows
    ]


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabularies")
@pytest.mark.parametrize("broadcast_pairs", [1 << 20, 5, 0])
def test_alignment_matches_brute_force(spark, broadcast_pairs):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, groups int")
    got = align_tokens(docs, broadcast_pairs=broadcast_pairs).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == brute_force(TEXTS)


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabularies")
def test_rows_without_ids_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "same text"), (None, "same text"), (4, None)], "doc_id long, text string")
    got = align_tokens(docs, broadcast_pairs=0).collect()
    assert sorted((r["doc_id"] or 0, r["n_links"], r["count_sum"]) for r in got) == [(0, 2, 4), (0, 2, 4), (4, 0, 0)]
    assert align_tokens(docs.limit(0)).collect() == []
