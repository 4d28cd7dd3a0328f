"""Align the tokens that two vocabularies make of the same text.

Both vocabularies encode a space and the text.  Byte offsets at which a token
of each ends cut the tokens into groups, the smallest stretches that both
spell out in full; the two tokens that end there are linked.

The offsets are two sorted lists, and merging them finds the shared ones.  The
merge of a whole block of documents is one path through a grid.  Diagonals at
equal distances cut it into pieces of equal work, whatever the lengths of the
documents: a binary search finds where the path crosses each diagonal.  All
pieces then advance together, each on its own, and mark the ends that they
find shared.  Groups that span several pieces are stitched from these marks.

How often two tokens are linked is counted over all documents.  The most
frequent pairs, a table of fixed size, are broadcast; documents with other
pairs look those up in a join, where no pair is frequent enough to be a hot key.
Texts are encoded once: each document keeps its links as packed numbers.

Null and empty texts have no tokens, nor have texts that a vocabulary does not
give back byte for byte.  Equal rows each get their own result, ids may be
null or repeated, and only the named columns are read.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.columns import read_columns, stored
from shelfcast.llm.shingles import as_bytes, text_blocks

# Entries of the merge that one piece handles.
PIECE = 64
# Pairs of linked tokens whose counts are broadcast: 17 MB.
BROADCAST_PAIRS = 1 << 20
# Chunks remembered by a worker, and the longest that it remembers.
MAX_CHUNKS = 300_000
LONGEST_CHUNK = 64

_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No token of either vocabulary spans the place before a space after something else than
# white space, or before a comma or full stop after a plain letter.
CHUNK = re.compile(rf"[ ,.][^ ,.]*(?:(?:(?<=[{_SPACES}]) |(?<![A-Za-z])[,.])[^ ,.]*)*")
PLAIN = re.compile(r"[ -~]+")
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def shared_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """For two rising lists, the places in each of the values that are in both.

    The merge is cut into pieces of ``piece`` entries, which are worked off side by side.
    """
    n_a, n_b = len(a), len(b)
    diagonal = np.arange(0, n_a + n_b, piece)
    low, high = np.maximum(0, diagonal - n_b), np.minimum(diagonal, n_a)
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        # Of equal values, that of ``a`` comes first.
        first = open_ & (a[np.minimum(middle, n_a - 1)] <= b[np.maximum(diagonal - middle - 1, 0)])
        low, high = np.where(first, middle + 1, low), np.where(open_ & ~first, middle, high)
    i, j = low, diagonal - low
    beyond = np.iinfo(np.int64).max
    a, b = np.append(a, beyond), np.append(b, beyond)
    in_a, in_b = np.zeros(n_a + 1, bool), np.zeros(n_b + 1, bool)
    for _ in range(piece):
        x, y = a[i], b[j]
        both = x == y
        in_a[i[both]] = True
        in_b[j[both]] = True
        from_a = x <= y
        i = np.minimum(i + from_a, n_a)
        j = np.minimum(j + ~from_a, n_b)
    return np.flatnonzero(in_a[:n_a]), np.flatnonzero(in_b[:n_b])


class Vocabularies:
    """Both encoders, with the tokens of chunks seen before."""

    def __init__(self, definition: str, model: bytes):
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.byte_level = Tokenizer.from_str(definition)
        self.byte_level.encode_special_tokens = True
        entries = json.loads(definition)["model"]["vocab"]
        # The byte-level alphabet: printable characters stand for themselves, the other bytes for those from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [x for x in range(256) if x not in set(printable)]
        byte_of = {chr(x): x for x in printable} | {chr(256 + k): x for k, x in enumerate(others)}
        spelled = {i: bytes(map(byte_of.__getitem__, entry)) for entry, i in entries.items() if all(c in byte_of for c in entry)}
        self.a_bytes = [spelled.get(i, b"") for i in range(max(entries.values()) + 1)]
        # The same merges by a faster library, for chunks on which the splitting rules cannot differ.
        special = {t["id"] for t in json.loads(definition)["added_tokens"]}
        ranks = {text: i for i, text in spelled.items() if i not in special}
        self.plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any(re.search("[^▁]▁|[A-Za-z][,.]", p) for p in pieces):
            raise ValueError("the model has pieces that span words; its texts can't be cut there")
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces
        ]
        self.space = self.pieces.piece_to_id("▁")
        self.a_length, self.b_length = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def learn(self, chunks: list[str]) -> dict[str, tuple[bytes, bytes] | None]:
        """Both vocabularies' ids for each chunk, as 32-bit numbers; None if one does not give the chunk back."""
        plain = [bool(PLAIN.fullmatch(c)) for c in chunks]
        chunks = [c for c, p in zip(chunks, plain) if p] + [c for c, p in zip(chunks, plain) if not p]
        n_plain = sum(plain)
        first = [self.plain.encode_ordinary(c) for c in chunks[:n_plain]]
        first += [e.ids for e in self.byte_level.encode_batch_fast(chunks[n_plain:], add_special_tokens=False)]
        # The model puts a space before what it encodes, so a chunk without one comes after a letter, whose token is dropped.
        second = self.pieces.encode([c[1:] if c[0] == " " else "a" + c for c in chunks], num_threads=1)
        second = [(b if len(c) > 1 else [self.space]) if c[0] == " " else b[1:] for b, c in zip(second, chunks)]
        texts = [c.encode() for c in chunks]
        sizes, text = np.array(list(map(len, texts))), b"".join(texts)
        whole, packed = np.ones(len(chunks), bool), []
        for ids, spelled, lengths in ((first, self.a_bytes, self.a_length), (second, self.b_bytes, self.b_length)):
            flat = np.fromiter(chain.from_iterable(ids), np.int32)
            edges = np.concatenate([[0], np.cumsum(list(map(len, ids)))])
            whole &= np.diff(np.concatenate([[0], np.cumsum(lengths[flat])])[edges]) == sizes
            if b"".join(map(spelled.__getitem__, flat.tolist())) != text:
                whole &= [b"".join(map(spelled.__getitem__, i)) == t for i, t in zip(ids, texts)]
            raw, edges = flat.tobytes(), (4 * edges).tolist()
            packed.append([raw[x:y] for x, y in zip(edges, edges[1:])])
        return {c: (a, b) if w else None for c, a, b, w in zip(chunks, *packed, whole.tolist())}

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both vocabularies for a block of texts, one after the other, and the bytes of each text with its space."""
        chunks = [CHUNK.findall(" " + text) if text else [] for text in texts]
        if len(self.known) > MAX_CHUNKS:
            self.known.clear()
        known, every = self.known, set(chain.from_iterable(chunks))
        missing = every.difference(known)
        found = self.learn(list(missing)) if missing else {}
        long = {c: ids for c, ids in found.items() if len(c) > LONGEST_CHUNK}
        known.update(found)
        if any(known[c] is None for c in every):
            chunks = [[] if any(known[c] is None for c in parts) else parts for parts in chunks]
        ids = [known[c] for c in chain.from_iterable(chunks)]
        a, b = (np.frombuffer(b"".join([pair[k] for pair in ids]), np.int32) for k in (0, 1))
        for chunk in long:
            del known[chunk]
        return a, b, np.array([len(text.encode()) + 1 if parts else 0 for text, parts in zip(texts, chunks)])


class Alignment:
    """A block of texts in both vocabularies: tokens, ends that they share, and each text's part of them."""

    def __init__(self, vocabularies: Vocabularies, texts: list[str]):
        self.a, self.b, sizes = vocabularies.encode(texts)
        a_ends, b_ends = np.cumsum(vocabularies.a_length[self.a]), np.cumsum(vocabularies.b_length[self.b])
        self.a_last, self.b_last = shared_ends(a_ends, b_ends)
        # Where the tokens and groups of each text begin, and where the last ones end.
        edges = np.concatenate([[0], np.cumsum(sizes)])
        self.a_edges, self.b_edges, self.edges = (
            np.searchsorted(x, edges, side="right") for x in (a_ends, b_ends, a_ends[self.a_last])
        )
        self.pairs = self.a[self.a_last].astype(np.int64) << 32 | self.b[self.b_last]

    def groups(self, names: tuple[np.ndarray, np.ndarray]) -> list[str]:
        """Each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        ends_a, ends_b = np.zeros(len(self.a), bool), np.zeros(len(self.b), bool)
        ends_a[self.a_last] = ends_b[self.b_last] = True
        # Within a group, the tokens of the first vocabulary come before those of the second.
        b_before = np.concatenate([[0], self.b_last + 1])[np.cumsum(ends_a) - ends_a]
        a_before = np.concatenate([self.a_last + 1, [0]])[np.cumsum(ends_b) - ends_b]
        words = np.empty(len(self.a) + len(self.b), object)
        words[np.arange(len(self.a)) + b_before] = names[0][self.a * 2 + ends_a]
        words[np.arange(len(self.b)) + a_before] = names[1][self.b * 2 + ends_b]
        edges = (self.a_edges + self.b_edges).tolist()
        return ["".join(words[x:y].tolist())[:-1] for x, y in zip(edges, edges[1:])]


def _blocks(batches: Iterator[pa.RecordBatch], vocabularies: Vocabularies) -> Iterator[tuple[pa.Array, Alignment]]:
    for batch in batches:
        texts = as_bytes(batch.column(1))
        for first, end in text_blocks(texts):
            block = [(t or b"").decode("utf-8", "replace") for t in texts[first:end]]
            yield batch.column(0).slice(first, end - first), Alignment(vocabularies, block)


def _align(files) -> Callable:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = Vocabularies(*files.value)
        names = tuple(
            np.array([f"{i}{mark}" for i in range(len(x)) for mark in (",", end)], object)
            for x, end in ((vocabularies.a_bytes, "|"), (vocabularies.b_bytes, ";"))
        )
        for ids, block in _blocks(batches, vocabularies):
            links, edges = block.pairs.tobytes(), (8 * block.edges).tolist()
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array(np.diff(e), pa.int64()) for e in (block.a_edges, block.b_edges, block.edges)),
                 pa.array(block.groups(names), pa.string()),
                 pa.array([links[x:y] for x, y in zip(edges, edges[1:])], pa.binary())],
                ["id", "n_a", "n_b", "n_groups", "groups", "links"],
            )

    return align


def _link_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of documents: the first's place, where each one's links begin and end, which pair each link is, and the pairs."""
    links = column.to_pylist()
    for first, end in text_blocks(links):
        edges = np.concatenate([[0], np.cumsum([len(x) // 8 for x in links[first:end]])])
        which, pairs = pd.factorize(np.frombuffer(b"".join(links[first:end]), np.int64))
        yield first, edges, which, pairs


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def add_up() -> None:
        which, pairs = pd.factorize(np.concatenate([p for p, _ in held]))
        held[:] = [(pairs, np.bincount(which, np.concatenate([n for _, n in held]), len(pairs)).astype(np.int64))]

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in held.pop()], ["pair", "links"])

    for batch in batches:
        for _, _, which, pairs in _link_blocks(batch.column(0)):
            held.append((pairs, np.bincount(which, minlength=len(pairs))))
            if len(held) == 32:
                add_up()
                if len(held[0][0]) > BROADCAST_PAIRS:
                    yield rows()
    if held:
        add_up()
        yield rows()


def _look_up(frequent) -> Callable:
    """Sums over each document's links that are frequent pairs, and its other links."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = frequent.value
        for batch in batches:
            for first, edges, which, pairs in _link_blocks(batch.column(batch.num_columns - 1)):
                place = np.searchsorted(known, pairs)
                found = known[np.minimum(place, len(known) - 1)] == pairs
                place = place[found]
                sums = []
                for table in (best, counts):
                    of_pair = np.zeros(len(pairs), np.int64)
                    of_pair[found] = table[place]
                    sums.append(pa.array(np.diff(np.concatenate([[0], np.cumsum(of_pair[which])])[edges]), pa.int64()))
                rare: list[list[int]] = [[] for _ in edges[1:]]
                for link in np.flatnonzero(~found[which]):
                    rare[np.searchsorted(edges, link, side="right") - 1].append(int(pairs[which[link]]))
                part = batch.slice(first, len(edges) - 1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *sums, pa.array(rare, pa.list_(pa.int64()))],
                    [*part.schema.names[:-1], "n_best", "count_sum", "rare"],
                )

    return look_up


def align_tokens(
    docs: DataFrame,
    byte_vocabulary: str | None = None,
    piece_model: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_pairs: int = BROADCAST_PAIRS,
    keep_groups: bool = True,
) -> DataFrame:
    """One row per document: how the tokens of vocabulary A and those of vocabulary B line up.

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the groups and ``n_links``
    the linked pairs, one at the end of each group.  A pair's count is how many links of all documents hold
    it: ``count_sum`` adds the counts of the document's links, and ``n_best``
    are those whose count is the highest of their token of B.  ``groups`` has
    the ids, as in ``a1,a2|b1;a3|b2,b3``, or with ``keep_groups`` off their
    SHA-256; it is empty without tokens.

    The vocabularies are files, read where the Spark driver runs: a byte-level
    one for the tokenizers library and a sentencepiece model; by default
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    folder = Path(os.environ.get("TOKENIZER_DIR", ""))
    context = docs.sparkSession.sparkContext
    files = context.broadcast((
        Path(byte_vocabulary or folder / "byte_bpe_50k.json").read_text(encoding="utf-8"),
        Path(piece_model or folder / "piece_bpe_32k.model").read_bytes(),
    ))
    kind = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    columns = ["id", "n_a", "n_b", "n_groups", "groups", "digest"]
    aligned = docs.mapInArrow(_align(files), f"id {kind}, n_a long, n_b long, n_groups long, groups string, links binary")
    aligned = aligned.withColumn("digest", digest).withColumn("groups", F.col("groups" if keep_groups else "digest"))
    aligned = stored(aligned.select(*columns, "links"), compression="zstd")

    counts = aligned.select("links").mapInArrow(_count_pairs, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    counts = stored(counts.withColumn("b", F.col("pair").bitwiseAND((1 << 32) - 1)))
    highest = counts.groupBy("b").agg(F.max("links").alias("highest"))
    counts = counts.join(highest, "b").select("pair", "links", (F.col("links") == F.col("highest")).cast("long").alias("best"))
    top = counts.orderBy(F.desc("links"), "pair").limit(broadcast_pairs).toPandas().sort_values("pair")
    # A pair that no text has comes first, so that the table is never empty.
    frequent = context.broadcast(tuple(np.concatenate([[-1], top[c].to_numpy(np.int64)]) for c in ("pair", "links", "best")))

    fields = f"id {kind}, n_a long, n_b long, n_groups long, groups string, digest string"
    aligned = stored(aligned.mapInArrow(_look_up(frequent), f"{fields}, n_best long, count_sum long, rare array<long>"))

    # Equal groups have equal links, so each digest is looked up once.
    rest = aligned.where(F.size("rare") > 0)
    links = rest.dropDuplicates(["digest"]).select("digest", F.explode("rare").alias("pair"))
    sums = links.join(counts, "pair").groupBy("digest").agg(F.sum("best").alias("more_best"), F.sum("links").alias("more"))
    rest = rest.join(sums, "digest").withColumn("n_best", F.col("n_best") + F.col("more_best")).withColumn("count_sum", F.col("count_sum") + F.col("more"))
    columns = [F.col("id").alias(id_col), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups"]
    return aligned.where(F.size("rare") == 0).select(*columns).union(rest.select(*columns))


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a word-piece vocabulary line up in every document."""
    aligned = align_tokens(read_columns(spark, data_dir, "documents", "doc_id", "text"), keep_groups=False)
    return aligned.withColumnRenamed("groups", "groups_sha256")
