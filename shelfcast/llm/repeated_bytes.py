"""Remove long passages that occur more than once in a corpus, byte for byte.

A byte goes if it lies in a string of ``length`` bytes that also starts
somewhere else, in the same document or in another one.  In a sorted suffix
array such strings are neighbours with a long common prefix.  The array of a
whole corpus fits no memory, so it is made bucket by bucket, and long ties are
resolved by ranks computed beforehand for a sample of the suffixes:

1. The sample takes the places whose distance from the start of their document,
   modulo ``v``, is in a difference cover: whatever the distance between two
   places, both are in the sample after the same number of steps, less than
   ``v``.  Buckets of the sample are sorted, one at a time.  This ranks each
   sampled place twice: by the text after it that two equal strings around it
   must share, and by all the text that such strings can reach.
2. Places around a sampled one whose far-reaching rank is shared start repeated
   strings, and need no sorting.  Of each such rank only the first place stays,
   to stand for the others.  All places around a sampled one whose near rank is
   not shared start no repeated string.
3. Only what the ranks leave open, at the edges of repeated passages, is sorted
   by the whole string, again one bucket at a time.

As equal strings only have to meet, not to be in alphabetical order,
fingerprints take the place of letters in the sorting.  Documents are stored in
blocks; a block asks each bucket about its different fingerprints, once each,
and gets a flag for each, so that a passage in every document is no hot key.

Null, empty and short texts lose nothing.  Equal texts of at least ``length``
bytes are repeated strings themselves, so all of their copies go.  Ids may be
null or repeated, and only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.columns import read_columns, stored
from shelfcast.llm.shingles import as_bytes, mix, powers_up_to

# Bytes of text in a block, or one longer text; bytes of the corpus for each bucket.
BLOCK = 1 << 21
BUCKET = 1 << 24
# The difference cover belongs to a projective plane of this order: 14 of every 183 places.
ORDER = 13
# Bytes of a fingerprint that a bucket gets, besides those that choose the bucket and the first four.
NEAR_BYTES, STRING_BYTES = 6, 8
# What a bucket answers about a fingerprint.
REPEATED, FIRST, MIXED = 1, 2, 4

_BYTE_VALUES = np.random.default_rng(12).integers(1 << 62, 1 << 63, (2, 256), dtype=np.uint64)
ANSWERS = "block long, bucket long, flags binary"


def difference_cover(order: int) -> np.ndarray:
    """``order + 1`` numbers below ``v = order**2 + order + 1`` whose differences, modulo ``v``, are all numbers below ``v``.

    They are the zeros of a linear recurrence over a prime field.
    """
    v = order * order + order + 1
    for c, b, a in np.ndindex(order, order, order):
        terms = [0, 0, 1]
        while len(terms) < v:
            terms.append((a * terms[-1] + b * terms[-2] + c * terms[-3]) % order)
        zeros = np.flatnonzero(np.array(terms) == 0)
        if len(zeros) == order + 1 and len(np.unique((zeros[:, None] - zeros) % v)) == v:
            return zeros
    raise ValueError("the order must be prime")


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _painted(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges, whose starts and ends never fall."""
    some = starts < ends
    starts, ends = starts[some], ends[some]
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > ends[:-1]
    last = np.append(new[1:], True)[: len(new)]
    steps = np.zeros(size + 1, np.int8)
    steps[starts[new]] = 1
    steps[ends[last]] = -1
    return np.cumsum(steps[:size], dtype=np.int8).view(bool)


class Questions:
    """The different fingerprints of some places of a block, in the order of their buckets."""

    def __init__(self, near: np.ndarray, far: np.ndarray, n_buckets: int, width: int):
        bucket = (near >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
        head = bucket << np.uint64(32) | near & np.uint64(0xFFFFFFFF)
        # The highest bit says whether the block has the fingerprint more than once.
        top = np.uint64(8 * width - 1)
        far = far & ((np.uint64(1) << top) - np.uint64(1))
        self.order = np.lexsort((far, head))
        head, far = head[self.order], far[self.order]
        self.first = np.ones(len(head), bool)
        self.first[1:] = (head[1:] != head[:-1]) | (far[1:] != far[:-1])
        place = np.flatnonzero(self.first)
        several = np.diff(np.append(place, len(head))) > 1
        head, far = head[place], far[place] | several.astype(np.uint64) << top
        self.packed = np.empty((len(head), 4 + width), np.uint8)
        self.packed[:, :4] = head.astype("<u4").view(np.uint8).reshape(-1, 4)
        self.packed[:, 4:] = far.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
        self.buckets, edges = np.unique(head >> np.uint64(32), return_index=True)
        self.edges = np.append(edges, len(head))

    def rows(self, block: int) -> pa.RecordBatch:
        asked = [self.packed[a:b].tobytes() for a, b in zip(self.edges, self.edges[1:])]
        buckets = self.buckets.astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(asked), block)), pa.array(buckets), pa.array(asked, pa.binary())], ["block", "bucket", "flags"]
        )

    def answered(self, answers: list[dict]) -> np.ndarray:
        """The flags of each place; of equal ones in the block, only the first place can be FIRST."""
        flags = np.frombuffer(b"".join(a["flags"] for a in sorted(answers, key=lambda a: a["bucket"])), np.uint8)
        flags = flags[np.cumsum(self.first) - 1] & np.where(self.first, 255, 255 - FIRST).astype(np.uint8)
        found = np.empty(len(flags), np.uint8)
        found[self.order] = flags
        return found


def _answer(width: int) -> Callable:
    def answer(asked: pa.Table) -> pa.Table:
        """Sort one bucket: which fingerprints occur more than once, where first, and which share their first part only."""
        asked = asked.sort_by("block")
        parts = asked["flags"].to_pylist()
        packed = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, 4 + width)
        head = np.ascontiguousarray(packed[:, :4]).view("<u4").ravel()
        far = np.zeros((len(packed), 8), np.uint8)
        far[:, :width] = packed[:, 4:]
        far, top = far.view("<u8").ravel(), np.uint64(8 * width - 1)
        several, far = far >> top > 0, far & ((np.uint64(1) << top) - np.uint64(1))
        order = np.lexsort((far, head))
        head, far = head[order], far[order]
        new_head = np.append(True, head[1:] != head[:-1])
        new = new_head | np.append(True, far[1:] != far[:-1])
        string, group = np.cumsum(new) - 1, np.cumsum(new_head) - 1
        repeated = np.bincount(string, 1 + several[order]) > 1
        mixed = np.bincount(group[new]) > 1
        flags = np.empty(len(order), np.uint8)
        flags[order] = repeated[string] * REPEATED + new * FIRST + mixed[group] * MIXED
        edges = np.concatenate([[0], np.cumsum([len(p) // (4 + width) for p in parts])])
        flags = pa.array([flags[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
        return pa.table([asked["block"], asked["bucket"], flags], ["block", "bucket", "flags"])

    return answer


class Block:
    """Texts of one block, one after the other."""

    def __init__(self, text: bytes, sizes: bytes, length: int, n_buckets: int):
        self.raw = np.frombuffer(text, np.uint8)
        self.edges = np.concatenate([[0], np.cumsum(np.frombuffer(sizes, np.int64))])
        self.length, self.n_buckets = length, n_buckets
        order = ORDER if length > ORDER * ORDER + ORDER + 1 else 2
        self.v, cover = order * order + order + 1, difference_cover(order)
        self.near = length - self.v + 1
        # The sampled places of each text after which there is enough text.
        size = np.diff(self.edges)
        steps = np.arange(0, size.max(initial=0) + self.v, self.v)
        every = (steps[:, None] + cover).ravel()
        counts = np.searchsorted(every, size - self.near, side="right")
        text_of = np.repeat(np.arange(len(size)), counts)
        self.places = every[np.arange(len(text_of)) - np.repeat(np.cumsum(counts) - counts, counts)] + self.edges[text_of]
        self.begin, self.end = self.edges[text_of], self.edges[text_of + 1]

    def _sums(self, kind: int) -> np.ndarray:
        powers, _ = powers_up_to(len(self.raw) + 1)
        sums = np.zeros(len(self.raw) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[kind][self.raw] * powers[: len(self.raw)], out=sums[1:])
        return sums

    def _prints(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * powers_up_to(len(self.raw) + 1)[1][starts])

    def about_sample(self) -> Questions:
        """Of each sampled place, the text after it that equal strings share, and all that they can reach."""
        sums = self._sums(0)
        low, high = np.maximum(self.begin, self.places - self.v + 1), np.minimum(self.end, self.places + self.length)
        reach = ((self.places - low) << 32 | high - low).astype(np.uint64)
        far = mix(self._prints(sums, low, high) + mix(reach))
        return Questions(self._prints(sums, self.places, self.places + self.near), far, self.n_buckets, NEAR_BYTES)

    def around(self, chosen: np.ndarray) -> np.ndarray:
        """Which places start a string that holds one of the chosen sampled places in its first ``v`` bytes."""
        places, begin, end = self.places[chosen], self.begin[chosen], self.end[chosen]
        return _painted(np.maximum(begin, places - self.v + 1), np.minimum(places, end - self.length) + 1, len(self.raw))

    def open_places(self, flags: np.ndarray) -> np.ndarray:
        """Places whose strings the ranks of the sample leave open."""
        stood_for = (flags & REPEATED > 0) & (flags & FIRST == 0)
        return np.flatnonzero(self.around(flags & MIXED > 0) & ~self.around(stood_for))

    def about_strings(self, places: np.ndarray) -> Questions:
        ends = places + self.length
        near, far = (self._prints(self._sums(kind), places, ends) if len(places) else np.zeros(0, np.uint64) for kind in (0, 1))
        return Questions(near, far, self.n_buckets, STRING_BYTES)

    def removed(self, starts: np.ndarray) -> np.ndarray:
        """Which bytes lie in a string that starts at one of the marked places."""
        first, last = _runs(starts)
        return _painted(first, last + self.length - 1, len(self.raw))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts, numbered within and across tasks."""
    number, ids, texts, held = TaskContext.get().partitionId() << 32, [], [], 0

    def block() -> pa.RecordBatch:
        sizes = np.array(list(map(len, texts)), np.int64)
        names = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), pa.concat_arrays(ids))
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([held]), names, pa.array([sizes.tobytes()]), pa.array([b"".join(texts)])],
            ["block", "bytes", "ids", "sizes", "text"],
        )

    for batch in batches:
        found, first = as_bytes(batch.column(1)), 0
        for i, text in enumerate(found):
            texts.append(text or b"")
            held += len(texts[-1])
            if held >= BLOCK:
                ids.append(batch.column(0).slice(first, i + 1 - first))
                yield block()
                number, ids, texts, held, first = number + 1, [], [], 0, i + 1
        if first < len(found):
            ids.append(batch.column(0).slice(first))
    if texts:
        yield block()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names if name != "ids"} | {
                "ids": batch.column("ids")[i].values if "ids" in batch.schema.names else None
            }


def _ask_about_sample(length: int, n_buckets: int) -> Callable:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield Block(row["text"], row["sizes"], length, n_buckets).about_sample().rows(row["block"])

    return ask


def _ask_about_strings(length: int, n_buckets: int) -> Callable:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row["text"], row["sizes"], length, n_buckets)
            flags = block.about_sample().answered(row["of_sample"] or [])
            yield block.about_strings(block.open_places(flags)).rows(row["block"])

    return ask


def _cut(length: int, n_buckets: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row["text"], row["sizes"], length, n_buckets)
            flags = block.about_sample().answered(row["of_sample"] or [])
            starts, open_ = block.around(flags & REPEATED > 0), block.open_places(flags)
            starts[open_[block.about_strings(open_).answered(row["of_strings"] or []) & REPEATED > 0]] = True
            gone, edges = block.removed(starts), block.edges
            # A run of removed bytes ends with its text.
            before = np.concatenate([[False], gone[:-1]])[: len(gone)]
            before[edges[:-1][edges[:-1] < len(gone)]] = False
            after = np.concatenate([gone[1:], [False]])[: len(gone)]
            after[edges[1:][edges[1:] > 0] - 1] = False
            first, last = np.flatnonzero(gone & ~before), np.flatnonzero(gone & ~after) + 1
            offsets = np.searchsorted(first, edges)
            text_start = np.repeat(edges[:-1], np.diff(offsets))
            spans = pa.StructArray.from_arrays([pa.array(first - text_start), pa.array(last - text_start)], ["first", "end"])
            kept, places = block.raw[~gone].tobytes(), np.concatenate([[0], np.cumsum(~gone)])[edges].tolist()
            yield pa.RecordBatch.from_arrays(
                [row["ids"], pa.array(np.diff(edges)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
                 pa.array([kept[a:b] for a, b in zip(places, places[1:])], pa.binary())],
                ["id", "n_bytes", "removed", "kept"],
            )

    return cut


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_bytes``, the ``removed`` ranges of bytes (``first``, ``end``), and what is ``kept``.

    ``length`` is at least 8.  What is kept is bytes, as a range may begin or end inside a character.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks = docs.mapInArrow(_pack, f"block long, bytes long, ids array<{kind}>, sizes binary, text binary")
    blocks = stored(blocks, compression="zstd")
    n_buckets = 1 + (blocks.agg(F.sum("bytes")).first()[0] or 0) // BUCKET

    def answers(asked: DataFrame, width: int, name: str) -> DataFrame:
        found = asked.groupBy("bucket").applyInArrow(_answer(width), ANSWERS)
        answer: Column = F.collect_list(F.struct("bucket", "flags"))
        return found.groupBy("block").agg(answer.alias(name))

    # One row per block; the texts are shuffled once, as both joins use the same exchange.
    texts = blocks.select("block", "ids", "sizes", "text")
    of_sample = stored(answers(blocks.select("block", "sizes", "text").mapInArrow(_ask_about_sample(length, n_buckets), ANSWERS), NEAR_BYTES, "of_sample"))
    ranked = texts.join(of_sample.hint("shuffle_hash"), "block", "left")
    of_strings = answers(ranked.mapInArrow(_ask_about_strings(length, n_buckets), ANSWERS), STRING_BYTES, "of_strings")
    cut = ranked.join(of_strings.hint("shuffle_hash"), "block", "left").mapInArrow(
        _cut(length, n_buckets), f"id {kind}, n_bytes long, removed array<struct<first: long, end: long>>, kept binary"
    )
    return cut.withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that occur elsewhere too."""
    cut = remove_repeats(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
