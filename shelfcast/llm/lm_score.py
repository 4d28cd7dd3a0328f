"""Score texts with a probabilistic suffix tree over all words of the corpus.

A text is a start, its words (A-Z in lower case) and one end.  A token is
predicted from the up to ``depth`` symbols before it.  In a context that ``total``
tokens follow, ``kinds`` of them distinct, a token seen there ``n`` times has::

    (n - 1 + kinds * shorter) / total

where ``shorter`` is its probability in the context without its first symbol,
and, without any context, its smoothed frequency.  So what was seen once in a
context only tells how often something new follows, and needs no entry.

A context is kept where it is frequent and predicts the next token better than
the shorter one.  Both bounds are absolute, so the tree grows with the corpus.

The logarithm of a text's probability is then a sum of weights: one for each
word, one for each kept context and one for each run of a kept context and a
token seen there repeatedly.  The weights are a table.  The commonest are sent to
the workers; documents look up the others by a join, and bit tables of bounded
size spare most lookups of what the table lacks.  Runs and lookups are packed by
bucket, so that a shuffle writes little more than their hashes, and what a step
needs no longer is removed from disk.

The result also has the score of the words by smoothed frequency alone, for
comparison.  Null and empty texts have only an end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.columns import read_columns, stored, stored_meanwhile
from shelfcast.llm.shingles import as_bytes, hash_words, mix, text_blocks
from shelfcast.session import checkpoint_root

CACHED_WEIGHTS = 1 << 20
# A context must precede at least so many tokens.
LEAST_COUNT = 20
# Log-likelihood that a longer context must gain on its training tokens, in nats.
LEAST_GAIN = 20.0
# What a word that training texts lack counts for.
UNSEEN = 0.1

# Hashes of a text's start and end, and what tells a context's key from that of the same symbols as a run.
START, END, CONTEXT = 0x8F1BBCDC5A827999, 0xCA62C1D66ED9EBA1, 0x243F6A8885A308D3
MAX_BITS, SECOND_PART, SECTION = 1 << 27, 27, 1 << 19
# Counts are passed on when so many symbols or runs are held, and lookups when so many keys or texts are.
HELD_RUNS, HELD_KEYS, HELD_TEXTS = 2_000_000, 1 << 20, 1 << 16
# Training tokens for each bucket of runs, and buckets that share the runs of one context.
BUCKET_TOKENS, SPREAD = 1 << 20, 16
# Weights for each bucket that texts look up.
BUCKET_WEIGHTS = 1 << 19
# What looked-up weights add to a text.
ADDED = np.dtype([("text", "<u4"), ("n_known", "<u4"), ("base_score", "<f8"), ("score", "<f8")])


def _planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones and so on: sorted or small numbers compress well so."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: np.dtype | type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key is first in ``keys``, by ascending key, and the sum of its ``n``."""
    order = np.argsort(keys)
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[: len(keys)])
    return order[first], np.add.reduceat(n[order], first) if len(keys) else n


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, shuffle files go when the job that wrote them ends; every step is stored, so none needs them again."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _sections(shift: int) -> Callable:
    """The places of the bits that mark keys, one row per section of the table."""
    def packed(parts: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(parts).view(np.uint64)
        places = np.sort(np.concatenate([keys, keys << np.uint64(SECOND_PART)]) >> np.uint64(shift))
        section = (places // np.uint64(SECTION)).astype(np.int64)
        edges = np.flatnonzero(np.diff(section, prepend=-1))
        places = [_planes((part % np.uint64(SECTION)).astype(np.uint32)) for part in np.split(places, edges[1:])]
        return pa.RecordBatch.from_arrays([pa.array(section[edges]), pa.array(places, pa.binary())], ["section", "bits"])

    def sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            parts.append(batch.column(0).to_numpy())
            held += batch.num_rows
            if held > HELD_KEYS:
                yield packed(parts)
                parts, held = [], 0
        if held:
            yield packed(parts)

    return sections


def _mark(places: pa.Table) -> pa.Table:
    """The bits of one section."""
    bits = np.zeros(SECTION, bool)
    for part in places["bits"].to_pylist():
        bits[_from_planes(part, np.uint32)] = True
    return pa.table([places["section"][:1], pa.array([np.packbits(bits, bitorder="little").tobytes()])], ["section", "bits"])


class Bits:
    """A set of keys, each marked by two parts of its bits: holds all that were put in, and a few others."""

    def __init__(self, keys: DataFrame, n: int):
        size = min(MAX_BITS, max(SECTION, 1 << (16 * n).bit_length() - 1 if n else 0))
        self.shift = 65 - size.bit_length()
        schema = "section long, bits binary"
        rows = keys.select("key").mapInArrow(_sections(self.shift), schema).groupBy("section").applyInArrow(_mark, schema).toArrow()
        self.words = np.zeros(size // 64, "<u8")
        for section, bits in zip(rows["section"].to_pylist(), rows["bits"].to_pylist()):
            self.words[section * SECTION // 64 : (section + 1) * SECTION // 64] = np.frombuffer(bits, "<u8")

    def _marked(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(self.shift)
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0

    def holds(self, keys: np.ndarray) -> np.ndarray:
        held = self._marked(keys)
        held[held] = self._marked(keys[held] << np.uint64(SECOND_PART))
        return held


def _texts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts: the range of rows, the symbols of all on end, each symbol's place in its text and its text."""
    texts = as_bytes(column)
    for first, end in text_blocks(texts):
        block, rows = [t or b"" for t in texts[first:end]], end - first
        hashes, starts = hash_words(b"\n".join(block))
        row = np.searchsorted(np.cumsum([len(t) + 1 for t in block]), starts, "right")
        lengths = np.bincount(row, minlength=rows) + 2
        begins = np.cumsum(lengths) - lengths
        symbols = np.empty(lengths.sum(), np.uint64)
        symbols[begins], symbols[begins + lengths - 1] = START, END
        symbols[np.arange(len(row)) + 2 * row + 1] = hashes
        yield first, end, symbols, np.arange(len(symbols)) - np.repeat(begins, lengths), np.repeat(np.arange(rows), lengths)


def _rotated(keys: np.ndarray, k: int) -> np.ndarray:
    return keys << np.uint64(k) | keys >> np.uint64(64 - k)


def run_keys(symbols: np.ndarray, depth: int) -> list[np.ndarray]:
    """For 0 to ``depth``: the key of each symbol together with so many before it.

    A symbol's hash is rotated by its distance from the last one, so the key of a
    context and a token is the token's hash XOR the context's key rotated by one.
    """
    keys = [symbols]
    for k in range(1, depth + 1):
        keys.append(keys[-1] ^ _rotated(np.roll(symbols, k), k))  # keys that reach back over a text's start are not used
    return keys


def _count_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, held = [], 0

    def passed_on() -> pa.RecordBatch:
        symbols, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(symbols.view(np.int64)), pa.array(n)], ["key", "n"])

    for batch in batches:
        for _, _, symbols, _, _ in _texts(batch.column(0)):
            parts.append(symbols)
            held += len(symbols)
            if held > HELD_RUNS:
                yield passed_on()
                parts, held = [], 0
    if parts:
        yield passed_on()


def _packed(length: int, context: np.ndarray, oldest: np.ndarray, token: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Counted runs, one row per bucket.  Runs of a context are together, so that it is written once for all of them.

    The runs of one context go to up to SPREAD buckets, so that a frequent one is not left to a single task.
    """
    run, group_of = token ^ _rotated(context, 1), lambda context, token: mix(context + token % np.uint64(SPREAD))
    # By group, then by run.  Where these parts of hashes tie, a run may be written twice, which adds up all the same.
    order = np.argsort(group_of(context, token) & ~np.uint64(0xFFFFFF) | run & np.uint64(0xFFFFFF))
    run = run[order]
    first = np.flatnonzero(np.append(True, run[1:] != run[:-1])[: len(run)])
    n, order = np.diff(np.append(first, len(run))).astype(np.uint32), order[first]
    del run
    context, oldest, token = context[order], oldest[order], token[order]
    group = group_of(context, token)
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])[: len(group)])
    follows = np.diff(np.append(starts, len(group))).astype(np.uint32)
    buckets, edges = np.unique(_bucket(group[starts], n_buckets), return_index=True)
    by_context, by_run = np.append(edges, len(starts)), np.append(starts[edges], len(group))
    cut = lambda values, at: pa.array([values[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(buckets), length)), pa.array(buckets.astype(np.int64)), cut(context[starts], by_context),
         cut(oldest[starts], by_context), cut(follows, by_context), cut(token, by_run), cut(n, by_run)],
        ["length", "bucket", "context", "oldest", "follows", "token", "n"],
    )


def _count_runs(lengths: Sequence[int], frequent, known: int, n_buckets: int) -> Callable:
    """Count the tokens after contexts of some lengths whose every part of ``known`` symbols is frequent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = {k: [] for k in lengths}, dict.fromkeys(lengths, 0)

        def packed(k: int) -> Iterator[pa.RecordBatch]:
            runs = np.concatenate(parts[k], axis=1)
            parts[k], held[k] = [], 0
            rows = _packed(k, *runs, n_buckets)
            # Few at a time, as they are large.
            return (rows.slice(i, 16) for i in range(0, rows.num_rows, 16))

        for batch in batches:
            for _, _, symbols, place, _ in _texts(batch.column(0)):
                keys = run_keys(symbols, max(lengths) - 1)
                fits = frequent.value.holds(keys[known - 1])
                for k in lengths:
                    at = np.flatnonzero(place >= k)
                    for j in range(1, k - known + 2):
                        at = at[fits[at - j]]
                    parts[k].append(np.stack([keys[k - 1][at - 1], symbols[at - k], symbols[at]]))
                    held[k] += len(at)
                    if held[k] > HELD_RUNS // len(lengths):
                        yield from packed(k)
        for k in lengths:
            if held[k]:
                yield from packed(k)

    return count


def _add_up(packed: pa.Table) -> pa.Table:
    """The runs of one bucket that occur repeatedly."""
    values = lambda name, kind: np.frombuffer(b"".join(packed[name].to_pylist()), kind)
    follows, token = values("follows", np.uint32), values("token", np.uint64)
    context, oldest = (np.repeat(values(name, np.uint64), follows) for name in ("context", "oldest"))
    run = token ^ _rotated(context, 1)
    first, n = _summed(run, values("n", np.uint32).astype(np.int64))
    first, n = first[n > 1], n[n > 1]
    length = packed["length"][0].as_py()
    shorter = run[first] ^ _rotated(oldest[first], length)
    return pa.table(
        [np.full(len(n), length), *(x.view(np.int64) for x in (context[first], run[first], shorter)), n],
        ["length", "context", "run", "shorter", "n"],
    )


def _count_contexts(
    training: DataFrame, lengths: Sequence[int], shorter: DataFrame, known: int, n_buckets: int
) -> DataFrame:
    """Runs that occur repeatedly: ``length``, ``context``, ``run``, the run without its first symbol and ``n``."""
    frequent = shorter.where(F.col("n") >= LEAST_COUNT).select("key")
    sent = training.sparkSession.sparkContext.broadcast(Bits(frequent, frequent.count()))
    return training.mapInArrow(
        _count_runs(lengths, sent, known, n_buckets),
        "length long, bucket long, context binary, oldest binary, follows binary, token binary, n binary",
    ).groupBy("length", "bucket").applyInArrow(_add_up, "length long, context long, run long, shorter long, n long")


def _weigh(rows: pa.Table) -> pa.Table:
    """Decide which contexts of a bucket are kept.  Rows without ``p`` have the totals of contexts."""
    context, key, n = (rows[name].to_numpy() for name in ("context", "key", "n"))
    p = rows["p"].to_numpy()
    frequent = np.flatnonzero(np.isnan(p))
    frequent = frequent[np.argsort(context[frequent])]
    contexts, total = context[frequent], n[frequent]
    runs = np.flatnonzero(~np.isnan(p) & np.isin(context, contexts))
    of, key, n, p = np.searchsorted(contexts, context[runs]), key[runs], n[runs], p[runs]
    add = lambda values: np.bincount(of, weights=values, minlength=len(contexts))
    # All tokens but the first of each kind are in the repeated runs.
    kinds = total - add(n - 1)
    gain = add(n * np.log(((n - 1) / p + kinds[of]) / total[of])) + (kinds - add(np.ones(len(n)))) * np.log(kinds / total)
    kept = gain >= LEAST_GAIN
    weight = np.where(kept[of], np.log10(1 + (n - 1) / (kinds[of] * p)), np.nan)
    p = np.where(kept[of], (n - 1 + kinds[of] * p) / total[of], p)
    own = pa.nulls(int(kept.sum()), pa.float64())
    return pa.table({
        "key": np.concatenate([key, contexts[kept] ^ np.uint64(CONTEXT).view(np.int64)]),
        "n": np.concatenate([n, total[kept]]),
        "p": pa.chunked_array([pa.array(p), own]),
        "weight": pa.array(np.concatenate([weight, np.log10(kinds[kept] / total[kept])]), from_pandas=True),
    })


def _test_contexts(runs: DataFrame, shorter: DataFrame, n_buckets: int) -> DataFrame:
    """``key``, ``n`` and ``weight`` of kept contexts and of runs; runs also have their probability ``p``, and a weight only in a kept context."""
    rows = runs.join(shorter.select(F.col("key").alias("shorter"), "p"), "shorter").select("context", F.col("run").alias("key"), "n", "p")
    totals = shorter.where(F.col("n") >= LEAST_COUNT).select(F.col("key").alias("context"), "key", "n", F.lit(None).cast("double").alias("p"))
    bucket = F.pmod(F.xxhash64("context"), F.lit(n_buckets))
    return stored(rows.unionByName(totals).groupBy(bucket).applyInArrow(
        _weigh, "key long, n long, p double, weight double"
    ))


def learn_weights(training: DataFrame, depth: int) -> tuple[DataFrame, int, float]:
    """The table of ``key``, ``n``, ``word``, ``context`` and ``weight``; the number of tokens; and the log10 probability of an unseen word.

    ``training`` has one column of texts.  A word's weight is what it adds to an
    unseen word's; a context's and a run's, what they add to the words'.
    """
    symbols = stored(training.mapInArrow(_count_symbols, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    start = int(np.uint64(START).view(np.int64))
    tokens, distinct = symbols.where(F.col("key") != start).agg(F.sum("n"), F.count("*")).first()
    tokens = tokens or 0
    floor = tokens + UNSEEN * (distinct + 1)
    level = symbols.withColumn("p", (F.col("n") + UNSEEN) / floor)
    weights = symbols.where(F.col("key") != start).select(
        "key", "n", F.lit(True).alias("word"), F.lit(False).alias("context"), F.log10((F.col("n") + UNSEEN) / UNSEEN).alias("weight")
    )
    n_buckets = 1 + tokens // BUCKET_TOKENS
    # Shorter contexts are counted first: the frequent ones tell which longer ones can be frequent.
    for known, lengths in ((1, [1]), (2, [2]), (3, list(range(3, depth + 1)))):
        if not tokens or not lengths or lengths[0] > depth:
            continue
        with stored_meanwhile(_count_contexts(training, lengths, level, known, n_buckets)) as counted:
            for length in lengths:
                tested = _test_contexts(counted.where(F.col("length") == length), level, n_buckets)
                weights = weights.unionByName(tested.where("weight is not null").select(
                    "key", "n", F.lit(False).alias("word"), F.col("p").isNull().alias("context"), "weight"
                ))
                level = tested.where("p is not null")
    return weights, tokens, float(np.log10(UNSEEN / floor))


def _bucket(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (keys >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)


class Cached:
    """Weights by key.  Keys are hashes, so their first bits lead to the place of each."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray):
        order = np.argsort(keys)
        # The last key ends every search.
        self.keys, self.weights = np.append(keys[order], ~np.uint64(0)), np.append(weights[order], 0)
        self.shift = np.uint64(64 - len(self.keys).bit_length())
        cells = np.arange(1 << 64 - int(self.shift), dtype=np.uint64) << self.shift
        self.starts = np.searchsorted(self.keys, cells).astype(np.uint32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        at = self.starts[keys >> self.shift].astype(np.int64)
        left = np.flatnonzero(self.keys[at] < keys)
        while len(left):
            at[left] += 1
            left = left[self.keys[at[left]] < keys[left]]
        return np.where(self.keys[at] == keys, at, -1)


def _ask(keys: np.ndarray, texts: np.ndarray, pack: int, n_buckets: int) -> pa.RecordBatch:
    """The keys to look up, one row per bucket: each distinct one once, with the texts that have it."""
    order = np.argsort(keys)
    keys, texts = keys[order], texts[order].astype(np.uint32)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    times = np.diff(np.append(starts, len(keys))).astype(np.uint32)
    buckets, edges = np.unique(_bucket(keys[starts], n_buckets), return_index=True)
    by_key, by_text = np.append(edges, len(starts)), np.append(starts[edges], len(keys))
    cut = lambda values, at: pa.array([_planes(values[a:b]) for a, b in zip(at, at[1:])], pa.binary())
    return pa.RecordBatch.from_pydict({
        "bucket": buckets.astype(np.int64), "pack": np.full(len(buckets), pack),
        "keys": cut(keys[starts], by_key), "times": cut(times, by_key), "texts": cut(texts, by_text),
    })


def _score_texts(model, depth: int, n_buckets: int, schema: pa.Schema) -> Callable:
    """Per text: its pack and place there, tokens, those with a cached weight and sums of cached weights.

    Further rows ask for the other weights of a pack of texts.
    """
    def complete(rows: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [rows.column(f.name) if f.name in rows.schema.names else pa.nulls(rows.num_rows, f.type) for f in schema], schema=schema
        )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts, bits, cached = model.value
        pack, number, asking, held = TaskContext.get().partitionId() << 32, 0, [], 0
        for batch in batches:
            for first, end, symbols, place, text in _texts(batch.column(1)):
                rows, keys = end - first, run_keys(symbols, depth)
                sums = []
                for k in range(depth + 1):
                    at = np.flatnonzero(place >= max(k, 1))
                    asked, of = keys[k][at], text[at]
                    if k:
                        context = keys[k - 1][at - 1] ^ np.uint64(CONTEXT)
                        kept = np.flatnonzero(contexts.holds(context))
                        asked, of = np.concatenate([context[kept], asked[kept]]), np.tile(of[kept], 2)
                    found = cached.find(asked)
                    known, other = np.flatnonzero(found >= 0), np.flatnonzero(found < 0)
                    sums.append(np.bincount(of[known], cached.weights[found[known]], rows))
                    if not k:
                        n_known = np.bincount(of[known], minlength=rows)
                    other = other[bits.holds(asked[other])]
                    asking.append((asked[other], number + of[other]))
                    held += len(other)
                numbers = number + np.arange(rows)
                yield complete(pa.RecordBatch.from_pydict({
                    "bucket": numbers % n_buckets, "pack": np.full(rows, pack), "row": numbers, "id": batch.column(0).slice(first, rows),
                    "n_tokens": np.bincount(text[place > 0], minlength=rows), "n_known": n_known, "base_score": sums[0], "score": sum(sums),
                }))
                number += rows
                if held > HELD_KEYS or number > HELD_TEXTS:
                    if held:
                        yield complete(_ask(*map(np.concatenate, zip(*asking)), pack, n_buckets))
                    pack, number, asking, held = pack + 1, 0, [], 0
        if held:
            yield complete(_ask(*map(np.concatenate, zip(*asking)), pack, n_buckets))

    return score


def _look_up(asked: pa.Table, weights: pa.Table) -> pa.Table:
    """The rows of texts as they are, and what the weights of one bucket add to the texts of each pack."""
    names = ["pack", "row", "id", "n_tokens", "n_known", "base_score", "score"]
    texts = asked.filter(pc.is_null(asked["keys"])).select(names)
    key, weight, word = (weights[name].to_numpy() for name in ("key", "weight", "word"))
    order = np.argsort(key.view(np.uint64))
    key, weight, word = key.view(np.uint64)[order], weight[order], word[order]
    packs, added = [], []
    for question in asked.filter(pc.is_valid(asked["keys"])).select(["pack", "keys", "times", "texts"]).to_pylist() if len(key) else []:
        keys, times, of = (_from_planes(question[name], kind) for name, kind in (("keys", np.uint64), ("times", np.uint32), ("texts", np.uint32)))
        at = np.minimum(np.searchsorted(key, keys), len(key) - 1)
        there = np.repeat(key[at] == keys, times)
        at, of = np.repeat(at, times)[there], of[there]
        some = np.flatnonzero(np.bincount(of))
        sums = np.empty(len(some), ADDED)
        sums["text"], sums["score"] = some, np.bincount(of, weight[at])[some]
        words = np.flatnonzero(word[at])
        sums["n_known"] = np.bincount(of[words], minlength=some.max(initial=0) + 1)[some]
        sums["base_score"] = np.bincount(of[words], weight[at[words]], some.max(initial=0) + 1)[some]
        packs.append(question["pack"])
        added.append(_planes(sums))
    rows = pa.table({"pack": pa.array(packs, pa.int64()), "added": pa.array(added, pa.binary())})
    rows = pa.concat_tables([texts, rows], promote_options="default")
    return rows.select([*names, "added"])


def _total(rows: pa.Table) -> pa.Table:
    """The texts of one pack with all that was looked up for them."""
    texts = rows.filter(pc.is_null(rows["added"]))
    added = [_from_planes(part, ADDED) for part in rows["added"].drop_null().to_pylist()]
    added, row = np.concatenate([np.empty(0, ADDED), *added]), texts["row"].to_numpy()
    total = {name: texts[name].to_numpy() + np.bincount(added["text"], added[name], len(row))[row] for name in ("n_known", "base_score", "score")}
    return pa.table({
        "id": texts["id"], "n_tokens": texts["n_tokens"], "n_known": total["n_known"].astype(np.int64),
        "base_score": total["base_score"], "score": total["score"],
    })


def _least_cached(sizes: Counter) -> int:
    """The least size for which all weights of that size or more are at most CACHED_WEIGHTS."""
    held, least = 0, 1 << 20
    for size in sorted(sizes, reverse=True):
        held += sizes[size]
        if held > CACHED_WEIGHTS:
            break
        least = size
    return least


def score_texts(
    docs: DataFrame, trains: Column, depth: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id_col``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model is learned from the rows where ``trains`` holds.  Scores are
    log10 probabilities of whole texts; ``base_score`` takes each token by its
    smoothed frequency alone.  ``n_known`` counts the tokens that occur in
    training texts.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), trains.alias("trains"))
    with _shuffles_removed(docs.sparkSession):
        weights, tokens, unseen = learn_weights(docs.where("trains").select("text"), depth)
        size, sizes, n_contexts = F.floor(16 * F.log2("n")), Counter(), 0
        for row in weights.groupBy(size.alias("size"), "context").agg(F.count("*").alias("weights")).collect():
            sizes[row["size"]] += row["weights"]
            n_contexts += row["context"] * row["weights"]
        least, n_weights = _least_cached(sizes), sizes.total()
        cached = weights.where(size >= least).select("key", "weight").toArrow()
        model = docs.sparkSession.sparkContext.broadcast((
            Bits(weights.where("context"), n_contexts), Bits(weights, n_weights),
            Cached(cached["key"].to_numpy().view(np.uint64), cached["weight"].to_numpy()),
        ))
    n_buckets = 1 + n_weights // BUCKET_WEIGHTS
    kind = docs.schema["id"].dataType.simpleString()
    sums = f"id {kind}, n_tokens long, n_known long, base_score double, score double"
    asked = f"bucket long, pack long, row long, {sums}, keys binary, times binary, texts binary"
    schema = to_arrow_schema(StructType.fromDDL(asked))
    scored = docs.select("id", "text").mapInArrow(_score_texts(model, depth, n_buckets, schema), asked)
    others = weights.where(size < least).select(
        F.expr(f"shiftrightunsigned(shiftrightunsigned(key, 32) * {n_buckets}L, 32)").alias("bucket"), "key", "weight", "word"
    )
    found = scored.groupBy("bucket").cogroup(others.groupBy("bucket")).applyInArrow(_look_up, f"pack long, row long, {sums}, added binary")
    total = lambda name: (F.col("n_tokens") * unseen + F.col(name)).alias(name)
    return found.groupBy("pack").applyInArrow(_total, sums).select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), total("base_score"), total("score")
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a tree learned from nine tenths of them; ``held_out`` marks the rest."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scores = score_texts(docs, ~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
