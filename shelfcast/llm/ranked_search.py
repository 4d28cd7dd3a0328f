"""Rank all documents for each of many queries by weighted term frequencies, exactly.

A term is a run of letters and digits, or of characters beyond ASCII, with A-Z
in lower case.  With ``N`` documents that have terms, ``L`` terms in all of
them, ``n`` in one and ``df`` documents that hold a term, whole numbers give

* a term's weight ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``,
* a document's length factor ``m = 50 + 50nN div L``,
* the impact of a term that it holds ``tf`` times, ``10^9 tf div (1000tf + 20m)``,

and a document's score is the sum of weight times impact over the query's
different terms: the product of the query's vector of weights and the
document's vector of impacts.  The search for the highest products works on
buckets of vectors of similar length, longest first:

1. no vector of a bucket can beat a query's k-th best score so far if the
   product of both lengths is lower (Cauchy-Schwarz), which ends most buckets;
2. inside a bucket, the same bound is drawn tighter for each vector from its
   exact impacts at the query's heaviest terms;
3. what is left is scored exactly, in whole numbers.

Every task first searches its own longest vectors; the k-th best scores of all
of these together are where the search of the rest starts.  Bounds only skip what
cannot be among the best, so results do not depend on them.

Null, empty and blank texts have no terms and are never found.  Rows with
equal ids are documents or queries of their own.  Of equal scores, smaller ids
come first and null ids last.  Only the named columns are read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.columns import read_columns, stored
from shelfcast.llm.shingles import as_bytes, text_blocks

# Queries that one pass over the documents serves.
QUERIES = 2048
# Vectors of a bucket, and values of the table that holds a bucket's impacts.
BUCKET = 1024
CELLS = 1 << 22
# Vectors ordered by length together.
SORTED_VECTORS = 1 << 15
# Heaviest terms of a query whose impacts are looked at before a vector is scored.
FOCUS = 4

_IN_TERM = [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]
TERM_BYTES = bytes(b if b in _IN_TERM else 32 for b in range(256))
NO_ID = np.iinfo(np.int64).max


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return (text or b"").lower().translate(TERM_BYTES).split()


def _vectors(places) -> Callable:
    """Per document: its number of terms, and which of the queries' terms it has how often."""
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = places.value
        for batch in batches:
            texts = as_bytes(batch.column(1))
            for first, end in text_blocks(texts):
                words = [terms_of(t) for t in texts[first:end]]
                sizes = np.array(list(map(len, words)), np.int64)
                found = np.fromiter((p for w in words for p in map(place.get, w, repeat(-1))), np.int64, sizes.sum())
                keys = np.repeat(np.arange(len(words)), sizes) * len(place) + found
                keys, times = np.unique(keys[found >= 0], return_counts=True)
                edges = 4 * np.searchsorted(keys, np.arange(len(words) + 1) * len(place))
                terms = (keys % max(1, len(place))).astype(np.int32).tobytes()
                times = times.astype(np.int32).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(sizes),
                     *(pa.array([x[a:b] for a, b in zip(edges, edges[1:])], pa.binary()) for x in (terms, times))],
                    ["id", "n", "terms", "times"],
                )

    return vectors


def _count_holders(n_terms: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=n_terms)
        terms = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(total[terms])], ["term", "df"])

    return count


class Queries:
    """A block of queries as vectors of weights, with the k-th best score that each has to reach."""

    def __init__(self, terms: list[np.ndarray], weights: np.ndarray, k: int):
        # The heaviest terms come first.
        self.terms = [t[np.argsort(-weights[t], kind="stable")] for t in terms]
        self.weights = [weights[t] for t in self.terms]
        self.n_terms, self.k = len(weights), k
        self.length = np.array([math.sqrt(float((w.astype(float) ** 2).sum())) for w in self.weights])
        self.rest = np.array([math.sqrt(float((w[FOCUS:].astype(float) ** 2).sum())) for w in self.weights])
        self.least = np.ones(len(terms), np.int64)


class Best:
    """The k best documents of each query so far."""

    def __init__(self, queries: Queries):
        self.queries, self.least = queries, queries.least.copy()
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.terms]

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        enough = scores >= self.least[query]
        if enough.any():
            scores, ids = (np.concatenate(x) for x in zip(self.found[query], (scores[enough], ids[enough])))
            best = np.lexsort((ids, -scores))[: self.queries.k]
            self.found[query] = scores[best], ids[best]
            if len(best) == self.queries.k:
                self.least[query] = max(self.least[query], scores[best[-1]])

    def search(self, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, lengths: np.ndarray) -> None:
        """Look through one bucket: for each impact its vector's row and its term, for each vector its id and length."""
        # A little more than the bounds, as they are rounded.
        reached = np.flatnonzero(self.queries.length * lengths.max() * (1 + 1e-9) >= self.least)
        if not len(reached):
            return
        table = np.zeros((self.queries.n_terms, len(ids)), np.int64)
        table[terms, rows] = impacts
        squares = lengths**2
        for q in reached.tolist():
            focus, weights = self.queries.terms[q], self.queries.weights[q]
            top = table[focus[:FOCUS]]
            # Length of what is outside the focus, and the most that this can add.
            beyond = np.sqrt(np.maximum(0, squares - (top.astype(float) ** 2).sum(axis=0)))
            score = weights[:FOCUS] @ top
            left = np.flatnonzero((score + self.queries.rest[q] * beyond) * (1 + 1e-9) >= self.least[q])
            if len(left):
                if len(focus) > FOCUS:
                    score = score[left] + weights[FOCUS:] @ table[np.ix_(focus[FOCUS:], left)]
                else:
                    score = score[left]
                self.add(q, score, ids[left])


def _search(shared, longest_only: bool) -> Callable:
    def buckets(batch: pa.RecordBatch, n_docs: int, n_all: int, n_terms: int) -> Iterator[tuple]:
        ids = batch.column(0).fill_null(NO_ID).to_numpy()
        n, held = batch.column(1).to_numpy(), batch.column(2).to_pylist()
        counts = np.array([len(x) // 4 for x in held])
        terms, times = (np.frombuffer(b"".join(x), np.int32) for x in (held, batch.column(3).to_pylist()))
        factor = 50 + 50 * n * n_docs // max(1, n_all)
        times = times.astype(np.int64)
        impacts = 1_000_000_000 * times // (1000 * times + 20 * np.repeat(factor, counts))
        rows = np.repeat(np.arange(len(ids)), counts)
        lengths = np.sqrt(np.bincount(rows, impacts.astype(float) ** 2, len(ids)))
        order = np.argsort(-lengths, kind="stable")
        edges, size = np.concatenate([[0], np.cumsum(counts)]), max(16, min(BUCKET, CELLS // max(1, n_terms)))
        for start in range(0, len(order), size):
            part = order[start : start + size]
            own = counts[part]
            entries = np.repeat(edges[part] - np.concatenate([[0], np.cumsum(own)[:-1]]), own) + np.arange(own.sum())
            yield ids[part], np.repeat(np.arange(len(part)), own), terms[entries], impacts[entries], lengths[part]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, n_docs, n_all = shared.value
        best = Best(queries)
        for batch in batches:
            for start in range(0, batch.num_rows, SORTED_VECTORS):
                found = buckets(batch.slice(start, SORTED_VECTORS), n_docs, n_all, queries.n_terms)
                for bucket in islice(found, 1) if longest_only else found:
                    best.search(*bucket)
            if longest_only:
                break
        sizes = [len(s) for s, _ in best.found]
        scores, ids = (np.concatenate([[], *x]).astype(np.int64) for x in ([s for s, _ in best.found], [i for _, i in best.found]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(sizes)), sizes), pa.int64()), pa.array(scores), pa.array(ids, mask=ids == NO_ID)],
            ["query", "score", "id"],
        )

    return search


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query, with their rank; first within parts, so that no task gets all rows of a query."""
    order = [F.desc("score"), F.asc_nulls_last("id")]
    parts = found.withColumn("part", F.pmod(F.hash("id"), F.lit(32)))
    parts = parts.withColumn("rank", F.row_number().over(Window.partitionBy("query", "part").orderBy(*order))).where(F.col("rank") <= k)
    return parts.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k).drop("part")


def _search_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    """The results of a block of queries (id, text), under their places in the block."""
    context = docs.sparkSession.sparkContext
    words = [set(terms_of(text.encode() if text else None)) for _, text in items]
    place = {term: i for i, term in enumerate(sorted(set().union(*words)))}
    kind = "id long, n long, terms binary, times binary"
    vectors = stored(docs.mapInArrow(_vectors(context.broadcast(place)), kind).where("n > 0"))

    n_docs, n_all = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = vectors.select("terms").mapInArrow(_count_holders(len(place)), "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    weights = np.zeros(len(place), np.int64)
    for term, df in held.collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    queries = Queries([np.array(sorted(place[w] for w in found), np.int64) for found in words], weights, k)

    found = "query long, score long, id long"
    vectors = vectors.where(F.length("terms") > 0)
    first = vectors.mapInArrow(_search(context.broadcast((queries, n_docs, n_all)), True), found)
    for query, least in _ranked(first, k).where(F.col("rank") == k).select("query", "score").collect():
        queries.least[query] = least
    return _ranked(vectors.mapInArrow(_search(context.broadcast((queries, n_docs, n_all)), False), found), k)


def search_ranked(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents of each item: ``item_col``, ``rank`` from 1, ``id_col`` and ``score``, which is above 0.

    ``id_col`` is a whole number.  Items are read in blocks of 2048, each of which costs one pass over the documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    kind = items.schema[item_col].dataType.simpleString()
    rows, results = items.select(item_col, text_col).toLocalIterator(), []
    while (block := list(islice(rows, QUERIES))) or not results:
        names = spark.createDataFrame([(q, r[0]) for q, r in enumerate(block)], f"query long, name {kind}")
        found = _search_block(docs, block, k).join(F.broadcast(names), "query")
        results.append(stored(found.select(F.col("name").alias(item_col), "rank", F.col("id").alias(id_col), "score")))
    return reduce(DataFrame.union, results)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    return search_ranked(docs, read_columns(spark, data_dir, "benchmark", "item_id", "text"))
