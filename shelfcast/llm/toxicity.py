"""Score texts for toxicity by weak supervision.

1. Terms (whole words and word stems, each with a least number of occurrences
   in a text) are picked from a bounded sample of labelled documents for being
   much more frequent in toxic ones.
2. Voters: a lexicon of insults, groups of the picked terms, and patterns of how
   many different terms a text has.  Each voter votes "toxic" or abstains.
3. A generative label model explains the votes of all documents: expectation
   maximisation over the counts of each combination of votes estimates how
   often each voter votes given either label.  Voters that agree more often
   than these rates explain are correlated, and their evidence is shared.
4. A linear classifier on term counts is trained on the labels that this model
   finds most probable for the sample, and scores every document.

Only the text decides a score.  Null and empty texts get the score of a text
without any term.  Without labelled documents of both kinds, the lexicon's terms
are the only ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.columns import read_columns
from shelfcast.llm.shingles import as_bytes
from shelfcast.operators.dims import broadcast_if_small
from shelfcast.session import checkpoint_root

# Labelled documents that terms and classifier are learned from, at most.
MAX_LABELLED = 12_000
MAX_TERMS = 400
STEM_CHARS = (4, 5, 6, 7)
MAX_TIMES = 3
TERM_GROUPS = 6

# Insults of English, German, French and Spanish.
INSULTS = (
    "idiot moron stupid scum loser trash worthless pathetic disgusting imbecile dumbass bastard "
    "trottel arschloch dummkopf abschaum connard salaud abruti imbécile estúpido cabrón gilipollas basura"
).split()

WORD = re.compile(r"\w+")


class Stems(dict):
    """The stems of each chunk of text between white space, worked out on first use.

    With ``known`` terms, only those stems are given that a term has.
    """

    def __init__(self, known: set[str] | None = None):
        self.known = known

    def __missing__(self, chunk: bytes) -> tuple[str, ...]:
        found = []
        for word in WORD.findall(chunk.decode("utf-8", "replace").lower()):
            found += [f"{word}$", *(word[:n] for n in STEM_CHARS if len(word) >= n)]
        if self.known is not None:
            found = [s for s in found if s in self.known]
        if len(self) > 300_000:
            self.clear()
        if len(chunk) <= 64:
            self[chunk] = tuple(found)
        return tuple(found)


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other documents that have each stem at least 1, 2 or 3 times."""
    stems, seen = Stems(), (Counter(), Counter())
    out = lambda: pa.RecordBatch.from_arrays(
        [pa.array(x) for x in zip(*((s, t, seen[0][s, t], seen[1][s, t]) for s, t in seen[0].keys() | seen[1].keys()))],
        ["stem", "times", "other", "toxic"],
    )
    for batch in batches:
        for text, toxic in zip(as_bytes(batch.column(0)), batch.column(1).to_pylist()):
            # Different words count, not repeats of one.
            for stem, n in Counter(s for chunk in set((text or b"").split()) for s in set(stems[chunk])).items():
                seen[toxic].update((stem, t) for t in range(1, min(n, MAX_TIMES) + 1))
        if len(seen[0]) + len(seen[1]) > 1_000_000:
            yield out()
            seen = (Counter(), Counter())
    if seen[0] or seen[1]:
        yield out()


def _find_terms(terms: list[tuple[str, int]]) -> Callable:
    """Which terms each text has, as their places in the list."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_stem: dict[str, list[tuple[int, int]]] = {}
        for i, (stem, times) in enumerate(terms):
            by_stem.setdefault(stem, []).append((times, i))
        stems = Stems(set(by_stem))
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                found = []
                for text in as_bytes(part.column(1)):
                    # Chunks without a term drop out before repeats are looked for.
                    chunks = {c for c in set((text or b"").split()) if stems[c]}
                    counts = Counter(s for c in chunks for s in set(stems[c]))
                    found.append(sorted(i for s, n in counts.items() for times, i in by_stem[s] if n >= times))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(pa.int32()))], ["id", "terms"])

    return find


def pick_terms(sample: DataFrame) -> list[tuple[str, int]]:
    """Stems, with how many different words must have them, that mark toxic texts in a sample (``text``, ``toxic``)."""
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    lexicon = [(f"{word}$", 1) for word in INSULTS]
    if len(size) < 2:
        return lexicon
    counts = sample.select("text", "toxic").mapInArrow(_count_stems, "stem string, times long, other long, toxic long")
    counts = counts.groupBy("stem", "times").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    lift = F.log(((F.col("toxic") + 0.5) / size[1]) / ((F.col("other") + 0.5) / size[0]))
    marked = counts.where((F.col("toxic") >= max(5, size[1] // 200)) & (lift > 2.5)).withColumn("weight", F.col("toxic") * lift)
    best = marked.orderBy(F.desc("weight"), "stem", "times").limit(MAX_TERMS).collect()
    picked = [(r["stem"], r["times"]) for r in best]
    return picked + [t for t in lexicon if t not in picked]


def _votes(terms: Column, n_terms: int) -> Column:
    """One bit per voter from the places of a text's terms."""
    lexicon = n_terms - len(INSULTS)
    group_of = F.transform(terms, lambda t: F.when(t < lexicon, t % TERM_GROUPS).otherwise(TERM_GROUPS))
    groups = [F.array_contains(group_of, g) for g in range(TERM_GROUPS + 1)]
    voters = [*groups, *(F.size(terms) >= n for n in (2, 4, 8))]
    return sum((v.cast("int") * (1 << i) for i, v in enumerate(voters)), F.lit(0))


def label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability that each combination of votes (0 or 1, a row each) comes from a toxic text.

    ``counts`` tells how often each combination occurs.
    """
    share = votes.mean(axis=1)
    toxic = np.clip(share * 1.5, 0.001, 0.999)
    weight = np.ones(votes.shape[1])
    for turn in range(rounds):
        rates = []
        for belongs in (toxic, 1 - toxic):
            n = counts * belongs
            rates.append(np.clip((votes.T @ n + 0.5) / (n.sum() + 1), 1e-4, 1 - 1e-4))
        prior = np.clip((counts @ toxic) / counts.sum(), 1e-4, 0.5)
        if turn == rounds // 2:
            # What two voters share beyond their rates is evidence that should count once.
            excess = np.zeros((votes.shape[1],) * 2)
            for belongs, rate in ((toxic, rates[0]), (1 - toxic, rates[1])):
                n = counts * belongs
                off = (votes - rate) / np.sqrt(rate * (1 - rate))
                excess += (off.T * n) @ off / counts.sum()
            weight = 1 / (1 + np.clip(excess - np.diag(np.diag(excess)), 0, 1).sum(axis=1))
        evidence = votes * np.log(rates[0] / rates[1]) + (1 - votes) * np.log((1 - rates[0]) / (1 - rates[1]))
        toxic = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + evidence @ weight, -30, 30)))
    return toxic


def fit_linear(features: np.ndarray, target: np.ndarray, penalty: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Weights, the last one for the constant, of a logistic regression on probabilities ``target``."""
    x = np.hstack([features, np.ones((len(features), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x.T * np.maximum(p * (1 - p), 1e-4)) @ x + np.diag(ridge)
        weights += np.linalg.solve(curve, x.T @ (target - p) - ridge * weights)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col`` and ``score``, from 0 to 1.

    ``labels`` has the columns ``id_col`` and ``toxic`` (0, 1 or null) of the
    documents that may be learned from; ``MAX_LABELLED`` of them are, chosen by
    a hash of the id.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1) AND id IS NOT NULL")
        .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(MAX_LABELLED).checkpoint()
    )
    terms = pick_terms(docs.join(broadcast_if_small(chosen), "id"))
    kind = docs.schema["id"].dataType.simpleString()
    found = docs.mapInArrow(_find_terms(terms), f"id {kind}, terms array<int>").withColumn(
        "votes", _votes(F.col("terms"), len(terms))
    ).checkpoint()

    patterns = found.groupBy("votes").count().collect()
    if not patterns:
        return found.select(F.col("id").alias(id_col), F.lit(0.0).alias("score"))
    bits = np.array([[r["votes"] >> i & 1 for i in range(TERM_GROUPS + 4)] for r in patterns], float)
    toxic = dict(zip((r["votes"] for r in patterns), label_model(bits, np.array([r["count"] for r in patterns], float))))

    sample = found.join(broadcast_if_small(chosen), "id", "left_semi").select("terms", "votes").collect()
    features = np.zeros((len(sample), len(terms)))
    for row, r in zip(features, sample):
        row[r["terms"]] = 1
    weights = fit_linear(features, np.array([toxic[r["votes"]] for r in sample])) if sample else np.append(np.ones(len(terms)) * 4, -3)
    table = F.from_json(F.lit(str([float(w) for w in weights])), "array<double>")
    total = F.aggregate("terms", F.lit(float(weights[-1])), lambda s, t: s + F.get(table, t))
    return found.select(F.col("id").alias(id_col), (1 / (1 + F.exp(-total))).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of the labels is held out from learning and marked."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_columns(spark, data_dir, "labels", "doc_id", "toxic").where(~held_out)
    scored = score_toxicity(read_columns(spark, data_dir, "documents", "doc_id", "text"), labels)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
