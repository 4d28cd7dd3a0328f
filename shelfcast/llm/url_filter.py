"""Allow or block pages by their URL.

Rules of a host and a path decide first: a rule fits its host and all
subdomains where the URL's path starts with the rule's, and the longest fitting
rule wins.  Other URLs are blocked if their host is on a list.

The list is a cascade of Bloom filters.  The first level encodes the listed
hosts; the second the other hosts of the corpus that the first takes for
listed; the third the listed ones that the second takes for others; and so on
until a level has no false positives.  Because all hosts of the corpus took part,
the cascade answers for each of them exactly, in a few bytes per listed host,
and pages are judged without a join.

A null URL, and one without ``://``, has an empty host and path and fits no rule.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.columns import ascii_lower, read_columns
from shelfcast.llm.junk_hosts import is_junk
from shelfcast.llm.shingles import mix
from shelfcast.session import checkpoint_root

MAX_LEVELS = 64


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_parts(url: Column) -> Column:
    """A struct of ``host`` and ``path``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.struct(ascii_lower(part(1)).alias("host"), part(2).alias("path"))


def first_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """A struct of ``rule`` and ``verdict`` from the longest rule that fits; null if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


@dataclass(frozen=True)
class Bloom:
    """One level: ``hashes`` bits per key in ``words`` of 64 bits, salted by the level."""

    words: np.ndarray
    hashes: int
    salt: int

    def __contains__(self, _: object) -> bool:
        raise TypeError("test whole arrays with holds()")

    def holds(self, keys: np.ndarray) -> np.ndarray:
        out = np.ones(len(keys), bool)
        for place in bit_places(keys, self.hashes, self.salt, 64 * len(self.words)):
            out &= (self.words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0
        return out


def bit_places(keys: np.ndarray, hashes: int, salt: int, bits: int) -> Iterator[np.ndarray]:
    for i in range(hashes):
        yield mix(keys + np.uint64((salt * 64 + i + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(bits)


def is_listed(levels: Sequence[Bloom], keys: np.ndarray) -> np.ndarray:
    """Whether the cascade encodes each key as listed: the first level that lacks it decides."""
    out, left = np.zeros(len(keys), bool), np.arange(len(keys))
    for depth, level in enumerate(levels):
        held = level.holds(keys[left])
        out[left[~held]] = depth % 2 == 1
        left = left[held]
    out[left] = len(levels) % 2 == 1
    return out


def _set_bits(hashes: int, salt: int, bits: int) -> Callable:
    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy().view(np.uint64)
            places = np.unique(np.concatenate(list(bit_places(keys, hashes, salt, bits))))
            values = np.uint64(1) << (places & np.uint64(63))
            yield pa.RecordBatch.from_arrays(
                [pa.array((places >> np.uint64(6)).astype(np.int64)), pa.array(values.view(np.int64))], ["word", "bits"]
            )

    return set_bits


def build_cascade(keys: DataFrame) -> list[Bloom]:
    """The levels for the complete set of distinct ``key`` (hash, long) with their ``listed`` flag."""
    checkpoint_root(keys.sparkSession)
    levels: list[Bloom] = []
    left = keys.checkpoint()
    while len(levels) < MAX_LEVELS:
        encodes = F.col("listed") == (len(levels) % 2 == 0)
        n, others = left.agg(F.count_if(encodes), F.count_if(~encodes)).first()
        if not n:
            return levels
        # The first level lets through about as many others as it encodes keys; each later one, half.
        rate = 0.5 if levels else min(0.5, max(n / (1.5 * others), 1e-6)) if others else 0.5
        hashes, words = max(1, round(-math.log2(rate))), max(1, math.ceil(-n * math.log(rate) / math.log(2) ** 2 / 64))
        salt = len(levels)
        rows = left.where(encodes).select("key").mapInArrow(_set_bits(hashes, salt, 64 * words), "word long, bits long")
        rows = rows.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        table = np.zeros(words, np.uint64)
        table[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
        levels.append(Bloom(table, hashes, salt))
        passes = holder(keys.sparkSession, levels[-1:])
        left = left.where(encodes | passes(F.col("key"))).checkpoint()
    raise ValueError("two keys share a hash, one listed and one not")


def holder(spark: SparkSession, levels: Sequence[Bloom]) -> Callable[[Column], Column]:
    """A column function: whether the cascade has a key as listed."""
    sent = spark.sparkContext.broadcast(list(levels))

    def held(keys: pd.Series) -> pd.Series:
        return pd.Series(is_listed(sent.value, keys.to_numpy(np.int64).view(np.uint64)))

    return F.pandas_udf(held, "boolean")


def judge_urls(
    pages: DataFrame, listed: Callable[[Column], Column], rules: Sequence[Rule] = RULES, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """One row per page: ``id_col``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    ``listed`` maps a host column to whether the host is on the list.
    """
    parts = pages.select(id_col, F.inline(F.array(url_parts(F.col(url_col)))))
    keyed = parts.withColumn("key", F.xxhash64("host"))
    hosts = keyed.groupBy("key").agg(F.first("host").alias("host")).select("key", F.coalesce(listed(F.col("host")), F.lit(False)).alias("listed"))
    blocked = holder(pages.sparkSession, build_cascade(hosts))
    found = keyed.withColumn("found", first_rule(F.col("host"), F.col("path"), rules)).withColumn("blocked", blocked("key"))
    verdict = F.coalesce("found.verdict", F.when(F.col("blocked"), "block").otherwise("allow"))
    return found.select(id_col, "host", "path", "found.rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the rules, then by whether its host's name marks it as junk."""
    return judge_urls(read_columns(spark, data_dir, "pages", "page_id", "url"), is_junk)
