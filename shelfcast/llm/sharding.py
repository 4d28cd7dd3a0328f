"""Cut a corpus into shards of nearly equal bytes, with equal texts in one shard.

Texts are ordered by their hash; all copies of a text form one atomic group.
The cut is the minimax contiguous partition: the smallest shard capacity is
found by binary search, each capacity is checked by filling shards greedily in
order, and the groups are cut where the smallest one fills them.

Only bucket sums reach the Spark driver: the hashes' top ``BUCKET_BITS`` bits
say where the cuts can fall, and just the groups of those few buckets are
fetched to place the cuts exactly.

A null text has no bytes and is a copy of the empty text.  A group larger than
an equal share stays whole; its shard is then larger than the others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.columns import read_columns
from shelfcast.operators.ranking import ordered_positions
from shelfcast.session import checkpoint_root

BUCKET_BITS = 18


def text_key(text: Column) -> Column:
    """The hash by which texts are ordered; equal texts have equal keys."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def text_size(text: Column) -> Column:
    """A text's share of a shard: its bytes in UTF-8 and one for its row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def fill(ends: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Where greedy filling cuts a row of groups with running totals ``ends``: the first group of each next shard."""
    cuts: list[int] = []
    at = done = 0
    while at < len(ends) and len(cuts) <= shards:
        at = int(np.searchsorted(ends, done + capacity, "right"))
        done = int(ends[at - 1]) if at else 0
        cuts.append(at)
    return cuts


def smallest_capacity(sizes: np.ndarray, shards: int) -> tuple[int, list[int]]:
    """The least capacity with which ``sizes``, kept in order, fill at most ``shards`` shards, and its cuts."""
    ends = np.cumsum(sizes)
    low, high = int(max(sizes.max(), -(-int(ends[-1]) // shards))), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if len(fill(ends, middle, shards)) <= shards:
            high = middle
        else:
            low = middle + 1
    return low, fill(ends, low, shards)


def _open_buckets(sizes: np.ndarray, largest: int, shards: int) -> np.ndarray:
    """The buckets in which some capacity that may turn out smallest can cut."""
    ends = np.cumsum(sizes)
    least = max(largest, -(-int(ends[-1]) // shards))
    most, _ = smallest_capacity(sizes, shards)
    is_open = np.zeros(len(sizes), bool)
    early = late = 0
    for _ in range(shards):
        # The least that a shard can take in whole buckets, and the most when it may end inside one.
        first = int(np.searchsorted(ends, early + least, "right"))
        early = int(ends[first - 1]) if first else 0
        last = int(np.searchsorted(ends, late + most, "right"))
        late = min(late + most, int(ends[-1]))
        is_open[first : last + 1] = True
    return np.flatnonzero(is_open)


def find_cuts(docs: DataFrame, shards: int, text_col: str = "text") -> list[int]:
    """The smallest text key of each shard but the first."""
    checkpoint_root(docs.sparkSession)
    groups = docs.groupBy(text_key(F.col(text_col)).alias("key")).agg(F.sum(text_size(F.col(text_col))).alias("size"))
    groups = groups.withColumn("bucket", F.shiftright("key", 64 - BUCKET_BITS)).checkpoint()
    table = groups.groupBy("bucket").agg(F.sum("size").alias("size"), F.max("size").alias("largest")).sort("bucket").toArrow()
    buckets, sizes, largest = (table[c].to_numpy() for c in ("bucket", "size", "largest"))
    if not len(buckets):
        return []
    is_open = _open_buckets(sizes, int(largest.max()), shards)
    wanted = docs.sparkSession.createDataFrame([(int(b),) for b in buckets[is_open]], "bucket long")
    fine = groups.join(F.broadcast(wanted), "bucket", "left_semi").select("key", "size").toArrow()
    whole = np.delete(np.arange(len(buckets)), is_open)
    keys = np.concatenate([buckets[whole] << (64 - BUCKET_BITS), fine["key"].to_numpy()])
    order = np.argsort(keys, kind="stable")
    keys, sizes = keys[order], np.concatenate([sizes[whole], fine["size"].to_numpy()])[order]
    return [int(keys[i]) for i in smallest_capacity(sizes, shards)[1] if i < len(keys)]


def shard_of(text: Column, cuts: list[int]) -> Column:
    """The shard, from 0, that ``text`` belongs to."""
    key = text_key(text)
    return sum(((key >= F.lit(cut)).cast("int") for cut in cuts), F.lit(0))


def add_shards(docs: DataFrame, shards: int = 8, text_col: str = "text", name: str = "shard") -> DataFrame:
    """``docs`` with the column ``name``: the shard of each row.  A column that already has this name is replaced."""
    return docs.withColumn(name, shard_of(F.col(text_col), find_cuts(docs, shards, text_col)))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document among eight, and its place there."""
    docs = add_shards(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    text = F.col("text")
    rows = docs.select(
        "doc_id", text_size(text).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        text_key(text).alias("key"), "shard",
    )
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = ordered_positions(rows, ["key", "doc_id"], ["shard"], partitions=partitions)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("position") - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
