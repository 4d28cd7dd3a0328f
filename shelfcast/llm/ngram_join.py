"""Join documents whose sets of word n-grams have a high Jaccard similarity, as groups.

Each document becomes the set of its distinct shingles (runs of ``size``
words), each shingle ordered rarest first by a count over all documents.  Two
sets that are similar enough share a shingle among their first few, the
prefix.  The join then works on groups:

1. documents with equal prefixes and equally many shingles form one group;
2. groups that share a prefix shingle are paired, and a pair is dropped when
   sizes, the shingle's places in both prefixes or 256-bit parity maps of the
   sets show that no two members can be similar enough;
3. the remaining pairs are expanded to their members, tested with 4096-bit maps,
   and verified on whole sets.

Copies do not multiply.  Equal sets are one member.  Of the groups that share a
shingle, the one with the fewest rarer shingles leads, in a large family of near
copies usually the original; each member is first compared with the group that
leads most of its shingles.  What that
links is a component; only pairs that could still join two components are
made and verified afterwards, so no link between different components is lost,
and none inside one is needed.

Null, empty and blank texts have no shingles and are linked with nothing.  A
row with a null id has a null component.  Ids are taken to be unique; only the
named columns are read.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.columns import read_columns, stored
from shelfcast.llm.components import connected_components
from shelfcast.llm.shingles import as_bytes, shingle_set, word_hashes
from shelfcast.operators.dims import broadcast_if_small

# Shingles are counted in so many buckets: a table of 16 MB at any input size.
BUCKET_BITS = 22
CHUNK_BITS = 16
COUNTS = "chunk int, counts binary"
MAPS = ("m0", "m1", "m2", "m3")
WIDE_BITS = 1 << 12


def _batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and shingle sets, a few hundred documents at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            part = batch.slice(first, 256)
            yield part.column(0).to_pylist(), [shingle_set(w, size) for w in word_hashes(as_bytes(part.column(1)))]


def _chunks(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Rows of COUNTS: chunks of buckets, the low bytes of all counts first, since the others are mostly zero."""
    planes = [np.minimum(t, (1 << 32) - 1).astype("<u4").view(np.uint8).reshape(-1, 4).T for t in totals.values()]
    return pa.RecordBatch.from_arrays(
        [pa.array(list(totals), pa.int32()), pa.array([zlib.compress(p.tobytes(), 1) for p in planes], pa.binary())],
        ["chunk", "counts"],
    )


def _read_chunk(counts: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(counts), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _count_shingles(size: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for _, sets in _batches(batches, size):
            places, hits = np.unique(np.concatenate(sets) >> np.uint64(64 - BUCKET_BITS), return_counts=True)
            total[places] += hits
        yield _chunks(dict(enumerate(total.reshape(-1, 1 << CHUNK_BITS))))

    return count


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(*(c.to_pylist() for c in batch.columns)):
            totals[chunk] = totals.get(chunk, 0) + _read_chunk(counts)
    yield _chunks(totals)


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many sets of the documents (id, text) hold a shingle of each bucket; a table of fixed size."""
    parts = docs.mapInArrow(_count_shingles(size), COUNTS)
    found = np.zeros((1 << BUCKET_BITS - CHUNK_BITS, 1 << CHUNK_BITS), np.int64)
    for r in parts.repartition("chunk").mapInArrow(_add_counts, COUNTS).collect():
        found[r["chunk"]] = _read_chunk(r["counts"])
    # Beyond 24 bits, frequent is frequent.
    return np.minimum(found.ravel(), (1 << 24) - 1).astype(np.uint32)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _describe(size: int, percent: int, counts) -> Callable:
    """Per document: size of its set, its digest, its prefix rarest first, the prefix's digest, and its parity maps."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = counts.value
        for ids, sets in _batches(batches, size):
            digests, prefixes, wide = [], [], np.zeros((len(sets), WIDE_BITS), bool)
            for k, found in enumerate(sets):
                n = len(found)
                digests.append(_digest(found))
                often = frequency[found >> np.uint64(64 - BUCKET_BITS)].astype(np.uint64)
                order = np.sort(often << np.uint64(40) | (found >> np.uint64(24)))
                prefixes.append(order[: n + 1 + (-n * percent) // 100 if n else 0].view(np.int64))
                wide[k] = np.bincount(found & np.uint64(WIDE_BITS - 1), minlength=WIDE_BITS) & 1
            # Each bit of the small map is the parity of those of the wide one that fold onto it.
            words = np.packbits(wide.reshape(len(sets), -1, 256).sum(axis=1) & 1, axis=1).view(np.int64)
            wide = np.packbits(wide, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                 pa.array([_digest(p) for p in prefixes], pa.binary()), pa.array(prefixes, pa.list_(pa.int64())), pa.array(list(wide), pa.list_(pa.int64())), *(pa.array(words[:, i]) for i in range(4))],
                ["id", "n", "digest", "start", "prefix", "wide", *MAPS],
            )

    return describe


def _sets(size: int) -> Callable:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in _batches(batches, size):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))],
                ["id", "shingles"],
            )

    return sets


def _can_link(differing: Column, sizes: Column, percent: int) -> Column:
    """Whether sets with ``sizes`` shingles together can be similar though ``differing`` are in one only."""
    return differing * (100 + percent) <= sizes * (100 - percent)


def _verified(docs: DataFrame, maps: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of members whose whole sets are similar enough.

    ``maps`` has each ``id`` with its size ``n`` and its map ``wide``.  Whole sets
    of each column travel once, so the column with fewer different ids is best ``b``.
    """
    differing = F.aggregate(
        F.zip_with("of_a.wide", "of_b.wide", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x
    )
    def side(frame: DataFrame, x: str) -> DataFrame:
        """The rows of ``frame`` (``id``) that pairs name in column ``x``."""
        return frame.join(broadcast_if_small(pairs.select(F.col(x).alias("id")).distinct()), "id", "left_semi")

    pairs = stored(pairs.distinct())
    one, other = (side(maps, x).select(F.col("id").alias(x), F.struct("n", "wide").alias(f"of_{x}")) for x in "ab")
    pairs = pairs.join(one, "a").join(other, "b")
    pairs = pairs.where(_can_link(differing, F.col("of_a.n") + F.col("of_b.n"), percent)).select("a", "b").transform(stored)
    one, other = (
        side(docs, x).mapInArrow(_sets(size), "id long, shingles array<long>").toDF(x, f"of_{x}") for x in "ab"
    )
    both = F.size(F.array_intersect("of_a", "of_b"))
    joined = pairs.join(one, "a").join(other, "b")
    return joined.where(both * 100 >= (F.size("of_a") + F.size("of_b") - both) * percent).select("a", "b").transform(stored)


def similar_groups(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` and ``component_id``.

    Documents are linked when their shingle sets share at least ``percent``
    per cent of their union; ``component_id`` is the smallest id that can be
    reached over links, the document's own included.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    counts = spark.sparkContext.broadcast(shingle_counts(docs, size))
    described = docs.mapInArrow(
        _describe(size, percent, counts),
        "id long, n long, digest binary, start binary, prefix array<long>, wide array<long>, " + ", ".join(f"{m} long" for m in MAPS),
    ).transform(stored)

    # Documents with equal sets are one member, under their smallest id.
    sets = described.where("n > 0 AND id IS NOT NULL").groupBy("n", "digest").agg(
        F.min("id").alias("member"), *(F.first(c).alias(c) for c in ("start", *MAPS))
    ).transform(stored)
    maps = described.select("id", "n", "wide")
    # Equal prefixes travel once, with their group.
    groups = described.where("n > 0 AND id IS NOT NULL").groupBy("n", "start").agg(
        F.min("id").alias("group"), F.first("prefix").alias("prefix")
    ).transform(stored)
    members = sets.join(groups.select("n", "start", "group"), ["n", "start"]).select("group", "member", "n", *MAPS).transform(stored)
    listed = groups.select("group", "n", F.posexplode("prefix").alias("place", "shingle"))
    # Most shingles of a prefix occur in one group only, so they are counted by themselves first.
    shared = listed.groupBy("shingle").count().where("count > 1").select("shingle")
    listed = listed.join(shared.hint("shuffle_hash"), "shingle").transform(stored)
    leaders = listed.groupBy("shingle").agg(F.min(F.struct("place", "group", "n")).alias("first"))
    listed = listed.join(leaders, "shingle").transform(stored)

    def near(x: str, y: str) -> Column:
        """Whether members (or groups) x and y have maps close enough for their sizes."""
        differing = sum((F.bit_count(F.col(f"{x}.{m}").bitwiseXOR(F.col(f"{y}.{m}"))) for m in MAPS), F.lit(0))
        return _can_link(differing, F.col(f"{x}.n") + F.col(f"{y}.n"), percent)

    # First pass: each member against one other, which leads most of the shingles that they share.
    led = (
        listed.where(_can_link(F.col("place") + F.col("first.place"), F.col("n") + F.col("first.n"), percent))
        .groupBy("group", F.col("first.group").alias("lead")).agg(F.count("*").alias("shared"))
        .where("group <> lead").union(members.where("group <> member").select("group", "group", F.lit(1 << 40)).distinct())
    )
    leads = members.where("group = member").alias("x")
    pairs = (
        led.join(members.alias("y"), "group").join(leads, F.col("lead") == F.col("x.member"))
        .where(near("x", "y") & (F.col("x.member") != F.col("y.member")))
        .groupBy("y.member").agg(F.max_by("lead", F.struct("shared", -F.col("lead"))).alias("lead"))
        .select(F.col("member").alias("a"), F.col("lead").alias("b"))
    )
    links = _verified(docs, maps, pairs, size, percent)

    # Second pass: only what can join two components.
    def labelled(frame: DataFrame, node: str, components: DataFrame, name: str) -> DataFrame:
        found = components.select(F.col("node").alias(node), F.col("component").alias("_found"))
        return frame.join(found, node, "left").withColumn(name, F.coalesce("_found", node)).drop("_found")

    members = labelled(members, "member", connected_components(links), "component").transform(stored)
    # A bit that is set in "all" or missing in "any" is the same in every member of a group.
    spread = members.groupBy("group").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        *(f(m).alias(f"{k}_{m}") for m in MAPS for k, f in (("all", F.bit_and), ("any", F.bit_or))),
    ).transform(stored)
    lows = spread.select("group", "low", "high")
    main = lows.select(F.col("group").alias("lead"), F.col("low").alias("main"))
    placed = listed.join(lows, "group").join(main, F.col("first.group") == F.col("lead"))
    placed = placed.select("shingle", "place", "n", "group", (F.col("low").eqNullSafe(F.col("main")) & (F.col("high") == F.col("main"))).alias("is_main"))
    # Shingles whose groups all belong to one component have nothing left to join.
    open_shingles = placed.where("NOT is_main").select("shingle").distinct()
    listed = placed.join(open_shingles, "shingle", "left_semi").join(spread, "group").transform(stored)
    minor = listed.where("NOT is_main").alias("x")
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    # Bits that are set in all members on one side and in none on the other.
    apart = sum(
        (F.bit_count(p(f"all_{m}").bitwiseAND(F.bitwise_not(q(f"any_{m}")))) for m in MAPS for p, q in ((x, y), (y, x))),
        F.lit(0),
    )
    # If this is the first shingle that both prefixes share, all before it are in one set only, and
    # so is what one set has more of after it.
    before = x("place") + y("place") + F.abs((x("n") - x("place")) - (y("n") - y("place")))
    group_pairs = minor.join(listed.alias("y"), "shingle").where(
        (y("is_main") | (x("group") < y("group")))
        & ((x("low") != x("high")) | (y("low") != y("high")) | (x("low") != y("low")))
        & _can_link(before, x("n") + y("n"), percent)
        & _can_link(apart, x("n") + y("n"), percent)
    ).select(x("group").alias("g"), y("group").alias("h"))
    mixed = spread.where("low <> high").select("group", "group")
    pairs = (
        group_pairs.union(mixed).distinct()
        .join(members.alias("x"), F.col("g") == x("group"))
        .join(members.alias("y"), F.col("h") == y("group"))
        .where((x("component") != y("component")) & near("x", "y"))
        .select(F.least(x("member"), y("member")).alias("a"), F.greatest(x("member"), y("member")).alias("b"))
    )
    more = _verified(docs, maps, pairs, size, percent)
    components = connected_components(links.union(more))

    named = labelled(
        sets.select("n", "digest", "member"), "member", components, "component_id"
    ).select("n", "digest", "component_id")
    return described.select("id", "n", "digest").join(named, ["n", "digest"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )


def keep_one_of_each(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each family of similar texts: the one with the smallest id.

    Rows are told apart by id and text together (a 64-bit hash), so ids may
    repeat, clash or be null; a null id comes last.  Of rows that are equal in
    both, one stays, whether or not they have words.
    """
    key = "_row"
    while key in docs.columns:
        key += "_"
    keyed = docs.withColumn(key, F.xxhash64(id_col, text_col))
    rows = keyed.groupBy(key).agg(F.min(id_col).alias("id"), F.count("*").alias("copies")).transform(stored)
    found = similar_groups(keyed, size, percent, key, text_col).select(key, "component_id").distinct().transform(stored)

    families = found.where(F.col(key) != F.col("component_id")).select("component_id").distinct()
    members = found.join(families, "component_id").join(rows, key).transform(stored)
    smallest = F.min(F.struct(F.col("id").isNull(), "id", key))[key]
    first = members.groupBy("component_id").agg(smallest.alias(key)).select(key)
    extra = members.select(key).join(first, key, "left_anti").transform(stored)

    repeated = rows.where("copies > 1").select(key).transform(stored)
    kept = keyed.join(broadcast_if_small(extra), key, "left_anti")
    single = kept.join(broadcast_if_small(repeated), key, "left_anti")
    several = kept.join(broadcast_if_small(repeated), key, "left_semi").dropDuplicates([key])
    return single.unionByName(several).select(*docs.columns)


def document_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families of documents that share at least 90 per cent of their three-word shingles."""
    return similar_groups(read_columns(spark, data_dir, "documents", "doc_id", "text"), size=3, percent=90)
