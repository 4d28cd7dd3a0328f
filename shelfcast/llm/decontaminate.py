"""Find and remove passages of a benchmark that occur in training documents.

Both sides become words (runs of ASCII letters, digits and non-ASCII
characters, A-Z in lower case).  A benchmark item gives one window for each
run of ``window`` consecutive words; a shorter item that has words is one
window as a whole.  The hashes of all windows, and of their first three words,
form a set that is shipped with the plan: each document's own windows are tested
against it where the text is read.  Only the few that match leave that scan, as
text, and an equality join with the benchmark's windows verifies them, so hash
collisions do no harm.

The set is a table of bits.  It grows with the benchmark up to ``MAX_BITS``; a
benchmark of many millions of windows fills it more densely, so more windows
that only seem to match are left to the join.

Null and empty texts have no words and no hits.  Items with a null id mark
words as hit but have no name to report.  Each input row gets its own result
row, repeated rows and ids included; only the named columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.columns import ascii_lower, let, read_columns
from shelfcast.operators.dims import broadcast_if_small
from shelfcast.session import checkpoint_root

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The same characters before A-Z are put in lower case.
BETWEEN_RAW_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# Bits for each hash in the set, and in all (8 MB).
BITS_PER_HASH, MAX_BITS = 64, 1 << 26

# So many words of a window are tested first.
LEAD = 3


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def benchmark_windows(
    benchmark: DataFrame, window: int = 10, item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """Distinct windows: ``length`` in words, ``passage`` (words joined by spaces), ``items`` (ids as text)."""
    def cut(words: Column) -> Column:
        length = F.least(F.size(words), F.lit(window))
        return F.transform(
            F.sequence(F.lit(1), F.size(words) - length + 1),
            lambda i: F.struct(length.alias("length"), F.array_join(F.slice(words, i, length), " ").alias("passage")),
        )

    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words"))
    return (
        items.where(F.size("words") > 0)
        .select("item", F.inline(let(F.col("words"), cut)))
        .groupBy("length", "passage")
        .agg(F.collect_set("item").alias("items"))
    )


def hash_set(hashes: DataFrame) -> tuple[str, str]:
    """SQL for a table of bits of the column ``hash``, and for testing hash ``h`` in the table ``known``."""
    n = hashes.count()
    words = 1 << max(0, (min(MAX_BITS, max(64, BITS_PER_HASH * n)) - 1).bit_length() - 6)
    place = f"cast(h & {words - 1} as int)"
    bit = "cast(shiftrightunsigned(h, 58) as int)"
    found = hashes.toDF("h").groupBy(F.expr(place).alias("word")).agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("bits"))
    table = [0] * words
    for r in found.collect():
        table[r["word"]] = r["bits"]
    return f"cast(split('{','.join(map(str, table))}', ',') as array<bigint>)", f"getbit(get(known, {place}), {bit}) = 1"


def spread_own_rows(hits: DataFrame) -> DataFrame:
    """Give the rows without a passage lengths below 0, which fit no window, so that a shuffled join spreads them over all tasks."""
    spread = -1 - F.pmod(F.hash("id", "text_hash"), F.lit(1 << 30))
    return hits.withColumn("length", F.when(F.col("start") < 0, spread).otherwise(F.col("length")))


def find_passages(
    docs: DataFrame,
    windows: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``id_col``, ``text_hash``, ``n_words``, ``spans``, ``items``.

    ``windows`` comes from :func:`benchmark_windows`.  ``spans`` lists the
    occurring windows in order as (start, end) word positions from 0, end
    exclusive; ``items`` the sorted ids of their items.
    """
    checkpoint_root(docs.sparkSession)
    windows = windows.checkpoint()
    words = F.split("passage", " ")
    known, is_known = hash_set(
        windows.select(F.explode(F.array(F.xxhash64(words), F.xxhash64(F.slice(words, 1, LEAD)))).alias("hash")).distinct()
    )
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())

    def candidates(length: int) -> str:
        """SQL for the windows of ``length`` words in the array ``words`` that may be the benchmark's."""
        lead = ", ".join(f"get(words, i + {k - 1})" for k in range(min(length, LEAD)))
        starts = (
            f"filter(if(size(words) >= {length}, sequence(1, size(words) - {length - 1}), array()), "
            f"i -> exists(array(xxhash64(array({lead}))), h -> {is_known}) "
            f"AND exists(array(xxhash64(slice(words, i, {length}))), h -> {is_known}))"
        )
        passage = f"array_join(slice(words, i, {length}), ' ')"
        return f"transform({starts}, i -> struct(i - 1 AS start, {length} AS length, {passage} AS passage))"

    # One more element, without a passage, keeps documents that have no hit and counts repeated rows.
    itself = "array(struct(-1 AS start, 0 AS length, string(null) AS passage))"
    hits = f"concat({', '.join([itself, *map(candidates, lengths)])})"
    scan = F.expr(f"(words, known) -> struct(bigint(size(words)) AS n_words, {hits} AS hits)")
    scanned = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
        F.get(F.call_function("zip_with", F.array(words_of(F.col(text_col))), F.array(F.expr(known)), scan), F.lit(0)).alias("scan"),
    )
    hits = spread_own_rows(scanned.select("id", "text_hash", "scan.n_words", F.inline("scan.hits")))
    hit = F.col("items").isNotNull()
    by_row = (
        hits.join(broadcast_if_small(windows), ["length", "passage"], "left")
        .groupBy("id", "text_hash", "n_words")
        .agg(
            F.count_if(F.col("start") < 0).cast("int").alias("copies"),
            F.collect_set(F.when(hit, F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        )
    )
    copies = by_row.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return copies.select(
        F.col("id").alias(id_col), "text_hash", "n_words",
        F.sort_array("spans").alias("spans"), F.sort_array("items").alias("items"),
    )


def covered(spans: Column) -> Column:
    """How many words lie in at least one of the ordered ``spans``."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans,
        F.struct(zero.alias("words"), zero.alias("end")),
        lambda s, x: F.struct(
            (s["words"] + F.greatest(zero, x["end"] - F.greatest(s["end"], x["start"].cast("bigint")))).alias("words"),
            F.greatest(s["end"], x["end"].cast("bigint")).alias("end"),
        ),
        lambda s: s["words"],
    )


def _hit_rows(docs: DataFrame, windows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    found = find_passages(docs, windows, id_col, text_col).where(F.size("spans") > 0)
    return found.select(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans")).distinct()


def _same_row(docs: DataFrame, hits: DataFrame, id_col: str, text_col: str) -> Column:
    return docs[id_col].eqNullSafe(hits["_id"]) & (F.xxhash64(docs[text_col]) == hits["_hash"])


def drop_documents(
    docs: DataFrame, windows: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` in which no window occurs, with their columns unchanged."""
    hits = _hit_rows(docs, windows, id_col, text_col)
    return docs.join(broadcast_if_small(hits), _same_row(docs, hits, id_col, text_col), "left_anti")


def drop_spans(
    docs: DataFrame, windows: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with every word inside an occurring window cut from the text, with what follows it up to the next word."""
    def cut(text: Column, spans: Column) -> Column:
        word_and_rest = rf"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+{BETWEEN_RAW_WORDS}*"
        kept = F.filter(
            F.regexp_extract_all(text, F.lit(word_and_rest), F.lit(0)),
            lambda _, i: ~F.exists(spans, lambda s: (s["start"] <= i) & (i < s["end"])),
        )
        return F.concat(F.regexp_extract(text, f"^{BETWEEN_RAW_WORDS}*", 0), F.array_join(kept, ""))

    hits = _hit_rows(docs, windows, id_col, text_col)
    joined = docs.join(broadcast_if_small(hits), _same_row(docs, hits, id_col, text_col), "left")
    text = F.when(F.col("_spans").isNull(), docs[text_col]).otherwise(cut(docs[text_col], F.col("_spans")))
    return joined.select(*(text.alias(c) if c == text_col else docs[c] for c in docs.columns))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of the benchmark, and of which items."""
    windows = benchmark_windows(read_columns(spark, data_dir, "benchmark", "item_id", "text"))
    found = find_passages(read_columns(spark, data_dir, "documents", "doc_id", "text"), windows)
    return found.select(
        "doc_id", "n_words", covered(F.col("spans")).alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
