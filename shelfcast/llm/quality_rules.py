"""Keep or reject documents by a table of thresholds.

Each rule bounds one measure of a text: word count, word length, symbols per
word, exclamation marks per word, share of stop words, share of repeated
lines, share of words inside repeated three-word windows.  The table is
compiled into one projection of built-in functions; the texts are neither
shuffled nor handed to Python, and each text is read once.

Words are runs of characters other than ASCII white space.  A null or empty
text has no words, every measure of it is 0 and it is rejected as too short.
Rows are judged one by one, so repeated rows and ids get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.columns import let, read_columns, spaced_words

SYMBOLS = r"[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf aus das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec ce dans de du en est et la le les par pas pour que qui sur un une "
    "con del el es las los no para por se su y"
).split()


@dataclass(frozen=True)
class Threshold:
    """A measure and the closed range that a kept document must have it in."""

    measure: str
    lowest: float = float("-inf")
    highest: float = float("inf")


# Reject texts that are too short or that mostly repeat themselves, whatever else they hold.
BASE_RULES = (
    Threshold("n_words", lowest=50),
    Threshold("repeat_share", highest=0.5),
)

RULES = (
    Threshold("mean_word_chars", lowest=2, highest=20),
    Threshold("symbols_per_word", highest=0.2),
    Threshold("exclamations_per_word", highest=0.2),
    Threshold("stop_word_share", lowest=0.02),
    Threshold("dup_line_share", highest=0.5),
)


def _repeat_words(words: Column, n: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice.

    A window's hash and position share one integer, the position in just as
    many low bits as the text needs, so that one sort of plain integers puts
    equal windows side by side.
    """
    def count(bits: Column) -> Column:
        keys = F.transform(
            F.sequence(F.lit(0), n - 3),
            lambda i: F.call_function(
                "shiftleft", F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)), bits
            ).bitwiseOR(i.cast("bigint")),
        )
        window = lambda key: F.call_function("shiftright", key, bits)
        same = lambda keys, x, j: F.coalesce(window(F.get(keys, j)) == window(x), F.lit(False))
        place = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1
        repeated = let(
            F.sort_array(keys),
            lambda keys: F.filter(keys, lambda x, j: same(keys, x, j - 1) | same(keys, x, j + 1)),
        )
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(place))),
            F.struct(F.lit(0).cast("bigint").alias("covered"), F.lit(0).cast("bigint").alias("end")),
            lambda s, x: F.struct(
                (s["covered"] + x + 3 - F.greatest(s["end"], x)).alias("covered"), (x + 3).alias("end")
            ),
            lambda s: s["covered"],
        )

    return F.when(n > 3, let(F.length(F.bin(n)).cast("int"), count)).otherwise(F.lit(0).cast("bigint"))


def measures(text: Column) -> Column:
    """A struct of every measure of ``text`` that a threshold can name, and the counts behind them."""
    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))

    def of_words(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
        counts = F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
            F.regexp_count(text, F.lit("!")).cast("bigint").alias("n_exclamations"),
            let(lines, lambda x: F.struct(
                F.size(x).cast("bigint").alias("all"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("dup"),
            )).alias("lines"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
            _repeat_words(words, F.size(words)).alias("n_repeat_words"),
        )
        return let(counts, lambda c: F.struct(
            *(c[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_repeat_words")),
            c["lines"]["dup"].alias("n_dup_lines"),
            share(c["word_chars"], c["n_words"]).alias("mean_word_chars"),
            share(c["n_symbols"], c["n_words"]).alias("symbols_per_word"),
            share(c["n_exclamations"], c["n_words"]).alias("exclamations_per_word"),
            share(c["n_stop_words"], c["n_words"]).alias("stop_word_share"),
            share(c["lines"]["dup"], c["lines"]["all"]).alias("dup_line_share"),
            share(c["n_repeat_words"], c["n_words"]).alias("repeat_share"),
        ))

    text = F.coalesce(text, F.lit(""))
    return let(spaced_words(text), of_words)


def passes(found: Column, rules: Sequence[Threshold]) -> Column:
    """Whether the measures in struct ``found`` lie in the range of every rule."""
    tests = [found[r.measure].between(r.lowest, r.highest) for r in rules]
    return reduce(Column.__and__, tests, F.lit(True))


def judge(
    docs: DataFrame,
    text_col: str = "text",
    rules: Sequence[Threshold] = RULES,
    base_rules: Sequence[Threshold] = BASE_RULES,
) -> DataFrame:
    """One row per document: its columns in struct ``doc``, its measures in ``found``, and both verdicts.

    ``base_failed`` is true where a base rule fails; ``kept`` where every rule holds.
    """
    judged = docs.select(F.struct("*").alias("doc"), measures(F.col(text_col)).alias("found"))
    base = passes(F.col("found"), base_rules)
    return judged.select("doc", "found", (~base).alias("base_failed"), (base & passes(F.col("found"), rules)).alias("kept"))


def keep_good(docs: DataFrame, text_col: str = "text", **rules: Sequence[Threshold]) -> DataFrame:
    """The rows of ``docs`` that every rule accepts, with their columns unchanged."""
    return judge(docs, text_col, **rules).where("kept").select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc.doc_id", *(f"found.{c}" for c in counts), "base_failed", "kept")
