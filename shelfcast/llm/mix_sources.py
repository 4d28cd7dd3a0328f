"""Select documents so that their tokens follow target weights.

Weights hang on a tree with one level per column, for instance domain, language
and source.  A budget of tokens is split from the root down: each node's
children get shares by their weights, but none more than its documents can give
in ``max_epochs`` passes.  What one child cannot fill goes to its siblings, and
only what all of them cannot fill is left to the node's own siblings.  The tree
is a table, shared out level by level, so it may have any number of leaves.

Each leaf then takes its documents in a random order set by ``seed`` and the
pass: whole passes first, then the longest start of the next one that fits the
rest of its budget.  No leaf is sorted as a whole, however large: sums over
``CELLS`` slices of the order show in which slice the budget ends, and only
that slice is put in order.

A token counts as four bytes of UTF-8 unless a column says otherwise.  Nulls in
a level's column are a value of their own; null texts have no tokens.  Rows may
share an id: order goes by id and text.  Rows equal in both are documents of
their own, and any of them may be taken.  Other columns may have any type.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.columns import read_columns
from shelfcast.operators.dims import broadcast_if_small
from shelfcast.session import checkpoint_root

CELLS = 4096


def _same(left: DataFrame, right: DataFrame, names: Sequence[str]) -> Column:
    """Null-safe equality of ``names`` with the columns of ``right`` that have an underscore in front."""
    return reduce(Column.__and__, (left[n].eqNullSafe(right[f"_{n}"]) for n in names), F.lit(True))


def _marked(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    return frame.withColumnsRenamed({n: f"_{n}" for n in names})


def share_out(children: DataFrame, parents: DataFrame, above: Sequence[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``; what goes over a child's ``limit`` goes to the others.

    A child gets its weight times its parent's level, its limit at most.  To find
    the level, children are taken in the order in which they become full.
    Those that become full together are summed up first: limits are whole numbers
    that add up to the corpus's tokens, so even for 10^13 tokens only some
    millions of them differ, however many children a parent has.
    """
    budgets = _marked(parents, above)
    fills_at = F.col("limit") / F.col("weight")
    steps = children.where("weight > 0").groupBy(*above, fills_at.alias("fills_at")).agg(F.sum("limit").alias("limit"), F.sum("weight").alias("weight"))
    steps = steps.join(budgets if above else F.broadcast(budgets), _same(steps, budgets, above))
    earlier = Window.partitionBy(*above).orderBy("fills_at").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    level = (F.col("budget") - before("limit")) / (F.sum("weight").over(Window.partitionBy(*above)) - before("weight"))
    steps = steps.withColumn("level", level)
    # Sums are rounded: what is full but for a billionth is full.
    full = lambda at: at <= F.col("level") * (1 + 1e-9)
    levels = _marked(steps.groupBy(*above).agg(
        F.coalesce(F.min_by("level", F.when(~full(F.col("fills_at")), F.col("fills_at"))), F.max("fills_at")).alias("level")
    ), above)
    found = children.join(levels if above else F.broadcast(levels), _same(children, levels, above), "left")
    budget = F.when(F.col("weight") > 0, F.when(full(fills_at), F.col("limit")).otherwise(F.col("level") * F.col("weight")))
    return found.select(*children.columns, F.coalesce(budget, F.lit(0.0)).alias("budget"))


def leaf_budgets(leaves: DataFrame, weights: Sequence[Mapping[str, float]], share: float, max_epochs: int) -> DataFrame:
    """``leaves`` (a column per level, then ``available``) with ``budget``, the tokens to take from each.

    ``weights`` has a table per level; a value it lacks weighs 1.
    """
    names = leaves.columns[:-1]
    limit = F.sum(F.col("available") * float(max_epochs)).alias("limit")
    nodes = leaves.agg(F.least(F.sum("available") * float(max_epochs), F.sum("available") * share).alias("budget"))
    for depth, table in enumerate(weights, start=1):
        value = F.col(names[depth - 1])
        known = F.create_map(*(F.lit(x) for pair in table.items() for x in pair)) if table else None
        weight = F.lit(1.0) if known is None else F.coalesce(known[value].cast("double"), F.lit(1.0))
        children = leaves.groupBy(*names[:depth]).agg(limit, F.sum("available").alias("available")).withColumn("weight", weight)
        nodes = share_out(children, nodes, names[: depth - 1]).select(*names[:depth], "available", "budget").checkpoint()
    return nodes


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Sequence[Mapping[str, float]],
    share: float = 0.5,
    max_epochs: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokens: Column | None = None,
) -> DataFrame:
    """The selected rows: the document in struct ``doc``, its ``levels``, ``n_tokens`` and ``epoch`` (from 0).

    ``share`` of all tokens is the whole budget; it may exceed 1 when
    documents can be taken in several epochs.
    """
    checkpoint_root(docs.sparkSession)
    if tokens is None:
        tokens = F.ceil(F.coalesce(F.octet_length(text_col), F.lit(0)) / 4)
    names = list(levels)
    rows = docs.select(
        F.struct("*").alias("doc"), *(c.cast("string").alias(n) for n, c in levels.items()), tokens.cast("long").alias("n_tokens")
    )
    # Cells are cut from the order itself: a cell's rows come before those of the next.
    rank = lambda epoch: F.xxhash64(F.lit(seed), epoch, F.col(f"doc.{id_col}"), F.col(f"doc.{text_col}"))
    leaves = rows.groupBy(*names).agg(F.sum("n_tokens").alias("available")).checkpoint()
    passes = F.when(F.col("available") > 0, F.floor(F.col("budget") / F.col("available"))).otherwise(max_epochs).cast("int")
    plan = leaf_budgets(leaves, weights, share, max_epochs).withColumn("passes", passes)
    rest = F.floor(F.col("budget") - F.col("passes") * F.col("available")).cast("long")
    plan = _marked(plan.select(*names, "passes", rest.alias("rest")), names)
    ranked = rows.join(broadcast_if_small(plan), _same(rows, plan, names)).drop(*(f"_{n}" for n in names)).withColumn("rank", rank(F.col("passes")))
    ranked = ranked.withColumn("cell", F.shiftright("rank", 64 - CELLS.bit_length() + 1))

    up_to = Window.partitionBy(*names).orderBy("cell")
    cells = ranked.groupBy(*names, "cell", "rest").agg(F.sum("n_tokens").alias("held"))
    ends = (
        cells.withColumn("upto", F.sum("held").over(up_to)).where("upto > rest")
        .groupBy(*names).agg(F.min(F.struct("cell", (F.col("upto") - F.col("held")).alias("before"))).alias("end"))
    )
    ends = _marked(ends, names).checkpoint()
    placed = ranked.join(broadcast_if_small(ends), _same(ranked, ends, names), "left")
    taken = lambda frame, more: frame.select("doc", *names, "n_tokens", (F.col("passes") + more.cast("int")).alias("times"))
    inside = F.coalesce(F.col("cell") == F.col("end.cell"), F.lit(False))
    running = F.sum("n_tokens").over(Window.partitionBy(*names).orderBy("rank").rowsBetween(Window.unboundedPreceding, 0))
    last = placed.where(inside).withColumn("running", running)
    chosen = taken(placed.where(~inside), F.coalesce(F.col("cell") < F.col("end.cell"), F.col("rest") > 0)).union(
        taken(last, F.col("end.before") + F.col("running") <= F.col("rest"))
    )
    return chosen.where("times > 0").select(
        "doc", *names, "n_tokens", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch")
    )


# Long texts are rare and wanted more often than they occur.
LONG_BYTES = 8000
TARGETS = (
    {"long": 0.3, "short": 0.7},
    {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
    {},
)


def by_length_language_source() -> dict[str, Column]:
    """The levels of the standard mixture."""
    is_long = F.coalesce(F.octet_length("text") >= LONG_BYTES, F.lit(False))
    return {"domain": F.when(is_long, "long").otherwise("short"), "language": F.col("lang"), "origin": F.col("source")}


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training mixture of half the corpus's tokens, in up to two passes, by length, language and source."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text", "lang", "source")
    mixed = mix(docs, by_length_language_source(), TARGETS, share=0.5, max_epochs=2)
    return mixed.select("doc.doc_id", "domain", "language", "origin", "n_tokens", "epoch")
