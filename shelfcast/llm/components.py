"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node it can reach) for every node of links (``a``, ``b``).

    Links are hung on ever smaller nodes, in turn those of a node's larger
    and of its smaller neighbours, until each node hangs on its component's
    smallest.  The number of links never grows, and a chain shrinks to a
    fraction in each pass.  Links from a node to itself are left out.
    """
    checkpoint_root(links.sparkSession)
    state, before = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), None
    while True:
        state = state.distinct().checkpoint()
        now = state.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                state.select("b", "b").distinct()
            )
        before = now
        both = state.union(state.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        hung = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        smallest = hung.groupBy("a").agg(F.min("b").alias("root"))
        state = smallest.select("a", F.col("root").alias("b")).union(
            hung.join(smallest, "a").where("b <> root").select("b", "root")
        )
