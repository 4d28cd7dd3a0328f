"""Positions in a total order, computed without funnelling rows into one task.

A window without partitioning (or partitioned by a few coarse groups)
sorts everything in one task.  Instead the rows are range-partitioned and
sorted within partitions, so the global order is (partition, position in
partition); each row's position is its partition's offset -- the number
of rows of its group in earlier partitions, from a table of per-partition
counts -- plus its place inside the partition.  Only that count table,
at most one row per partition and group, is gathered and broadcast.

The tagged rows are materialized with a reliable checkpoint so that the
partition numbers and row numbers read by the count table and by the rows
themselves are the same, even after a lost executor is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.dims import broadcast_if_small
from shelfcast.session import checkpoint_root


def ordered_positions(
    frame: DataFrame,
    order: Sequence[str],
    groups: Sequence[str] = (),
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group, ordered by ``order``.

    ``order`` must be a total order within a group (ties get arbitrary but
    distinct positions).  Strings order by their UTF-8 bytes, nulls first.
    ``partitions`` defaults to the cluster's task slots; the count table
    then has at most that many rows per group.
    """
    spark = frame.sparkSession
    checkpoint_root(spark)
    n = partitions or spark.sparkContext.defaultParallelism
    keys = [*groups, *order]
    tagged = (
        frame.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    spans = tagged.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        "_part", *groups, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    placed = tagged.join(broadcast_if_small(spans), ["_part", *groups])
    position = F.col("_offset") + F.col("_row") - F.col("_first") + 1
    return placed.withColumn(name, position.cast("bigint")).drop("_part", "_row", "_first", "_offset")
