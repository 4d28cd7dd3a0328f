"""Structured Streaming jobs over arriving sales and request files.

* :func:`ingest_sales` -- appends arriving sales rows to a history table,
  without those whose id it already has.
* :func:`stream_hierarchical_means` -- keeps running sums and counts of
  sales at the finest hierarchical key as streaming state and writes each
  micro-batch's changed keys to a change table; the mean tables are derived
  from the newest entry of every key.
* :func:`stream_forecasts` -- scores arriving request rows against mean
  tables fitted once on history (a stream-static join) and appends the
  forecasts through the file sink.

Every job keeps its progress and state in a checkpoint folder, so a stopped
job resumes where it stopped without losing or repeating rows.  The jobs run
with ``availableNow`` triggers: each call processes everything that has
arrived and then stops, which suits scheduled runs; pass another trigger,
such as ``{"processingTime": "1 minute"}``, to keep a job running.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from shelfcast import schemas
from shelfcast.operators import means
from shelfcast.sources.tables import nan_to_null


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    nan_columns: Sequence[str] = (),
) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, read with a declared schema.

    ``file_glob`` restricts the stream to matching file names (for example
    one table's file in a folder of tables).
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    frame = reader.parquet(folder)
    for c in nan_columns:
        frame = frame.withColumn(c, nan_to_null(c))
    return frame


def sales_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving sales rows with the declared sales schema; NaN sales read as null."""
    return file_stream(spark, folder, schemas.DAILY_SALES, file_glob, max_files_per_trigger, ("sales",))


def request_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving rows to forecast with the declared request schema."""
    return file_stream(spark, folder, schemas.FORECAST_REQUESTS, file_glob, max_files_per_trigger)


def _finish(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


# An ingested history is stored by month (year * 100 + month; 0 for rows without a date).
_STORED_HISTORY = StructType([*schemas.DAILY_SALES, StructField("month", IntegerType())])


def ingest_sales(
    stream: DataFrame,
    history_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each sales id's first arriving row to the history table at ``history_path``.

    Rows sharing an id are copies, so a repeat has the same date: each
    micro-batch is compared with the stored ids of its own months, and no id is
    kept as state.  Restated figures carry new ids and are kept.  A batch that runs
    again after a failure finds what it has already written and adds the rest.
    """
    trigger = {"availableNow": True} if trigger is None else trigger
    # The table can be read before any row has arrived.
    stream.sparkSession.createDataFrame([], _STORED_HISTORY).write.mode("ignore").partitionBy("month").parquet(history_path)

    def append_new(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("month", F.coalesce(F.year("date") * 100 + F.month("date"), F.lit(0)))
        months = [r["month"] for r in batch.select("month").distinct().collect()]
        known = batch.sparkSession.read.schema(_STORED_HISTORY).parquet(history_path).where(F.col("month").isin(months))
        new = batch.dropDuplicates(["id"]).join(known.select("id"), "id", "left_anti")
        new.write.mode("append").partitionBy("month").parquet(history_path)

    writer = stream.writeStream.foreachBatch(append_new).option("checkpointLocation", checkpoint_path)
    query = _trigger(writer, trigger).start()
    return _finish(query) if trigger.get("availableNow") or trigger.get("once") else query


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The committed rows of an ingested history table."""
    return spark.read.schema(_STORED_HISTORY).parquet(history_path).drop("month")


# Every so many micro-batches, a batch stores the totals of all keys, not just of those that it changed.
FULL_EVERY = 20


def stream_hierarchical_means(
    stream: DataFrame,
    changes_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain running sums and counts of sales at the finest hierarchical key.

    Each micro-batch writes the keys it changed, with their running totals,
    to ``changes_path/batch_id=N``, and every :data:`FULL_EVERY` batches all keys,
    so readers need only the latest folders.  A batch that runs again after a
    restart adds the same totals once more, which changes no result.
    """
    trigger = {"availableNow": True} if trigger is None else trigger
    fine = means.fine_sums(stream, means.HIERARCHY_LEVELS)
    # An empty first entry lets the table be read before any row has arrived.
    stream.sparkSession.createDataFrame([], fine.schema).write.mode("ignore").parquet(f"{changes_path.rstrip('/')}/batch_id=-1")

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        if batch_id % FULL_EVERY == 0:
            earlier = _recent_changes(batch.sparkSession, changes_path, batch_id)
            batch = _newest(earlier.unionByName(batch.withColumn("batch_id", F.lit(batch_id))))
        batch.write.mode("append").parquet(f"{changes_path.rstrip('/')}/batch_id={batch_id}")

    writer = (
        fine.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", checkpoint_path)
    )
    query = _trigger(writer, trigger).start()
    return _finish(query) if trigger.get("availableNow") or trigger.get("once") else query


def _recent_changes(spark: SparkSession, changes_path: str, before: int | None = None) -> DataFrame:
    """The changes (of batches ``before`` one) from the last full batch on that a later batch has followed.

    A full batch that is the last one may not be written to its end.
    """
    changes = spark.read.parquet(changes_path)
    batches = [int(re.search(r"/batch_id=(-?\d+)/", f)[1]) for f in changes.inputFiles()]
    last = max((b for b in batches if before is None or b < before), default=-1)
    full = (last - 1) // FULL_EVERY * FULL_EVERY
    return changes.where(F.col("batch_id").between(full if full >= 0 else -1, last))


def _newest(changes: DataFrame) -> DataFrame:
    keys = means.finest_keys(means.HIERARCHY_LEVELS)
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct("sum_sales", "rows"), "batch_id").alias("_t"))
    return newest.select(*keys, "_t.sum_sales", "_t.rows")


def current_fine_sums(spark: SparkSession, changes_path: str) -> DataFrame:
    """Newest running totals of every finest key in the change table."""
    return _newest(_recent_changes(spark, changes_path))


def hierarchical_means_from_changes(spark: SparkSession, changes_path: str) -> DataFrame:
    """The six hierarchical mean tables (long form) from the streamed running totals."""
    sums = means.levels_from_fine(current_fine_sums(spark, changes_path), means.HIERARCHY_LEVELS)
    return means.long_mean_table(
        means.means_from_sums(sums, means.HIERARCHY_LEVELS),
        means.HIERARCHY_LEVELS,
        list(range(1, 7)),
        ("store_nbr", "family", "weekday", "onpromotion"),
    )


def stream_forecasts(
    requests: DataFrame,
    packed: Sequence[DataFrame],
    output_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Forecast arriving request rows with fitted hierarchical means and append ``(id, sales)``.

    ``packed`` are the stored tables of :func:`means.packed_means`, so each
    micro-batch is joined once for all means of a series; the file sink commits
    each batch exactly once, so restarts neither lose nor repeat ids.
    """
    trigger = {"availableNow": True} if trigger is None else trigger
    forecast = means.forecast_from_packed(requests, packed).select("id", "sales")
    writer = (
        forecast.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
    )
    query = _trigger(writer, trigger).start()
    return _finish(query) if trigger.get("availableNow") or trigger.get("once") else query


def read_forecasts(spark: SparkSession, output_path: str) -> DataFrame:
    """The committed forecasts of :func:`stream_forecasts`."""
    return spark.read.schema(schemas.FORECAST).parquet(output_path)
