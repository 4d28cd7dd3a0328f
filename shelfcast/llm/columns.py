"""Column helpers and readers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import work_path
from shelfcast.sources.tables import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_columns(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one table of a folder of tables."""
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def stored(frame: DataFrame, **options: str) -> DataFrame:
    """``frame`` written as a table in the session's shared folder and read from there.

    This cuts lineage as a checkpoint does, but takes less disk, and later
    steps read only the columns that they use.  ``options`` are those of the Parquet writer.
    """
    path = work_path(frame.sparkSession, "step")
    frame.write.parquet(path, **options)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def stored_meanwhile(frame: DataFrame) -> Iterator[DataFrame]:
    """``frame`` written and read as by ``stored``, in a new folder that is removed at the end."""
    spark = frame.sparkSession
    path = work_path(spark, "step")
    try:
        frame.write.parquet(path)
        yield spark.read.schema(frame.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it.

    Catalyst may otherwise copy an expensive expression into every place,
    lambdas included, that refers to it.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def spaced_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")
