"""Declared-schema readers for the raw input tables.

Each table is read with the schema of :mod:`shelfcast.schemas`.  The file's
own schema is checked first (a footer read, no data scan) so that a missing
required column fails instead of silently becoming null, and floating-point
NaN is turned into SQL NULL, because NaN would poison Spark's ``avg``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast import schemas


def table_path(data_dir: str, name: str, suffix: str = ".parquet") -> str:
    """Path of table ``name`` inside a folder of tables (one file or folder each)."""
    return f"{data_dir.rstrip('/')}/{name}{suffix}"


def nan_to_null(column: str | Column) -> Column:
    """A double column with NaN replaced by NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return F.nanvl(c, F.lit(None).cast("double"))


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    nan_columns: tuple[str, ...] = (),
    fmt: str = "parquet",
) -> DataFrame:
    """Read one table with a declared schema.

    ``fmt`` is ``parquet`` (schema checked against the file) or ``csv``
    (header row, ISO dates).  Raises ``ValueError`` if a declared column is
    absent from the source.
    """
    if fmt == "parquet":
        present = set(spark.read.parquet(path).schema.fieldNames())
        missing = [f.name for f in schema.fields if f.name not in present]
        if missing:
            raise ValueError(f"{path}: required columns missing: {missing}")
        frame = spark.read.schema(schema).parquet(path)
    elif fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        missing = [f.name for f in schema.fields if f.name not in header]
        if missing:
            raise ValueError(f"{path}: required columns missing: {missing}")
        frame = (
            spark.read.schema(schema)
            .option("header", True)
            .option("dateFormat", "yyyy-MM-dd")
            .option("enforceSchema", False)
            .csv(path)
        )
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    for name in nan_columns:
        frame = frame.withColumn(name, nan_to_null(name))
    return frame


def read_named(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a known table (``daily_sales``, ``run_log``, ...) from a folder of tables."""
    schema = schemas.INPUT_TABLES.get(name) or {"run_log": schemas.RUN_LOG}[name]
    suffix = ".parquet" if fmt == "parquet" else ".csv"
    return read_table(
        spark,
        table_path(data_dir, name, suffix),
        schema,
        schemas.NAN_AS_NULL.get(name, ()),
        fmt,
    )


@dataclass(frozen=True)
class Tables:
    """The five raw inputs of a forecasting run."""

    daily_sales: DataFrame
    forecast_requests: DataFrame
    store_master: DataFrame
    oil_prices: DataFrame
    holiday_events: DataFrame


def load_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> Tables:
    """Read the five raw input tables of ``data_dir`` with declared schemas."""
    return Tables(**{name: read_named(spark, data_dir, name, fmt) for name in schemas.INPUT_TABLES})


def table_row_counts(tables: Tables) -> DataFrame:
    """One row per input table: ``table_name`` and its stored row count."""
    parts = [
        getattr(tables, name).groupBy().count().select(
            F.lit(name).alias("table_name"), F.col("count").cast("bigint").alias("rows")
        )
        for name in schemas.INPUT_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
