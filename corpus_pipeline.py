"""Turn raw documents into a sharded training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; it works
on everything that the stage before it kept.  :func:`run` writes each result
as Parquet in the session's checkpoint folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import decontaminate, mix_sources, ngram_join, quality_rules, sharding
from shelfcast.llm.columns import read_columns
from shelfcast.session import work_path
from shelfcast.sources.tables import table_path


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that break a quality rule."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each family that shares four fifths of its five-word shingles."""
    return ngram_join.keep_one_of_each(docs, size=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a ten-word passage of the benchmark."""
    windows = decontaminate.benchmark_windows(read_columns(spark, data_dir, "benchmark", "item_id", "text"))
    return decontaminate.drop_documents(docs, windows)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take half of the tokens, each document once at most, by the standard mixture's weights."""
    levels = mix_sources.by_length_language_source()
    return mix_sources.mix(docs, levels, mix_sources.TARGETS, share=0.5).select("doc.*")


def cut_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the column ``shard``: eight shards of nearly equal bytes."""
    return sharding.add_shards(docs, shards=8)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixture", mix_to_weights),
    ("shards", cut_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sharded corpus made from the table ``documents``."""
    folder = work_path(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES, start=1):
        path = f"{folder}/stage={number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
