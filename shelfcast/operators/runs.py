"""Operators over the log of forecasting runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import parse_run_stamp


def scored_runs(runs: DataFrame) -> DataFrame:
    """Runs with both a holdout and a leaderboard score (NaN counts as missing)."""
    return runs.where(
        F.col("cv_rmsle").isNotNull() & ~F.isnan("cv_rmsle")
        & F.col("lb_rmsle").isNotNull() & ~F.isnan("lb_rmsle")
    ).select("run_name", "cv_rmsle", "lb_rmsle")


def parse_run_stamps(runs: DataFrame) -> DataFrame:
    """Each run's stamp text and its UTC time; null where the text is not a stamp."""
    return runs.select("timestamp", parse_run_stamp("timestamp").alias("run_time"))


def best_run_per_name(runs: DataFrame) -> DataFrame:
    """Per run name: scored runs, the lowest holdout score and the earliest stamp reaching it."""
    scored = runs.where(F.col("cv_rmsle").isNotNull() & ~F.isnan("cv_rmsle"))
    grouped = scored.groupBy("run_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min(F.struct("cv_rmsle", "timestamp")).alias("_best"),
    )
    return grouped.select(
        "run_name",
        F.col("runs").cast("bigint"),
        F.col("_best.cv_rmsle").alias("best_cv_rmsle"),
        F.col("_best.timestamp").alias("timestamp"),
    )


def union_runs(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Run records added below earlier ones, matched by column name; a column absent on one side is null there."""
    return runs.unionByName(records, allowMissingColumns=True)
