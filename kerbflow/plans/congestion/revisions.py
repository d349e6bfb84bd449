"""Measures how much the streaming job's windows change after they are first published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import date_of
from kerbflow.plans.congestion.windows import WINDOW_KEY
from kerbflow.sources.inputs import read_input


def count_revisions(versions: DataFrame) -> DataFrame:
    """Count windows per day by their first published and final congestion levels."""
    version = F.struct("processed_at", "id", "congestion_index", "congestion_level")
    index_change = F.abs(
        F.col("final.congestion_index") - F.col("first.congestion_index")
    )
    return (
        versions.groupBy(*WINDOW_KEY)
        .agg(
            F.min(version).alias("first"),
            F.max(version).alias("final"),
            F.count("*").alias("n"),
        )
        .groupBy(
            date_of("window_start").alias("window_date"),
            F.col("first.congestion_level").alias("first_level"),
            F.col("final.congestion_level").alias("final_level"),
        )
        .agg(
            F.count("*").alias("windows"),
            F.sum("n").alias("versions"),
            F.max(index_change).cast("double").alias("largest_index_change"),
        )
    )


def window_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often a window's final level differs from the one the control room first saw."""
    return count_revisions(read_input(spark, data_dir, "congestion_windows"))
