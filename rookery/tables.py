"""Reading the library's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged_games(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staged_games")


def staged_moves(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staged_moves")


def pgn_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pgn_lines")


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_requests")
