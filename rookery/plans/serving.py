"""Request-cleaning jobs over the scoring requests table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import tables
from rookery.operators import serving


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.sanitized(tables.score_requests(spark, data_dir))


def sanitize_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir).select("request_id", F.col("_white_elo").alias("white_elo"),
                                          F.col("_black_elo").alias("black_elo"))


def sanitize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir).select("request_id", F.col("_base_time").alias("base_time"),
                                          F.col("_increment").alias("increment"))


def sanitize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir).select(
        "request_id", F.col("_w_hist").alias("white_smoothed_winrate"), F.col("_w_form").alias("white_recent_form"),
        F.col("_w_first").alias("white_is_first_game"), F.col("_b_hist").alias("black_smoothed_winrate"),
        F.col("_b_form").alias("black_recent_form"), F.col("_b_first").alias("black_is_first_game"))


def normalize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    from rookery.schemas import CATEGORY_FLAGS
    return _clean(spark, data_dir).select("request_id", F.col("_applied_category").alias("applied_category"),
                                          *[F.col(f"f_{c}").alias(c) for c in CATEGORY_FLAGS])


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.serving_features(tables.score_requests(spark, data_dir))


def scoring_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _clean(spark, data_dir)
    return df.select("request_id", *serving.scoring_metadata(df))
