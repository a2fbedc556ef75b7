"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before has written and keeps the columns of ``documents``;
the last returns pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery.llm import neardup, packing, passages, quality, toxicity
from rookery.llm.corpus import documents, settle
from rookery.tables import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents of poor quality."""
    return quality.keep_good(docs, read_table(spark, folder, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject toxic documents."""
    return toxicity.keep_clean(docs, read_table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return neardup.keep_one(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    return passages.remove_passages(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of equal length."""
    return packing.pack_pieces(docs)


STAGES = [
    ("quality", drop_poor),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written to shared storage and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
