"""Staged chunk tables written by different ingest versions, read as one table.

Older chunks store ``clock`` as seconds (double) and have no ``ply`` column;
newer ones store clock text and ``ply``.  Parquet cannot read such chunks under
one schema, so the files are grouped by schemas that can be merged, however they
alternate; each group is cast to the declared schema, and the groups are unioned.
"""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookery import schemas


def _files(spark: SparkSession, path: str) -> list[str]:
    """Parquet files under ``path``, in name order; Spark lists them without reading their content."""
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
             .load(path).select("path"))
    return sorted(r.path for r in found.collect())


def _schemas(spark: SparkSession, files: list[str]) -> list[tuple[T.StructType, list[str]]]:
    """Runs of ``files`` with their merged schemas: Spark merges footers in its tasks, and where types differ the list is halved."""
    try:
        return [(spark.read.option("mergeSchema", True).parquet(*files).schema, files)]
    except Py4JJavaError as error:
        if len(files) == 1 or "CANNOT_MERGE_SCHEMAS" not in str(error.java_exception):
            raise
    half = len(files) // 2
    return _schemas(spark, files[:half]) + _schemas(spark, files[half:])


def _mergeable(spark: SparkSession, files: list[str]) -> list[DataFrame]:
    """Read ``files`` as few tables, each of all files whose columns have the same types."""
    groups: list[tuple[dict[str, T.StructField], list[str]]] = []
    for schema, names in _schemas(spark, files):
        fields = {f.name: f for f in schema.fields}
        for known, held in groups:
            if all(known[c].dataType == f.dataType for c, f in fields.items() if c in known):
                known.update({c: f for c, f in fields.items() if c not in known})
                held += names
                break
        else:
            groups.append((fields, list(names)))
    return [spark.read.schema(T.StructType(list(fields.values()))).parquet(*names) for fields, names in groups]


def _seconds_to_text(seconds: Column) -> Column:
    s = F.floor(seconds).cast("long")
    return F.when(seconds.isNotNull(), F.format_string("%d:%02d:%02d", F.floor(s / 3600), F.floor(s / 60) % 60, s % 60))


def _with_ply(df: DataFrame) -> DataFrame:
    """Give rows of chunks without ``ply`` their position among the rows of their game, as stored."""
    kept = df.filter(F.col("ply").isNotNull()) if "ply" in df.columns else None
    rows = df if kept is None else df.filter(F.col("ply").isNull()).drop("ply")
    stored = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    order = Window.partitionBy("game_id").orderBy("_file", "_row")
    numbered = stored.withColumn("ply", F.row_number().over(order)).drop("_file", "_row")
    return numbered if kept is None else kept.unionByName(numbered)


def _conform(df: DataFrame, target: T.StructType) -> DataFrame:
    if "ply" in target.fieldNames():
        df = _with_ply(df)
    cols = []
    for f in target.fields:
        if f.name not in df.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif f.name == "clock" and isinstance(df.schema[f.name].dataType, T.NumericType):
            cols.append(_seconds_to_text(F.col("clock")).alias("clock"))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_chunks(spark: SparkSession, path: str, target: T.StructType) -> DataFrame:
    """Read every chunk under ``path`` and conform it to ``target``."""
    files = _files(spark, path)
    if not files:
        return spark.createDataFrame([], target)
    return reduce(DataFrame.unionByName, [_conform(df, target) for df in _mergeable(spark, files)])


def read_staged(spark: SparkSession, games_path: str, moves_path: str) -> tuple[DataFrame, DataFrame]:
    """Staged games and moves under the declared schemas.

    Moves from chunks without ``ply`` get it from their row order within the
    game, which those chunks keep.
    """
    return read_chunks(spark, games_path, schemas.GAMES), read_chunks(spark, moves_path, schemas.MOVES)
