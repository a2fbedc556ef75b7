"""Steps that the corpus operators share: work tables and Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rookery.session import discard, ship_package, work_folder

#: Rows that Python code holds at a time, so long texts don't pile up.
ROWS = 500


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint root and read it back.

    Later steps then start from files that every executor can read, whatever
    executors are lost, and non-deterministic columns keep their values.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class WorkTables:
    """Tables of steps in between, written to new folders of the shared checkpoint root."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths, self.names = spark, [], []

    def write(self, df: DataFrame, name: str) -> DataFrame:
        self.paths.append(work_folder(self.spark, name))
        df.write.parquet(self.paths[-1])
        return self.spark.read.schema(df.schema).parquet(self.paths[-1])

    def write_by(self, df: DataFrame, key: str, name: str) -> DataFrame:
        """Write ``df`` in buckets of ``key``, so joins on it don't move these rows."""
        count = min(int(self.spark.conf.get("spark.sql.shuffle.partitions")), 100_000)
        self.paths.append(work_folder(self.spark, name))
        self.names.append(f"{name}_{uuid.uuid4().hex[:12]}")
        (df.repartition(count, key).write.bucketBy(count, key).option("compression", "zstd").option("path", self.paths[-1])
         .saveAsTable(self.names[-1], format="parquet"))
        return self.spark.table(self.names[-1])


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[WorkTables]:
    """Work tables that are deleted at the end; what is still needed must have been written by then."""
    work = WorkTables(spark)
    try:
        yield work
    finally:
        for name in work.names:
            spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        for path in work.paths:
            discard(spark, path)


def map_columns(df: DataFrame, work: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Run ``work`` in the tasks of ``df``: it gets tuples of column lists and yields tuples of output columns.

    Each tuple covers at most ``ROWS`` rows.  Output columns may be lists, NumPy
    or Arrow arrays, in the order of ``schema``.
    """
    spark = df.sparkSession
    ship_package(spark)
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    types = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS):
                    yield tuple(column.to_pylist() for column in batch.slice(at, ROWS).columns)
        for columns in work(parts()):
            yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) if not isinstance(c, pa.Array) else c.cast(f.type)
                                              for c, f in zip(columns, types)], schema=types)

    return df.mapInArrow(run, schema)


def annotate(df: DataFrame, inputs: list[str], work: Callable[..., Iterable], added: str) -> DataFrame:
    """All columns of ``df`` and those that ``work`` derives from lists of the ``inputs`` columns' values.

    Rows stay where they are, so nothing is shuffled or joined.  ``added`` names the new columns.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    ship_package(df.sparkSession)
    fields = StructType.fromDDL(added).fields
    types = to_arrow_schema(StructType(fields))
    places = [df.columns.index(c) for c in inputs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                new = work(*(part.column(i).to_pylist() for i in places))
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(c, type=f.type) for c, f in zip(new, types))],
                                                 schema=pa.schema([*part.schema, *types]))

    return df.mapInArrow(run, StructType([*df.schema.fields, *fields]))


def unused(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name


def documents(spark: SparkSession, folder: str) -> DataFrame:
    from rookery.tables import read_table
    return read_table(spark, folder, "documents")
