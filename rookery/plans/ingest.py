"""PGN ingest jobs: dump lines to staged games and moves tables.

``stage_pgn`` is restartable.  The dump's files are grouped into units.  A run writes its
units' games and moves to a folder of its own and then a commit table that lists them.
Readers only follow commit tables that were finished, so they never see a partly
written unit, also in stores without an atomic rename, and a rerun reads only the
files of units without a commit.  Game ids come from a numbering index over
the whole dump, stored once, so every unit numbers its games exactly as an
uninterrupted run would.
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookery import schemas, tables
from rookery.session import finished, work_folder
from rookery.sources import pgn

# Games per written games file, as in the staged layout the model code expects.
GAMES_PER_FILE = 100_000


def _units(files: list, units: int) -> list[tuple[list[str], int, int]]:
    """Group files (in name order) into runs; each run is (files, first id, last id)."""
    total = sum(f["total"] for f in files)
    target = max(1, -(-total // max(1, units)))
    groups, current, size, lo = [], [], 0, 1
    for f in files:
        current.append(f["source_file"])
        size += f["total"]
        if size >= target:
            groups.append((current, lo, f["file_offset"] + f["total"]))
            lo = f["file_offset"] + f["total"] + 1
            current, size = [], 0
    if current:
        groups.append((current, lo, files[-1]["file_offset"] + files[-1]["total"]))
    return groups


def _unit_of(game_id, groups) -> F.Column:
    expr = None
    for u, (_, _, hi) in enumerate(groups):
        cond = game_id <= F.lit(hi)
        expr = F.when(cond, F.lit(u)) if expr is None else expr.when(cond, F.lit(u))
    return expr.otherwise(F.lit(len(groups) - 1))


def _committed(spark: SparkSession, out: str) -> dict[int, str]:
    """The run that published each unit; the first by name if several did, as all wrote the same."""
    runs = finished(spark, f"{out}/commits")
    return {r.unit: run for run in reversed(runs) for r in spark.read.schema("unit int").json(f"{out}/commits/{run}").collect()}


def stage_pgn(spark: SparkSession, lines: DataFrame, out: str, units: int = 8,
              games_per_file: int = GAMES_PER_FILE, max_units: int | None = None,
              range_lines: int = pgn.RANGE_LINES) -> dict:
    """Parse a lines table into games and moves under ``out``, for ``read_staged_output``.

    Returns the games and moves written by this call and the units done.
    ``max_units`` bounds the units this call publishes; a later call with the
    same input and ``out`` continues with the rest.
    """
    run, prepared = uuid.uuid4().hex, None
    if not finished(spark, f"{out}/index"):
        # The shuffled, stripped lines feed both the index and the games of this run.
        prepared = pgn.prepare_lines(lines, range_lines).persist(StorageLevel.MEMORY_AND_DISK)
        pgn.numbering_index(prepared).write.parquet(f"{out}/index/{run}")
    index = spark.read.parquet(f"{out}/index/{finished(spark, f'{out}/index')[0]}")
    # One row per file (the dump's file list), in name order.
    files = (index.groupBy("source_file").agg(F.min("before").alias("file_offset"),
                                              F.max("file_end").alias("file_end"))
             .withColumn("total", F.col("file_end") - F.col("file_offset"))
             .orderBy("source_file").collect())
    groups = _units(files, units) if files else []
    done = _committed(spark, out)
    pending = [u for u in range(len(groups)) if u not in done][:max_units]
    counts = {"games": 0, "moves": 0}
    if pending:
        wanted = F.col("source_file").isin([name for u in pending for name in groups[u][0]])
        part = prepared.filter(wanted) if prepared is not None else pgn.prepare_lines(lines.filter(wanted), range_lines)
        records = pgn.game_records(pgn.number_games(part, index)).persist(StorageLevel.MEMORY_AND_DISK)
        for name, rows in (("games", pgn.games_from_records(records)), ("moves", pgn.moves_from_records(records))):
            seen = Observation(name)
            (rows.withColumn("unit", _unit_of(F.col("game_id"), groups)).observe(seen, F.count(F.lit(1)).alias("n"))
             .write.partitionBy("unit").option("maxRecordsPerFile", games_per_file if name == "games" else 0).parquet(f"{out}/runs/{run}/{name}"))
            counts[name] = seen.get["n"]
        records.unpersist()
        spark.createDataFrame([(u,) for u in pending], "unit int").coalesce(1).write.json(f"{out}/commits/{run}")
    if prepared is not None:
        prepared.unpersist()
    return counts | {"units_done": len(done) + len(pending), "units": len(groups)}


def read_staged_output(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """The published games and moves tables of ``stage_pgn``; empty for a dump without lines."""
    done = _committed(spark, out)
    tables = []
    for name, schema in (("games", schemas.GAMES), ("moves", schemas.MOVES)):
        parts = [spark.createDataFrame([], schema)]
        for run in sorted(set(done.values())):
            rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("unit", T.IntegerType())])).parquet(f"{out}/runs/{run}/{name}")
            parts.append(rows.filter(F.col("unit").isin([u for u, r in done.items() if r == run])).drop("unit"))
        tables.append(reduce(DataFrame.union, parts[1:] or parts))
    return tables[0], tables[1]


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return pgn.records_from_lines(tables.pgn_lines(spark, data_dir))


def ingest_pgn_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the dump into games and moves Parquet tables; return the games written.

    The numbers of games and moves are logged and written to ``report`` beside the tables.
    """
    out = work_folder(spark, "ingest")
    done = stage_pgn(spark, tables.pgn_lines(spark, data_dir), out)
    logging.getLogger(__name__).info("wrote %d games and %d moves to %s", done["games"], done["moves"], out)
    spark.createDataFrame([(done["games"], done["moves"])], "games bigint, moves bigint").write.json(f"{out}/report")
    return read_staged_output(spark, out)[0]


def ingest_pgn_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ply of every closed game in the dump."""
    return pgn.moves_from_records(_records(spark, data_dir))


def ingest_pgn_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the dump in two calls, the first stopping after one unit; return the final games."""
    out = work_folder(spark, "ingest-resume")
    lines = tables.pgn_lines(spark, data_dir)
    stage_pgn(spark, lines, out, max_units=1)
    stage_pgn(spark, lines, out)
    return read_staged_output(spark, out)[0]


def pgn_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag of every closed game: game_id, tag, value."""
    return pgn.tags_from_records(_records(spark, data_dir))


def mainline_plies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-line plies with parity colours and clocks in seconds."""
    return pgn.mainline_from_records(_records(spark, data_dir))
