"""Adding a new dump to an existing star schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import tables
from rookery.operators import enrich, star
from rookery.plans import ingest, warehouse
from rookery.schemas import ENRICHED_COLUMNS
from rookery.session import path_exists, publish, work_folder
from rookery.sources import snapshot

log = logging.getLogger(__name__)


def read_star_table(spark: SparkSession, star_root: str, name: str) -> DataFrame:
    """A star table with all parts that later dumps have added as sub-folders."""
    return spark.read.option("recursiveFileLookup", True).parquet(f"{star_root}/{name}")


def dump_name(lines: DataFrame) -> str:
    """A name that depends on the dump's lines alone, not on their storage."""
    found = lines.agg(F.count(F.lit(1)).alias("n"), F.sum(
        F.xxhash64("source_file", "line_no", "line").cast("decimal(20,0)")).alias("h")).first()
    return f"dump-{found.n}-{int(found.h or 0) % 2 ** 64:016x}"


def add_dump(lines: DataFrame, star_root: str, snapshots: str) -> bool:
    """Add the games of a dump to the star under ``star_root`` and write a new snapshot; false if it was added before.

    New games are numbered after the highest ``game_id`` of the star.  Rows written earlier stay as
    they are: each table gets the new rows as one more folder, dimensions first, so that no fact row
    is seen without its player.  That number and every finished folder are kept under
    ``loads/<dump>``, so a run that was stopped goes on where it was and adds nothing twice.
    """
    spark = lines.sparkSession
    name = dump_name(lines)
    load = f"{star_root}/loads/{name}"
    if path_exists(spark, f"{load}/done"):
        log.info("%s was added before", name)
        return False
    if not path_exists(spark, f"{load}/last_id"):
        ids = [read_star_table(spark, star_root, t).select("game_id") for t in ("fact_game", "fact_moves")]
        publish(ids[0].unionByName(ids[1]).agg(F.coalesce(F.max("game_id"), F.lit(0)).alias("last_id")), load, "last_id")
    last = spark.read.parquet(f"{load}/last_id").first().last_id
    ingest.stage_pgn(spark, lines, f"{load}/staged")
    games, moves = (t.withColumn("game_id", F.col("game_id") + last)
                    for t in ingest.read_staged_output(spark, f"{load}/staged"))
    publish(enrich.enrich_games(games, moves), load, "enriched")
    new = spark.read.parquet(f"{load}/enriched")
    for table, rows, key in (("dim_player", star.dim_player(new), ["username"]),
                             ("dim_opening", star.dim_opening(new), ["eco", "opening"])):
        known = read_star_table(spark, star_root, table).select(*key)
        publish(rows.join(known, key, "left_anti").select(*rows.columns), star_root, f"{table}/{name}")
    publish(moves, star_root, f"fact_moves/{name}")
    publish(star.fact_game(new), star_root, f"fact_game/{name}")
    earlier = snapshot.latest_snapshot(spark, snapshots).filter(~F.coalesce(F.col("game_id") > last, F.lit(False)))
    written = snapshot.write_snapshot(earlier.select(*ENRICHED_COLUMNS).unionByName(new), snapshots)
    publish(spark.createDataFrame([(written,)], "snapshot string"), load, "done")
    return True


def add_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the dump to the star of the staged tables; returns the game fact after that."""
    root = work_folder(spark, "monthly")
    warehouse.publish_star(spark, data_dir, f"{root}/processed", f"{root}/analytics")
    add_dump(tables.pgn_lines(spark, data_dir), f"{root}/processed", f"{root}/analytics")
    return read_star_table(spark, f"{root}/processed", "fact_game")
