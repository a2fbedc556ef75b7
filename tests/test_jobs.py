"""Game reports, repair, monthly loads, chunks of mixed versions, snapshots, calibration and monitoring."""

import pytest
from pyspark.sql import functions as F

from rookery import schemas, tables
from rookery.plans import modeling, monthly, repair, retraining, warehouse
from rookery.session import work_folder
from rookery.sources import snapshot
from rookery.sources.staged import _files, _mergeable, read_chunks

GAME = "game_id long, result string, white_elo long, black_elo long, time_control string"
PLY = "game_id long, ply int, color string, san string, clock_seconds double"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_star_keeps_every_distinct_game(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = repair.load_ready_star(spark, path)
    assert rows.count() == tables.staged_games(spark, path).distinct().count()
    assert rows.filter("reason is null").groupBy("game_id").count().filter("count > 1").count() == 0
    assert rows.filter("reason = 'game_id'").groupBy("game_id").count().filter("count = 1").count() == 0


def test_dump_is_added_once_after_earlier_games(spark, data_root):
    path, root = f"{data_root}/sf0.001", work_folder(spark, "test")
    warehouse.publish_star(spark, path, f"{root}/star", f"{root}/snapshots")
    before = monthly.read_star_table(spark, f"{root}/star", "fact_game").collect()
    lines = tables.pgn_lines(spark, path)
    assert monthly.add_dump(lines, f"{root}/star", f"{root}/snapshots")
    after = {t: monthly.read_star_table(spark, f"{root}/star", t) for t in ("dim_player", "dim_opening", "fact_game", "fact_moves")}
    last = tables.staged_moves(spark, path).select("game_id").union(tables.staged_games(spark, path).select("game_id")).agg(F.max("game_id")).first()[0]
    new = after["fact_game"].filter(F.col("game_id") > last)
    assert sorted(after["fact_game"].filter(F.col("game_id") <= last).collect(), key=str) == sorted(before, key=str)
    assert new.count() == new.select("game_id").distinct().count() > 0
    assert after["dim_player"].count() == after["dim_player"].select("username").distinct().count()
    assert after["dim_opening"].count() == after["dim_opening"].select("eco", "opening").distinct().count()
    total = after["fact_game"].count()
    assert snapshot.latest_snapshot(spark, f"{root}/snapshots").count() == total
    assert not monthly.add_dump(lines.repartition(3), f"{root}/star", f"{root}/snapshots")
    assert monthly.read_star_table(spark, f"{root}/star", "fact_game").count() == total


def test_chunks_of_three_versions_read_as_one_table(spark):
    # Made-up chunks: text clocks with ply, seconds without ply, and a clock column without values.
    root = work_folder(spark, "test")
    for name, rows, kind in (("a", [(1, 5, 3, "White", "e4", "0:01:00")], "game_id long, ply int, move_number long, color string, san string, clock string"),
                             ("b", [(2, 1, "White", "d4", 3725.0), (2, 1, "Black", "d5", None)], "game_id long, move_number long, color string, san string, clock double"),
                             ("c", [(3, 1, "White", "c4", None)], "game_id long, move_number long, color string, san string, clock int")):
        spark.createDataFrame(rows, kind).coalesce(1).write.parquet(f"{root}/{name}")
    rows = {(r.game_id, r.ply, r.san, r.clock) for r in read_chunks(spark, root, schemas.MOVES).collect()}
    assert rows == {(1, 5, "e4", "0:01:00"), (2, 1, "d4", "1:02:05"), (2, 2, "d5", None), (3, 1, "c4", None)}


def test_alternating_chunk_versions_are_few_tables(spark):
    # Made-up chunks whose clock is text in one and seconds in the next.
    root = work_folder(spark, "test")
    for i in range(8):
        kind = "string" if i % 2 else "double"
        spark.createDataFrame([(i, 1, "White", "e4", "0:00:09" if i % 2 else 9.0)], f"game_id long, move_number long, color string, san string, clock {kind}") \
            .coalesce(1).write.parquet(f"{root}/{i}")
    assert len(_mergeable(spark, _files(spark, root))) == 2
    assert {(r.game_id, r.clock) for r in read_chunks(spark, root, schemas.MOVES).collect()} == {(i, "0:00:09") for i in range(8)}


def test_snapshots_of_one_minute_get_names_of_their_own(spark):
    root = work_folder(spark, "test")
    with pytest.raises(FileNotFoundError):
        modeling.outcome_model_report(spark, root, f"{root}/model")
    first, second = (snapshot.write_snapshot(spark.range(n), root) for n in (1, 2))
    assert first < second and snapshot.latest_snapshot(spark, root).count() == 2


def test_newest_record_names_the_served_model(spark):
    root = work_folder(spark, "test")
    with pytest.raises(FileNotFoundError):
        retraining.served(spark, root)
    retraining.serve(spark, root, "old", 10)
    retraining.serve(spark, root, "new", 20)
    assert retraining.served(spark, root) == ("new", 20)


def test_calibration_bins_hold_their_lower_edge(spark):
    scored = spark.createDataFrame([(0, 0.3, 0.7, 0.0), (1, 0.0, 1.0, 0.0)], "target int, p_white double, p_black double, p_draw double")
    rows = {(r.outcome, r.bin): tuple(r)[2:] for r in modeling.calibration(scored).collect()}
    assert len(rows) == 30 and rows[0, 3] == (1, 0.3, 1.0) and rows[1, 7] == (1, 0.7, 0.0) and rows[1, 9] == (1, 1.0, 1.0)
    assert rows[2, 0] == (2, 0.0, 0.0) and rows[2, 5] == (0, None, None)
