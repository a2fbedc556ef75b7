"""Star schema keys, rule checks with planted violations, foreign keys and audits."""

import xxhash
from pyspark.sql import functions as F

from rookery.functions.keys import opening_key, player_key
from rookery.operators import star, warehouse
from rookery.plans import warehouse as jobs


def key(text):
    h = xxhash.xxh64_intdigest(text.encode("utf-8"), seed=42)
    h = h - (1 << 64) if h >= 1 << 63 else h
    return abs(h)


def test_keys(spark):
    df = spark.createDataFrame([("alice", "C20", "King Pawn"), ("bob", "C20", "King Pawn")], "n string, e string, o string")
    rows = df.select(player_key(F.col("n")).alias("p"), opening_key(F.col("e"), F.col("o")).alias("o")).collect()
    assert rows[0].p == 2281294259717289107 == key("alice")
    assert rows[1].p == 5911172816241722635 == key("bob")
    assert rows[0].o == 5338593870634584079 == key("C20|King Pawn")


def test_dimensions_match_hashes(spark, sf001):
    dims = jobs.dim_player(spark, sf001).collect()
    assert all(r.player_id == key(r.username) for r in dims)
    ops = jobs.dim_opening(spark, sf001).collect()
    assert all(r.opening_id == key(f"{r.eco}|{r.opening}") for r in ops)


def test_planted_violations(spark):
    players = spark.createDataFrame([("a", 1), ("b", 1), ("x" * 256, 2), (None, 3)], "username string, player_id long")
    openings = spark.createDataFrame([("C20", "o", 5), ("C200000000000", "p", 6)], "eco string, opening string, opening_id long")
    fact = spark.createDataFrame([(1, 1, 9, 5, 3000000000, 1, 1, "1-0", "Blitz", 3), (1, None, 1, 7, 1, 1, 0, "1-0", "Blitz", None)],
                                 "game_id long, white_player_id long, black_player_id long, opening_id long, white_elo long, "
                                 "black_elo long, elo_diff long, result string, game_category string, total_moves long")
    rules = {(r.table_name, r.column_name, r.rule): r.violations for r in
             warehouse.check_constraints({"dim_player": players, "dim_opening": openings, "fact_game": fact}).collect()}
    assert rules[("dim_player", "player_id", "primary_key")] == 2
    assert rules[("dim_player", "username", "not_null")] == 1
    assert rules[("dim_player", "username", "max_length_255")] == 1
    assert rules[("dim_opening", "eco", "max_length_10")] == 1
    assert rules[("fact_game", "game_id", "primary_key")] == 2
    assert rules[("fact_game", "white_elo", "int_range")] == 1
    assert rules[("fact_game", "total_moves", "int_range")] == 0
    fks = {r.fact_column: r.violations for r in warehouse.check_foreign_keys(fact, players, openings).collect()}
    assert fks == {"white_player_id": 0, "black_player_id": 1, "opening_id": 1}


def test_star_checks_pass_on_tables(spark, sf001):
    fks = jobs.check_foreign_keys(spark, sf001).collect()
    assert all(r.passed for r in fks)
    fact = jobs.build_star_schema(spark, sf001)
    assert fact.count() == spark.read.parquet(f"{sf001}/staged_games.parquet").count()


def test_duplicate_openings(spark, sf001):
    rows = jobs.duplicate_openings(spark, sf001).collect()
    by_name = {}
    for r in rows:
        by_name.setdefault(r.opening, set()).add(r.eco)
    assert rows and all(len(v) == r.codes for r in rows for v in [by_name[r.opening]])


def test_snapshot_choice_by_name(spark, tmp_path):
    import pytest
    from rookery.sources import snapshot
    root = str(tmp_path / "analytics")
    with pytest.raises(FileNotFoundError):
        snapshot.latest_snapshot(spark, root)
    full = spark.range(10).withColumnRenamed("id", "game_id")
    snapshot.write_snapshot(full, root, "features_20210715_1230")
    snapshot.write_snapshot(full.filter("game_id % 2 = 0"), root, "features_20210701_0900")
    snapshot.write_snapshot(full.filter("game_id % 2 = 0"), root, "features_20210709_2359")
    (tmp_path / "analytics" / "other").mkdir()
    assert snapshot.latest_snapshot(spark, root).count() == 10


def test_histogram_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 10, 10]], "elo_diff double")
    rows = star.equal_width_histogram(df, "elo_diff", 5).collect()
    assert [r.games for r in rows] == [2, 2, 0, 0, 2]
    same = star.equal_width_histogram(spark.createDataFrame([(4.0,)], "elo_diff double"), "elo_diff", 50).collect()
    assert sum(r.games for r in same) == 1 and len(same) == 50
