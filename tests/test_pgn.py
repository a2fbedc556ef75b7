"""PGN ingest: hand-traced cases, properties of whole tables, text and zstd round trips."""

import os

import pyarrow.parquet as pq
import pytest

from rookery import tables
from rookery.plans import ingest

# A made-up three-game dump: a normal game, a game with a malformed tag and no
# moves, and an unterminated game that must be dropped.
DUMP = """[Event "Rated Blitz game"]
[White "alice"]
[Black "bob"]
[Result "1-0"]
[WhiteElo "1700"]
[BlackElo "?"]
[ECO "C20"]
[Opening "King Pawn"]
[TimeControl "300+5"]

1. e4 { [%clk 0:05:00] } 1... e5 { [%clk 0:04:58] } 2. Nf3 1-0

[White "bob"]
[Broken]
[Event ""]

0-1

[White "carol"]

1. d4 d5"""

MOVETEXT_CASES = [
    ("1. e4 e5 2. Nf3 1-0", [(1, "White", "e4", None), (1, "Black", "e5", None), (2, "White", "Nf3", None)]),
    ("1. e4 { [%clk 0:05:00] } 1... c5 { [%eval 0.3] [%clk 0:04:58] } 0-1",
     [(1, "White", "e4", "0:05:00"), (1, "Black", "c5", "0:04:58")]),
    ("0-1", []),
    ("1. e4?! $1 e5 *", [(1, "White", "e4?!", None), (1, "Black", "$1", None), (1, "White", "e5", None)]),
    ("1.e4 e5 1-0", [(1, "White", "1.e4", None), (1, "Black", "e5", None)]),
    ("{ [%clk 0:01:00] } 1. d4 { [%clk 0:00:59] } { ok } 1/2-1/2", [(1, "White", "d4", "0:00:59")]),
    ("1. e4 {[%clk 0:01:00]} e5 { [%clk 0:00:58]} 1-0", [(1, "White", "e4", None), (1, "Black", "e5", "0:00:58]}")]),
    ("1. e4 { 1-0 } e5 Nf3 1-0 d6 *", [(1, "White", "e4", None), (1, "Black", "e5", None), (1, "White", "Nf3", None)]),
    ("1. e4 { open 1-0", [(1, "White", "e4", None)]),
    ("1. e4 {Hmm. yes } 1-0", [(1, "White", "e4", None), (1, "Black", "yes", None), (1, "White", "}", None)]),
]


def lines_df(spark, text, name="a.pgn"):
    rows = [(name, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def test_stage_resume_equals_single_run(spark, data_root, tmp_path):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.01", "pgn_lines.parquet"))
    one = str(tmp_path / "one")
    two = str(tmp_path / "two")
    first = ingest.stage_pgn(spark, lines, one, units=4)
    assert first["units_done"] == first["units"]
    partial = ingest.stage_pgn(spark, lines, two, units=4, max_units=1)
    assert partial["units_done"] == 1
    ingest.stage_pgn(spark, lines, two, units=4)
    again = ingest.stage_pgn(spark, lines, two, units=4)
    assert again["games"] == 0
    for a, b in zip(ingest.read_staged_output(spark, one), ingest.read_staged_output(spark, two)):
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0
    games, moves = ingest.read_staged_output(spark, one)
    assert games.count() == first["games"] and moves.count() == first["moves"]
