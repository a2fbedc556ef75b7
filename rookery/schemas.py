"""Declared schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

PGN_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

GAMES = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("event", T.StringType()),
    T.StructField("white", T.StringType()),
    T.StructField("black", T.StringType()),
    T.StructField("white_elo", T.LongType()),
    T.StructField("black_elo", T.LongType()),
    T.StructField("result", T.StringType()),
    T.StructField("time_control", T.StringType()),
    T.StructField("opening", T.StringType()),
    T.StructField("eco", T.StringType()),
])
GAME_COLUMNS = [f.name for f in GAMES.fields]

MOVES = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("ply", T.IntegerType()),
    T.StructField("move_number", T.LongType()),
    T.StructField("color", T.StringType()),
    T.StructField("san", T.StringType()),
    T.StructField("clock", T.StringType()),
])
MOVE_COLUMNS = [f.name for f in MOVES.fields]

ENRICHED_EXTRA = ["elo_diff", "base_time", "increment", "game_category", "total_moves"]
ENRICHED_COLUMNS = GAME_COLUMNS + ENRICHED_EXTRA

LABELLED_COLUMNS = ["game_id", "event", "white", "black", "white_elo", "black_elo", "result",
                    "time_control", "elo_diff", "base_time", "increment", "game_category", "target"]

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("white_elo", T.StringType()),
    T.StructField("black_elo", T.StringType()),
    T.StructField("base_time", T.StringType()),
    T.StructField("increment", T.StringType()),
    T.StructField("game_category", T.StringType()),
    T.StructField("w_history", T.StringType()),
    T.StructField("w_form", T.StringType()),
    T.StructField("b_history", T.StringType()),
    T.StructField("b_form", T.StringType()),
])
REQUEST_COLUMNS = [f.name for f in REQUESTS.fields]

# The 22 model features, in the order the model and the serving path use.
FEATURES = [
    "white_elo", "black_elo", "elo_diff", "base_time", "increment",
    "abs_elo_diff", "avg_elo", "white_is_higher", "elo_exp_white", "has_increment",
    "est_total_time", "increment_reliance",
    "white_smoothed_winrate", "black_smoothed_winrate", "white_recent_form", "black_recent_form",
    "white_is_first_game", "black_is_first_game",
    "game_category_Bullet", "game_category_Classical", "game_category_Rapid", "game_category_Untimed",
]
CATEGORY_FLAGS = FEATURES[-4:]
FEATURE_SETS = {
    "minimal": FEATURES[:5] + CATEGORY_FLAGS,
    "engineered": FEATURES[:12] + CATEGORY_FLAGS,
    "full": FEATURES,
}
