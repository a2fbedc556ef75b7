"""Warehouse rules checked before loading, and the JDBC load itself.

The rules are those a relational warehouse enforces on the star tables:
primary keys, not-null columns, varchar lengths and 32-bit integer measures.
Checking them as Spark aggregates first means a load either writes a whole
table or nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -2147483648, 2147483647

# (table, column, rule) checked before a load, in report order.
RULES = [
    ("dim_player", "player_id", "primary_key"),
    ("dim_player", "username", "not_null"),
    ("dim_player", "username", "max_length_255"),
    ("dim_opening", "opening_id", "primary_key"),
    ("dim_opening", "eco", "not_null"),
    ("dim_opening", "eco", "max_length_10"),
    ("dim_opening", "opening", "not_null"),
    ("dim_opening", "opening", "max_length_255"),
    ("fact_game", "game_id", "primary_key"),
    ("fact_game", "result", "max_length_20"),
    ("fact_game", "game_category", "max_length_50"),
    ("fact_game", "white_elo", "int_range"),
    ("fact_game", "black_elo", "int_range"),
    ("fact_game", "elo_diff", "int_range"),
    ("fact_game", "total_moves", "int_range"),
]

# Foreign keys of the game fact: (fact column, dimension, dimension key).
FOREIGN_KEYS = [
    ("white_player_id", "dim_player", "player_id"),
    ("black_player_id", "dim_player", "player_id"),
    ("opening_id", "dim_opening", "opening_id"),
]


def _row_rule_count(rule: str, col: str):
    c = F.col(col)
    if rule == "not_null":
        return F.count_if(c.isNull())
    if rule.startswith("max_length_"):
        return F.count_if(F.char_length(c) > int(rule.rsplit("_", 1)[1]))
    if rule == "int_range":
        return F.count_if((c < INT_MIN) | (c > INT_MAX))
    raise ValueError(rule)


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per rule: table_name, column_name, rule, violations, passed.

    Each table is read once.  Its rows are counted per primary key, together with the
    violations of its other rules, so a key in many rows is one row before the shuffle.
    A key that is null or shared counts with every copy.
    """
    parts = []
    for table in dict.fromkeys(t for t, _, _ in RULES):
        rules = [(c, r) for t, c, r in RULES if t == table]
        key = next(c for c, r in rules if r == "primary_key")
        per_key = tables[table].groupBy(F.col(key).alias("key")).agg(
            F.count(F.lit(1)).alias("rows"), *[_row_rule_count(r, c).alias(f"n{i}") for i, (c, r) in enumerate(rules) if r != "primary_key"])
        broken = F.when(F.col("key").isNull() | (F.col("rows") > 1), F.col("rows"))
        whole = per_key.agg(*[F.coalesce(F.sum(broken if r == "primary_key" else F.col(f"n{i}")), F.lit(0)).cast("long").alias(f"n{i}")
                              for i, (c, r) in enumerate(rules)])
        stack = ", ".join(f"'{c}', '{r}', n{i}" for i, (c, r) in enumerate(rules))
        parts.append(whole.selectExpr(f"stack({len(rules)}, {stack}) as (column_name, rule, violations)").withColumn("table_name", F.lit(table)))
    out = reduce(DataFrame.unionByName, parts)
    order = F.create_map(*[x for i, (t, c, r) in enumerate(RULES) for x in (F.lit(f"{t}.{c}.{r}"), F.lit(i))])
    return (out.select("table_name", "column_name", "rule", F.col("violations").cast("long"),
                       (F.col("violations") == 0).alias("passed"))
            .orderBy(order[F.concat_ws(".", "table_name", "column_name", "rule")]))


def check_foreign_keys(fact: DataFrame, players: DataFrame, openings: DataFrame) -> DataFrame:
    """Fact rows whose non-null key matches no dimension row, per foreign key.

    Fact keys are counted per key first (a partial aggregate, so a player in a
    large share of all games is one row before the shuffle), then anti-joined
    with the dimension's keys.
    """
    dims = {"dim_player": players, "dim_opening": openings}
    parts = []
    for col, dim, key in FOREIGN_KEYS:
        keys = dims[dim].select(F.col(key).alias(col)).filter(F.col(col).isNotNull())
        per_key = fact.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("c"))
        missing = per_key.join(keys, col, "left_anti")
        parts.append(missing.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("violations"))
                     .select(F.lit(col).alias("fact_column"), F.lit(dim).alias("dimension"), "violations"))
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("violations") == 0)


# Load order: dimensions before the fact that references them.
LOAD_ORDER = ["dim_player", "dim_opening", "fact_game"]
PRIMARY_KEYS = {"dim_player": "player_id", "dim_opening": "opening_id", "fact_game": "game_id"}
REFERENCES = {"fact_game": ["dim_player", "dim_opening"]}
BATCH_ROWS = 10_000


def load_warehouse(tables: dict[str, DataFrame], url: str, properties: dict[str, str]) -> DataFrame:
    """Append the star tables to existing warehouse tables over JDBC, refusing tables that break its rules.

    Per table, in load order: 'rejected' when a rule or foreign-key check fails
    or a key is already in the target table; 'skipped' when a dimension it
    references was not loaded; otherwise 'loaded', written in batches of
    10,000 rows.  Nothing is written for a rejected or skipped table.
    Raises when no password is supplied.
    """
    if not properties.get("password"):
        raise ValueError("a database password is required")
    spark = next(iter(tables.values())).sparkSession
    rules = check_constraints(tables).collect()
    failed_rules = {r.table_name for r in rules if not r.passed}
    fk_failed = any(not r.passed for r in check_foreign_keys(tables["fact_game"], tables["dim_player"],
                                                             tables["dim_opening"]).collect())
    status, out = {}, []
    for name in LOAD_ORDER:
        df = tables[name]
        rows = df.count()
        key = PRIMARY_KEYS[name]
        existing = spark.read.jdbc(url, f"(SELECT {key} FROM {name}) k", properties=properties)
        clash = df.select(key).join(existing, key, "left_semi").limit(1).count() > 0
        if name in failed_rules or (name == "fact_game" and fk_failed) or clash:
            status[name] = "rejected"
        elif any(status.get(d) != "loaded" for d in REFERENCES.get(name, [])):
            status[name] = "skipped"
        else:
            df.write.option("batchsize", BATCH_ROWS).jdbc(url, name, mode="append", properties=properties)
            status[name] = "loaded"
        out.append((name, rows, status[name], rows if status[name] == "loaded" else 0))
    return spark.createDataFrame(out, "table_name string, rows bigint, status string, rows_written bigint")
