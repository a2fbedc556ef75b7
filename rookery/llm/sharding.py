"""Uniform random sharding with exact shard sizes, in DataFrame operations only.

Shuffling rows uniformly needs no global sort.  For a uniform permutation the
numbers of rows that each input block sends to each shard follow a multivariate
hypergeometric law.  This module draws that communication matrix exactly, permutes
every block locally, sends consecutive runs of it to the shards as the matrix says,
and permutes what arrives.  All rows of a block and of a shard are then exchangeable,
so the result is a uniform shuffle whose shard sizes differ by one row at most.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.llm.corpus import documents, settle

#: Every shard arrives as so many equal slices, each permuted by a task of its own.
SLICES = 8
#: ``monotonically_increasing_id`` holds the task's number above this bit and the row's place in it below.
PLACE_BITS = 33


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def hypergeometric(good: Column, total: Column, draws: Column, uniform: Column) -> Column:
    """The number of good items among ``draws`` taken from ``total`` without replacement.

    Inverts the distribution at ``uniform`` (0 to 1).  Outcomes are walked from the
    mode outwards with the ratios of neighbouring probabilities; those beyond 12
    standard deviations weigh less than double precision shows.
    """
    def from_bounds(b: Column) -> Column:
        value = lambda i: F.when(i <= b.up, b.mode + i).otherwise(b.mode - (i - b.up))
        steps = F.sequence(F.lit(0).cast("long"), b.up + b.down)

        def weight(previous: Column, i: Column) -> Column:
            k = value(i)
            rise = (b.good - k + 1).cast("double") * (b.draws - k + 1) / (k.cast("double") * (b.total - b.good - b.draws + k))
            fall = ((k + 1).cast("double") * (b.total - b.good - b.draws + k + 1)
                    / ((b.good - k).cast("double") * (b.draws - k)))
            return (F.when(i == 0, F.lit(1.0)).when(i <= b.up, previous * rise)
                    .when(i == b.up + 1, fall).otherwise(previous * fall))

        start = F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum"))
        whole = F.aggregate(steps, start, lambda s, i: _let(
            weight(s.w, i), lambda w: F.struct(w.alias("w"), (s.sum + w).alias("sum")))).sum
        first = F.struct(F.lit(1.0).alias("w"), (whole * uniform).alias("left"), b.mode.alias("k"))
        return F.aggregate(steps, first, lambda s, i: _let(weight(s.w, i), lambda w: F.struct(
            w.alias("w"), (s.left - w).alias("left"), F.when(s.left >= 0, value(i)).otherwise(s.k).alias("k")))).k

    share = good / F.greatest(total, F.lit(1))
    spread = F.sqrt(draws * share * (1 - share) * (total - draws) / F.greatest(total - 1, F.lit(1)))
    low, high = F.greatest(F.lit(0).cast("long"), draws - (total - good)), F.least(draws, good)
    mode = F.floor((draws + 1).cast("double") * (good + 1) / (total + 2))
    facts = F.struct(good.alias("good"), total.alias("total"), draws.alias("draws"), low.alias("low"), high.alias("high"),
                     F.least(F.greatest(mode, low), high).alias("mode"), (F.ceil(spread * 12) + 12).alias("reach"))
    return _let(facts, lambda f: _let(F.struct(
        f.good.alias("good"), f.total.alias("total"), f.draws.alias("draws"), f["mode"].alias("mode"),
        F.least(f.high - f["mode"], f.reach).alias("up"), F.least(f["mode"] - f.low, f.reach).alias("down")), from_bounds))


def _deal(quota: Column, draws: Column, label: Column, seed: int) -> Column:
    """How many of ``draws`` random rows fall to each target, of which ``quota`` has the sizes."""
    sums = lambda a: F.aggregate(a, F.lit(0).cast("long"), lambda s, x: s + x)
    start = F.struct(draws.alias("draws"), sums(quota).alias("total"), F.expr("cast(array() as array<bigint>)").alias("out"))

    def step(s: Column, i: Column) -> Column:
        good = F.get(quota, i)
        uniform = F.xxhash64(F.lit(seed), label, i).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
        return _let(hypergeometric(good, s.total, s.draws, uniform), lambda x: F.struct(
            (s.draws - x).alias("draws"), (s.total - good).alias("total"), F.concat(s.out, F.array(x)).alias("out")))

    return F.aggregate(F.sequence(F.lit(0), F.size(quota) - 1), start, step).out


def communication_matrix(blocks: DataFrame, quota: list[int], seed: int = 0) -> DataFrame:
    """Draw how many rows each block sends to each target: (block, sends array<bigint>).

    ``blocks`` has (block, rows), one row a block; ``quota`` the exact target sizes,
    which add up to all rows.  The blocks are halved again and again; each half's
    share of every target is one hypergeometric draw.  Rows and columns of the matrix
    add up exactly.  Its size follows the number of blocks, not of rows.
    """
    count = blocks.count()
    sums = lambda a: F.aggregate(a, F.lit(0).cast("long"), lambda s, x: s + x["rows"])
    nodes = blocks.agg(F.sort_array(F.collect_list(F.struct("block", F.col("rows").cast("long").alias("rows")))).alias("members")).select(
        "members", F.array(*[F.lit(q).cast("long") for q in quota]).alias("sends"))
    for level in range(ceil(log2(count)) if count > 1 else 0):
        half = F.ceil(F.size("members") / 2).cast("int")
        left = F.slice("members", F.lit(1), half)
        drawn = nodes.withColumn("half", half).withColumn("first", _deal(
            F.col("sends"), sums(left), F.struct(F.lit(level), F.get("members", F.lit(0))["block"]), seed))
        rest = F.slice("members", F.col("half") + 1, F.size("members"))
        nodes = (drawn.select(F.explode(F.array(
            F.struct(F.slice("members", F.lit(1), F.col("half")).alias("members"), F.col("first").alias("sends")),
            F.struct(rest.alias("members"), F.zip_with("sends", "first", lambda a, b: a - b).alias("sends")))).alias("n"))
            .select("n.members", "n.sends").where(F.size("members") > 0))
        if level % 4 == 3:
            nodes = settle(nodes.repartition(F.get("members", F.lit(0))["block"]), "matrix")
    return nodes.select(F.get("members", F.lit(0))["block"].alias("block"), "sends")


def shard_rows(df: DataFrame, shards: int, seed: int = 0, slices: int = SLICES) -> DataFrame:
    """Deal all rows of ``df`` uniformly at random into ``shards`` shards of equal size (one row apart at most).

    Adds ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0 without
    gaps), replacing input columns of these names.  Nulls, repeated rows and repeated keys
    are ordinary rows; an empty table stays empty.  ``slices`` tasks fill each shard.
    """
    clash = [c for c in df.columns if c.lower() in ("shard", "slot")]
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in clash]).alias("row")
    place = F.monotonically_increasing_id()
    permuted = df.select(row, F.rand(seed).alias("tag")).sortWithinPartitions("tag").select("row", place.alias("place"))
    table = settle(permuted.select("row", F.shiftright("place", PLACE_BITS).alias("block"),
                                   F.col("place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).alias("place")), "shards")
    blocks = settle(table.groupBy("block").agg(F.count(F.lit(1)).alias("rows")), "blocks")
    total = blocks.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    even = lambda n, parts: [n // parts + (i < n % parts) for i in range(parts)]
    quota = [even(size, slices) for size in even(total, shards)]
    starts = [sum(q[:i]) for q in quota for i in range(slices)]
    sends = communication_matrix(blocks, [n for q in quota for n in q], seed)
    # Ends of each shard's and each slice's run in the permuted block.
    ends = sends.select("block", F.aggregate("sends", F.expr("cast(array(0) as array<bigint>)"), lambda s, x: F.concat(
        s, F.array(F.element_at(s, -1) + x))).alias("ends")).select("block", F.expr("slice(ends, 2, size(ends))").alias("ends"))
    ends = ends.withColumn("shard_ends", F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda i: F.get("ends", i * slices - 1)))
    past = lambda runs: F.size(F.filter(runs, lambda end: end <= F.col("place")))
    sent = (table.join(ends, "block").withColumn("shard", past(F.col("shard_ends")))
            .withColumn("slice", F.col("shard") * slices + past(F.slice("ends", F.col("shard") * slices + 1, F.lit(slices)))))
    arrived = Window.partitionBy("slice").orderBy(F.xxhash64(F.lit(seed + 1), "block", "place"), "block", "place")
    start = F.get(F.array(*[F.lit(s).cast("long") for s in starts]), F.col("slice"))
    return sent.select("row.*", "shard", (start + F.row_number().over(arrived) - 1).alias("slot"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document to one of 40 shards that hold equal numbers of documents.

    ``size`` is the text's UTF-8 length plus 16 (null texts count as empty) and
    ``text_crc32`` its checksum.  The law is ``rows``: shard counts differ by one at most.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, folder).select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                                           F.crc32(text).alias("text_crc32"))
    return shard_rows(rows, 40).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                       F.lit(None).cast("int").alias("grown_shard"))
