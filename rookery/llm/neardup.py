"""Near-duplicate documents by one-permutation MinHash.

One hash of each shingle gives a whole signature: its range is cut into bins, and a bin
holds the lowest hash that falls in it.  An empty bin takes the value of a filled one that
depends on the bin alone (optimal densification), so equal bins stay as likely as the sets
are similar.  Bands of bins are bucket keys.  Within a bucket only star-shaped candidate
links are made, from one centre to the others, so their number is linear in the bucket's
size.  A second pass compares what then is still in one bucket but in different components, so
stars lose no link.  Parity sketches rule out, without error, nearly all pairs that are not
similar enough before their full shingle sets are compared.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.corpus import documents, map_columns, settle
from rookery.llm.linkage import components
from rookery.llm.shingles import mix, shingle_hashes, word_hashes

#: At a similarity of 0.8 a pair shares no bucket with a probability of 6e-5, at 0.85 of 3e-7.
BANDS, BINS = 32, 6
#: 64-bit words of a set's parity sketch.
SKETCH = 16


@cache
def _preferences(bins: int) -> np.ndarray:
    """For every bin, in which order the others are asked for a value."""
    order = np.random.default_rng(11).random((bins, bins)).argsort(axis=1)
    return order.argsort(axis=1).astype(np.int16)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of a text as sorted hashes."""
    return np.unique(shingle_hashes(word_hashes(text), size))


def signature(hashes: np.ndarray, bins: int) -> np.ndarray:
    """The lowest hash of each bin, for at least one sorted hash."""
    places = ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    filled = places[first]
    out = np.empty(bins, np.uint64)
    out[filled] = hashes[first]
    empty = np.setdiff1d(np.arange(bins), filled, assume_unique=True)
    if len(empty):
        out[empty] = hashes[first[_preferences(bins)[empty[:, None], filled].argmin(axis=1)]]
    return out


def band_keys(hashes: np.ndarray, bands: int = BANDS, bins: int = BINS) -> np.ndarray:
    rows = signature(hashes, bands * bins).reshape(bands, bins)
    key = np.arange(bands, dtype=np.uint64)
    for i in range(bins):
        key = mix(key * np.uint64(31) + rows[:, i])
    return key.view(np.int64)


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of hashes falls on them.

    Two sets' sketches differ in at most as many bits as the sets have differing members, so a
    pair whose sketches differ in more than a similarity allows can't have it.
    """
    odd = np.bincount((hashes & np.uint64(64 * SKETCH - 1)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def digests(docs: DataFrame, size: int) -> DataFrame:
    """Describe (id, text) rows: (id, n, low, high, bands, sketch).

    These are the set's size, two checksums, its bucket keys and its parity sketch.
    """
    def run(parts):
        for keys, texts in parts:
            sets = [shingle_set(t, size) for t in texts]
            sums = np.array([(s.sum(), mix(s).sum()) for s in sets], np.uint64).view(np.int64)
            yield keys, [len(s) for s in sets], sums[:, 0], sums[:, 1], [band_keys(s) if len(s) else [] for s in sets], list(map(parity_sketch, sets))

    key = docs.schema[0].dataType.simpleString()
    return map_columns(docs, run, f"id {key}, n bigint, low bigint, high bigint, bands array<bigint>,"
                                  " sketch array<bigint>")


def confirm(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Keep the (a, b) pairs whose full shingle sets share at least ``percent`` of their union."""
    def sets(parts):
        for keys, texts in parts:
            yield keys, [shingle_set(t, size).tobytes() for t in texts]

    def compare(parts):
        for a, b, left, right in parts:
            near = []
            for x, y in zip(left, right):
                total = (len(x) + len(y)) // 8
                both = np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                near.append(100 * shared >= percent * (total - shared))
            pick = lambda column: [v for v, ok in zip(column, near) if ok]
            yield pick(a), pick(b)

    key = docs.schema[0].dataType.simpleString()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    known = settle(map_columns(docs.join(wanted, "id", "left_semi"), sets, f"id {key}, shingles binary"), "shingles")
    both = (pairs.join(known.toDF("a", "left"), "a").join(known.toDF("b", "right"), "b").select("a", "b", "left", "right"))
    return settle(map_columns(both, compare, f"a {key}, b {key}").distinct(), "near")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group (id, text) rows whose sets of ``size``-word shingles are similar: (id, n_shingles, component_id).

    Two documents are linked when the intersection of their sets has at least ``percent`` percent of
    the union's size; a component has all that links reach, and its id is its smallest.  A text of
    fewer words is one shingle.  Null texts and those without words link with nothing.  Rows that
    share an id are one document; rows with a null id are only linked with their exact copies.
    """
    docs = docs.toDF("id", "text")
    told = settle(digests(docs, size), "digests")
    same = ["n", "low", "high"]
    # Equal sets are one class, represented by its smallest id.
    classes = settle(told.where("n > 0").groupBy(*same).agg(
        F.min("id").alias("rep"), F.any_value(F.struct("bands", "sketch")).alias("d")).select(*same, "rep", "d.*"), "classes")
    buckets = classes.select("rep", F.explode("bands").alias("key"))
    crowded = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    shared = settle(buckets.join(crowded, "key"), "buckets")
    # The member with the most company is the first centre: in a family of copies that is the text they come from.
    company = shared.groupBy("rep").agg(F.sum("crowd").alias("company"))
    facts = company.join(classes, "rep").select("rep", "company", F.struct("rep", "n", "sketch").alias("doc"))
    members = settle(shared.join(facts, "rep").select("key", "company", "doc"), "members")

    def may_link(x: Column, y: Column) -> Column:
        differ = sum(F.bit_count(F.get(x["sketch"], i).bitwiseXOR(F.get(y["sketch"], i))) for i in range(SKETCH))
        differ = F.greatest(differ, F.abs(x["n"] - y["n"]))
        return differ * (100 + percent) <= (x["n"] + y["n"]) * (100 - percent)

    def candidates(found: DataFrame) -> DataFrame:
        return found.where(may_link(F.col("x"), F.col("y"))).select(
            F.least("x.rep", "y.rep").alias("a"), F.greatest("x.rep", "y.rep").alias("b")).distinct()

    centres = members.groupBy("key").agg(F.max_by("doc", F.struct("company", "doc.rep")).alias("y"))
    star = settle(candidates(members.join(centres, "key").where("doc.rep <> y.rep").select(F.col("doc").alias("x"), "y")), "star")
    links = confirm(star, docs, size, percent)
    # What no star has compared: in each bucket, all outside of its main component with all of other components.
    placed = members.join(components(links), F.col("doc.rep") == F.col("id"), "left").select(
        "key", "doc", F.coalesce("component", "doc.rep").alias("root"))
    split = placed.groupBy("key").agg(F.mode("root").alias("main"), F.min("root").alias("lo"), F.max("root").alias("hi"))
    apart = settle(placed.join(split.where("lo < hi").select("key", "main"), "key"), "apart")
    outside = apart.where("root <> main").select("key", F.col("doc").alias("x"), F.col("root").alias("other"))
    rest = candidates(apart.join(outside, "key").where("root <> other").select("x", F.col("doc").alias("y")))
    links = links.union(confirm(settle(rest.join(star, ["a", "b"], "left_anti"), "rest"), docs, size, percent))
    reached = components(links)
    grouped = told.join(classes.select(*same, "rep"), same, "left").join(reached.toDF("rep", "root"), "rep", "left")
    return grouped.select("id", F.col("n").alias("n_shingles"), F.coalesce("root", "rep", "id").alias("component_id"))


def keep_one(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (documents) without those that are near-duplicates of one with a smaller id.

    Of rows with the same id and text one stays, also where that id is null.  Other rows with a null id
    stay, and so do null and empty texts.
    """
    groups = near_duplicates(docs.select("doc_id", "text"))
    copies = groups.where("id <> component_id").select("id").distinct()
    kept = docs.join(copies, docs["doc_id"] == copies["id"], "left_anti")
    # Few ids repeat, so only their rows are shuffled with their texts.
    again = groups.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    same = docs["doc_id"].eqNullSafe(again["id"])
    return kept.join(again, same, "left_anti").unionAll(kept.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by 3-word shingles with a similarity of 0.85 or more, and keep one of each group."""
    groups = near_duplicates(documents(spark, folder).select("doc_id", "text"), size=3, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                         (F.col("id") == F.col("component_id")).alias("kept"))
