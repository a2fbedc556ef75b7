"""Three-class gradient-boosted trees (softmax objective) trained on Spark.

The method is histogram boosting (Friedman 2001; Chen and Guestrin 2016):

* Every feature is cut at quantiles of all rows.  They come from counts of values
  in narrow logarithmic ranges, which add up to the same table in any order.  Rows
  are binned once and packed into binary blocks, with a separate bin for missing
  values (NaN) whose direction every split learns.
* Trees grow level by level.  For one level of one round, every task turns its
  rows into gradient and hessian histograms for open nodes of the three
  class trees, and their sum decides the splits.  Of two sibling nodes only the lighter
  one is counted; the other is what their parent has beyond it.  The driver never sees rows, only
  histograms whose size is set by the parameters.
* Gradients are computed once a round and kept with the sampled rows for all of its levels.
* Gradients are rounded to multiples of a power of two so small that they are
  precise and so large that every sum is exact in double precision.  A model is
  therefore the same to the last bit however its rows are spread over tasks.
* Rows that fit one partition need no job for each level: their task grows all trees.
  More rows are spread over tasks of one barrier stage.  Each keeps its rows, and all add up their
  histograms through small files in the shared work folder, so that every task decides the same splits.
  Only where tasks can't open that folder, or can't hold their rows, is each level a Spark job.
* Row subsampling uses a hash of a stable row id, and column sampling per tree a
  seeded generator.
* Several models (different settings, weights or feature subsets) can be trained
  together: every pass over the rows serves all of them.

Row weights, L1/L2 regularisation, ``gamma`` (a node is expanded only when its
loss reduction reaches it), ``min_child_weight``,
subsampling and column sampling follow the usual boosted-tree definitions.
"""

from __future__ import annotations

import json
import math
import os
import time
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookery.session import checkpoint_root, discard, local_path, ship_package, tasks_at_once, work_folder

NUM_CLASS = 3
SPLIT_EPS = 1e-6
# Rounds between checkpoints of the margins.
REFRESH_ROUNDS = 32
# Tasks whose histograms the driver adds up by itself; those of more tasks are first added in a stage of their own.
DIRECT_SUMS = 32
# Training rows of one partition.
PARTITION_ROWS = 250_000
# Training rows, counted once for each model, that a task of the barrier stage may hold (about 250 bytes each).
HELD_ROWS = 3_000_000
# Seconds between two looks for another task's file.
POLL_SECONDS = 0.0005
# Rows of one binary block.
BLOCK_ROWS = 50_000
# Ratio between the ends of a range of values that the quantile counts don't tell apart.
VALUE_RATIO = 1.002
# Rows that a model fitted in one task learns from at most.
MAX_ROWS = 200_000


@dataclass(frozen=True)
class BoostParams:
    n_estimators: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    min_child_weight: float = 1.0
    gamma: float = 0.0
    reg_alpha: float = 0.0
    reg_lambda: float = 1.0
    max_bin: int = 64
    seed: int = 42
    base_score: float = 0.5
    tree_method: str = "hist"

    def with_(self, **kw) -> "BoostParams":
        return replace(self, **kw)


@dataclass
class TrainSpec:
    """One model to train: its settings, feature subset (indices) and whether rows are weighted."""
    params: BoostParams
    features: list[int] | None = None
    weighted: bool = False


@dataclass
class Tree:
    """A heap-ordered binary tree: node i has children 2i+1 and 2i+2."""
    feature: np.ndarray      # int32, -1 for a leaf or an absent node
    split_bin: np.ndarray    # int32, rows with bin <= split_bin go left
    threshold: np.ndarray    # float64, rows with value < threshold go left
    default_left: np.ndarray  # bool, where missing values go
    value: np.ndarray        # float64, leaf output (learning rate applied)
    cover: np.ndarray        # float64, hessian sum of the training rows at the node
    exists: np.ndarray       # bool

    @staticmethod
    def empty(depth: int) -> "Tree":
        n = 2 ** (depth + 1) - 1
        return Tree(np.full(n, -1, np.int32), np.zeros(n, np.int32), np.zeros(n), np.zeros(n, bool),
                    np.zeros(n), np.zeros(n), np.zeros(n, bool))


@dataclass
class BoostedModel:
    """A fitted model: trees[round][class], the features it reads and its category vocabulary."""
    params: BoostParams
    feature_names: list[str]
    trees: list[list[Tree]] = field(default_factory=list)
    vocabulary: list[str] = field(default_factory=list)

    # ---- scoring -----------------------------------------------------------------
    def margins(self, x: np.ndarray) -> np.ndarray:
        """Raw scores (n, 3) for raw feature values ``x`` (n, features), NaN as missing."""
        out = np.full((x.shape[0], NUM_CLASS), self.params.base_score, dtype=np.float64)
        columns = np.ascontiguousarray(x.T)
        missing = np.isnan(columns)
        missing = missing if missing.any() else None
        for round_trees in self.trees:
            for k, tree in enumerate(round_trees):
                out[:, k] += predict_tree_raw(tree, columns, missing)
        return out

    def predict_proba(self, x: np.ndarray) -> np.ndarray:
        return softmax(self.margins(x))

    # ---- persistence ---------------------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        """Nodes as a Parquet table plus JSON metadata; no pickled objects."""
        rows = []
        for r, round_trees in enumerate(self.trees):
            for k, t in enumerate(round_trees):
                for i in np.flatnonzero(t.exists):
                    rows.append((r, k, int(i), int(t.feature[i]), int(t.split_bin[i]), float(t.threshold[i]),
                                 bool(t.default_left[i]), float(t.value[i]), float(t.cover[i])))
        schema = ("round int, class int, node int, feature int, split_bin int, threshold double, "
                  "default_left boolean, value double, cover double")
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(f"{path}/nodes")
        meta = {"params": asdict(self.params), "feature_names": self.feature_names,
                "vocabulary": self.vocabulary, "rounds": len(self.trees)}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(f"{path}/metadata")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "BoostedModel":
        from rookery.session import path_exists
        if not path_exists(spark, f"{path}/metadata") or not path_exists(spark, f"{path}/nodes"):
            raise FileNotFoundError(f"no saved model at {path}")
        meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
        params = BoostParams(**meta["params"])
        model = BoostedModel(params, meta["feature_names"], vocabulary=meta["vocabulary"])
        nodes = spark.read.parquet(f"{path}/nodes").toPandas()
        model.trees = [[Tree.empty(params.max_depth) for _ in range(NUM_CLASS)] for _ in range(meta["rounds"])]
        for row in nodes.itertuples(index=False):
            t = model.trees[row.round][row[1]]
            i = row.node
            t.exists[i] = True
            t.feature[i] = row.feature
            t.split_bin[i] = row.split_bin
            t.threshold[i] = row.threshold
            t.default_left[i] = row.default_left
            t.value[i] = row.value
            t.cover[i] = row.cover
        return model


def softmax(m: np.ndarray) -> np.ndarray:
    z = m - m.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def predict_tree_raw(t: Tree, columns: np.ndarray, missing: np.ndarray | None) -> np.ndarray:
    """Leaf values of a tree for raw feature ``columns`` (features, rows) and where they are NaN (None: nowhere)."""
    n = columns.shape[1]
    row = np.arange(n)
    inner = t.feature >= 0
    at = np.where(inner, t.feature, 0).astype(np.int64) * n
    # A leaf leads to itself.
    left, right = (np.where(inner, 2 * np.arange(len(inner)) + side, np.arange(len(inner))) for side in (1, 2))
    node = np.zeros(n, np.int64)
    for _ in range(int(np.log2(len(inner) + 1)) - 1 if inner.any() else 0):
        cell = at.take(node) + row
        go_left = columns.take(cell) < t.threshold.take(node)
        if missing is not None:
            go_left |= missing.take(cell) & t.default_left.take(node)
        node = np.where(go_left, left.take(node), right.take(node))
    return t.value.take(node)


def tree_steps(t: Tree, depth: int, n_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """The feature that each node of the first ``depth`` levels reads and the node that each of its bins leads to.

    A node without a split leads to itself.
    """
    n = 2 ** depth - 1
    feature, node, value = t.feature[:n].astype(np.int64), np.arange(n), np.arange(n_bins)
    right = value > t.split_bin[:n, None]
    right[:, -1] = ~t.default_left[:n]
    return np.maximum(feature, 0), np.where((feature < 0)[:, None], node[:, None], 2 * node[:, None] + 1 + right)


def walk(steps: tuple[np.ndarray, np.ndarray], depth: int, bins: np.ndarray) -> np.ndarray:
    """The node that each of the binned rows (features, rows) reaches after ``depth`` steps from the root."""
    feature, child = steps
    n = bins.shape[1]
    if depth == 0:
        return np.zeros(n, np.int64)
    node = child[0].take(bins[feature[0]])
    at, flat, row, n_bins = feature * n, bins.ravel(), np.arange(n), child.shape[1]
    child = child.ravel()
    for _ in range(depth - 1):
        # Rows that stopped at a leaf of an upper level stay there.
        node = child.take(node * n_bins + flat.take(at.take(node) + row))
    return node


def _uniform_hash(rid: np.ndarray, salt: int) -> np.ndarray:
    """A uniform number in [0, 1) from a 64-bit row id and a salt (SplitMix64 finaliser)."""
    with np.errstate(over="ignore"):
        z = rid.astype(np.uint64) + np.uint64((salt * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    return (z >> np.uint64(11)).astype(np.float64) / float(1 << 53)


def _l1(g: np.ndarray, alpha: float) -> np.ndarray:
    return np.sign(g) * np.maximum(np.abs(g) - alpha, 0.0)


def _score(g, h, p: BoostParams):
    return _l1(g, p.reg_alpha) ** 2 / (h + p.reg_lambda)


def _weight(g, h, p: BoostParams):
    return -_l1(g, p.reg_alpha) / (h + p.reg_lambda)


# ---------------------------------------------------------------------------------------
# Binning and split search.
# ---------------------------------------------------------------------------------------

def quantile_cuts(df: DataFrame, features_col: str, n_feat: int, max_bin: int) -> list[np.ndarray]:
    """Cut points of each feature at quantiles of all rows, NaN ignored.

    Values are counted in ranges whose ends differ by ``VALUE_RATIO``; a range stands for its smallest value.
    """
    value = F.col("v")
    width = F.floor(F.log(F.abs(value)) / math.log(VALUE_RATIO))
    counts = (df.select(F.posexplode(features_col).alias("f", "v")).filter(value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf")))
              .groupBy("f", F.signum(value).alias("sign"), F.when(value != 0, width).alias("range"))
              .agg(F.min("v").alias("low"), F.count(F.lit(1)).alias("n")))
    found: list[list] = [[] for _ in range(n_feat)]
    for r in counts.orderBy("f", "low").collect():
        found[r.f].append((r.low, r.n))
    cuts = []
    for ranges in found:
        low, n = np.array([r[0] for r in ranges]), np.array([r[1] for r in ranges])
        reached = n.cumsum()
        places = np.searchsorted(reached, np.arange(1, max_bin) / max_bin * reached[-1]) if len(low) else []
        # A cut at the smallest value would leave its left side empty.
        cuts.append(np.unique(low[places][low[places] > low[0]]) if len(low) else low)
    return cuts


def bin_values(x: np.ndarray, cuts: list[np.ndarray], missing_bin: int) -> np.ndarray:
    """The bin of every value of ``x`` (rows, features)."""
    bins = np.full(x.shape, missing_bin, np.int32)
    for i, column in enumerate(x.T):
        known = ~np.isnan(column)
        bins[known, i] = np.searchsorted(cuts[i], column[known], side="right")
    return bins


def gradient_unit(rows: int, heaviest: float) -> float:
    """A power of two whose multiples add up exactly over all rows' gradients."""
    return 2.0 ** (math.ceil(math.log2(max(1, rows) * max(1.0, heaviest))) - 51)


def _best_splits(hist: np.ndarray, p: BoostParams, n_cut: np.ndarray):
    """Best split per node from histograms (2, nodes, feat, bins); the last bin holds missing values.

    Both directions for missing values are tried.  Returns per node: gain,
    feature, split bin, missing-goes-left, G, H, G_left, H_left.
    """
    g, h = hist[0], hist[1]
    miss_g, miss_h = g[:, :, -1], h[:, :, -1]
    cg = np.cumsum(g[:, :, :-1], axis=2)
    ch = np.cumsum(h[:, :, :-1], axis=2)
    G = cg[:, :, -1] + miss_g
    H = ch[:, :, -1] + miss_h
    Gn, Hn = G[:, 0], H[:, 0]
    parent = _score(Gn, Hn, p)[:, None, None]
    n_value_bins = cg.shape[2]
    usable = np.arange(n_value_bins)[None, :] < n_cut[:, None]
    gains, lefts = [], []
    for miss_left in (True, False):
        gl = cg + (miss_g[:, :, None] if miss_left else 0.0)
        hl = ch + (miss_h[:, :, None] if miss_left else 0.0)
        gr, hr = G[:, :, None] - gl, H[:, :, None] - hl
        gain = _score(gl, hl, p) + _score(gr, hr, p) - parent
        valid = (hl >= p.min_child_weight) & (hr >= p.min_child_weight) & usable[None, :, :]
        gains.append(np.where(valid, gain, -np.inf))
        lefts.append((gl, hl))
    stacked = np.stack(gains, axis=-1)  # nodes, feat, bins, 2
    n_nodes = stacked.shape[0]
    flat = stacked.reshape(n_nodes, -1)
    arg = flat.argmax(axis=1)
    rows = np.arange(n_nodes)
    gain = flat[rows, arg]
    f, b, d = np.unravel_index(arg, stacked.shape[1:])
    miss_left = d == 0
    gl = np.where(miss_left, lefts[0][0][rows, f, b], lefts[1][0][rows, f, b])
    hl = np.where(miss_left, lefts[0][1][rows, f, b], lefts[1][1][rows, f, b])
    return gain, f, b, miss_left, Gn, Hn, gl, hl


# ---------------------------------------------------------------------------------------
# Histograms of blocks of rows.
# ---------------------------------------------------------------------------------------

def bin_type(n_bins: int) -> type:
    return np.uint8 if n_bins <= 256 else np.uint16


def gradients(job: dict, unit: float, bins, margin, y, w, rid) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows that a model samples in this round: bins, and gradients and hessians of each class."""
    if job["subsample"] < 1.0:
        keep = np.flatnonzero(_uniform_hash(rid, job["sample_salt"]) < job["subsample"])
        bins, margin, y, w = bins.take(keep, axis=1), margin.take(keep, axis=1), y.take(keep), w.take(keep)
    e = np.exp(margin - margin.max(axis=0))
    p = e / e.sum(axis=0)
    # Whole multiples of the unit, whose sums are exact in any order.
    scale = (w if job["weighted"] else np.ones(len(y))) / unit
    h = np.maximum(np.rint(2.0 * p * (1.0 - p) * scale), 1.0) * unit
    p[y, np.arange(len(y))] -= 1.0
    return bins, np.rint(p * scale) * unit, h


def node_histograms(wanted: list[tuple], n_bins: int, bins, g, h) -> list[np.ndarray]:
    """For each class the sums (2, nodes, features, bins) of gradients and hessians over the rows of the wanted nodes."""
    out = []
    for k, (steps, depth, slot, nodes, columns) in enumerate(wanted):
        sums = np.zeros((2, nodes, len(columns), n_bins))
        out.append(sums)
        if nodes == 0:
            continue
        place = slot.take(walk(steps, depth, bins))
        rows = np.flatnonzero(place >= 0)
        first, gk, hk = place.take(rows) * n_bins, g[k].take(rows), h[k].take(rows)
        for i, f in enumerate(columns):
            cell = first + bins[f].take(rows)
            sums[0, :, i] = np.bincount(cell, gk, nodes * n_bins).reshape(nodes, n_bins)
            sums[1, :, i] = np.bincount(cell, hk, nodes * n_bins).reshape(nodes, n_bins)
    return out


def _merge(one: list, other: list) -> list:
    """The sum of two blocks' histograms of every model."""
    return [[a + b for a, b in zip(x, y)] for x, y in zip(one, other)]


def add_trees(trees: list[tuple] | None, margin: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """The margins (classes, rows) after a round's trees."""
    if trees is None:
        return margin
    return np.stack([m + value.take(walk(steps, depth, bins)) for m, (steps, depth, value) in zip(margin, trees)])


# ---------------------------------------------------------------------------------------
# The trainer: split decisions from summed histograms, identical wherever it runs.
# ---------------------------------------------------------------------------------------

class Trainer:
    """Level-wise growth of every job's trees from summed histograms."""

    def __init__(self, specs: list[TrainSpec], cuts: list[np.ndarray], n_bins: int, unit: float, feature_names, vocabulary):
        self.specs = specs
        self.unit = unit
        self.cuts = cuts
        self.n_cut = np.array([len(c) for c in cuts])
        self.n_feat = len(cuts)
        self.n_bins = n_bins
        self.models = [BoostedModel(s.params, list(feature_names), vocabulary=list(vocabulary or []))
                       for s in specs]
        self.jobs = [{"weighted": s.weighted, "subsample": s.params.subsample, "sample_salt": 0} for s in specs]
        self.rounds = max(s.params.n_estimators for s in specs)
        self.level = 0

    def begin_round(self, rnd: int) -> list[dict | None]:
        """Start a round's trees; returns how each model weights and samples rows (None for finished models)."""
        self.level = 0
        self.trees: list = []
        self.grown: list = []
        for job, s in zip(self.jobs, self.specs):
            p = s.params
            if rnd >= p.n_estimators:
                self.trees.append(None)
                self.grown.append([])
                continue
            job["sample_salt"] = (p.seed + 1) * 1_000_003 + rnd
            rng = np.random.default_rng([p.seed, rnd])
            cand = np.unique(s.features) if s.features is not None else np.arange(self.n_feat)
            k = max(1, int(round(p.colsample_bytree * len(cand))))
            self.trees.append([Tree.empty(p.max_depth) for _ in range(NUM_CLASS)])
            # Per class: its features, the nodes to count, their heavier siblings (none at the root) and their parents' sums.
            self.grown.append([{"columns": np.sort(rng.choice(cand, size=k, replace=False)) if k < len(cand) else cand,
                                "count": np.zeros(int(p.max_depth > 0), np.int64), "rest": np.zeros(0, np.int64), "parents": None}
                               for _ in range(NUM_CLASS)])
            for t in self.trees[-1]:
                t.exists[0] = True
        return [dict(job) if trees else None for job, trees in zip(self.jobs, self.trees)]

    def request(self) -> list[list[tuple]] | None:
        """What ``node_histograms`` needs for each model's next level, or None when the round is grown."""
        if not any(len(c["count"]) for classes in self.grown for c in classes):
            return None
        out = []
        for trees, classes in zip(self.trees, self.grown):
            wanted = []
            for t, c in zip(trees or [], classes):
                slot = np.full(2 ** (self.level + 1) - 1, -1)
                slot[c["count"]] = np.arange(len(c["count"]))
                steps = tree_steps(t, self.level, self.n_bins) if len(c["count"]) else None
                wanted.append((steps, self.level, slot, len(c["count"]), c["columns"]))
            out.append(wanted)
        return out

    def apply(self, found: list[list[np.ndarray]]) -> None:
        """Choose this level's splits from summed histograms."""
        for s, trees, classes, sums in zip(self.specs, self.trees, self.grown, found):
            for t, c, hist in zip(trees or [], classes, sums):
                if len(c["count"]):
                    self._split(s.params, t, c, hist)
        self.level += 1

    def _split(self, p: BoostParams, t: Tree, c: dict, hist: np.ndarray) -> None:
        nodes = c["count"]
        if c["parents"] is not None:
            # Sums are exact, so a difference is what counting the sibling would give.
            hist = np.concatenate([hist, c["parents"] - hist], axis=1)
            nodes = np.concatenate([nodes, c["rest"]])
            # A node lighter than two minimal children can never split.
            heavy = np.flatnonzero(t.cover[nodes] >= 2 * p.min_child_weight)
            hist, nodes = hist[:, heavy], nodes[heavy]
        c["count"] = c["rest"] = np.zeros(0, np.int64)
        if not len(nodes):
            return
        gain, f, b, miss_left, Gn, Hn, gl, hl = _best_splits(hist, p, self.n_cut[c["columns"]])
        f = c["columns"][f]
        if self.level == 0:
            t.cover[0] = Hn[0]
            t.value[0] = _weight(Gn[0], Hn[0], p) * p.learning_rate
        # A node is expanded only when its loss reduction reaches gamma.
        split = np.flatnonzero(np.isfinite(gain) & (gain > SPLIT_EPS) & (gain >= p.gamma))
        i, f, b = nodes[split], f[split], b[split]
        t.feature[i], t.split_bin[i], t.default_left[i] = f, b, miss_left[split]
        t.threshold[i] = [self.cuts[x][y] for x, y in zip(f, b)]
        left, right = 2 * i + 1, 2 * i + 2
        for child, g, h in ((left, gl[split], hl[split]), (right, (Gn - gl)[split], (Hn - hl)[split])):
            t.exists[child] = True
            t.cover[child] = h
            t.value[child] = _weight(g, h, p) * p.learning_rate
        if self.level + 1 < p.max_depth:
            grows = np.maximum(t.cover[left], t.cover[right]) >= 2 * p.min_child_weight
            lighter = t.cover[left] <= t.cover[right]
            c["count"], c["rest"] = np.where(lighter, left, right)[grows], np.where(lighter, right, left)[grows]
            c["parents"] = hist[:, split[grows]]

    def end_round(self) -> list[list[tuple] | None]:
        """Store this round's trees; returns for each model what ``add_trees`` needs (None for finished models)."""
        out = []
        for model, trees in zip(self.models, self.trees):
            if trees:
                model.trees.append(trees)
            depth = model.params.max_depth
            out.append([(tree_steps(t, depth, self.n_bins), depth, t.value) for t in trees] if trees else None)
        return out


def partition_count(rows: int, cores: int) -> int:
    """Partitions of the training rows: one if they fit it, otherwise as many as keep all cores equally busy.

    Every level waits for its slowest task, so one partition more than there are cores would double its time.
    """
    needed = max(1, -(-rows // PARTITION_ROWS))
    if needed == 1:
        return 1
    return -(-needed // cores) * cores if needed > cores else max(needed, min(cores, -(-rows // BLOCK_ROWS)))


def fit_many(df: DataFrame, specs: list[TrainSpec], feature_names: list[str], features_col: str = "features",
             label_col: str = "target", weight_col: str | None = None, id_cols: list[str] | None = None,
             vocabulary: list[str] | None = None) -> list[BoostedModel]:
    """Train several models on all rows of ``df``.

    Binned rows are packed into blocks.  If they are one partition, each model is grown by a task of its own.  Otherwise
    the tasks of one barrier stage grow all models together, each from its share of the rows; if they can't hold
    or exchange what they need, one Spark job per tree level adds up the histograms.  All ways give the same models.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    n_bins = max(s.params.max_bin for s in specs) + 2  # value bins, then the missing-value bin
    weight = F.col(weight_col).cast("double") if weight_col else F.lit(1.0)
    rows, heaviest = df.agg(F.count(F.lit(1)), F.max(weight)).first()
    cuts = quantile_cuts(df, features_col, len(feature_names), n_bins - 2)
    parts = partition_count(rows, spark.sparkContext.defaultParallelism)

    def pack(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                bins = bin_values(feature_matrix(part.column("x"), len(cuts)), cuts, n_bins - 1).astype(bin_type(n_bins))
                columns = [bins, *(part.column(c).to_numpy() for c in ("label", "weight", "rid"))]
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], names=["bins", "label", "weight", "rid"])

    def unpack(part):
        held = [(np.frombuffer(r.bins, bin_type(n_bins)).reshape(-1, len(cuts)), np.frombuffer(r.label, np.int64), np.frombuffer(r.weight),
                 np.frombuffer(r.rid, np.int64)) for r in part]
        if held:
            bins, *rest = map(np.concatenate, zip(*held))
            yield from cut_blocks(bins.T, *rest)

    path = work_folder(spark, "training-rows")
    rid = F.xxhash64(*[F.col(c) for c in id_cols or [features_col]])
    plain = df.select(F.col(features_col).alias("x"), F.col(label_col).cast("long").alias("label"), weight.alias("weight"), rid.alias("rid"))
    packed = lambda n: plain.repartition(n).mapInArrow(pack, "bins binary, label binary, weight binary, rid binary")
    unit = gradient_unit(rows, heaviest or 1.0)
    tasks, folder = min(parts, tasks_at_once(spark), DIRECT_SUMS), local_path(spark, path)
    held_models = tasks * HELD_ROWS // max(1, rows)
    if parts > 1 and tasks > 1 and folder and held_models:
        def grow_share(part):
            context = BarrierTaskContext.get()
            # If the stage is repeated, its tasks must not read files of the attempt before.
            place = f"{folder}/{context.allGather(uuid.uuid4().hex)[0]}"
            os.makedirs(place, exist_ok=True)
            held = list(unpack(part)) or cut_blocks(np.zeros((len(cuts), 0), bin_type(n_bins)), *(np.zeros(0, t) for t in (np.int64, float, np.int64)))
            total = sum_over_tasks(place, context.partitionId(), tasks)
            models = [model for at in range(0, len(specs), held_models)
                      for model in fit_local(specs[at:at + held_models], cuts, n_bins, unit, feature_names, vocabulary, held, total)]
            return models if context.partitionId() == 0 else []

        models = packed(tasks).rdd.barrier().mapPartitions(grow_share).collect()
        discard(spark, path)
        return models

    packed(parts).write.parquet(path)
    blocks = spark.read.parquet(path).rdd.coalesce(parts).mapPartitions(unpack)
    if parts == 1:
        def grow(spec):
            def run(part):
                held = list(part)
                return fit_local([spec], cuts, n_bins, unit, feature_names, vocabulary, held) if held else []
            return run

        models = spark.sparkContext.union([blocks.mapPartitions(grow(s)) for s in specs]).collect()
        discard(spark, path)
        return models or Trainer(specs, cuts, n_bins, unit, feature_names, vocabulary).models

    trainer = Trainer(specs, cuts, n_bins, unit, feature_names, vocabulary)
    bases = [float(s.params.base_score) for s in specs]
    state = blocks.map(lambda b: (b[0], [np.full((NUM_CLASS, len(b[1])), base) for base in bases], *b[1:]))
    # Blocks are bytes already: packing them again would cost time at every level.
    state = state.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    for rnd in range(trainer.rounds):
        sampling = trainer.begin_round(rnd)
        sampled = state.map(lambda b, sampling=sampling: [
            gradients(job, unit, b[0], margin, *b[2:]) if job else None for job, margin in zip(sampling, b[1])]).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        while (request := trainer.request()) is not None:
            sums = sampled.map(lambda models, request=request: [node_histograms(wanted, n_bins, *rows) if wanted else []
                                                                for wanted, rows in zip(request, models)])
            trainer.apply(sums.treeReduce(_merge, depth=1 if parts <= DIRECT_SUMS else 2))
        grown = trainer.end_round()
        fresh = state.map(lambda b, grown=grown: (b[0], [add_trees(trees, margin, b[0]) for trees, margin in zip(grown, b[1])], *b[2:]))
        fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        sampled.unpersist()
        if rnd:
            before.unpersist()
        before, state = state, fresh
        if (rnd + 1) % REFRESH_ROUNDS == 0:
            state.checkpoint()
    state.unpersist()
    before.unpersist()
    discard(spark, path)
    return trainer.models


def feature_matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of feature vectors as (rows, features), with NaN for null."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), width)


def cut_blocks(bins: np.ndarray, *rest: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Rows (bins as (features, rows), then label, weight and row id) in blocks of ``BLOCK_ROWS``."""
    return [(np.ascontiguousarray(bins[:, at:at + BLOCK_ROWS]), *(c[at:at + BLOCK_ROWS] for c in rest))
            for at in range(0, max(1, bins.shape[1]), BLOCK_ROWS)]


def sum_over_tasks(folder: str, task: int, tasks: int) -> Callable[[list], list]:
    """A function that adds up the histograms of every model over all tasks of a barrier stage.

    All tasks call it equally often with arrays of equal shapes.  They leave them as files in ``folder``.  A task that
    has all files of a call knows that its own file of the call before was read by all, and deletes that.
    """
    calls = count()

    def total(sums: list) -> list:
        call, arrays = next(calls), [a for model in sums for a in model]
        own = np.concatenate([a.ravel() for a in arrays])
        own.tofile(f"{folder}/{task}.part")
        os.replace(f"{folder}/{task}.part", f"{folder}/{call}-{task}")
        whole = own.copy()
        for other in range(tasks):
            if other != task:
                whole += wait_for(f"{folder}/{call}-{other}", len(own))
        if call:
            os.remove(f"{folder}/{call - 1}-{task}")
        pieces = iter(np.split(whole, np.cumsum([a.size for a in arrays])[:-1]))
        return [[next(pieces).reshape(a.shape) for a in model] for model in sums]

    return total


def wait_for(path: str, size: int) -> np.ndarray:
    """The numbers in another task's file, once it is there in full.  Spark ends the wait if that task fails."""
    while True:
        try:
            found = np.fromfile(path)
            if len(found) == size:
                return found
        except FileNotFoundError:
            pass
        time.sleep(POLL_SECONDS)


def fit_local(specs: list[TrainSpec], cuts: list[np.ndarray], n_bins: int, unit: float, feature_names: list[str], vocabulary: list[str] | None,
              blocks: list[tuple[np.ndarray, ...]], total: Callable[[list], list] = lambda sums: sums) -> list[BoostedModel]:
    """Grow models from blocks of binned rows (bins, label, weight, row id) in this process.

    ``total`` adds the histograms of processes that hold other rows.
    """
    trainer = Trainer(specs, cuts, n_bins, unit, feature_names, vocabulary)
    margins = [[np.full((NUM_CLASS, len(b[1])), float(s.params.base_score)) for s in specs] for b in blocks]
    for rnd in range(trainer.rounds):
        sampling = trainer.begin_round(rnd)
        sampled = [[gradients(job, unit, b[0], m, *b[1:]) if job else None for job, m in zip(sampling, each)] for b, each in zip(blocks, margins)]
        while (request := trainer.request()) is not None:
            trainer.apply(total(reduce(_merge, ([node_histograms(wanted, n_bins, *rows) if wanted else [] for wanted, rows in zip(request, models)]
                                                for models in sampled))))
        grown = trainer.end_round()
        margins = [[add_trees(trees, m, b[0]) for trees, m in zip(grown, each)] for b, each in zip(blocks, margins)]
    return trainer.models


def fit_each(df: DataFrame, specs: list[TrainSpec], feature_names: list[str], features_col: str = "features",
             label_col: str = "target", weight_col: str | None = None, id_cols: list[str] | None = None,
             vocabulary: list[str] | None = None, max_rows: int = MAX_ROWS) -> list[BoostedModel]:
    """Train each model in a Spark task of its own, on at most ``max_rows`` rows.

    Of more rows, those with the smallest hash of ``id_cols`` are taken.  The binned sample
    goes to every task, and a model doesn't depend on how the input is partitioned.
    """
    import pickle
    spark = df.sparkSession
    ship_package(spark)
    n_bins = max(s.params.max_bin for s in specs) + 2
    rid = F.xxhash64(*[F.col(c) for c in id_cols or [features_col]])
    names = [features_col, label_col] + ([weight_col] if weight_col else [])
    rows = df.select(rid.alias("rid"), *names).orderBy("rid", *names).limit(max_rows).toPandas()
    x = np.array(rows[features_col].tolist(), float).reshape(len(rows), len(feature_names))
    cuts = []
    for column in x.T:
        known = column[~np.isnan(column)]
        found = np.unique(np.quantile(known, np.arange(1, n_bins - 2) / (n_bins - 2), method="lower")) if len(known) else known
        cuts.append(found[found > known.min()] if len(known) else found)
    weights = rows[weight_col].to_numpy(float) if weight_col else np.ones(len(rows))
    unit = gradient_unit(len(rows), weights.max(initial=1.0))
    data = bin_values(x, cuts, n_bins - 1).T.astype(bin_type(n_bins)), rows[label_col].to_numpy(np.int64), weights, rows["rid"].to_numpy(np.int64)
    shared = spark.sparkContext.broadcast(data)

    def run(batches):
        for batch in batches:
            for at in batch.column("id").to_pylist():
                (model,) = fit_local([specs[at]], cuts, n_bins, unit, feature_names, vocabulary, cut_blocks(*shared.value))
                yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([pickle.dumps(model)])], names=["id", "model"])

    # One model a task, the costliest first.
    order = sorted(range(len(specs)), key=lambda i: -specs[i].params.n_estimators * specs[i].params.max_depth)
    tasks = spark.createDataFrame(spark.sparkContext.parallelize([(i,) for i in order], len(order)), "id bigint")
    fitted = {r.id: pickle.loads(r.model) for r in tasks.mapInArrow(run, "id bigint, model binary").collect()}
    shared.destroy()
    return [fitted[i] for i in range(len(specs))]


def fit(df: DataFrame, params: BoostParams, feature_names: list[str], **kw) -> BoostedModel:
    return fit_many(df, [TrainSpec(params)], feature_names, **kw)[0]


def predict(model: BoostedModel, df: DataFrame, features_col: str = "features",
            keep: list[str] | None = None) -> DataFrame:
    """Append p_white, p_black, p_draw and the arg-max prediction (ties to the smaller class).

    The model is broadcast once; each Arrow batch is scored with NumPy, so a
    row's output depends only on its own features.
    """
    spark = df.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(model)
    keep = keep if keep is not None else [c for c in df.columns if c != features_col]
    out_fields = [df.schema[c] for c in keep] + [T.StructField("p_white", T.DoubleType()),
                                                 T.StructField("p_black", T.DoubleType()),
                                                 T.StructField("p_draw", T.DoubleType()),
                                                 T.StructField("prediction", T.IntegerType())]
    n_feat = len(model.feature_names)

    def run(batches):
        m = bc.value
        for batch in batches:
            n = batch.num_rows
            x = batch.column(features_col).values.to_numpy(zero_copy_only=False).reshape(n, n_feat) \
                if n else np.zeros((0, n_feat))
            prob = m.predict_proba(x.astype(np.float64))
            pred = prob.argmax(axis=1).astype(np.int32)
            cols = [batch.column(c) for c in keep] + [pa.array(prob[:, 0]), pa.array(prob[:, 1]),
                                                      pa.array(prob[:, 2]), pa.array(pred)]
            yield pa.RecordBatch.from_arrays(cols, names=keep + ["p_white", "p_black", "p_draw", "prediction"])

    return df.select(*keep, features_col).mapInArrow(run, T.StructType(out_fields))
