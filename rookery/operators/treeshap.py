"""Path-dependent tree SHAP (Lundberg et al. 2018) for the boosted-tree model.

For one tree, the expected output given a feature subset S weights every leaf
by the cover fractions of the splits on its path whose feature is not in S.
Each leaf's term is therefore a product over the distinct features of its
path: ``o_j`` when j is in S (1 if the row follows the path at every split on
j, else 0) and ``z_j`` otherwise (the product of the cover fractions).  The
Shapley values of a product game have a closed form, and because every
``o_j`` is 0 or 1 a leaf has at most ``2 ** depth`` distinct cases: a table per
leaf, looked up with each row's agree/disagree pattern, gives all rows'
values at once.  Values are on the margin scale and, per row and class, sum
with the base value to the row's raw score.
"""

from __future__ import annotations

from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rookery.operators.boosting import NUM_CLASS, BoostedModel, Tree
from rookery.session import ship_package


def _leaf_paths(t: Tree):
    """(value, features, zero fractions, conditions) per leaf; conditions are (node, go_left) per feature."""
    out = []

    def walk(i, feats):
        if t.feature[i] < 0:
            names = list(feats)
            z = np.array([feats[f][0] for f in names])
            conds = [feats[f][1] for f in names]
            out.append((t.value[i], names, z, conds))
            return
        f = int(t.feature[i])
        for child, left in ((2 * i + 1, True), (2 * i + 2, False)):
            ratio = t.cover[child] / t.cover[i] if t.cover[i] > 0 else 0.0
            nxt = {k: (v[0], list(v[1])) for k, v in feats.items()}
            z_old, c_old = nxt.get(f, (1.0, []))
            nxt[f] = (z_old * ratio, c_old + [(i, left)])
            walk(child, nxt)

    walk(0, {})
    return out


def _leaf_table(z: np.ndarray) -> np.ndarray:
    """Shapley values (patterns, features) of the product game for every 0/1 pattern of ``o``."""
    d = len(z)
    if d == 0:
        return np.zeros((1, 0))
    patterns = 2 ** d
    o = ((np.arange(patterns)[:, None] >> np.arange(d)[None, :]) & 1).astype(np.float64)
    w = np.array([factorial(k) * factorial(d - k - 1) / factorial(d) for k in range(d)])
    out = np.zeros((patterns, d))
    for i in range(d):
        poly = np.zeros((patterns, d))
        poly[:, 0] = 1.0
        for j in range(d):
            if j == i:
                continue
            nxt = poly * z[j]
            nxt[:, 1:] += poly[:, :-1] * o[:, j:j + 1]
            poly = nxt
        out[:, i] = (o[:, i] - z[i]) * (poly @ w)
    return out


def tree_expectation(t: Tree) -> float:
    leaves = np.flatnonzero(t.exists & (t.feature < 0))
    if t.cover[0] <= 0:
        return float(t.value[0])
    return float(np.sum(t.value[leaves] * t.cover[leaves] / t.cover[0]))


def tree_shap(t: Tree, x: np.ndarray, paths=None) -> np.ndarray:
    """SHAP values (rows, features) of one tree for raw feature rows ``x``."""
    n, n_feat = x.shape
    phi = np.zeros((n, n_feat))
    internal = np.flatnonzero(t.exists & (t.feature >= 0))
    go_left = {}
    for i in internal:
        v = x[:, t.feature[i]]
        go_left[i] = np.where(np.isnan(v), t.default_left[i], v < t.threshold[i])
    for value, feats, z, conds in (paths if paths is not None else _leaf_paths(t)):
        if not feats:
            continue
        pattern = np.zeros(n, dtype=np.int64)
        for j, cs in enumerate(conds):
            ok = np.ones(n, bool)
            for node, left in cs:
                ok &= go_left[node] if left else ~go_left[node]
            pattern |= ok.astype(np.int64) << j
        table = _leaf_table(z) * value
        phi[:, feats] += table[pattern]
    return phi


def shap_arrays(model: BoostedModel, x: np.ndarray):
    """(shap (rows, 3, features), base (3,), margin (rows, 3)) for raw feature rows."""
    n, n_feat = x.shape
    phi = np.zeros((n, NUM_CLASS, n_feat))
    base = np.full(NUM_CLASS, model.params.base_score)
    for round_trees in model.trees:
        for k, t in enumerate(round_trees):
            phi[:, k, :] += tree_shap(t, x)
            base[k] += tree_expectation(t)
    return phi, base, model.margins(x)


def shap_values(model: BoostedModel, df: DataFrame, id_col: str = "game_id",
                features_col: str = "features") -> DataFrame:
    """One row per input row, class and feature: shap, base_value and the row's margin."""
    spark = df.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(model)
    names = list(model.feature_names)
    n_feat = len(names)
    id_type = df.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("class", T.IntegerType()),
                           T.StructField("feature", T.StringType()), T.StructField("shap", T.DoubleType()),
                           T.StructField("base_value", T.DoubleType()), T.StructField("margin", T.DoubleType())])

    def run(batches):
        m = bc.value
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            x = batch.column(features_col).values.to_numpy(zero_copy_only=False).reshape(n, n_feat).astype(float)
            ids = batch.column(id_col).to_numpy(zero_copy_only=False)
            phi, base, margin = shap_arrays(m, x)
            reps = NUM_CLASS * n_feat
            cls = np.tile(np.repeat(np.arange(NUM_CLASS, dtype=np.int32), n_feat), n)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(ids, reps)), pa.array(cls),
                pa.array(np.tile(np.array(names, dtype=object), NUM_CLASS * n)),
                pa.array(phi.reshape(-1)), pa.array(base[cls]),
                pa.array(np.repeat(margin, n_feat, axis=1).reshape(-1))],
                names=[id_col, "class", "feature", "shap", "base_value", "margin"])

    # Explaining a row costs far more than moving it.
    rows = df.select(id_col, features_col).repartition(spark.sparkContext.defaultParallelism)
    return rows.mapInArrow(run, schema)
