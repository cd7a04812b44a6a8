"""Exact path-dependent tree Shapley values for MLlib tree models.

As in TreeSHAP (Lundberg, Erion and Lee, 2018) without background data, node covers
from training stand in for the feature distribution.  A leaf gives its value times a
product with one factor for each feature on its root path: whether the row follows
the path there, or the share of the cover that does where the feature is unknown.  The Shapley value of
a feature is the integral, over the share of known features, of the product of all other
factors.  This is a polynomial, which a Gauss-Legendre rule integrates exactly.  Rows that follow a path
at the same features get the same values, which are computed once.  Repeated splits on one feature merge
into a single path element with multiplied fractions.

Distribution: the model's node table (bounded by trees x 2^(depth+1) nodes) is
read from the saved model and shipped with the task closure.  Rows stream through
``mapInPandas`` in Arrow batches; few rows with many leaves are also dealt over tasks by leaves, whose values add up.

Margins: boosted models explain log-odds (``2 x tree weight x leaf value``, the
factor 2 from MLlib's logistic link), forests and trees the class-1 probability.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.operators.ranking import stored

# Leaves of a part, at least, and rows that a task explains with one part.
PART_LEAVES = 200
PART_ROWS = 2000


@dataclass
class PathElement:
    feature: int
    zero_fraction: float
    conditions: list  # (threshold, goes_left)


@dataclass
class LeafPath:
    value: float
    elements: list  # list[PathElement], one per distinct feature


def read_nodes(spark: SparkSession, model_path: str) -> pd.DataFrame:
    """The node table of a saved MLlib tree or ensemble: one row per node.

    Columns: tree, id, leaf prediction, class-1 share, cover, left, right, feature, threshold.
    """
    data = spark.read.parquet(f"{model_path}/data")
    if "treeID" in data.columns:
        nodes = data.select(F.col("treeID").alias("tree"), "nodeData.*")
    else:
        nodes = data.select(F.lit(0).alias("tree"), "*")
    stats = F.col("impurityStats")
    flat = nodes.select(
        "tree",
        "id",
        "prediction",
        F.aggregate(stats, F.lit(0.0), lambda a, x: a + x).alias("stat_sum"),
        F.get(stats, 0).alias("stat0"),
        F.get(stats, 1).alias("stat1"),
        F.col("leftChild").alias("left"),
        F.col("rightChild").alias("right"),
        F.col("split.featureIndex").alias("feature"),
        F.get(F.col("split.leftCategoriesOrThreshold"), 0).alias("threshold"),
    )
    # Bounded by the model's size, not by the data.
    return flat.toPandas()


def leaf_paths(nodes: pd.DataFrame, kind: str, tree_weights: list[float]) -> tuple[list[LeafPath], float]:
    """Leaf paths of every tree and the expected margin (the base value).

    ``kind`` is 'boosted' (regression trees, cover = weighted count), 'forest'
    (classification trees, cover = class weight total, value = class-1 share) or
    'ensemble' (the nodes of a ``TreeEnsemble``, whose leaf values just add up).
    """
    paths: list[LeafPath] = []
    base = 0.0
    n_trees = nodes["tree"].nunique()
    for tree, tnodes in nodes.groupby("tree"):
        by_id = {int(r.id): r for r in tnodes.itertuples(index=False)}
        weight = tree_weights[int(tree)] if tree_weights else 1.0

        def cover(r):
            if kind == "ensemble":
                return float(r.cover)
            return float(r.stat0) if kind == "boosted" else float(r.stat_sum)

        def value(r):
            if kind == "ensemble":
                return float(r.prediction)
            if kind == "boosted":
                return 2.0 * weight * float(r.prediction)
            share = float(r.stat1) / float(r.stat_sum) if r.stat_sum > 0 else 0.0
            return share / n_trees

        root = by_id[0] if 0 in by_id else by_id[min(by_id)]
        root_cover = cover(root)
        stack = [(root, [])]
        while stack:
            node, trail = stack.pop()
            if int(node.left) < 0:
                v = value(node)
                base += v * (cover(node) / root_cover if root_cover > 0 else 0.0)
                merged: dict[int, PathElement] = {}
                for feat, zf, thr, goes_left in trail:
                    el = merged.setdefault(feat, PathElement(feat, 1.0, []))
                    el.zero_fraction *= zf
                    el.conditions.append((thr, goes_left))
                paths.append(LeafPath(v, list(merged.values())))
                continue
            left, right = by_id[int(node.left)], by_id[int(node.right)]
            pc = cover(node)
            feat, thr = int(node.feature), float(node.threshold)
            zl = cover(left) / pc if pc > 0 else 0.0
            zr = cover(right) / pc if pc > 0 else 0.0
            stack.append((left, trail + [(feat, zl, thr, True)]))
            stack.append((right, trail + [(feat, zr, thr, False)]))
    return paths, base


def shap_values(x: np.ndarray, paths: list[LeafPath], n_features: int) -> np.ndarray:
    """Shapley values of every row (rows x features) for the given leaf paths."""
    columns = np.ascontiguousarray(x.T)
    phi = np.zeros((n_features, x.shape[0]))
    rules = {}
    for leaf in paths:
        els = leaf.elements
        if not els:
            continue
        size = len(els)
        follows = np.zeros(x.shape[0], np.int64)
        for i, e in enumerate(els):
            on = np.ones(x.shape[0], bool)
            for thr, goes_left in e.conditions:
                on &= (columns[e.feature] <= thr) if goes_left else (columns[e.feature] > thr)
            follows |= on.astype(np.int64) << i
        patterns, pattern = np.unique(follows, return_inverse=True)
        if size not in rules:
            at, weight = np.polynomial.legendre.leggauss(size // 2 + 1)
            rules[size] = (at + 1) / 2, weight / 2
        known, weight = rules[size]
        on = (patterns >> np.arange(size)[:, None] & 1).astype(float)
        off = np.array([e.zero_fraction for e in els])[:, None]
        factors = off[:, :, None] * (1 - known) + on[:, :, None] * known
        # The product of all factors but one is that of those before it and those after it.
        others = np.ones_like(factors)
        np.cumprod(factors[:-1], axis=0, out=others[1:])
        others[:-1] *= np.cumprod(factors[:0:-1], axis=0)[::-1]
        shares = (others @ weight) * (on - off) * leaf.value
        for e, share in zip(els, shares):
            phi[e.feature] += share[pattern]
    return phi.T


def explain_rows(
    rows: DataFrame, features: list[str], paths: list[LeafPath], base: float, key: str = "txn_id"
) -> DataFrame:
    """Long table ``(key, feature, value, shap, base)`` for every row and feature."""
    names = list(features)
    # The task carries this module's code (the path classes and the NumPy kernel), so
    # executors need only NumPy and pandas, not this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    rows = stored(rows.select(F.monotonically_increasing_id().alias("_row"), F.col(key).alias("_key"), *names))
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    # The more rows there are, the fewer copies of them are needed to keep all tasks busy.
    parts = max(1, min(tasks, len(paths) // PART_LEAVES, tasks * PART_ROWS // max(1, rows.count())))
    # A task unpacks only the leaves of its part.
    packed = [cloudpickle.dumps(paths[i::parts]) for i in range(parts)]

    def explain(batches):
        unpacked = {}
        for pdf in batches:
            for part, some in pdf.groupby("_part"):
                if part not in unpacked:
                    unpacked = {part: cloudpickle.loads(packed[part])}
                phi = shap_values(some[names].to_numpy(dtype=float), unpacked[part], len(names))
                yield pd.DataFrame({"_row": some["_row"].to_numpy(), "_part": part, "phi": list(phi)})

    dealt = rows.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    if parts > 1:
        dealt = dealt.repartitionByRange(parts, "_part")
    found = dealt.mapInPandas(explain, "_row long, _part int, phi array<double>")
    # Added in the order of the parts, so that reruns agree to the last digit.
    found = found.groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("_part", "phi"))).alias("_parts"))

    def total(i: int):
        return F.aggregate("_parts", F.lit(0.0), lambda sum_, part: sum_ + part["phi"][i])

    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"), total(i).alias("shap")) for i, f in enumerate(names)]
    return rows.join(found, "_row").select(F.col("_key").alias(key), F.explode(F.array(*entries)).alias("e")).select(
        key, "e.feature", "e.value", "e.shap", F.lit(base).alias("base")
    )


def linear_shap(rows: DataFrame, features: list[str], coefficients: list[float], intercept: float, means: list[float], key: str = "txn_id") -> DataFrame:
    """Exact Shapley values of a linear margin with independent features: w_i (x_i - mean_i)."""
    base = float(intercept + sum(w * m for w, m in zip(coefficients, means)))
    entries = [
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f).alias("value"),
            (F.lit(float(w)) * (F.col(f) - F.lit(float(m)))).alias("shap"),
        )
        for f, w, m in zip(features, coefficients, means)
    ]
    return rows.select(key, F.explode(F.array(*entries)).alias("e")).select(
        key, "e.feature", "e.value", "e.shap", F.lit(base).alias("base")
    )
