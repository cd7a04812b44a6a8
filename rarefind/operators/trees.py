"""Boosted trees and random forests that learn from histograms of binned features.

Every feature is cut at quantiles into bins of one byte, and the rows become blocks of bytes that stay cached on
the executors.  A tree grows level by level: tasks sum what the split criterion needs per node, feature and bin, and the
best splits are read off these sums, whose size depends on the trees and not on the rows.

* ``BoostedTrees`` takes second-order steps on the logistic loss.  Of two sibling nodes only the one with fewer rows is
  summed; the other is what the parent has more.
* ``RandomForest`` grows all trees side by side.  Their sums are shuffled by tree, so that splits are found on the executors.

``TreeEnsemble`` is the fitted model of both.  Its output is the sum of one leaf value for each tree.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.operators.ranking import stored

# Rows of a block, and rows that one task takes at least.
BLOCK_ROWS = 16_384
TASK_ROWS = 20_000
# Rounds of boosting after which the rows' margins are stored anew. In between, each pass adds the leaf values of the
# newest trees to the rows that it sums, which costs less than writing every block in every round.
STORED_ROUNDS = 5
# Rounds after which margins are computed from all trees, not from the margins before; a multiple of the rounds above.
CHAINED_ROUNDS = 50
# Rows that are sorted at once to find the bounds of the bins, and values kept of them.
SUMMARY_ROWS = 65_536
SUMMARY_VALUES = 512
NODE_COLUMNS = "tree int, id int, prediction double, cover double, gain double, left int, right int, feature int, threshold double"


def _by_value() -> None:
    """Let tasks carry this module's code, so that executors need only NumPy, pandas and Arrow."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TreeEnsemble(Model, MLWritable, MLReadable):
    """Fitted trees; ``link`` says whether their summed leaf values are log-odds (``logit``) or a ``probability``."""

    def __init__(self, nodes: pd.DataFrame, link: str, n_features: int):
        super().__init__()
        self.nodes, self.link, self.n_features = nodes, link, n_features

    def getProbabilityCol(self) -> str:
        return "probability"

    @property
    def featureImportances(self) -> DenseVector:
        """Share of each feature in the gain of all splits; every tree of a forest counts the same."""
        splits = self.nodes[self.nodes["left"] >= 0]
        gain = splits["gain"]
        if self.link == "probability":
            gain = gain / splits.groupby("tree")["gain"].transform("sum")
        total = np.bincount(splits["feature"], gain, self.n_features)
        return DenseVector(total / total.sum() if total.sum() > 0 else total)

    def margin(self, features: str = "features"):
        """The summed leaf values of every row, as a column."""
        _by_value()
        nodes = self.nodes.sort_values(["tree", "id"])
        first = np.flatnonzero(nodes["id"].to_numpy() == 0)
        start = np.repeat(first, np.diff(np.append(first, len(nodes))))
        leaf = nodes["left"].to_numpy() < 0
        here = np.arange(len(nodes))
        # A leaf leads to itself, so that rows may go on until the deepest leaf is reached.
        children = np.column_stack([np.where(leaf, here, start + nodes[side]) for side in ("left", "right")]).astype(np.int32).ravel()
        feature = np.where(leaf, 0, nodes["feature"]).astype(np.int32)
        threshold, value = nodes["threshold"].to_numpy(float), nodes["prediction"].to_numpy(float)

        def total(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for rows in batches:
                result = np.zeros(len(rows))
                if len(rows):
                    x = np.stack(rows.to_numpy())
                    flat, row = x.ravel(), np.arange(len(x)) * x.shape[1]
                    for root in first:
                        node = np.full(len(x), root)
                        while True:
                            down = children[2 * node + (flat[row + feature[node]] > threshold[node])]
                            if (down == node).all():
                                break
                            node = down
                        result += value[node]
                yield pd.Series(result)

        return F.pandas_udf(total, "double")(vector_to_array(F.col(features)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin = self.margin()
        p = 1 / (1 + F.exp(-margin)) if self.link == "logit" else F.least(margin, F.lit(1.0))
        return dataset.withColumn("probability", array_to_vector(F.array(1 - p, p)))

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: TreeEnsemble):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark = SparkSession.active()
        about = [(self.model.link, self.model.n_features)]
        spark.createDataFrame(about, "link string, n_features int").coalesce(1).write.parquet(f"{path}/about")
        nodes = spark.createDataFrame(pa.Table.from_pandas(self.model.nodes, preserve_index=False), NODE_COLUMNS)
        nodes.coalesce(1).write.parquet(f"{path}/nodes")


class _Reader(MLReader):
    def load(self, path: str) -> TreeEnsemble:
        spark = SparkSession.active()
        about = spark.read.parquet(f"{path}/about").first()
        # Bounded by the model's size, not by the data.
        nodes = spark.read.parquet(f"{path}/nodes").toArrow().to_pandas()
        return TreeEnsemble(nodes.sort_values(["tree", "id"], ignore_index=True), about["link"], about["n_features"])


# --- Binned rows ----------------------------------------------------------------------------------


def _bin_bounds(data: DataFrame, bins: int) -> list[np.ndarray]:
    """For every feature the values that bound its bins: bin ``i`` ends with bound ``i``.

    Tasks sort their rows in chunks and give evenly spaced values of each, so a bound's rank is off by at most one spacing.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summary(parts: list) -> pa.RecordBatch:
            x = np.sort(np.concatenate(parts), axis=0)
            n = min(len(x), SUMMARY_VALUES)
            at = ((np.arange(n) + 0.5) * len(x) / n).astype(int)
            return pa.RecordBatch.from_arrays([pa.array([len(x) / n]), pa.array([x[at].T.tobytes()])], ["share", "kept"])

        waiting, rows = [], 0
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1))
                rows += batch.num_rows
            if rows >= SUMMARY_ROWS:
                yield summary(waiting)
                waiting, rows = [], 0
        if rows:
            yield summary(waiting)

    features = len(data.select("features").first()[0])
    rows = data.select(vector_to_array("features").alias("x"))
    # A few hundred values for many thousands of rows.
    found = rows.mapInArrow(summarise, "share double, kept binary").collect()
    kept = [np.frombuffer(r["kept"]).reshape(features, -1) for r in found]
    share = np.concatenate([np.full(k.shape[1], r["share"]) for k, r in zip(kept, found)])
    bounds = []
    for values in np.concatenate(kept, axis=1):
        order = np.argsort(values, kind="stable")
        rank = share[order].cumsum()
        at = np.searchsorted(rank, rank[-1] * np.arange(1, bins) / bins)
        bounds.append(np.unique(values[order][at]))
    return bounds


def _blocks(data: DataFrame, bounds: list[np.ndarray]):
    """The rows as blocks ``(number, bins by feature, label, weight)`` in few partitions of even size."""

    def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(parts: list) -> pa.RecordBatch:
            cells = np.concatenate([p[0] for p in parts], axis=1)
            label, weight = (np.concatenate([p[i] for p in parts]) for i in (1, 2))
            columns = [[cells.tobytes()], [label.astype(np.int8).tobytes()], [weight.astype(float).tobytes()]]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in columns], ["bins", "label", "weight"])

        waiting, rows = [], 0
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, len(bounds))
            cells = np.stack([np.searchsorted(b, x[:, i]) for i, b in enumerate(bounds)]).astype(np.uint8)
            waiting.append((cells, batch.column("label").to_numpy(), batch.column("weight").to_numpy()))
            rows += batch.num_rows
            if rows >= BLOCK_ROWS:
                yield block(waiting)
                waiting, rows = [], 0
        if rows:
            yield block(waiting)

    def unpack(row) -> tuple:
        label = np.frombuffer(row["label"], np.int8)
        return row["number"], np.frombuffer(row["bins"], np.uint8).reshape(-1, len(label)), label, np.frombuffer(row["weight"])

    rows = data.select(vector_to_array("features").alias("x"), F.col("label").cast("double"), F.col("weight").cast("double"))
    binned = rows.mapInArrow(bin_rows, "bins binary, label binary, weight binary")
    binned = stored(binned.withColumn("number", F.monotonically_increasing_id()))
    tasks = max(1, min(data.sparkSession.sparkContext.defaultParallelism, data.count() // TASK_ROWS))
    return binned.repartition(tasks).rdd.map(unpack)


# --- Boosting -------------------------------------------------------------------------------------


def _leaf_of(bins: np.ndarray, splits: list[list[tuple[int, int, int]]]) -> np.ndarray:
    """The place of every row among the nodes of the next level; rows of nodes without a split go left.

    ``splits`` has for each level the ``(place, feature, last bin on the left)`` of its splits.
    """
    place = np.zeros(bins.shape[1], np.uint8)
    for level in splits:
        right = np.zeros(len(place), bool)
        for node, feature, last in level:
            right |= (bins[feature] > last) & (place == node)
        place = 2 * place + right
    return place


def _added(bins: np.ndarray, margin: np.ndarray, trees: list) -> np.ndarray:
    """The margins with the leaf values of ``trees`` added, one tree after the other."""
    for splits, values in trees:
        margin = margin + values[_leaf_of(bins, splits)]
    return margin


class BoostedTrees:
    """Gradient boosting of the logistic loss by second-order steps, with an L2 penalty on leaf values."""

    def __init__(
        self, rounds: int = 300, max_depth: int = 6, step: float = 0.3, penalty: float = 1.0, min_child_weight: float = 1.0, max_bins: int = 64
    ):
        if not 1 <= max_depth <= 7:
            raise ValueError("max_depth must lie between 1 and 7")
        self.rounds, self.max_depth, self.step, self.max_bins = rounds, max_depth, step, max_bins
        self.penalty, self.min_child_weight = penalty, min_child_weight

    def fit(self, data: DataFrame) -> TreeEnsemble:
        _by_value()
        bounds = _bin_bounds(data, self.max_bins)
        first = _blocks(data, bounds).map(lambda b: (*b, np.zeros(len(b[2])))).persist(StorageLevel.MEMORY_AND_DISK)
        rows, trees, tables, counts, current = first, [], [], None, 0
        for tree in range(self.rounds):
            before = rows
            if tree - current == STORED_ROUNDS:
                # Lost margins are computed again from those before, back to the last ones that come from all trees.
                start, added = (first, trees[:]) if tree % CHAINED_ROUNDS == 0 else (before, trees[current:])
                rows = start.map(lambda b, added=added: (*b[:4], _added(b[1], b[4], added))).persist(StorageLevel.MEMORY_AND_DISK)
                current = tree
            newest = trees[current:]
            root = self._sums(rows, newest, [], [0], (len(bounds), max(len(b) for b in bounds) + 1), counts)[0]
            counts = root[2]
            if before is not first and before is not rows:
                before.unpersist()
            splits, values, table = self._grow(rows, newest, root, bounds)
            trees.append((splits, values))
            tables.append(table.assign(tree=tree))
        rows.unpersist()
        first.unpersist()
        nodes = pd.concat(tables, ignore_index=True)[[c.split()[0] for c in NODE_COLUMNS.split(", ")]]
        return TreeEnsemble(nodes, "logit", len(bounds))

    def _sums(
        self, rows, newest: list, splits: list, summed: list[int], shape: tuple[int, int], counts: np.ndarray | None = None
    ) -> np.ndarray:
        """Gradient, second derivative and row count per node of ``summed`` (places at the next level), feature and bin.

        ``newest`` are the trees that the rows' margins lack; ``counts`` are the row counts if they are known.
        """
        features, bins = shape
        known = counts is not None
        slot = np.full(256, -1)
        slot[summed] = np.arange(len(summed))

        def sums(blocks: Iterator[tuple]) -> Iterator[np.ndarray]:
            total = np.zeros((2 if known else 3, features, len(summed) * bins))
            for _, cells, label, weight, margin in blocks:
                at = None
                if splits:
                    at = slot[_leaf_of(cells, splits)]
                    here = np.flatnonzero(at >= 0)
                    cells = cells[:, here]
                    at, label, weight, margin = at[here] * bins, label[here], weight[here], margin[here]
                margin = _added(cells, margin, newest)
                p = 1 / (1 + np.exp(-margin))
                first, second = weight * (p - label), weight * p * (1 - p)
                for f in range(features):
                    key = cells[f].astype(np.intp) if at is None else at + cells[f]
                    for i, values in enumerate((first, second, None)[: len(total)]):
                        total[i, f] += np.bincount(key, values, total.shape[2])
            yield total

        # One table per task, whose size depends on the number of nodes.
        total = sum(rows.mapPartitions(sums).collect())
        if known:
            total = np.concatenate([total, counts[None]])
        return total.reshape(3, features, len(summed), bins).transpose(2, 0, 1, 3)

    def _grow(self, rows, newest: list, root: np.ndarray, bounds: list[np.ndarray]) -> tuple[list, np.ndarray, pd.DataFrame]:
        """The splits of a new tree by level, its leaf values by place at the last level, and its table of nodes."""
        shape = len(bounds), max(len(b) for b in bounds) + 1
        level = {0: root}
        ids, table, splits = {0: 0}, [], []
        values = np.zeros(2**self.max_depth)

        def node(place: int, total: np.ndarray, depth: int) -> None:
            """Note a leaf, until it is split."""
            value = -self.step * total[0] / (total[1] + self.penalty)
            width = 2 ** (self.max_depth - depth)
            values[place * width : (place + 1) * width] = value
            table.append([len(table), value, total[2], 0.0, -1, -1, -1, 0.0])

        node(0, level[0][:, 0].sum(axis=1), 0)
        for depth in range(self.max_depth):
            found, small, parents, places = [], [], {}, {}
            for place, sums in level.items():
                split = self._best_split(sums, bounds)
                if split is None:
                    continue
                feature, last, gain, left, right = split
                found.append((place, feature, last))
                parent = table[ids[place]]
                parent[3:] = [gain, len(table), len(table) + 1, feature, float(bounds[feature][last])]
                for side, total in ((0, left), (1, right)):
                    places[2 * place + side] = len(table)
                    node(2 * place + side, total, depth + 1)
                fewer = 2 * place + int(right[2] < left[2])
                small.append(fewer)
                parents[fewer] = sums
            if not found:
                break
            splits.append(found)
            ids = places
            if depth + 1 < self.max_depth:
                level = {}
                for place, sums in zip(small, self._sums(rows, newest, splits, small, shape)):
                    level[place], level[place ^ 1] = sums, parents[place] - sums
        # Rows go left at levels without splits.
        splits += [[]] * (self.max_depth - len(splits))
        return splits, values, pd.DataFrame(table, columns=["id", "prediction", "cover", "gain", "left", "right", "feature", "threshold"])

    def _best_split(self, sums: np.ndarray, bounds: list[np.ndarray]):
        left = sums.cumsum(axis=2)[:, :, :-1]
        total = sums[:, 0].sum(axis=1)
        right = total[:, None, None] - left
        allowed = (np.minimum(left[1], right[1]) >= self.min_child_weight) & (np.minimum(left[2], right[2]) >= 0.5)
        if not allowed.any():
            return None
        score = lambda s: s[0] ** 2 / (np.maximum(s[1], 0) + self.penalty)
        gain = np.where(allowed, score(left) + score(right) - score(total), 0)
        feature, last = np.unravel_index(gain.argmax(), gain.shape)
        if gain[feature, last] <= 1e-6:
            return None
        return int(feature), int(last), float(gain[feature, last]), left[:, feature, last], right[:, feature, last]


# --- Forests --------------------------------------------------------------------------------------

# How often a row is drawn when as many rows are drawn as there are, by 16 random bits.
_DRAWS = np.searchsorted(np.cumsum([np.exp(-1) / np.prod(np.arange(1.0, k + 1)) for k in range(9)]), (np.arange(65536) + 0.5) / 65536).astype(np.uint8)


def _gini(stats: np.ndarray) -> np.ndarray:
    """Weight times Gini impurity, by the class weights in the last axis."""
    total = stats.sum(axis=-1)
    return 2 * stats[..., 0] * stats[..., 1] / np.where(total > 0, total, 1)


class RandomForest:
    """Gini trees on bootstrap samples, with ``features_per_split`` random candidates for every split."""

    def __init__(self, num_trees: int = 200, max_depth: int = 12, features_per_split: int = 5, max_bins: int = 64, seed: int = 42):
        self.num_trees, self.max_depth, self.max_bins, self.seed = num_trees, max_depth, max_bins, seed
        self.features_per_split = features_per_split

    def fit(self, data: DataFrame) -> TreeEnsemble:
        _by_value()
        bounds = _bin_bounds(data, self.max_bins)
        rows = _blocks(data, bounds).persist(StorageLevel.MEMORY_AND_DISK)
        # Nodes of each tree: feature (-1: leaf), last bin on the left, left child (the right one follows), class weights, gain.
        trees = [{"feature": [-1], "last": [0], "left": [-1], "stats": [None], "gain": [0.0], "open": [0]} for _ in range(self.num_trees)]
        for depth in range(self.max_depth):
            growing = {t: self._level(tree, t, depth, len(bounds)) for t, tree in enumerate(trees) if tree["open"]}
            if not growing:
                break
            for t, found in self._best_splits(rows, growing, max(len(b) for b in bounds) + 1):
                self._split(trees[t], growing[t][3], found)
        rows.unpersist()
        nodes = pd.concat([self._table(tree, bounds).assign(tree=t) for t, tree in enumerate(trees)], ignore_index=True)
        return TreeEnsemble(nodes[[c.split()[0] for c in NODE_COLUMNS.split(", ")]], "probability", len(bounds))

    def _level(self, tree: dict, t: int, depth: int, features: int) -> tuple:
        """What tasks need to sum the open nodes of a tree: its splits so far, each open node's slot, and candidate features."""
        slot = np.full(len(tree["feature"]), -1)
        slot[tree["open"]] = np.arange(len(tree["open"]))
        draw = np.random.default_rng([self.seed, t, depth]).random((len(tree["open"]), features))
        candidates = draw.argsort(axis=1)[:, : self.features_per_split]
        nodes = np.array([tree["feature"], tree["last"], tree["left"]])
        return nodes, slot, candidates, list(tree["open"])

    def _best_splits(self, rows, growing: dict, bins: int) -> list:
        """For every growing tree the best split of each open node."""
        seed = self.seed
        level = rows.context.broadcast({t: parts[:3] for t, parts in growing.items()})

        def sums(part: int, blocks: Iterator[tuple]) -> Iterator[tuple]:
            blocks = list(blocks)
            for t, ((feature, last, child), slot, candidates) in level.value.items():
                width = candidates.shape[1]
                total = np.zeros(candidates.size * bins * 2)
                for number, cells, label, weight in blocks:
                    n = len(label)
                    drawn = _DRAWS[np.random.default_rng([seed, t, number]).integers(0, 65536, n, np.uint16)]
                    row, flat = np.flatnonzero(drawn), cells.ravel()
                    node = np.zeros(len(row), np.intp)
                    while True:
                        split = feature[node]
                        inner = split >= 0
                        if not inner.any():
                            break
                        # All open nodes lie at the same depth, so rows that stop before it are in leaves.
                        row, node, split = row[inner], node[inner], split[inner]
                        node = child[node] + (flat[split * n + row] > last[node])
                    at = slot[node]
                    row, at = row[at >= 0], at[at >= 0]
                    drawn_weight, side = drawn[row] * weight[row], label[row]
                    for j in range(width):
                        cell = flat[candidates[at, j] * n + row]
                        total += np.bincount(((at * width + j) * bins + cell) * 2 + side, drawn_weight, len(total))
                yield t, (part, total.reshape(-1, width, bins, 2))

        def best(item: tuple) -> tuple:
            t, parts = item
            # Added in the order of the partitions, so that reruns agree to the last digit.
            total = sum(table for _, table in sorted(parts, key=lambda p: p[0]))
            candidates = level.value[t][2]
            left = total.cumsum(axis=2)[:, :, :-1]
            whole = total[:, 0].sum(axis=1)
            right = np.maximum(whole[:, None, None] - left, 0)
            least = 1e-9 * whole.sum(axis=1)[:, None, None]
            allowed = np.minimum(left.sum(axis=3), right.sum(axis=3)) > least
            gain = np.where(allowed, _gini(whole)[:, None, None] - _gini(left) - _gini(right), 0).reshape(len(whole), -1)
            at = gain.argmax(axis=1)
            here = np.arange(len(whole))
            j, last = np.unravel_index(at, left.shape[1:3])
            found = gain[here, at]
            found[found <= least[:, 0, 0]] = 0
            return t, (candidates[here, j], last, found, whole, left[here, j, last], right[here, j, last])

        tasks = rows.getNumPartitions()
        found = rows.mapPartitionsWithIndex(sums).groupByKey(tasks).map(best).collect()
        level.unpersist()
        return found

    def _split(self, tree: dict, nodes: list[int], found: tuple) -> None:
        tree["open"] = []
        for node, feature, last, gain, whole, *sides in zip(nodes, *found):
            if tree["stats"][node] is None:
                tree["stats"][node] = whole
            if gain <= 0:
                continue
            tree["feature"][node], tree["last"][node], tree["left"][node], tree["gain"][node] = int(feature), int(last), len(tree["feature"]), float(gain)
            for stats in sides:
                if stats.min() > 1e-9 * stats.sum():
                    tree["open"].append(len(tree["feature"]))
                for column, value in (("feature", -1), ("last", 0), ("left", -1), ("stats", stats), ("gain", 0.0)):
                    tree[column].append(value)

    def _table(self, tree: dict, bounds: list[np.ndarray]) -> pd.DataFrame:
        stats, left = np.array(tree["stats"]), np.array(tree["left"])
        cover = stats.sum(axis=1)
        threshold = [float(bounds[f][b]) if f >= 0 else 0.0 for f, b in zip(tree["feature"], tree["last"])]
        return pd.DataFrame(
            {
                "id": np.arange(len(left)),
                "prediction": stats[:, 1] / np.where(cover > 0, cover, 1) / self.num_trees,
                "cover": cover,
                "gain": tree["gain"],
                "left": left,
                "right": np.where(left >= 0, left + 1, -1),
                "feature": tree["feature"],
                "threshold": threshold,
            }
        )
