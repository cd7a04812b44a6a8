"""Nearest minority neighbours and SMOTE oversampling.

Exact neighbours
----------------
In many dimensions no order of the points rules out many pairs, so the exact search compares all
distinct points. They are dealt into blocks, and each task compares two blocks by matrix products, which give
every squared distance up to a known rounding error. A point keeps those of a block that may be among its
nearest within that error, and only their distances are computed exactly. Copies of a point are compared once,
and the memory of a task depends on the size of a block alone.

Approximate neighbours from a graph that improves itself
---------------------------------------------------------
The exact search takes a time that grows with the square of the class.  The approximate search
starts from a rough neighbour graph, made by comparing points that lie next to each other on a few
projections.  Then each point introduces its neighbours to one another: a neighbour of a neighbour is
often a nearer one.  These rounds go on until hardly any neighbour changes, so the search
works as long as a larger class needs, while a round compares a bounded number of pairs for each point.

SMOTE
-----
Each minority row gets an equal share of the ``n_majority - n_minority``
synthetic rows (the remainder goes to rows chosen by a seeded draw).  Each
synthetic row picks one of its parent's k nearest other minority rows and a gap
``u`` in [0, 1) by seeded hashes, and lies at ``x + u (y - x)``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarefind.functions.expressions import unit_uniform
from rarefind.operators.ranking import assign_rank_ranges, stored

SEED = 42
NEIGHBOURS = 5
# Distinct points of a block, and those that are compared with a block at once.
BLOCK = 16_384
SLICE = 512
# Relative rounding error of a squared distance from a matrix product, with a margin.
ROUNDING = 1e-12


def _distance(features: list[str]):
    return F.sqrt(sum(((F.col(f"x.{f}") - F.col(f"y.{f}")) ** 2 for f in features), F.lit(0.0)))


def _near_places(places: DataFrame, k: int) -> DataFrame:
    """Pairs ``id, other`` that hold the ``k`` nearest others of each of the distinct points ``id, v``, ties included."""
    tasks = places.sparkSession.sparkContext.defaultParallelism
    n = places.count()
    parts = max(-(-n // BLOCK), min(math.isqrt(tasks) + 1, -(-n // SLICE)), 1)

    def near_in_block(v: np.ndarray, ids: np.ndarray, others: np.ndarray, other_ids: np.ndarray) -> Iterator[tuple]:
        """For each point the others that may be among its ``k`` nearest in this block: places of both."""
        centre = others.mean(axis=0)
        v, others = v - centre, others - centre
        norms = (others**2).sum(axis=1)
        order = np.argsort(other_ids)
        for start in range(0, len(v), SLICE):
            part, own = v[start : start + SLICE], ids[start : start + SLICE]
            # Squared distances without the point's own norm, which is the same for all others.
            squares = norms - 2 * (part @ others.T)
            place = order[np.minimum(np.searchsorted(other_ids, own, sorter=order), len(order) - 1)]
            itself = np.flatnonzero(other_ids[place] == own)
            squares[itself, place[itself]] = np.inf
            bound = np.full(len(part), np.inf)
            if len(others) > k:
                bound = np.partition(squares, k - 1, axis=1)[:, k - 1] + 2 * ROUNDING * (part**2).sum(axis=1)
                # The k-th of them has an error of its own.
                bound += 2 * ROUNDING * np.abs(bound)
            x, y = np.nonzero((squares - 4 * ROUNDING * norms <= bound[:, None]) & (squares < np.inf))
            yield x + start, y

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.empty((2, 0), np.int64)]
        if left.num_rows and right.num_rows:
            ids, other_ids = (t.column("id").to_numpy() for t in (left, right))
            v, others = (
                t.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(t.num_rows, -1) for t in (left, right)
            )
            found += [np.stack([ids[x], other_ids[y]]) for x, y in near_in_block(v, ids, others, other_ids)]
        x, y = np.concatenate(found, axis=1)
        return pa.table({"id": x, "other": y})

    block = F.pmod(F.xxhash64("id"), F.lit(parts))
    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    dealt = places.select("id", "v", block.alias("block"), every.alias("with"))
    # Each pair of blocks is a task of its own, however small the blocks are.
    left, right = (
        dealt.select((F.col(a) * parts + F.col(b)).alias("pair"), "id", "v").repartition(parts * parts, "pair").groupBy("pair")
        for a, b in (("block", "with"), ("with", "block"))
    )
    return left.cogroup(right).applyInArrow(compare, "id long, other long")


def _nearest(pairs: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest of each point's distinct ``id, other, distance``."""
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "other"))
    return pairs.distinct().withColumn("rank", rank).where(F.col("rank") <= count).drop("rank")


def approximate_neighbours(points: DataFrame, k: int, seed: int = SEED, least_change: float = 0.01) -> DataFrame:
    """Nearly all of the nearest other points of each point: ``id, other, distance``, at least ``k`` where there are so many.

    ``points`` has a unique ``id`` and the coordinates ``v``. Rounds end when fewer than ``least_change`` of the
    ``k`` nearest neighbours are new.
    """
    kept, introduced, slice_rows = 3 * k, 6 * k, 512

    def pairs_among(ids: np.ndarray, v: np.ndarray) -> pa.RecordBatch:
        """For each of a few points its nearest among the others."""
        distance = np.sqrt(((v[:, None] - v[None]) ** 2).sum(axis=2)).astype(np.float64)
        np.fill_diagonal(distance, np.inf)
        count = min(kept, len(ids) - 1)
        near = np.argsort(distance, axis=1, kind="stable")[:, :count]
        columns = np.repeat(ids, count), ids[near].ravel(), np.take_along_axis(distance, near, axis=1).ravel()
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "other", "distance"])

    def coordinates(arrays: pa.ListArray, rows: int) -> np.ndarray:
        return arrays.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)

    def compare_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = -(-batch.num_rows // slice_rows)
            ids, v = batch.column("id").to_numpy(), coordinates(batch.column("v"), batch.num_rows)
            for some, place in zip(np.array_split(ids, parts), np.array_split(v, parts)):
                yield pairs_among(some, place)

    def introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                met = batch.column("met").slice(i, 1).flatten()
                yield pairs_among(met.field("other").to_numpy(), coordinates(met.field("v"), len(met)))

    schema = "id long, other long, distance double"
    points = stored(points.select("id", F.col("v").cast("array<float>").alias("v")))
    size = len((points.first() or {"v": []})["v"])
    found = None
    for i in range(4):
        u = np.random.default_rng([seed, i]).normal(size=size)
        line = sum((F.col("v")[j] * F.lit(float(w)) for j, w in enumerate(u)), F.lit(0.0))
        lined = points.withColumn("line", line).repartitionByRange("line").sortWithinPartitions("line").select("id", "v")
        part = lined.mapInArrow(compare_slices, schema)
        found = part if found is None else found.unionByName(part)
    graph = stored(_nearest(found, kept))
    while True:
        both = graph.unionByName(graph.select(F.col("other").alias("id"), F.col("id").alias("other"), "distance"))
        # Each point meets itself too, so that its neighbours' neighbours are compared with it.
        met = _nearest(both, introduced).select("id", "other").unionByName(points.select("id", F.col("id").alias("other")))
        groups = met.join(points.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.collect_list(F.struct("other", "v")).alias("met"))
        better = stored(_nearest(graph.unionByName(groups.select("met").mapInArrow(introduce, schema)), kept))
        nearest = _nearest(better, k)
        total, new = nearest.count(), nearest.join(graph, ["id", "other"], "left_anti").count()
        graph = better
        if new <= least_change * total:
            return graph


def nearest_neighbours(
    points: DataFrame,
    id_col: str,
    features: list[str],
    k: int = NEIGHBOURS,
    tiebreak: list[str] | None = None,
    seed: int = SEED,
    exact: bool = True,
) -> DataFrame:
    """For every point, its k nearest other points: ``(id, neighbour_rank, neighbour_id, distance)``.

    Ties in distance go to the smaller ``tiebreak`` columns of the neighbour (default:
    its id).  ``exact=False`` finds nearly all of them by :func:`approximate_neighbours`.
    """
    tiebreak = tiebreak or [id_col]
    cols = list(dict.fromkeys([id_col, *tiebreak, *features]))
    base = points.select(*cols)
    order = Window.partitionBy("_id").orderBy("distance", *[f"_t_{t}" for t in tiebreak])

    def compared(pairs: DataFrame) -> DataFrame:
        return pairs.select(
            F.col(f"x.{id_col}").alias("_id"),
            F.col(f"y.{id_col}").alias("_nid"),
            *[F.col(f"y.{t}").alias(f"_t_{t}") for t in tiebreak],
            _distance(features).alias("distance"),
        )

    if not exact:
        graph = approximate_neighbours(base.select(F.col(id_col).alias("id"), F.array(*features).alias("v")), k, seed)
        ends = graph.alias("g").join(base.alias("x"), F.col("g.id") == F.col(f"x.{id_col}"))
        ends = ends.join(base.alias("y"), F.col("g.other") == F.col(f"y.{id_col}"))
        top = compared(ends).withColumn("neighbour_rank", F.row_number().over(order)).where(F.col("neighbour_rank") <= k)
        return top.select(F.col("_id").alias(id_col), "neighbour_rank", F.col("_nid").alias("neighbour_id"), "distance")

    same = Window.partitionBy(*features)
    members = base.withColumn("_place", F.min(id_col).over(same)).withColumn("_copy", F.row_number().over(same.orderBy(*tiebreak)))
    members = stored(members)
    places = members.where(F.col(id_col) == F.col("_place"))
    near = _near_places(places.select(F.col("_place").alias("id"), F.array(*features).alias("v")), k)
    ends = near.alias("n").join(places.alias("x"), F.col("n.id") == F.col("x._place")).join(places.alias("y"), F.col("n.other") == F.col("y._place"))
    ends = ends.select("n.id", "n.other", _distance(features).alias("distance"))
    # Equally near places all stay, since their members decide by ``tiebreak``.
    ends = ends.withColumn("_r", F.rank().over(Window.partitionBy("id").orderBy("distance"))).where(F.col("_r") <= k).drop("_r")
    own = places.select(F.col("_place").alias("id"), F.col("_place").alias("other"), F.lit(0.0).alias("distance"))
    reach = stored(ends.unionByName(own))
    # One more than k, for the point itself.
    first = members.where(F.col("_copy") <= k + 1).select(
        F.col("_place").alias("other"), F.col(id_col).alias("_nid"), *[F.col(t).alias(f"_t_{t}") for t in tiebreak]
    )
    pairs = members.select(F.col(id_col).alias("_id"), F.col("_place").alias("id")).join(reach, "id").join(first, "other")
    top = pairs.where(F.col("_id") != F.col("_nid")).withColumn("neighbour_rank", F.row_number().over(order)).where(F.col("neighbour_rank") <= k)
    return top.select(F.col("_id").alias(id_col), "neighbour_rank", F.col("_nid").alias("neighbour_id"), "distance")


def smote(
    rows: DataFrame,
    features: list[str],
    label: str = "Class",
    k: int = NEIGHBOURS,
    seed: int = SEED,
    exact: bool = True,
    id_col: str = "_row",
) -> DataFrame:
    """Every input row (``synthetic`` false) plus synthetic minority rows until the classes are equal.

    ``rows`` must carry a unique ``id_col``, ``label`` and the feature columns.
    Synthetic rows have ``txn_id`` NULL.  Fails when the minority class has k or
    fewer rows.
    """
    # One row per class.
    counts = {r[label]: int(r["n"]) for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        raise ValueError("SMOTE needs two classes")
    minority = min(counts, key=lambda c: (counts[c], c))
    majority = max(counts, key=lambda c: (counts[c], -c))
    n_min, n_maj = counts[minority], counts[majority]
    if n_min <= k:
        raise ValueError(f"SMOTE needs more than {k} minority rows; found {n_min}")
    n_syn = n_maj - n_min
    minor = rows.where(F.col(label) == minority)
    nbrs = nearest_neighbours(minor, id_col, features, k=k, seed=seed, exact=exact)

    base, rem = divmod(n_syn, n_min)
    drawn = minor.select(id_col).withColumn("_draw", F.xxhash64(F.lit(seed), F.lit("smote"), F.col(id_col))).withColumn("_g", F.lit(0))
    extra = assign_rank_ranges(
        drawn, "_g", "_draw", lambda totals: totals.select("_g", F.array(F.lit(rem).cast("bigint")).alias("cuts")), "_range"
    )
    shares = extra.select(id_col, (F.lit(base) + F.when(F.col("_range") == 0, 1).otherwise(0)).alias("_children"))
    found = nbrs.groupBy(id_col).agg(F.count(F.lit(1)).alias("_k"))
    children = (
        shares.where(F.col("_children") > 0)
        .join(found, id_col)
        .withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_children") - 1)))
        .withColumn("neighbour_rank", (F.floor(unit_uniform(seed, "neighbour", F.col(id_col), F.col("_j")) * F.col("_k")) + 1).cast("int"))
        .withColumn("_gap", unit_uniform(seed, "gap", F.col(id_col), F.col("_j")))
    )
    paired = children.join(nbrs.select(id_col, "neighbour_rank", "neighbour_id"), [id_col, "neighbour_rank"])
    x = minor.select(id_col, *[F.col(f).alias(f"_x_{f}") for f in features])
    y = minor.select(F.col(id_col).alias("neighbour_id"), *[F.col(f).alias(f"_y_{f}") for f in features])
    synthetic = paired.join(x, id_col).join(y, "neighbour_id").select(
        F.lit(None).cast("bigint").alias("txn_id"),
        F.lit(minority).cast("int").alias(label),
        *[(F.col(f"_x_{f}") + F.col("_gap") * (F.col(f"_y_{f}") - F.col(f"_x_{f}"))).alias(f) for f in features],
        F.lit(True).alias("synthetic"),
    )
    originals = rows.select("txn_id", F.col(label).cast("int").alias(label), *features, F.lit(False).alias("synthetic"))
    return originals.unionByName(synthetic)
