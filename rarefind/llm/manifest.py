"""Merkle manifest of a dataset: one root hash that vouches for every row, and proofs for single rows.

Every row is a leaf. The leaves of a source, in the order of their identifiers, form a tree in which up to
``RUN`` neighbours share a parent; the roots of the sources, in the order of their names, form the tree above.

The trees are logs that are only appended to: a node is written once all nodes below it are, so a subtree is one
stretch of the log, and the place of any node follows from the sizes of the subtrees before it. Tasks build aligned
stretches of ``RUN ** LEVELS`` leaves each, whose roots are the leaves of the next round, so that no task grows with
a source. Proofs read siblings from the logs by their computed places.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarefind.llm.storage import stored

RUN = 16
#: Levels of the tree that one task builds at once.
LEVELS = 3

_ABOVE = "above array<struct<place:int,run:binary>>"
_DIGEST = 32


def leaf_digest(*columns: F.Column) -> F.Column:
    """SHA-256 of a row: each value as its number of UTF-8 bytes, a colon and itself, ``-`` for null."""
    values = [column.cast("string") for column in columns]
    parts = [F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _parent(run: bytes) -> bytes:
    """The digest of a parent, from its children's digests side by side."""
    return sha256(run.hex().encode()).digest()


def append_nodes(leaves: list[bytes], height: int) -> bytes:
    """The log of one subtree: its nodes in the order in which they are complete."""
    log: list[bytes] = []
    waiting: list[list[bytes]] = [[] for _ in range(height + 1)]

    def close(level: int) -> None:
        log.append(_parent(b"".join(waiting[level])))
        waiting[level].clear()
        waiting[level + 1].append(log[-1])

    for leaf in leaves:
        log.append(leaf)
        waiting[0].append(leaf)
        level = 0
        while level < height and len(waiting[level]) == RUN:
            close(level)
            level += 1
    for level in range(height):
        if waiting[level]:
            close(level)
    return b"".join(log)


def place_in_log(level: int, node: int, leaves: int) -> int:
    """Where the log of a subtree with ``leaves`` leaves holds the ``node``-th node of ``level``.

    Before a leaf lie the leaves before it and every parent that they filled; a node follows its last leaf
    after the nodes of the levels between.
    """
    last = min((node + 1) * RUN**level, leaves) - 1
    place, filled = last + level, last // RUN
    while filled:
        place, filled = place + filled, filled // RUN
    return place


def sibling_run(log: bytes, level: int, node: int, leaves: int) -> bytes:
    """The digests of the nodes that share a parent with the ``node``-th one of ``level``, itself included."""
    first = node - node % RUN
    count = -(-leaves // RUN**level)
    places = (place_in_log(level, i, leaves) for i in range(first, min(first + RUN, count)))
    return b"".join(log[_DIGEST * p : _DIGEST * (p + 1)] for p in places)


def _height(size: int) -> int:
    """Levels that a task adds to a stretch of a tree with ``size`` leaves."""
    height = 0
    while height < LEVELS and RUN**height < size:
        height += 1
    return height


def _others(place: int, run: bytes) -> bytes:
    return run[: _DIGEST * place] + run[_DIGEST * (place + 1) :]


def fold(digest: bytes, path: list[tuple[int, bytes]]) -> bytes:
    """The root that follows from a leaf's digest and the runs on its way up."""
    for place, run in path:
        digest = _parent(run[: _DIGEST * place] + digest + run[_DIGEST * (place + 1) :])
    return digest


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add each leaf's number ``at`` in its ``tree`` by ``order``, and the tree's ``size``; leaves may lie in any task."""
    line = F.monotonically_increasing_id()
    placed = stored(
        leaves.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .select("*", line.alias("line"), F.spark_partition_id().alias("part")),
        "manifest-leaves",
    )
    parts = placed.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return placed.join(parts, ["tree", "part"]).select(*leaves.columns, (F.col("line") + F.col("shift")).alias("at"), "size")


def _build(leaves: DataFrame) -> DataFrame:
    """The logs of all aligned stretches of ``tree, at, size, digest, id, copy``, their leaves and their ``top`` node."""
    stretch = F.floor(F.col("at") / RUN**LEVELS)
    rows = leaves.groupBy("tree", "size", stretch.alias("stretch")).agg(
        F.sort_array(F.collect_list(F.struct("at", "digest", "id", "copy"))).alias("leaves")
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, size in enumerate(batch.column("size").to_pylist()):
                row = batch.slice(i, 1)
                digests = row.column("leaves").flatten().field("digest").to_pylist()
                log = append_nodes(digests, _height(size))
                new = [pa.array([log], pa.binary()), pa.array([log[-_DIGEST:]], pa.binary())]
                yield pa.RecordBatch.from_arrays([*row.columns, *new], [*row.schema.names, "log", "top"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return stored(rows.mapInArrow(build, f"{columns}, log binary, top binary"), "manifest-log")


def _climb(row: dict) -> Iterator[tuple[dict, list[tuple[int, bytes]]]]:
    """Every leaf of one stretch with its way up to the stretch's top: its place among its siblings, and their run."""
    runs: dict[tuple[int, int], bytes] = {}
    count = len(row["leaves"])
    for i, leaf in enumerate(row["leaves"]):
        path, node = [], i
        for level in range(_height(row["size"])):
            if (level, node // RUN) not in runs:
                runs[level, node // RUN] = sibling_run(row["log"], level, node, count)
            path.append((node % RUN, runs[level, node // RUN]))
            node //= RUN
        yield leaf, path


def _paths(nodes: DataFrame, over_sources: bool = False) -> DataFrame:
    """The way from every node up to the root: ``tree, at``, the runs ``above`` it, its source's ``subroot``, the ``root``.

    ``nodes`` are tops of stretches. Where a tree has several, they are the leaves of its next round.
    """
    if (nodes.agg(F.max("size")).first()[0] or 0) > 1:
        logs = _build(nodes)

        def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    (row,) = batch.slice(i, 1).to_pylist()
                    above = [(s["place"], s["run"]) for s in row["above"]]
                    found = [(leaf["at"], [*path, *above]) for leaf, path in _climb(row)]
                    columns = [pa.array([row[c]] * len(found), pa.string()) for c in ("tree", "subroot", "root")]
                    steps = [[{"place": place, "run": run} for place, run in path] for _, path in found]
                    ways = pa.array(steps, pa.list_(pa.struct([("place", pa.int32()), ("run", pa.binary())])))
                    yield pa.RecordBatch.from_arrays(
                        [*columns, pa.array([at for at, _ in found], pa.int64()), ways], ["tree", "subroot", "root", "at", "above"]
                    )

        return _with_tops(logs, over_sources).mapInArrow(extract, f"tree string, subroot string, root string, at long, {_ABOVE}")
    digest = F.lower(F.hex("digest"))
    if over_sources:
        none = F.array().cast(_ABOVE.removeprefix("above "))
        return nodes.select("tree", F.lit(None).cast("string").alias("subroot"), digest.alias("root"), "at", none.alias("above"))
    sources = nodes.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest", "id", "copy")
    sources = _numbered(sources, ["source"])
    paths = _paths(sources.drop("source"), over_sources=True).select("at", "above", "root")
    return sources.join(paths, "at").select(
        F.col("source").alias("tree"), digest.alias("subroot"), "root", F.lit(0).cast("long").alias("at"), "above"
    )


def _with_tops(logs: DataFrame, over_sources: bool = False) -> DataFrame:
    """Join to each stretch the way from its top to the root."""
    tops = logs.select(
        "tree",
        F.col("stretch").alias("at"),
        F.ceil(F.col("size") / RUN**LEVELS).alias("size"),
        F.col("top").alias("digest"),
        F.lit(None).cast("long").alias("id"),
        F.lit(None).cast("binary").alias("copy"),
    )
    paths = _paths(tops, over_sources).withColumnRenamed("at", "stretch")
    return logs.drop("top").join(paths, ["tree", "stretch"])


def prove_rows(
    rows: DataFrame, id_column: str = "doc_id", source_column: str = "source", leaf_column: str = "leaf", copy_column: str | None = None
) -> DataFrame:
    """Build the manifest of ``rows`` and check a copy of each row against it.

    ``leaf_column`` holds each row's :func:`leaf_digest`, and ``copy_column`` that of the copy to check (by default,
    and where it is null, the row itself). Returns one row per input row: ``doc_id``, ``leaf``, the ``subroot`` of its
    source, the ``root``, ``proof_sha256`` (the hash of its siblings' digests on the way up), ``folded_root`` (what
    the copy and these siblings give) and ``verified``, whether that is the root.

    A null source is a source of its own, before all others. Rows without identifier come first in their source, and rows
    that repeat one are in the order of their digests. An empty table gives an empty result.
    """
    source = F.col(source_column).cast("string")
    leaf, copy = (F.unhex(F.col(c)) for c in (leaf_column, copy_column or leaf_column))
    leaves = rows.select(
        # A name for null that sorts first and that no source has.
        F.when(source.isNull(), "").otherwise(F.concat(F.lit("="), source)).alias("tree"),
        leaf.alias("digest"),
        F.col(id_column).cast("long").alias("id"),
        F.when(copy != leaf, copy).alias("copy"),
    )
    logs = _build(_numbered(leaves, ["id", "digest"]))

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (row,) = batch.slice(i, 1).to_pylist()
                above = [(s["place"], s["run"]) for s in row["above"]]
                upper = b"".join(_others(*step) for step in above).hex().encode()
                columns: list[list] = [[] for _ in range(4)]
                for leaf, path in _climb(row):
                    siblings = b"".join(_others(*step) for step in path).hex().encode()
                    folded = fold(leaf["copy"] or leaf["digest"], [*path, *above])
                    values = leaf["id"], leaf["digest"].hex(), sha256(siblings + upper).hexdigest(), folded.hex()
                    for column, value in zip(columns, values):
                        column.append(value)
                same = [pa.array([row[c]] * len(columns[0]), pa.string()) for c in ("subroot", "root")]
                arrays = [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), *[pa.string()] * 3))]
                yield pa.RecordBatch.from_arrays([*arrays, *same], ["doc_id", "leaf", "proof_sha256", "folded_root", "subroot", "root"])

    schema = "doc_id long, leaf string, proof_sha256 string, folded_root string, subroot string, root string"
    return (
        _with_tops(logs)
        .mapInArrow(prove, schema)
        .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
    )
