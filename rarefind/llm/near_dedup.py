"""Near-duplicate documents by a forest of sorted MinHash signatures.

Every document gets a MinHash signature of its word shingles. Each tree of the forest sorts the
documents by a part of the signature of its own; documents that share a prefix of it lie next to each
other, and the longer the common prefix, the nearer they lie, so that crowded regions compare
at a greater depth than sparse ones. Documents from a template crowd together in every tree, so these are
also sorted from every value of the signature on, and those that share what few others have are compared. A
signature may miss the few shingles that set a pair apart from its crowd, so the shingles that only a few of the crowded
documents hold are looked up as well. Copies that were each changed elsewhere may be near their original and not near each
other, so crowded documents are also compared with the most typical ones of their crowd.
Pairs whose signatures agree well enough are candidates, and links between them count only after a
comparison of the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarefind.llm.arrays import mix, shingle_sets, text_slices
from rarefind.llm.components import connected_components
from rarefind.llm.skew import join_counts
from rarefind.llm.storage import read_table, stored

TREES = 12
DEPTH = 8

#: Values at the start of a tree's part that neighbours must share.
LEAST_DEPTH = 2

#: How many places back in the order of a tree a document looks for neighbours.
REACH = 8

#: Signature values that the trees use, and all of them, which crowded documents are searched by.
COMPARED = TREES * DEPTH
HASHES = 256

#: Typical documents of a crowd that all others in it are compared with.
TYPICAL = 4

#: Values that split a crowd, and low bytes that are compared in it.
CROWD_DEPTH = 4
CROWD_BYTES = 32
_FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)[:, None]


def _signature(shingles: np.ndarray) -> np.ndarray:
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(HASHES, 2**32 - 1, np.uint32)
    for i in range(0, len(folded), 1 << 14):
        lowest = np.minimum(lowest, (_FACTORS * folded[i : i + (1 << 14)]).min(axis=1))
    return lowest


def sketches(docs: DataFrame, shingle: int) -> DataFrame:
    """Per document: a hash of its text, the size of its shingle set, a 128-bit digest of the set, its signature, and the
    lowest byte of the values that the trees use, which is enough to tell how many of them agree."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                sizes, digests, signatures, checks = [], [], [], []
                for members in shingle_sets(data, offsets, shingle):
                    sizes.append(len(members))
                    digests.append((members.sum(dtype=np.uint64), mix(members + np.uint64(1)).sum(dtype=np.uint64)))
                    signature = _signature(members)
                    signatures.append(signature.astype(">u4").tobytes() if len(members) else None)
                    checks.append(signature[:COMPARED].astype(np.uint8).tobytes())
                digests = np.array(digests, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        rows.column("text_hash"),
                        pa.array(sizes, pa.int64()),
                        pa.array(digests[:, 0]),
                        pa.array(digests[:, 1]),
                        pa.array(signatures, pa.binary()),
                        pa.array(checks, pa.binary()),
                    ],
                    ["doc_id", "text_hash", "n_shingles", "digest1", "digest2", "signature", "low_bytes"],
                )

    schema = "doc_id long, text_hash long, n_shingles long, digest1 long, digest2 long, signature binary, low_bytes binary"
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(sketch, schema)


def _least_agreement(values: int, percent: int) -> int:
    """An estimate from so many values is off by over four standard errors once in some 30,000 pairs."""
    threshold = percent / 100
    return math.floor(values * threshold - 4 * math.sqrt(values * threshold * (1 - threshold)))


def _pairs(a: np.ndarray, b: np.ndarray, agree: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b)), pa.array(agree.astype(np.int32))]
    return pa.RecordBatch.from_arrays(columns, ["a", "b", "agree"])


def _alike(node: np.ndarray, size: np.ndarray, values: np.ndarray, here: np.ndarray, lag: int, percent: int) -> pa.RecordBatch:
    """Which of the rows ``here`` are pairs with those ``lag`` places before, by their sizes and low bytes."""
    back = here - lag
    near = 100 * np.minimum(size[here], size[back]) >= percent * np.maximum(size[here], size[back])
    here, back = here[near], back[near]
    agree = (values[here] == values[back]).sum(axis=1)
    enough = agree >= _least_agreement(values.shape[1], percent)
    return _pairs(node[here[enough]], node[back[enough]], agree[enough] * (COMPARED // values.shape[1]))


def _rare_candidates(texts: DataFrame, documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs of ``documents`` that share a shingle which at most ``REACH`` others of them hold: ``a, b, agree``."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                sets = list(shingle_sets(data, offsets, shingle))
                ids = rows.column("doc_id").take(pa.array(np.repeat(np.arange(len(sets)), [len(x) for x in sets])))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64)), ids], ["hash", "doc_id"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            values = np.frombuffer(b"".join(batch.column("low_bytes").to_pylist()), np.uint8).reshape(n, COMPARED)
            rows = tuple(batch.column(x).to_numpy() for x in ("hash", "doc_id", "n_shingles")) + (values,)
            if last is not None:
                rows = tuple(np.concatenate(x) for x in zip(last, rows))
            held, node, size, values = rows
            for lag in range(1, min(REACH, len(node) - 1) + 1):
                here = np.arange(max(len(node) - n, lag), len(node))
                yield _alike(node, size, values, here[held[here] == held[here - lag]], lag, percent)
            last = tuple(x[-REACH:] for x in rows)

    texts = texts.join(documents.select("doc_id").hint("merge"), "doc_id", "left_semi").select("doc_id", "text")
    held = stored(texts.mapInArrow(members, "hash long, doc_id long"), "crowd-shingles")
    counts = stored(held.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1"), "crowd-shingle-counts")
    rare = join_counts(held, counts, ["hash"], "doc_id").filter(F.col("n") <= REACH + 1)
    rare = rare.join(documents.select("doc_id", "n_shingles", "low_bytes").hint("merge"), "doc_id")
    ordered = rare.select("hash", "doc_id", "n_shingles", "low_bytes").repartition("hash").sortWithinPartitions("hash")
    return ordered.mapInArrow(compare, "a long, b long, agree int").distinct()


def _crowd_candidates(documents: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a value, or a run of values, which at most ``REACH`` others have: ``a, b, agree``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            part = np.frombuffer(b"".join(batch.column("part").to_pylist()), ">u4").reshape(n, CROWD_DEPTH)
            values = np.frombuffer(b"".join(batch.column("low_bytes").to_pylist()), np.uint8).reshape(n, CROWD_BYTES)
            rows = tuple(batch.column(x).to_numpy() for x in ("start", "doc_id", "n_shingles")) + (part, values)
            if last is not None:
                rows = tuple(np.concatenate(x) for x in zip(last, rows))
            start, node, size, part, values = rows
            new = np.append(True, start[1:] != start[:-1])
            done = np.zeros(len(node), bool)
            for depth in range(CROWD_DEPTH):
                new[1:] |= part[1:, depth] != part[:-1, depth]
                lengths = np.diff(np.append(np.flatnonzero(new), len(new)))
                run = np.cumsum(new)
                short = np.repeat(lengths <= REACH + 1, lengths) & ~done
                done |= short
                for lag in range(1, min(REACH, len(node) - 1) + 1):
                    here = np.flatnonzero(short[lag:] & (run[lag:] == run[:-lag])) + lag
                    yield _alike(node, size, values, here, lag, percent)
            # A run that goes on in the next batch is seen whole there, unless it is long.
            last = tuple(x[-REACH - 2 :] for x in rows)

    starts = documents.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(HASHES - 1))))
    around = F.concat("signature", F.substring("signature", 1, 4 * CROWD_DEPTH))
    part = F.substring(around, F.col("start") * 4 + 1, F.lit(4 * CROWD_DEPTH)).alias("part")
    starts = starts.select("start", part, "doc_id", "n_shingles", F.substring("low_bytes", 1, CROWD_BYTES).alias("low_bytes"))
    ordered = starts.repartitionByRange("start", "part").sortWithinPartitions("start", "part")
    return ordered.mapInArrow(compare, "a long, b long, agree int")


def _typical_candidates(documents: DataFrame, percent: int) -> DataFrame:
    """Pairs of crowded documents with the most typical ones among those that share a prefix: ``a, b, agree``.

    Typical documents have the most values that are the commonest in their crowd, as the original of many changed copies has.
    """

    def typical(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            crowd = batch.column("crowd").to_numpy()
            values = np.frombuffer(b"".join(batch.column("low_bytes").to_pylist()), np.uint8).reshape(-1, COMPARED)
            starts = np.flatnonzero(np.append(True, crowd[1:] != crowd[:-1]))
            rows, agrees = [], []
            for start, end in zip(starts, np.append(starts[1:], len(crowd))):
                if end - start > REACH:
                    part = values[start:end]
                    commonest = np.array([np.bincount(column).argmax() for column in part.T])
                    agree = (part == commonest).sum(axis=1)
                    best = np.argsort(-agree, kind="stable")[:TYPICAL]
                    rows.append(start + best)
                    agrees.append(agree[best])
            if rows:
                found = batch.take(pa.array(np.concatenate(rows)))
                yield found.append_column("agree", pa.array(np.concatenate(agrees).astype(np.int32)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if n:
                sides = [tuple(batch.column(x + side) for x in ("doc_id", "n_shingles", "low_bytes")) for side in ("", "_b")]
                node, size = (np.concatenate([side[i].to_numpy() for side in sides]) for i in (0, 1))
                values = b"".join(sides[0][2].to_pylist() + sides[1][2].to_pylist())
                values = np.frombuffer(values, np.uint8).reshape(2 * n, COMPARED)
                yield _alike(node, size, values, np.arange(n, 2 * n), n, percent)

    trees = documents.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
    prefix = F.substring("signature", F.col("tree") * (4 * DEPTH) + 1, F.lit(4 * LEAST_DEPTH))
    members = trees.select(F.xxhash64("tree", prefix).alias("crowd"), "doc_id", "n_shingles", "low_bytes")
    ordered = members.repartitionByRange("crowd", "doc_id").sortWithinPartitions("crowd", "doc_id")
    found = ordered.mapInArrow(typical, "crowd long, doc_id long, n_shingles long, low_bytes binary, agree int")
    # A crowd has a few rows from each batch that holds a part of it.
    place = F.row_number().over(Window.partitionBy("crowd").orderBy(F.desc("agree"), "doc_id"))
    found = stored(found.withColumn("place", place).filter(F.col("place") <= TYPICAL), "typical")
    found = found.select("crowd", *[F.col(c).alias(f"{c}_b") for c in ("doc_id", "n_shingles", "low_bytes")])
    pairs = members.join(found, "crowd").filter("doc_id <> doc_id_b").drop("crowd")
    return pairs.mapInArrow(compare, "a long, b long, agree int")


def _candidates(texts: DataFrame, documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs of neighbours in some order whose signatures agree about as well as ``percent`` asks: ``a, b, agree``.

    Sets whose sizes alone rule out such a similarity are no pair.
    """

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            tree = batch.column("tree").to_numpy()
            node = batch.column("doc_id").to_numpy()
            size = batch.column("n_shingles").to_numpy()
            part = np.frombuffer(b"".join(batch.column("part").to_pylist()), ">u4").reshape(n, DEPTH)[:, :LEAST_DEPTH]
            values = np.frombuffer(b"".join(batch.column("low_bytes").to_pylist()), np.uint8).reshape(n, COMPARED)
            if last is not None:
                tree, node, size, part, values = (np.concatenate(x) for x in zip(last, (tree, node, size, part, values)))
            old = len(tree) - n
            for lag in range(1, min(REACH, len(tree) - 1) + 1):
                here = np.arange(max(old, lag), len(tree))
                same = (tree[here] == tree[here - lag]) & (part[here] == part[here - lag]).all(axis=1)
                if lag == REACH:  # these may have partners further away
                    crowded = np.unique(np.concatenate([node[here[same]], node[here[same] - lag]]))
                    yield _pairs(crowded, crowded, np.full(len(crowded), -1))
                yield _alike(node, size, values, here[same], lag, percent)
            last = tuple(x[-REACH:] for x in (tree, node, size, part, values))

    trees = documents.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
    part = F.substring("signature", F.col("tree") * (4 * DEPTH) + 1, F.lit(4 * DEPTH)).alias("part")
    trees = trees.select("tree", part, "doc_id", "n_shingles", "low_bytes")
    ordered = trees.repartitionByRange("tree", "part").sortWithinPartitions("tree", "part")
    pairs = stored(ordered.mapInArrow(neighbours, "a long, b long, agree int").distinct(), "neighbours")
    crowded = pairs.filter("agree < 0").select(F.col("a").alias("doc_id")).distinct()
    crowd = stored(documents.join(crowded, "doc_id", "left_semi"), "crowd")
    pairs = pairs.union(_crowd_candidates(crowd, percent)).union(_typical_candidates(crowd, percent)).union(_rare_candidates(texts, crowd, shingle, percent))
    return pairs.filter("a <> b").groupBy("a", "b").agg(F.max("agree").alias("agree"))


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                left, right = (
                    next(shingle_sets(data, offsets, shingle))
                    for side in ("text_a", "text_b")
                    for _, data, offsets in text_slices(one, side)
                )
                common = len(np.intersect1d(left, right, assume_unique=True))
                if 100 * common >= percent * (len(left) + len(right) - common):
                    yield one.select(["a", "b"])

    # Texts grow with the table, so their joins sort both sides at any size.
    texts = texts.hint("merge")
    return (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(compare, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose sets of ``shingle`` words have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``doc_id, n_shingles, component_id`` (the smallest identifier
    reachable over links) and ``kept`` (whether the row is that document). Null and empty texts are
    linked with nothing, and neither are rows without an identifier, which are all kept. Texts of any
    length are compared whole. Identifiers should be unique: where one has several texts, these may get different
    components, and links of one text may count for another. Empty tables give no rows.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return _grouped(docs, shingle, percent).select("doc_id", "n_shingles", "component_id", "kept")


def _grouped(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """As ``near_duplicates``, with the row's ``text_hash`` and ``node``, the smallest identifier with the same set."""
    sketched = stored(sketches(docs, shingle), "sketches")
    # Documents with the same set are one node, whatever their number.
    linkable = sketched.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    same = linkable.groupBy("digest1", "digest2").agg(F.min("doc_id").alias("node"))
    same = stored(same, "distinct-sets")
    nodes = linkable.join(same, ["digest1", "digest2"]).filter("doc_id = node")
    nodes = nodes.select("doc_id", "n_shingles", "signature", "low_bytes")
    pairs = stored(_candidates(docs, nodes, shingle, percent), "candidates")

    paired = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = stored(docs.join(paired.hint("merge"), "doc_id", "left_semi"), "candidate-texts")
    # Each document's best candidate comes first. What these join needs no further comparison,
    # so large groups are compared a few times a document and not in all pairs.
    best = pairs.groupBy("a").agg(F.max_by("b", F.struct("agree", "b")).alias("b"))
    components, width = None, 1
    while True:
        batch = stored(best.select("a", "b"), "comparisons")
        links = stored(_confirmed(batch, texts, shingle, percent), "confirmed")
        if components is None:
            components = connected_components(links)
        elif not links.isEmpty():
            components = connected_components(links.union(components))
        group = [components.select(F.col("a").alias(x), F.col("b").alias(f"group_{x}")) for x in "ab"]
        left = pairs.join(batch, ["a", "b"], "left_anti").join(group[0], "a", "left").join(group[1], "b", "left")
        apart = F.coalesce("group_a", "a") != F.coalesce("group_b", "b")
        pairs = stored(left.filter(apart).select("a", "b", "agree"), "candidates")
        if pairs.isEmpty():
            break
        rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("agree"), "b"))
        width *= REACH
        best = pairs.withColumn("rank", rank).filter(F.col("rank") <= width)

    member = same.join(components.toDF("node", "component"), "node", "left").select(
        "digest1", "digest2", "node", F.coalesce("component", "node").alias("component_id")
    )
    # A repeated identifier stands for one document, so its rows share the smallest component.
    linked = sketched.join(member, ["digest1", "digest2"], "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return linked.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_hash",
        "node",
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, percent=85)


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that near-duplicates with a smaller ``doc_id`` stand for.

    Where one identifier has several texts, nothing tells which of them its links belong to. Such a row goes only if
    a smaller identifier has the same set of shingles, so no text is lost with another one of its identifier.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    groups = stored(_grouped(texts, shingle, percent), "groups")
    several = groups.groupBy("doc_id").agg(F.min("text_hash").alias("low"), F.max("text_hash").alias("high"))
    several = several.filter("low <> high").select("doc_id", F.lit(True).alias("several"))
    gone = groups.filter("NOT kept").join(several, "doc_id", "left").filter("several IS NULL OR node <> doc_id")
    gone = gone.select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_text"))
    same = (docs["doc_id"].cast("long") == gone["gone_id"]) & (F.xxhash64(docs["text"]) == gone["gone_text"])
    return docs.join(gone, same, "left_anti")
