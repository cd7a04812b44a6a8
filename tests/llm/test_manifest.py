"""The dataset manifest against a tree built in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rarefind.llm.manifest import RUN, append_nodes, leaf_digest, place_in_log, prove_rows


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels(leaves: list[str]) -> list[list[str]]:
    result = [leaves]
    while len(result[-1]) > 1:
        result.append([digest(*result[-1][i : i + RUN]) for i in range(0, len(result[-1]), RUN)])
    return result


def expected(rows: list[tuple]) -> list[tuple]:
    """``id, leaf, subroot, root, proof, folded root`` of ``(id, source, leaf, copy)`` rows."""
    sources = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[2])):
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: levels([r[2] for r in sources[name]]) for name in names}
    top = levels([trees[name][-1][0] for name in names])
    result = []
    for n, name in enumerate(names):
        for i, (key, _, leaf, copy) in enumerate(sources[name]):
            siblings, folded = [], copy or leaf
            for tree, node in ((trees[name], i), (top, n)):
                for level in tree[:-1]:
                    run, place = level[node // RUN * RUN :][:RUN], node % RUN
                    siblings += run[:place] + run[place + 1 :]
                    folded = digest(*run[:place], folded, *run[place + 1 :])
                    node //= RUN
            result.append((key, leaf, trees[name][-1][0], top[-1][0], digest(*siblings), folded))
    return result


# Sizes around full runs, and one source of more leaves than a task builds at once.
@pytest.mark.parametrize("sizes", [[1], [16, 1], [17, 3, 256, 257], [4097, 1] + [2] * 17])
def test_proofs_match_a_tree_in_memory(spark, sizes):
    rows = []
    for source, size in enumerate(sizes):
        for i in range(size):
            leaf = digest(f"{source}/{i}")
            rows.append((1000003 * i % 7919, ["", "é", None][source] if source < 3 else f"s{source}", leaf, digest("x") if i % 7 == 0 else None))
    frame = spark.createDataFrame(rows, "doc_id long, source string, leaf string, copy string").repartition(5)
    found = prove_rows(frame, copy_column="copy").collect()
    assert all(r.verified == (r.folded_root == r.root) for r in found)
    columns = ("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root")
    assert sorted(tuple(r[c] for c in columns) for r in found) == sorted(expected(rows))


def test_leaves_hold_lengths_and_nulls(spark):
    rows = spark.createDataFrame([(1, "aé", None), (None, "", "x" * 200_000)], "a long, b string, c string")
    found = [r.d for r in rows.select(leaf_digest(F.col("a"), F.col("b"), F.col("c")).alias("d")).collect()]
    assert found == [digest("1:1", "3:aé", "-"), digest("-", "0:", "200000:" + "x" * 200_000)]


def test_repeated_and_unnamed_rows_and_empty_tables(spark):
    schema = "id long, source string, leaf string, tree string, at string"
    rows = [(None, None, digest("a"), "t", "a"), (2, None, digest("b"), "t", "a"), (2, None, digest("b"), "t", "a")]
    found = prove_rows(spark.createDataFrame(rows, schema), id_column="id").collect()
    assert sorted((r.doc_id or 0, r.leaf, r.verified) for r in found) == [(0, digest("a"), True)] + [(2, digest("b"), True)] * 2
    assert prove_rows(spark.createDataFrame([], schema), id_column="id").collect() == []


def test_places_in_the_log():
    for count in (1, 15, 16, 17, 255, 256, 300):
        height = len(levels(["x"] * count)) - 1
        leaves = [i.to_bytes(32, "big") for i in range(count)]
        log = append_nodes(leaves, height)
        places = [place_in_log(level, node, count) for level in range(height + 1) for node in range(-(-count // RUN**level))]
        assert sorted(places) == list(range(len(log) // 32))
        assert all(log[32 * place_in_log(0, i, count) :][:32] == leaf for i, leaf in enumerate(leaves))
