"""The corpus pipeline over small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "sun"]) for _ in range(3)) for _ in range(words))


def test_copies_and_benchmark_passages_do_not_reach_the_mix(spark, tmp_path):
    passage = prose(100, 40)
    texts = [prose(i, 150) for i in range(12)]
    texts += [texts[0].upper(), texts[1] + " end", prose(50, 60) + " " + passage + " " + prose(51, 60)]
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(12))
    assert all(r.taken <= 3 * r.size for r in mixed)
