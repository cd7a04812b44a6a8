"""Text quality from weak labels.

Several simple rules each call a document good or bad, or abstain. None is reliable, and how reliable each
one is follows, without any true labels, from how often they agree: expectation-maximisation estimates
their accuracies from the counts of all vote patterns in the corpus. The patterns' posterior
probabilities then train a linear scorer over hashed word shapes, which also judges where the rules abstain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.llm.arrays import hash_spans, join_hashes, text_slices, word_bounds
from rarefind.llm.storage import read_table, stored

#: Documents that the scorer is fitted on at most, chosen by a hash of their identifiers.
SAMPLE = 8000

SHAPES = 1 << 11

#: Rules: a document is bad from the second value on and good up to the first; between them the rule abstains.
#: Rules that look for faults call nothing good. Each measures a share of the words: those that repeat the one
#: before, those that end in a sign other than punctuation, those that are signs only, those missing to 20 words, all
#: with one of these faults but the last, those seen before in the text, and the pairs seen before.
RULES = {
    "repeated": (-1, 0.2),
    "signed": (-1, 0.2),
    "signs": (-1, 0.15),
    "short": (-1, 0.8),
    "odd": (0.05, 0.12),
    "seen": (-1, 0.65),
    "pairs seen": (-1, 0.3),
}

_CLASS = np.full(256, 3, np.uint64)  # other signs
for _bytes, _kind in ((b"abcdefghijklmnopqrstuvwxyz", 0), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1), (b".,;:!?)\"'", 2), (bytes(range(128, 256)), 0), (b"0123456789", 4)):
    _CLASS[list(_bytes)] = _kind


def _measures(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, what the rules measure, and its normalised counts of hashed word shapes."""
    starts, ends, first = word_bounds(data, offsets)
    texts, n = len(first) - 1, np.diff(first)
    row = np.repeat(np.arange(texts), n)
    hashes = hash_spans(data, starts, ends)
    before = np.zeros(len(hashes), bool)
    before[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    head, tail = _CLASS[data[starts]], _CLASS[data[np.maximum(ends - 1, 0)]]
    own = hashes ^ (row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def seen(values: np.ndarray) -> np.ndarray:
        result = np.ones(len(hashes), bool)
        result[np.unique(values, return_index=True)[1]] = False
        result[len(values) :] = False
        return result

    signed, signs = (tail == 3) & (head != 3), (head == 3) & (tail == 3)
    shares = [np.bincount(row, x, texts) / np.maximum(n, 1) for x in (before, signed, signs, before | signed | signs, seen(own), seen(join_hashes(own, 2)))]
    measures = [*shares[:3], 1 - np.minimum(n, 20) / 20, *shares[3:]]
    length = np.minimum(ends - starts, 15).astype(np.uint64) // np.uint64(2)
    shape = head | tail << np.uint64(3) | length << np.uint64(6) | before.astype(np.uint64) << np.uint64(9)
    pairs = join_hashes(shape, 2)
    columns = np.concatenate([join_hashes(shape, 1), pairs]) % np.uint64(SHAPES)
    where = np.concatenate([row, row[:-1]]) if len(row) else row
    counts = np.bincount(where * SHAPES + columns.astype(np.int64), minlength=texts * SHAPES).reshape(texts, SHAPES)
    counts = np.sqrt(counts).astype(np.float32)
    return np.stack(measures, axis=1), counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def _votes(measures: np.ndarray) -> np.ndarray:
    """1 good, 0 bad, 2 abstains, by text and rule."""
    good, bad = np.array(list(RULES.values())).T
    return np.where(measures >= bad, 0, np.where(measures <= good, 1, 2))


def pattern_posteriors(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """The probability that a document with each vote pattern is good, by expectation-maximisation."""
    if not patterns:
        return {}
    votes, n = np.array(list(patterns)), np.array(list(patterns.values()), float)
    # The start trusts the rules: a bad vote outweighs good ones, as most rules see one fault only.
    good = np.where((votes == 0).any(axis=1), 0.1, 0.95)
    for _ in range(rounds):
        log = np.zeros((2, len(votes)))
        for side, weight in enumerate((n * (1 - good), n * good)):
            log[side] += np.log((weight.sum() + 1) / (n.sum() + 2))
            for rule in votes.T:
                # Silence counts too: rules for rare faults are silent on most bad documents, so it weighs little.
                counts = np.bincount(rule, weight, 3) + 0.1
                log[side] += np.log(counts / counts.sum())[rule]
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return dict(zip(patterns, good.tolist()))


def _fit(docs: DataFrame, posteriors: dict[tuple[int, ...], float], rounds: int = 300) -> np.ndarray:
    """Weights of the linear scorer, from a bounded table, in one task; the last one is the bias."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, y = [np.zeros((0, SHAPES), np.float32)], []
        for batch in batches:
            for _, data, offsets in text_slices(batch):
                measures, shapes = _measures(data, offsets)
                x.append(shapes)
                y += [posteriors.get(tuple(v), 0.5) for v in _votes(measures).tolist()]
        x, y = np.concatenate(x), np.array(y)
        weights, speed = np.zeros(SHAPES + 1, np.float32), np.zeros(SHAPES + 1, np.float32)
        for _ in range(rounds if len(y) else 0):
            miss = y - 1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1])))
            slope = np.append(miss @ x, miss.sum()) / len(y) - 1e-5 * weights
            speed = 0.9 * speed + slope
            weights = (weights + 2 * speed).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()])], ["weights"])

    fitted = docs.select("text").coalesce(1).mapInArrow(train, "weights binary").first()
    return np.frombuffer(fitted.weights, np.float32) if fitted else np.zeros(SHAPES + 1, np.float32)


def score_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = 0.5) -> DataFrame:
    """How likely each text is of good quality.

    Returns one row per input row: ``doc_id``, ``score`` (0 to 1) and ``kept`` (from ``least`` on). Null and empty
    texts score 0. Repeated rows score alike. An empty table gives no rows.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch):
                yield pa.RecordBatch.from_arrays([pa.array(_votes(_measures(data, offsets)[0]).tolist())], ["votes"])

    counted = docs.select("text").mapInArrow(vote, "votes array<long>").groupBy("votes").count()
    posteriors = pattern_posteriors({tuple(r.votes): r["count"] for r in counted.collect()})  # at most 3 ** 7 patterns
    # Only identifiers are sorted, and SAMPLE of them are few enough to send to the texts.
    sample = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    # Stored first, so that the one task that fits the scorer reads no other texts.
    texts = stored(docs.join(F.broadcast(sample), "doc_id"), "quality-sample")
    weights = _fit(texts, posteriors)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                scores = 1 / (1 + np.exp(-(_measures(data, offsets)[1] @ weights[:-1] + weights[-1]).astype(np.float64)))
                scores = np.where(np.diff(offsets) > 0, scores, 0)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.mapInArrow(score, "doc_id long, score double").withColumn("kept", F.col("score") >= least)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document."""
    return score_quality(read_table(spark, data_dir, "documents"))
