"""Toxicity of documents by multiple-instance learning.

Only whole documents are labelled, but it is single sentences that offend. A linear model scores each
sentence, and a document is toxic if any of its sentences is: their probabilities combine by noisy-or.
The model is trained on the labels of documents through that combination, and so learns to
locate the offending sentences as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.llm.arrays import LOWER, hash_spans, text_slices, word_bounds
from rarefind.llm.storage import read_table, stored

#: Labelled documents that the model is fitted on at most, chosen by a hash of their identifiers.
SAMPLE = 8000

FEATURES = 1 << 18

#: Besides whole words, their beginnings of these lengths in bytes are features.
BEGINNINGS = (4, 6)

#: A feature is used if it is in more toxic documents than chance puts there, by this many standard deviations.
LEAST_EXCESS = 4

_NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_STOP = np.isin(np.arange(256), list(b".!?\n"))


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of each word, the sentence of each word, the text of each sentence, and where sentences begin."""
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets, _NO_LETTER)
    spans = [ends, *(np.minimum(ends, starts + n) for n in BEGINNINGS)]
    features = np.stack([(hash_spans(data, starts, e) >> np.uint64(46)).astype(np.int32) for e in spans], axis=1)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    stops = np.concatenate([[0], np.cumsum(_STOP[data])])[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(stops) > 0) | (np.diff(row) > 0)
    return features, np.cumsum(new) - 1, row[new], starts[new]


def _probabilities(weights: np.ndarray, features: np.ndarray, sentence: np.ndarray, count: int) -> np.ndarray:
    """Of each sentence; the last weight is the bias."""
    total = np.bincount(sentence, weights[features].sum(axis=1), count) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(total, -30, 15)))


def fit(labelled: DataFrame, rounds: int = 80, rate: float = 0.3) -> np.ndarray:
    """Weights of the sentence model, from a bounded table of ``text, toxic``, in one task."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, toxic, sentences = [], [], 0
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                features, sentence, row, _ = _sentences(data, offsets)
                parts.append((features, (sentence + sentences).astype(np.int32), row + len(toxic)))
                toxic += rows.column("toxic").to_pylist()
                sentences += len(row)
        counts = np.zeros((2, FEATURES))
        for features, sentence, row in parts:
            words = row[sentence - sentence[:1]]
            for f in features.T:
                pairs = np.unique(words * FEATURES + f)
                kind = np.array(toxic, int)[pairs // FEATURES]
                counts += np.bincount(kind * FEATURES + pairs % FEATURES, minlength=2 * FEATURES).reshape(2, FEATURES)
        chance = counts.sum(axis=0) * (sum(toxic) / max(1, len(toxic)))
        used = (counts[1] - chance) / np.sqrt(chance + 0.5) >= LEAST_EXCESS
        weights = np.zeros(FEATURES + 1)
        weights[-1] = -5
        if parts and sentences:
            features, sentence, row = (np.concatenate(x) for x in zip(*parts))
            toxic = np.array(toxic, float)
            squares = np.full(FEATURES + 1, 1e-6)
            for _ in range(rounds):
                chance = _probabilities(weights, features, sentence, sentences)
                clean = np.exp(np.bincount(row, np.log1p(-chance), len(toxic)))
                # How much more of each sentence the labels ask for, through the noisy-or.
                pull = np.where(toxic[row] == 1, chance * clean[row] / np.maximum(1 - clean[row], 1e-9), -chance)
                slope = np.zeros(FEATURES + 1)
                for i in range(features.shape[1]):
                    slope[:-1] += np.bincount(features[:, i], pull[sentence], FEATURES)
                slope[-1] = pull.sum()
                slope[:-1] = np.where(used, slope[:-1] - weights[:-1], 0)
                squares += slope**2
                weights += rate * slope / np.sqrt(squares)
        yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32).tobytes()])], ["weights"])

    fitted = labelled.select("text", "toxic").coalesce(1).mapInArrow(train, "weights binary").first()
    return np.frombuffer(fitted.weights, np.float32) if fitted else np.full(FEATURES + 1, -5, np.float32)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = 0.7
) -> DataFrame:
    """How likely each text is toxic, and where.

    ``labels`` has ``doc_id, toxic`` (0 or 1; other rows are left out); at most ``SAMPLE`` of its rows are used.
    Returns one row per input row: ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from ``least`` on) and
    ``offending``, the byte positions at which sentences begin that are toxic by themselves. Texts without words,
    null ones among them, score 0. Without labels of both kinds all scores stay near 0.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    # Only identifiers are sorted, and SAMPLE of them are few enough to send to the texts.
    sample = labels.filter("toxic IN (0, 1)").select("doc_id", "toxic").distinct()
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE)
    # Stored first, so that the one task that fits the scorer reads no other texts.
    texts = stored(docs.join(F.broadcast(sample), "doc_id"), "toxicity-sample")
    weights = docs.sparkSession.sparkContext.broadcast(fit(texts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                features, sentence, row, begin = _sentences(data, offsets)
                chance = _probabilities(weights.value, features, sentence, len(row))
                scores = 1 - np.exp(np.bincount(row, np.log1p(-chance), len(rows)))
                bad = np.flatnonzero(chance >= 0.5)
                places = np.searchsorted(row[bad], np.arange(len(offsets)))
                offending = pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(begin[bad] - offsets[row[bad]]))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores), offending], ["doc_id", "score", "offending"])

    scored = docs.mapInArrow(score, "doc_id long, score double, offending array<long>")
    return scored.select("doc_id", "score", (F.col("score") >= least).cast("int").alias("predicted"), "offending")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels; the other third is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").filter(~held_out)
    scored = score_toxicity(docs, labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "offending")
