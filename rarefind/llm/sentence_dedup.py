"""Removal of passages that repeat across documents, by sliding spans of sentences.

Every shortest run of sentences with enough words is hashed, and the hashes are matched over the whole corpus.
Of each repeated run the first occurrence stays, and sentences that any other occurrence covers go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.llm.arrays import LOWER, hash_spans, mix, text_slices, word_bounds
from rarefind.llm.skew import join_counts
from rarefind.llm.storage import read_table, stored

#: Words that a span has at least. It takes as many sentences as they need, and a long one alone is enough.
WORDS = 15

_STOP = np.isin(np.arange(256), list(b".!?\n"))


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, words, first byte and text of each sentence; a sentence ends at a stop sign or a line's end."""
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    # Stops before a word's last byte do not count, so numbers and abbreviations stay whole.
    new = np.ones(len(starts), bool)
    lines = np.concatenate([[0], np.cumsum(data == 10)])[starts]
    new[1:] = _STOP[data[ends[:-1] - 1]] | (np.diff(lines) > 0) | (np.diff(row) > 0)
    begin = np.flatnonzero(new)
    place = np.arange(len(starts)) - np.repeat(begin, np.diff(np.append(begin, len(starts))))
    words = mix(hash_spans(data, starts, ends) ^ mix(place.astype(np.uint64)))
    hashes = np.add.reduceat(words, begin) if len(begin) else words
    return hashes, np.diff(np.append(begin, len(starts))), starts[begin], row[begin]


def spans(docs: DataFrame) -> DataFrame:
    """Spans of each text: ``hash, doc_id, sentence`` (the first one), ``length`` and ``again`` (the text had it before)."""

    def slide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                hashes, words, _, row = _sentences(data, offsets)
                total = np.concatenate([[0], np.cumsum(words)])
                # The shortest spans from each sentence on and up to each sentence: together they cover
                # every sentence of any longer run, also short ones at its ends.
                place = np.arange(len(hashes))
                end = np.searchsorted(total, total[:-1] + WORDS)
                begin = np.searchsorted(total, total[1:] - WORDS, "right") - 1
                onward = end <= np.searchsorted(row, row, "right")
                upto = begin >= np.searchsorted(row, row)
                at = np.concatenate([place[onward], begin[upto]])
                end = np.concatenate([end[onward], place[upto] + 1])
                at, end = np.divmod(np.unique(at * (len(hashes) + 1) + end), len(hashes) + 1)
                value = np.zeros(len(at), np.uint64)
                for i in range(int((end - at).max(initial=0))):
                    inside = np.flatnonzero(at + i < end)
                    value[inside] = mix(value[inside] ^ hashes[at[inside] + i]) + np.uint64(i)
                own = value ^ mix(row[at].astype(np.uint64))
                again = np.ones(len(at), bool)
                again[np.unique(own, return_index=True)[1]] = False
                first = np.searchsorted(row, row[at])
                ids = rows.column("doc_id").take(pa.array(row[at]))
                columns = [pa.array(value.view(np.int64)), ids, pa.array((at - first).astype(np.int32)), pa.array((end - at).astype(np.int32)), pa.array(again)]
                yield pa.RecordBatch.from_arrays(columns, ["hash", "doc_id", "sentence", "length", "again"])

    return docs.select("doc_id", "text").mapInArrow(slide, "hash long, doc_id long, sentence int, length int, again boolean")


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every sentence that a repeated span covers, except in the span's first occurrence.

    Occurrences are ordered by identifier and place. Returns one row per input row: ``doc_id``, ``n_sentences``,
    ``n_removed`` and the remaining ``text``. Null and empty texts stay as they are, and so do rows without an
    identifier. Rows that repeat an identifier count as one document.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    found = spans(docs.filter("doc_id IS NOT NULL"))
    # Counts and minima are combined before the shuffle, so a span may be in any number of documents.
    repeated = found.groupBy("hash").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    repeated = stored(repeated, "repeated-spans")
    later = join_counts(found, repeated, ["hash"], "doc_id").filter("doc_id <> first OR again")
    removed = later.groupBy("doc_id").agg(F.collect_set(F.struct("sentence", "length")).alias("spans"))  # of one document
    removed = stored(removed, "repeated-passages")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                _, _, begin, row = _sentences(data, offsets)
                first = np.searchsorted(row, np.arange(len(offsets)))
                counts, texts = [], []
                for i, (text, covered) in enumerate(zip(rows.column("text").to_pylist(), rows.column("spans").to_pylist())):
                    gone = np.zeros(first[i + 1] - first[i], bool)
                    for span in covered or ():
                        gone[span["sentence"] : span["sentence"] + span["length"]] = True
                    if gone.any():
                        edges = np.append(begin[first[i] : first[i + 1]], offsets[i + 1])
                        text = b"".join(data[a:b].tobytes() for a, b, x in zip(edges, edges[1:], gone) if not x).decode()
                    counts.append(int(gone.sum()))
                    texts.append(text)
                columns = [rows.column("doc_id"), pa.array(np.diff(first)), pa.array(counts, pa.int64()), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_sentences", "n_removed", "text"])

    joined = docs.join(removed, "doc_id", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(clean, "doc_id long, n_sentences long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier ones hold."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))
