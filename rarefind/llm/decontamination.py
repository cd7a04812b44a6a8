"""Finding benchmark passages in documents by latent semantic retrieval.

Benchmark passages become TF-IDF vectors, with document frequencies counted over the whole corpus, and
a randomised singular value decomposition gives the space that each group of them spans. A group has no
more passages than its space has dimensions, so that none of them is lost in it. Every document is cut into
overlapping windows; those that carry enough of the benchmark's words are projected into that space
and compared with all passages by cosine. Candidates count if they hold a long common subsequence with
the passage and its most telling words, so that paraphrases are found and chance overlaps are not.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.llm.arrays import LOWER, hash_spans, text_slices, word_bounds
from rarefind.llm.storage import read_table

#: Passages that are searched for at once; larger benchmarks take several turns.
BLOCK = 4000

#: Passages of a group, and dimensions of its latent space.
RANK = 200

#: Half the words of a window. Windows overlap by half.
STEP = 16

#: Cosine from which a window is a candidate; less for passages that are much longer than a window.
LEAST_COSINE = 0.5

#: Parts of a passage's words, in order, and of its rarest words that a document must hold.
LEAST_COMMON = 0.7
LEAST_ANSWER = 0.6


def _word_hashes(text: bytes) -> np.ndarray:
    data = LOWER[np.frombuffer(text, np.uint8)]
    starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
    return hash_spans(data, starts, ends)


def _places(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Position of each hash in the sorted ``vocabulary``, or -1."""
    bits = np.zeros(1 << 16, bool)
    bits[vocabulary >> np.uint64(48)] = True
    found = np.flatnonzero(bits[hashes >> np.uint64(48)])
    at = np.minimum(np.searchsorted(vocabulary, hashes[found]), len(vocabulary) - 1)
    result = np.full(len(hashes), -1, np.int64)
    same = vocabulary[at] == hashes[found]
    result[found[same]] = at[same]
    return result


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many documents each word of ``vocabulary`` occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch):
                data = LOWER[data]
                starts, ends, first = word_bounds(data, offsets)
                place = _places(hash_spans(data, starts, ends), vocabulary)
                row = np.repeat(np.arange(len(first) - 1), np.diff(first))
                seen = np.unique(row[place >= 0] * len(vocabulary) + place[place >= 0])
                total += np.bincount(seen % len(vocabulary), minlength=len(vocabulary))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "n"])

    result = np.zeros(len(vocabulary))
    for r in docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        result[r[0]] = r[1]
    return result


def latent_space(passages: DataFrame, vocabulary: np.ndarray, idf: np.ndarray, rank: int, rounds: int = 3) -> np.ndarray:
    """An orthonormal basis of the leading right singular vectors of the passages' TF-IDF matrix.

    A random basis is multiplied by the matrix and its transpose, passage by passage in the tasks, whose
    sums are then made orthogonal; a few rounds of this turn it towards the leading singular vectors.
    """
    basis = np.random.default_rng(7).standard_normal((len(vocabulary), rank)).astype(np.float32)

    for _ in range(rounds):

        def multiply(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for text in batch.column("text").to_pylist():
                    place, n = np.unique(_places(_word_hashes((text or "").encode()), vocabulary), return_counts=True)
                    weight = (n * idf[place]).astype(np.float32) / max(1e-9, np.linalg.norm(n * idf[place]))
                    total[place] += np.outer(weight, weight @ basis[place])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["part"])

        total = np.zeros_like(basis)
        for part in passages.select("text").coalesce(4).mapInArrow(multiply, "part binary").toLocalIterator():
            total += np.frombuffer(part[0], np.float32).reshape(basis.shape)
        basis = np.linalg.qr(total)[0].astype(np.float32)
    return basis


def common_subsequence(passage: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, with the passage's positions as the bits of a number."""
    at: dict[int, int] = {}
    for i, word in enumerate(passage):
        at[word] = at.get(word, 0) | 1 << i
    everything = (1 << len(passage)) - 1
    open_ = everything
    for word in words:
        match = open_ & at.get(word, 0)
        open_ = ((open_ + match) | (open_ - match)) & everything
    return len(passage) - open_.bit_count()


def find_passages(
    docs: DataFrame,
    passages: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Find documents that hold passages of a benchmark, word for word or paraphrased.

    Returns a row per input row: ``row`` (the input row as a struct), ``item_id`` of the passage
    that it holds the largest part of, ``common`` (that part) and ``kept`` (true if it holds none).
    Ties take the smallest item. Null and empty documents hold nothing; null and empty passages are
    found nowhere. With an empty benchmark every document is kept.
    """
    docs = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    passages = passages.select(F.col(item_id_column).cast("long").alias("item_id"), F.col(item_text_column).alias("text"))
    # The benchmark is a fixed set of questions, and it is searched in blocks of bounded size.
    items = sorted((r.item_id, r.text) for r in passages.dropna().distinct().toLocalIterator() if r.text.split())
    result = docs.select("*", F.lit(None).cast("long").alias("item_id"), F.lit(0.0).alias("common"))
    for begin in range(0, len(items), BLOCK):
        result = _search(result, docs, items[begin : begin + BLOCK])
    return result.select("row", "item_id", "common", F.col("item_id").isNull().alias("kept"))


class _Group(NamedTuple):
    """Passages that share a latent space, and what a search for them needs."""

    ids: list[int]
    passages: list[list[int]]
    answers: list[set[int]]  # the most telling words of each
    vocabulary: np.ndarray
    weight: np.ndarray  # of each word; the last place is that of words outside the vocabulary
    latent: np.ndarray
    vectors: np.ndarray
    cosines: np.ndarray  # from which a window is a candidate for each passage
    least: float  # weight of benchmark words that a window with its share of a passage carries
    longest: int


def _group(spark: SparkSession, items: list[tuple[int, str]], vocabulary: np.ndarray, idf: np.ndarray) -> _Group:
    words = [_word_hashes(t.encode()) for _, t in items]
    own = np.unique(np.concatenate(words))
    vocabulary, idf = own, idf[np.searchsorted(vocabulary, own)]
    table = spark.createDataFrame(items, "item_id long, text string")
    latent = latent_space(table, vocabulary, idf, min(RANK, len(items), len(vocabulary))) * idf[:, None]
    vectors, energy, answers = [], [], []
    for w in words:
        place = np.searchsorted(vocabulary, w)
        vectors.append(latent[place].sum(axis=0))
        energy.append((idf[place] ** 2).sum())
        rare = np.unique(place)
        answers.append(set(vocabulary[rare[np.argsort(-idf[rare], kind="stable")][: max(1, len(rare) // 3)]].tolist()))
    vectors = np.array(vectors, np.float32)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    lengths = np.array([len(w) for w in words])
    return _Group(
        ids=[i for i, _ in items],
        passages=[w.tolist() for w in words],
        answers=answers,
        vocabulary=vocabulary,
        weight=np.append(idf**2, 0),
        latent=np.vstack([latent, np.zeros_like(latent[:1])]),
        vectors=vectors,
        cosines=np.minimum(LEAST_COSINE, np.sqrt(STEP / lengths)),
        least=float((energy * np.minimum(1, STEP / lengths)).min() / 2),
        longest=int(lengths.max()),
    )


def _candidates(group: _Group, hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, int]]:
    """Windows of words, and the passages of the group that they are near to."""
    place = _places(hashes, group.vocabulary)
    sums = np.concatenate([[0], np.cumsum(group.weight[place], dtype=np.float64)])
    rich = np.flatnonzero(sums[end] - sums[begin] >= group.least)
    for part in np.array_split(rich, len(rich) // 512 + 1):
        inside = begin[part, None] + np.arange(2 * STEP)
        known = np.where(inside < end[part, None], place[np.minimum(inside, len(place) - 1)], -1)
        windows = group.latent[known].sum(axis=1)
        cosines = windows @ group.vectors.T / np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), 1e-9)
        near, items = np.nonzero(cosines >= group.cosines)
        yield from zip(part[near], items)


def _search(result: DataFrame, docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = np.unique(np.concatenate([_word_hashes(t.encode()) for _, t in items]))
    counts = document_frequencies(docs, vocabulary)
    idf = np.log((counts.max() + 2) / (counts + 1)).astype(np.float32) + np.float32(0.1)
    groups = [_group(spark, items[begin : begin + RANK], vocabulary, idf) for begin in range(0, len(items), RANK)]
    shared = spark.sparkContext.broadcast(groups)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                found, common = rows.column("item_id").to_pylist(), rows.column("common").to_pylist()
                data = LOWER[data]
                starts, ends, first = word_bounds(data, offsets)
                hashes = hash_spans(data, starts, ends)
                # Windows start every STEP words from the start of each text.
                begin = np.concatenate([np.arange(a, b, STEP) for a, b in zip(first[:-1], first[1:])] or [first[:0]])
                row = np.searchsorted(first, begin, "right") - 1
                end = np.minimum(begin + 2 * STEP, first[row + 1])
                for group in shared.value:
                    for w, item in _candidates(group, hashes, begin, end):
                        r, passage, answer = row[w], group.passages[item], group.answers[item]
                        text = hashes[max(first[r], begin[w] - group.longest) : min(first[r + 1], end[w] + group.longest)].tolist()
                        if len(answer.intersection(text)) / len(answer) >= LEAST_ANSWER:
                            share = common_subsequence(passage, text) / len(passage)
                            if share >= LEAST_COMMON and (share, -group.ids[item]) > (common[r], -(found[r] or 0)):
                                found[r], common[r] = group.ids[item], share
                columns = [rows.column("row"), rows.column("text"), pa.array(found, pa.int64()), pa.array(common, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["row", "text", "item_id", "common"])

    return result.mapInArrow(search, result.schema)


def remove_contaminated(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark."""
    return find_passages(docs, passages).filter("kept").select("row.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the benchmark passage that it holds, if any."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("row.doc_id", "item_id", "common", "kept")
