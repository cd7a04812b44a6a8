"""Token counts of documents under a word-piece vocabulary.

Greedy longest-match tokenisation takes, again and again, the longest token that the rest of a word
starts with. An automaton counts the pieces in one pass over the bytes: it is the trie of the vocabulary
with a failure link at every place where the next byte cannot follow, and with the number of tokens
that are finished on that link, so that no piece is ever built.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.llm.arrays import LOWER, hash_spans, text_slices, word_bounds
from rarefind.llm.storage import read_table


def load_vocabulary(path: str, word_end: str = "</w>") -> list[bytes]:
    """Pieces of a tokenizer file, as bytes and without the mark that some carry for the end of a word.

    Such files write bytes as printable characters: those of Latin-1 that print stand for
    themselves, and the others follow from code point 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    pieces = {token.removesuffix(word_end) for token in vocabulary}
    return sorted(bytes(byte[c] for c in piece) for piece in pieces if piece and all(c in byte for c in piece))


class Automaton(NamedTuple):
    """Trie edges as sorted keys ``256 * state + byte`` with their targets, and by state its failure link.

    A link leads to the state that is left once the longest tokens at the start of the state's bytes are popped,
    and ``popped`` is their number. ``rest`` is the number of tokens that finish a word ending in the state, 0 if none
    can. Words start in state 0; state 1 is for bytes that no token can spell.
    """

    edges: np.ndarray
    targets: np.ndarray
    link: np.ndarray
    popped: np.ndarray
    rest: np.ndarray


def build_automaton(tokens: list[bytes]) -> Automaton:
    trie: list[dict[int, int]] = [{}, {}]
    whole = set()
    for token in tokens:
        node = 0
        for b in token:
            if b not in trie[node]:
                trie[node][b] = len(trie)
                trie.append({})
            node = trie[node][b]
        whole.add(node)
    link, popped, rest = [1] * len(trie), [0] * len(trie), [0] * len(trie)
    queue = deque((child, 0, b) for b, child in trie[0].items())
    while queue:
        node, parent, b = queue.popleft()
        if node in whole:
            link[node], popped[node], rest[node] = 0, 1, 1
        else:
            state, count = link[parent], popped[parent]
            while state != 1 and b not in trie[state]:
                state, count = link[state], count + popped[state]
            if state != 1:
                link[node], popped[node] = trie[state][b], count
                rest[node] = count + rest[link[node]] if rest[link[node]] else 0
        queue.extend((child, node, c) for c, child in trie[node].items())
    edges = sorted((256 * node + b, child) for node, children in enumerate(trie) for b, child in children.items())
    keys, targets = np.array(edges or [(-1, 1)]).T
    return Automaton(keys, targets, *map(np.array, (link, popped, rest)))


def count_tokens(
    docs: DataFrame, vocabulary: list[bytes], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Words and tokens of each text: ``doc_id, n_words, n_tokens``.

    Words are split at ASCII white space, with A-Z in lower case. A word that the vocabulary cannot spell
    counts as one token. Null and empty texts have none. Repeated rows are counted each by itself.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(build_automaton(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges, targets, link, popped, rest = automaton.value
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                data = LOWER[data]
                starts, ends, first = word_bounds(data, offsets)
                # Each distinct word runs through the automaton once, all of them side by side.
                _, one, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
                at, end = starts[one], ends[one]
                state, tokens = np.zeros(len(one), np.int64), np.zeros(len(one), np.int64)
                live = np.arange(len(one))
                while len(live):
                    key = 256 * state[live] + data[at[live]]
                    edge = np.minimum(np.searchsorted(edges, key), len(edges) - 1)
                    fits = edges[edge] == key
                    on, off = live[fits], live[~fits]
                    state[on] = targets[edge[fits]]
                    at[on] += 1
                    # Each link shortens what is left of the word's bytes, so all links together take linear time.
                    tokens[off] += popped[state[off]]
                    state[off] = link[state[off]]
                    live = live[(at[live] < end[live]) & (state[live] != 1)]
                tokens = np.where(rest[state] > 0, tokens + rest[state], 1)
                sums = np.concatenate([[0], np.cumsum(tokens[which])])
                columns = [rows.column("doc_id"), pa.array(np.diff(first)), pa.array(sums[first[1:]] - sums[first[:-1]])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])

    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return docs.mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Tokens of every document; the vocabulary defaults to the one in the folder ``TOKENIZER_DIR`` names."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, data_dir, "documents"), load_vocabulary(path))
