"""Words of Arrow text columns as NumPy arrays.

Tasks that look at every word of a corpus work on the UTF-8 bytes of many rows at once.
A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that a step works on at once, unless one row alone is longer.
SLICE_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut ``batch`` into runs of rows with about ``SLICE_BYTES`` of text.

    Gives the rows, their text as bytes, and the offsets at which texts start and end. Null texts are empty.
    """
    texts = batch.column(column)
    if texts.null_count:
        texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(row, end - row), whole[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_bounds(
    data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the number of the first word of each text (with the total last).

    ``gaps`` says for every byte value whether it separates words.
    """
    solid = ~gaps[data]
    padded = np.zeros(len(data) + 2, np.int8)
    padded[1:-1] = solid
    step = np.diff(padded)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    # Neighbouring texts have nothing between them: cut words that run over an offset.
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[solid[cuts] & solid[cuts - 1]]
    if len(cuts):
        starts = np.insert(starts, np.searchsorted(starts, cuts), cuts)
        ends = np.insert(ends, np.searchsorted(ends, cuts), cuts)
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _SHIFT)) * _ODD
    return values ^ (values >> _SHIFT)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]``, over every byte."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.lib.stride_tricks.sliding_window_view(padded, 8)
    left = ends - starts
    result = mix(left.astype(np.uint64))
    live, at = slice(None), starts
    while len(at):
        value = np.ascontiguousarray(eights[at]).view("<u8")[:, 0] & _KEEP[np.minimum(left, 8)]
        result[live] = mix(result[live] ^ (value * _ODD))
        more = np.flatnonzero(left > 8)
        live = more if isinstance(live, slice) else live[more]
        at, left = at[more] + 8, left[more] - 8
    return result


def join_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` neighbouring values."""
    count = max(0, len(hashes) - length + 1)
    result = np.full(count, length, np.uint64)
    for i in range(length):
        result = mix(result ^ hashes[i : i + count])
    return result


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``length`` words, A-Z in lower case.

    A text with fewer words has its whole sequence as the one member; one without words has none.
    """
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets)
    hashes = hash_spans(data, starts, ends)
    runs = join_hashes(hashes, length)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= length:
            yield np.unique(runs[a : b - length + 1])
        else:
            yield join_hashes(hashes[a:b], b - a) if b > a else hashes[:0]
