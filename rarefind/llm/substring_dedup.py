"""Removal of long strings that occur more than once, to the byte.

A string of ``length`` bytes is found by its anchor: the part of it with the lowest hash, which is the same
wherever the string occurs. Neighbouring strings mostly share their anchor, so a text becomes a short list of
ranges. Ranges that occur twice as a whole are repeated in full. Ranges that share an anchor and differ
lie at the edges of repeated passages. They are cut into cells of a few strings, which are compared in
the same way by the bytes that all strings of a cell share. Single strings are compared only in the cells where an
edge falls.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.llm.arrays import mix, text_slices
from rarefind.llm.skew import join_counts
from rarefind.llm.storage import read_table, stored

#: Bytes of an anchor. Any number below a string's length gives the same result. A long anchor is rarely shared
#: by texts that have only a common line, so fewer ranges need a closer look, at the price of more ranges.
ANCHOR = 200

#: Strings of a cell.
CELL = 8

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class _Hashes:
    """Hashes of any ``data[start:end]`` from running sums."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, _BASE, np.uint64)
        powers[0] = 1
        self.back = np.full(len(data) + 1, _INVERSE, np.uint64)
        self.back[0] = 1
        np.cumprod(self.back, out=self.back)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * np.cumprod(powers)[:-1], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def _anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """Place of the first lowest value in every run of ``width`` values."""
    packed = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.full(-(-len(packed) // width) * width, 2**64 - 1, np.uint64)
    blocks[: len(packed)] = packed
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(packed) - width + 1
    return (np.minimum(right[:count], left[width - 1 : width - 1 + count]) & np.uint64(2**32 - 1)).astype(np.int64)


def string_ranges(docs: DataFrame, length: int) -> DataFrame:
    """Ranges of string starts that share an anchor: ``core, whole`` (hashes of the anchor and of all that the
    strings cover), ``key, start, size`` and ``lead``, the bytes from the first start to the anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                if len(data) < length:
                    continue
                of, n = _Hashes(data), np.arange(len(data) - ANCHOR + 1)
                parts = of(n, n + ANCHOR)
                anchor = _anchors(parts, length - ANCHOR + 1)
                row = np.repeat(np.arange(len(rows)), np.diff(offsets))[: len(anchor)]
                inside = np.arange(len(anchor)) + length <= offsets[row + 1]
                new = np.ones(len(anchor), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
                start = np.flatnonzero(new)
                size = np.diff(np.append(start, len(anchor)))
                start, size = start[inside[start]], size[inside[start]]
                at = anchor[start]
                whole = of(start, start + size - 1 + length) ^ mix((size * length + at - start).astype(np.uint64))
                keys = rows.column("key").take(pa.array(row[start]))
                hashes = [pa.array(x.view(np.int64)) for x in (parts[at], whole)]
                places = [pa.array(x) for x in (start - offsets[row[start]], size, at - start)]
                yield pa.RecordBatch.from_arrays([*hashes, keys, *places], ["core", "whole", "key", "start", "size", "lead"])

    schema = "core long, whole long, key long, start long, size long, lead long"
    return docs.select("key", "text").mapInArrow(cut, schema)


def _cells(texts: DataFrame, length: int) -> DataFrame:
    """Cut the ``ranges`` of ``texts`` into cells: ``core`` (hash of the bytes that all strings of a cell share),
    ``key, start, offset`` (the place of the first string in its cell, counted from the last) and ``around``.

    ``around`` holds the bytes before and after the core. String ``i`` is the core with ``CELL - 1`` of them from ``i`` on.
    """
    beside = CELL - 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                ranges = rows.column("ranges")
                row = np.repeat(np.arange(len(rows)), ranges.value_lengths().to_numpy())
                start, size, lead = (ranges.flatten().field(x).to_numpy() for x in ("start", "size", "lead"))
                highest = lead // CELL
                count = highest - (lead - size + 1) // CELL + 1
                each = np.repeat(np.arange(len(start)), count)
                # A string belongs to the cell that its distance to the anchor names, wherever it occurs.
                last = (highest[each] - np.arange(len(each)) + (np.cumsum(count) - count)[each]) * CELL
                first = np.minimum(lead[each], last + beside)
                strings = first - np.maximum((lead - size + 1)[each], last) + 1
                anchor = (start + lead)[each]
                core = anchor - last + offsets[row[each]]
                end = core - beside + length
                padded = np.concatenate([np.zeros(beside, np.uint8), data, np.zeros(beside, np.uint8)])
                window = np.lib.stride_tricks.sliding_window_view(padded, beside)
                around = np.concatenate([window[core], window[end + beside]], axis=1)
                left = (beside - first + last)[:, None]
                place = np.arange(2 * beside)
                used = around[(place >= left) & (place < left + (strings + beside - 1)[:, None])]
                bounds = np.concatenate([[0], np.cumsum(strings + beside - 1)]).astype(np.int32)
                columns = [
                    pa.array(_Hashes(data)(core, end).view(np.int64)),
                    rows.column("key").take(pa.array(row[each])),
                    pa.array(anchor - first),
                    pa.array(first - last),
                    pa.Array.from_buffers(pa.binary(), len(each), [None, pa.py_buffer(bounds), pa.py_buffer(used)]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["core", "key", "start", "offset", "around"])

    return texts.mapInArrow(cut, "core long, key long, start long, offset long, around binary")


def _compared(ranges: DataFrame) -> DataFrame:
    """The ranges whose core occurs more than once. ``repeated`` says whether they occur more than once as a whole,
    and ``unsure`` marks one range of each kind where kinds share a core, and so perhaps some strings."""
    # All counts are combined before the shuffle, so a string may occur any number of times.
    cores = ranges.groupBy("core").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    cores = stored(cores.filter("n > 1").select("core", "n", F.expr("low <> high").alias("differ")), "shared-cores")
    shared = stored(join_counts(ranges, cores, ["core"], "key").drop("n"), "shared-ranges")
    kinds = shared.filter("differ").groupBy("core", "whole").agg(F.count("*").alias("n"), F.min("key").alias("first"))
    marked = join_counts(shared, stored(kinds, "range-kinds"), ["core", "whole"], "key", "left")
    repeated, unsure = F.expr("NOT differ OR n > 1"), F.expr("differ AND (n = 1 OR key = first)")
    return stored(marked.select(*ranges.columns, repeated.alias("repeated"), unsure.alias("unsure")), "compared-ranges")


def remove_repeated_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 400) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts anywhere else.

    Other places count in the same text too, overlapping ones included, and so do repeated rows. Returns a row per
    input row: ``doc_id, n_bytes, n_removed, n_spans`` (runs of removed bytes) and ``kept``, the remaining
    bytes, which may cut characters of several bytes. Null texts are empty; texts shorter than ``length`` stay whole.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    ranges = _compared(stored(string_ranges(docs, length), "string-ranges"))
    edges = ranges.filter("unsure").groupBy("key").agg(F.collect_list(F.struct("start", "size", "lead")).alias("ranges"))  # of one text
    cells = _cells(docs.join(edges, "key").select("key", "text", "ranges"), length)
    cells = cells.withColumn("whole", F.xxhash64("core", "offset", "around"))
    cells = _compared(stored(cells, "cells"))

    i = F.explode(F.sequence(F.lit(0), F.length("around") - CELL + 1)).alias("i")
    strings = cells.filter("unsure").select("key", "start", "core", "offset", "around", i)
    string = F.xxhash64("core", F.col("offset") - F.col("i"), F.substring("around", F.col("i") + 1, F.lit(CELL - 1)))
    strings = stored(strings.select("key", (F.col("start") + F.col("i")).alias("start"), string.alias("string")), "edge-strings")
    again = strings.groupBy("string").agg(F.count("*").alias("n")).filter("n > 1")
    repeated = (
        ranges.filter("repeated").select("key", "start", "size")
        .union(cells.filter("repeated").select("key", "start", (F.length("around") - CELL + 2).cast("long")))
        .union(strings.join(again, "string", "left_semi").select("key", "start", F.lit(1).cast("long")))
    )
    # Start and size share a number, because a list of structs takes four times the room.
    packed = F.shiftleft("start", 32) + F.col("size")
    repeated = stored(repeated.groupBy("key").agg(F.collect_list(packed).alias("ranges")), "repeated-strings")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                removed, runs, kept = [], [], []
                for i, own in enumerate(rows.column("ranges")):
                    text = data[offsets[i] : offsets[i + 1]]
                    step = np.zeros(len(text) + 1, np.int64)
                    if own.is_valid:
                        start, size = np.divmod(own.values.to_numpy(), 1 << 32)
                        np.add.at(step, start, 1)
                        np.add.at(step, start + size - 1 + length, -1)
                    gone = np.cumsum(step[:-1]) > 0
                    removed.append(int(gone.sum()))
                    runs.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
                    kept.append(text[~gone].tobytes())
                columns = [rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = docs.join(repeated, "key", "left").select("doc_id", "text", "ranges")
    return joined.mapInArrow(clean, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    cleaned = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
