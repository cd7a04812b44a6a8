"""Screening as a stream: increments and a restart neither lose nor repeat requests."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from rarefind.plans import ingest
from rarefind.streaming.requests import screen_requests_stream

COLS = ["request_id", "accepted", "reason", "field", "Time", "Amount"]


def test_stream_resumes_without_loss_or_repeats(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    table = pq.read_table(os.path.join(data_dir, "scoring_requests.parquet"))
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/screen"
    third = table.num_rows // 3
    pq.write_table(table.slice(0, third), os.path.join(source, "part-0.parquet"))
    first = screen_requests_stream(spark, source, out_dir=out, file_glob="part-*.parquet").count()
    assert first == third
    # more files arrive after a stop; the restart picks up only the new ones
    pq.write_table(table.slice(third, third), os.path.join(source, "part-1.parquet"))
    pq.write_table(table.slice(2 * third), os.path.join(source, "part-2.parquet"))
    streamed = screen_requests_stream(spark, source, out_dir=out, file_glob="part-*.parquet")
    batch = ingest.parse_scoring_requests(spark, data_dir)

    def rows(df):
        return sorted(map(tuple, df.select(*COLS).collect()), key=str)

    assert rows(streamed) == rows(batch)
