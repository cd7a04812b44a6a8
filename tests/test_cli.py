"""The command-line runner resolves job names to library functions."""

from __future__ import annotations

import pytest

from rarefind.__main__ import resolve
from rarefind.plans import exploration
from rarefind.streaming import requests


def test_resolves_plan_and_streaming_jobs():
    assert resolve("exploration.table_profile") is exploration.table_profile
    assert resolve("streaming.requests.score_stream") is requests.score_stream


def test_unknown_job_fails():
    with pytest.raises(AttributeError):
        resolve("exploration.no_such_job")
