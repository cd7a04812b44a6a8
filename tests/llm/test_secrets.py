"""Secret scans against Python's regular expressions. All credentials here are made up for the tests."""

from __future__ import annotations

import re

import pytest

from rarefind.llm.secrets import KINDS, REACH, find_secrets, span_list

ACCESS = "AKIA" + "QWERTY1234567890"
KEY = "abcdEFGH1234" * 3
STRONG = {
    "assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


@pytest.fixture(scope="module")
def found(spark):
    def run(texts):
        rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
        result = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, row string, hex string").repartition(3))
        lists = {r.doc_id: r.s for r in result.select("doc_id", span_list(result.spans).alias("s")).collect()}
        assert len(lists) == len(texts)
        return [lists[i] for i in range(len(texts))]

    return run


def test_strong_patterns_match_python(found):
    texts = [
        None,
        "",
        "nothing here: at all = 1",
        'é😀 Token = "abcdef123456" and PASSWORD:short password=token=abcdefghijkl',
        "apikey='api_key: abcdefghijklmnop' secret==abcdefghijklmn",
        f"{ACCESS} AKIAAKIA {ACCESS}{ACCESS} AKIA12",
        "0123456789abcdef 0123456789abcde 0123456789abcdef0 x0123456789ABCDEF",
        "token=0123456789abcdef0123 " * 3000,
    ]
    for text, spans in zip(texts, found(texts)):
        expected = []
        for rank, (name, (pattern, fits)) in enumerate(STRONG.items()):
            for m in re.finditer(pattern, text or ""):
                if fits(m):
                    expected.append((m.start(), rank, f"{name}:{m.start()}:{m.end()}"))
        assert spans == ",".join(e[2] for e in sorted(expected))


def test_weak_parts_count_only_with_their_complements(found):
    far = " " * REACH
    url = "https://db.example.org/x"
    texts = [
        KEY,
        url,
        "user: alice",
        f"{ACCESS} {KEY}",
        f"{KEY}{far}{ACCESS}",
        f"user: alice {KEY} {url}",
        f"{url} user: alice",
        f"{url}{far}user=alice, password=abcdefghijkl",
        f"user=alice password={KEY}",
    ]
    kinds = [[s.split(":")[0] for s in spans.split(",") if s] for spans in found(texts)]
    assert kinds == [
        [],
        [],
        [],
        ["access", "key"],
        ["access"],
        ["login", "key", "endpoint"],
        [],
        ["login", "assign"],
        ["login", "assign"],
    ]


def test_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string"
    rows = [(1, ACCESS), (1, ACCESS), (None, ACCESS)]
    spans = [r.spans for r in find_secrets(spark.createDataFrame(rows, schema)).collect()]
    assert [[(s.start, s.end, s.kind) for s in found] for found in spans] == [[(0, 20, "access")]] * 3
    assert find_secrets(spark.createDataFrame([], schema)).collect() == []
    assert [k.name for k in KINDS if not k.needs] == list(STRONG)
