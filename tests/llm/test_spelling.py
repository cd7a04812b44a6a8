"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from rarefind.llm.spelling import choose_pivots, group_variants, words_of


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def check(found: list, counts: dict[str, int]) -> None:
    """Compare with the definition, word by word."""
    assert len(found) == len(counts)
    partners = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if near(a, b):
            partners[a].append(b)
            partners[b].append(a)
    form = {}
    for word, others in partners.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    for r in found:
        root = r.word
        while form[root]:
            root = form[root]
        expected = (form[r.word], root, counts[r.word], len(partners[r.word]), counts.get(form[r.word]))
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == expected, r.word


def test_variants_match_all_pairs(spark):
    rng = random.Random(5)
    # Few letters, so that words share and repeat their bigrams.
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(6, 9))) for _ in range(700)}
    words |= {"aaaaaa", "aaaaaaa", "aaaaaaaa", "zzzzzz"}
    counts = {w: rng.choice([5, 6, 30, 200]) for w in sorted(words)}
    rows = spark.createDataFrame(list(counts.items()), "word string, n int")
    found = group_variants(rows.select("word", F.explode(F.sequence(F.lit(1), "n")).alias("copy"))).collect()
    check(found, counts)


def test_chains_lead_to_the_last_form(spark):
    counts = {"abcdefgh": 5, "abcdefg": 25, "abcdefx": 125, "abcdyfx": 625, "abcdyf": 3125}
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    found = group_variants(spark.createDataFrame(rows, "word string")).collect()
    check(found, counts)
    assert {r.root for r in found} == {"abcdyf"}


def test_words_of_odd_texts(spark):
    texts = [None, "", "One, TWO'three 4xÉté Āb", "Long " * 50_000]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", words_of(F.col("text")).alias("w"))
    words = {r.i: r.w for r in found.collect()}
    # The division sign lies among the letters' code points; A-Z alone is lower-cased.
    assert words == {0: [], 1: [], 2: ["one", "two", "three", "xÉté", "b"], 3: ["long"] * 50_000}


def test_rare_short_and_missing_words_are_left_out(spark):
    rows = [("kettle", "a")] * 5 + [("kettles", "a")] * 4 + [("cup", "a")] * 9 + [(None, "a")] * 9
    found = group_variants(spark.createDataFrame(rows, "word string, n string")).collect()
    assert [tuple(r) for r in found] == [("kettle", None, "kettle", 5, 0, None)]
    assert group_variants(spark.createDataFrame([], "word string")).collect() == []


def test_pivots_are_the_cheapest_that_do_not_overlap():
    rng = random.Random(3)
    for _ in range(500):
        heads, tails = ([rng.randint(1, 20) for _ in range(9)] for _ in range(2))
        rarest = sorted(rng.sample(range(9), rng.randint(3, 6)))
        first, second = choose_pivots(heads, tails, rarest)
        pairs = [(a, b) for a, b in combinations(rarest, 2) if b - a >= 2]
        assert (first, second) in pairs
        assert heads[first] + tails[second] == min(heads[a] + tails[b] for a, b in pairs)
