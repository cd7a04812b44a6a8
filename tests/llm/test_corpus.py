"""Corpus operators against brute force, on small made-up documents that include odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rarefind.llm import (
    decontamination,
    exact_dedup,
    language,
    mixing,
    near_dedup,
    quality,
    sentence_dedup,
    skew,
    substring_dedup,
    token_counts,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, kept string, row string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choice(["ka", "lo", "mi", "ter", "sun", "é"]) for _ in range(3)) + rng.choice(["", "", "", "", "."])
        for _ in range(words)
    )


@pytest.fixture(scope="module")
def rows():
    long = prose(1, 3000)
    passage = prose(2, 120)
    texts = [None, "", " \n", "One two", "ONE two", "É", "é", long, long + " end", passage, prose(3, 80) + " " + passage]
    texts += [passage.replace("ka", "KA"), "x" * 1000, prose(4, 200), prose(4, 200), prose(4, 199) + " other", prose(5, 60)]
    result = [(i, t, "en" if i % 3 else None, "ab"[i % 2] if i % 5 else None, "x", "y") for i, t in enumerate(texts)]
    return [*result, result[13], (None, "no id at all", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text: str | None) -> bytes:
    return (text or "").encode().lower()


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_one_of_equal_texts_stays(docs, rows, keep):
    marked = exact_dedup.mark_copies(docs, keep=keep).collect()
    assert len(marked) == len(rows)
    sizes = Counter(lowered(r[1]) for r in rows)
    assert all(m.group_size == sizes[lowered(m.row.text)] for m in marked)
    kept = [m for m in marked if m.kept]
    assert Counter(lowered(m.row.text) for m in kept) == Counter(set(sizes))
    best = min if keep == "smallest" else max
    for m in kept:
        ids = [r[0] for r in rows if lowered(r[1]) == lowered(m.row.text) and r[0] is not None]
        assert m.row.doc_id == m.keep_id == (best(ids) if ids else None)
        assert m.text_sha256 == hashlib.sha256(lowered(m.row.text)).hexdigest()


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        words = lowered(text).split()
        sets[i] = {tuple(words[k : k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_dedup.near_duplicates(docs, shingle=3, percent=85).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group.get(r.doc_id))


def test_near_duplicates_are_found_among_documents_of_one_template(spark):
    # All share 80 of 100 words; only the two of a pair, which lie far apart in the table, share 84 of 96.
    texts = []
    for i in range(800):
        own = [f"pair{i % 400}word{k}" for k in range(4)] + [f"own{i}word{k}" for k in range(6)]
        texts.append((i, " ".join([f"template{k}" for k in range(80)] + own)))
    found = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), shingle=1, percent=85)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i % 400 for i in range(800)}


def test_near_duplicates_are_found_where_all_others_are_almost_as_similar(spark):
    # All share 1,000 of 1,188 words (0.842); the two of a pair share 1,008 of 1,180 (0.854).
    texts = []
    for i in range(1000):
        own = [f"pair{i % 500}word{k}" for k in range(8)] + [f"own{i}word{k}" for k in range(86)]
        texts.append((i, " ".join([f"template{k}" for k in range(1000)] + own)))
    found = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), shingle=1, percent=85)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i % 500 for i in range(1000)}


def test_changed_copies_are_linked_by_their_original(spark):
    # Made-up words: every copy has 0.887 in common with the original, and two copies only 0.786.
    words = [f"w{i}" for i in range(100)]
    texts = [(700, " ".join(words))]
    for i in range(1500):
        changed = set(random.Random(i).sample(range(100), 6))
        texts.append((i if i < 700 else i + 1, " ".join(f"x{i}y{j}" if j in changed else w for j, w in enumerate(words))))
    found = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), shingle=1, percent=85)
    assert {r.component_id for r in found.collect()} == {0}


def test_near_duplicates_go_by_row(spark):
    text, unique = prose(6, 100), prose(7, 100)
    rows = [(1, text, "a"), (2, text + " end", "b"), (3, text, "c"), (3, unique, "d"), (4, None, "e"), (None, text, "f"), (5, "", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone_id string")
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.gone_id for r in kept.collect()) == ["a", "d", "e", "f", "g"]


def test_frequent_keys_join_like_others(spark):
    rows = spark.range(6000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS k", "IF(id % 2 = 0, NULL, 1) AS l")
    counts = rows.filter("k < 4000").groupBy("k").agg(F.count("*").alias("n"))
    for how in ("inner", "left"):
        found = skew.join_counts(rows, counts, ["k"], "id", how).select("id", "k", "l", "n")
        assert sorted(found.collect(), key=str) == sorted(rows.join(counts, "k", how).select("id", "k", "l", "n").collect(), key=str)


def without_repeated_strings(rows) -> Counter:
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    counts = Counter(t[p : p + 400] for _, t in texts for p in range(len(t) - 399))
    expected = Counter()
    for i, t in texts:
        gone = {q for p in range(len(t) - 399) if counts[t[p : p + 400]] > 1 for q in range(p, p + 400)}
        expected[i, len(t), len(gone), bytes(b for q, b in enumerate(t) if q not in gone)] += 1
    return expected


def test_repeated_strings_match_a_count_of_all(docs, rows):
    found = substring_dedup.remove_repeated_strings(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in found) == without_repeated_strings(rows)


def test_repeated_strings_end_at_the_byte(spark):
    rng = random.Random(7)
    passage = prose(6, 300)
    rows = []
    for i in range(60):
        at, start = rng.randrange(len(passage)), rng.randrange(900)
        changed = passage[:at] + "#" * rng.randrange(3) + passage[at + 1 :]
        rows.append((i, prose(100 + i, rng.randrange(20)) + changed[start : start + rng.randrange(390, 1200)] + "!" * rng.randrange(3)))
    found = substring_dedup.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in found) == without_repeated_strings(rows)


def test_first_of_repeated_passages_stays(docs):
    found = {r.doc_id: r for r in sentence_dedup.remove_repeated_passages(docs).collect()}
    assert found[9].n_removed == 0 and found[14].n_removed == found[14].n_sentences
    assert found[10].text.startswith(prose(3, 70)) and 0 < found[10].n_removed < found[10].n_sentences
    assert found[0].text is None and found[None].text == "no id at all"


def test_repeated_passages_of_one_or_two_sentences_go(spark):
    def sentence(seed: int, words: int) -> str:
        return prose(seed, words).replace(".", "") + ". "

    one, two, short = sentence(20, 55), sentence(21, 9) + sentence(22, 9), sentence(23, 4)
    texts = [
        sentence(30, 20) + one + short + sentence(31, 20) + two,
        sentence(32, 20) + one + short + sentence(33, 20),
        sentence(34, 20) + short + one + sentence(35, 20),
        sentence(36, 20) + two + sentence(37, 20),
        short + sentence(38, 20),
    ]
    found = sentence_dedup.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    kept = {r.doc_id: r.text for r in found.collect()}
    assert kept[0] == texts[0] and kept[4] == texts[4]
    assert kept[1] == sentence(32, 20) + sentence(33, 20)
    assert kept[2] == sentence(34, 20) + short + sentence(35, 20)
    assert kept[3] == sentence(36, 20) + sentence(37, 20)


def test_mix_comes_near_its_targets(docs, rows):
    taken = mixing.mix_sources(docs).collect()
    assert len(taken) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in taken)
    assert sorted(map(str, taken)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    sources = {r.source: r for r in taken}
    assert sum(r.target for r in sources.values()) == pytest.approx(sum(r.size for r in taken))
    assert all(r.target <= 3 * r.source_size + 1e-6 for r in sources.values())


def test_token_counts_match_greedy_search(docs, rows):
    pieces = [bytes([b]) for b in range(256) if b != ord("x")] + [b"kalo", b"ka", b"lomi", b"termisun", b"one"]

    def greedy(word: bytes) -> int:
        n = 0
        while word:
            fits = [p for p in pieces if word.startswith(p)]
            if not fits:
                return 1
            word, n = word[len(max(fits, key=len)) :], n + 1
        return n

    expected = Counter((r[0], sum(map(greedy, lowered(r[1]).split()))) for r in rows)
    assert Counter((r.doc_id, r.n_tokens) for r in token_counts.count_tokens(docs, pieces).collect()) == expected


def test_benchmark_passages_are_found(spark, docs):
    items = spark.createDataFrame([(1, prose(3, 40)), (2, prose(99, 40)), (3, None), (4, "")], "item_id long, text string")
    found = {r.row.doc_id: r.item_id for r in decontamination.find_passages(docs, items).collect()}
    assert {i for i, item in found.items() if item} == {10} and found[10] == 1
    assert all(r.kept for r in decontamination.find_passages(docs, items.filter("item_id > 2")).collect())


def test_lone_passages_of_a_large_benchmark_are_found(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=7)) for _ in range(2800)]
    # Eight passages on each of 140 subjects, and 20 that share their words with no other.
    items = [" ".join(rng.sample(words[18 * (i // 8) :][:18], 15)) for i in range(1120)]
    items += [" ".join(words[2800 - 14 * i - 14 :][:14]) for i in range(20)]
    texts = [" ".join([*rng.choices(words[:2520], k=40 + i % 16), items[1120 + i], *rng.choices(words[:2520], k=40)]) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {r.row.doc_id: r.item_id for r in found.collect()} == {i: 1120 + i for i in range(20)}


def test_scores_and_languages_cover_all_rows(spark, docs, rows):
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)] + [(None, None)], "doc_id long, toxic int")
    assert len(toxicity.score_toxicity(docs, labels).collect()) == len(rows)
    scored = {r.doc_id: r for r in quality.score_quality(docs).collect()}
    assert scored[0].score == scored[1].score == 0 and not scored[0].kept
    known = {r.row.doc_id: r for r in language.identify_languages(docs).collect()}
    assert len(known) == len({r[0] for r in rows}) and known[0].language is None and known[7].language == "en"


def test_toxic_words_are_learnt(spark):
    # Invented texts; "vileword" stands for an insult.
    texts = [(i, prose(i, 60) + (" you vileword. " if i % 3 == 0 else " you there. ") + prose(i + 500, 60)) for i in range(240)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)], "doc_id long, toxic int")
    held_out = [r for r in toxicity.score_toxicity(docs, labels).collect() if r.doc_id >= 160]
    assert sum(r.predicted == int(r.doc_id % 3 == 0) for r in held_out) >= 0.95 * len(held_out)


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        exact_dedup.mark_copies(nothing),
        near_dedup.near_duplicates(nothing),
        substring_dedup.remove_repeated_strings(nothing),
        sentence_dedup.remove_repeated_passages(nothing),
        mixing.mix_sources(nothing),
        token_counts.count_tokens(nothing, [b"a"]),
        decontamination.find_passages(nothing, items),
        quality.score_quality(nothing),
        language.identify_languages(nothing),
        toxicity.score_toxicity(nothing, labels),
    ):
        assert result.count() == 0
