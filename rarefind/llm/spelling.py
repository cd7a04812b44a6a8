"""Groups of spelling variants: words that differ by one character, led by the form that is used far more often.

Two words are near if one inserted, deleted or replaced character tells them apart. To find such words without comparing
all, every word picks two pivots: pairs of characters (bigrams) that do not overlap and are rare, so few other words have
them. One edit cannot break both. If it lies before the second pivot, the other word ends as this one does from there
on; if not, it begins as this one does up to the first pivot. So each pivot is looked up with its place, counted
from the end that stays, among the bigrams of the other words; and of these, only the rarest few have to be indexed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefind.llm.exact_dedup import normalised
from rarefind.llm.storage import stored

#: Letters that words consist of. They give at most 90 * 90 bigrams of lower-cased words, so counts of these can be sent to all tasks.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: An edit breaks at most two bigrams, so one of a word's three rarest is left.
RAREST = 3
#: Words with a bigram at a given place are about so many times those that also have a given character next to it.
SPREAD = 8


def words_of(text: F.Column) -> F.Column:
    """The maximal runs of letters, with A-Z in lower case; null has none."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LETTERS), F.lit(0))
    return F.transform(runs, normalised)


def count_words(words: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word, n`` of the words in column ``word`` that are long and frequent enough; nulls are left out."""
    long = words.filter(F.length("word") >= least_length)
    return long.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)


def choose_pivots(heads: list[float], tails: list[float], rarest: list[int]) -> tuple[int, int]:
    """The cheapest two places of ``rarest`` (ascending) whose bigrams do not overlap.

    ``heads`` holds the cost of each place as the first pivot, and ``tails`` as the second. ``best`` is the cheapest
    first pivot so far that leaves room for the next place.
    """
    best, chosen, waiting = None, None, []
    for place in rarest:
        while waiting and waiting[0] <= place - 2:
            first = waiting.pop(0)
            if best is None or heads[first] < heads[best]:
                best = first
        if best is not None and (chosen is None or heads[best] + tails[place] < heads[chosen[0]] + tails[chosen[1]]):
            chosen = best, place
        waiting.append(place)
    return chosen


def _bigrams(words: DataFrame) -> dict[str, tuple[int, int]]:
    """For each bigram its rank, rarest first, and the number of places where the words have it."""
    places = F.sequence(F.lit(1), F.length("word") - 1)
    pairs = words.select(F.explode(F.transform(places, lambda i: F.substring("word", i, 2))).alias("pair"))
    counts = sorted((r["n"], r["pair"]) for r in pairs.groupBy("pair").agg(F.count("*").alias("n")).collect())
    return {pair: (rank, n) for rank, (n, pair) in enumerate(counts)}


def _keys(words: DataFrame) -> DataFrame:
    """Parts of words to look up (``probe``) and to find: ``key, probe, last, word``.

    A part reaches from a bigram to the start or the end of its word. ``last`` is the rank of the word's third-rarest
    bigram: of two near words, the pivots of the one with the lower ``last`` are among the rarest of the other.
    """
    bigrams = words.sparkSession.sparkContext.broadcast(_bigrams(words))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word in batch.column("word").to_pylist():
                known = [bigrams.value[word[i : i + 2]] for i in range(len(word) - 1)]
                last = sorted(rank for rank, _ in known)[RAREST - 1]
                rarest = [i for i, (rank, _) in enumerate(known) if rank <= last]
                for place in rarest:
                    rows.append(("<" + word[: place + 2], False, last, word))
                    rows.append((">" + word[place:], False, last, word))
                # A pivot costs what its lookup finds: fewer words than have the bigram for each character beside it.
                heads = [n / SPREAD**i for i, (_, n) in enumerate(known)]
                tails = [n / SPREAD**i for i, (_, n) in zip(range(len(known) - 1, -1, -1), known)]
                first, second = choose_pivots(heads, tails, rarest)
                rows.append(("<" + word[: first + 2], True, last, word))
                rows.append((">" + word[second:], True, last, word))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, types)], names)

    names, types = ["key", "probe", "last", "word"], [pa.string(), pa.bool_(), pa.int64(), pa.string()]
    return words.select("word").mapInArrow(keys, "key string, probe boolean, last long, word string")


def near_words(words: DataFrame) -> DataFrame:
    """All ``word, near`` of the distinct words in ``words`` that one edit tells apart, in both directions.

    Words must have at least four characters.
    """
    keys = stored(_keys(words), "spelling-keys")
    probes = keys.filter("probe").select("key", F.col("word").alias("a"), F.col("last").alias("last_a"))
    found = keys.filter("NOT probe").select("key", F.col("word").alias("b"), F.col("last").alias("last_b"))
    pairs = probes.join(found, "key").filter(
        (F.col("last_a") <= F.col("last_b"))
        & (F.abs(F.length("a") - F.length("b")) <= 1)
        & (F.levenshtein("a", "b", 1) == 1)
    )
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))
    return pairs.select(F.inline(both)).distinct()


def group_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Group the spelling variants among the words of a corpus.

    ``words`` has one row per occurrence, in column ``word``; those of fewer than ``least_length`` characters or
    ``least_count`` occurrences are left out, and so are nulls. Returns one row per distinct word: ``word``, its ``form`` (the near
    word that occurs most often, the first in code-point order among equals, if it occurs at least ``times`` as often as the word;
    else null), its ``root`` (the last word on the way from form to form), ``n``, ``n_near`` and ``form_n``. An empty
    table gives an empty result.
    """
    if least_length < 4 or times < 2:
        raise ValueError("least_length must be at least 4, and times at least 2")
    counted = stored(count_words(words, least_length, least_count), "spelling-words")
    near = near_words(counted).join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    led = -F.col("best.col1") >= times * F.col("n")
    forms = stored(
        counted.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(led, F.col("best.near")).alias("form"),
            F.when(led, -F.col("best.col1")).alias("form_n"),
        ),
        "spelling-forms",
    )
    # Each step leads to a word at least ``times`` as frequent, which bounds the steps; each round doubles those taken.
    most = forms.agg(F.max("n")).first()[0] or 1
    roots = forms.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(math.log(most, times) + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
