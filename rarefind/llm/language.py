"""Language identification by fusing the evidence that a document carries.

Each language's probability combines, by Bayes' rule, how likely the text is under byte-trigram counts
of that language, the language that the markup declares, the country suffix of the address, and how often
the host and the sites above it publish in that language. Trigram counts and host priors are
grouped aggregates over the whole table, taken from the declared languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.llm.arrays import LOWER, mix, text_slices
from rarefind.llm.storage import read_table, stored

LANGUAGES = ("de", "en", "es", "fr")

#: Languages of country suffixes.
SUFFIXES = {"at": "de", "de": "de", "es": "es", "fr": "fr", "ie": "en", "mx": "es", "uk": "en", "us": "en"}

BUCKETS = 1 << 14

#: How often a declared language and a country suffix are right.
DECLARED_RIGHT = 0.9
SUFFIX_RIGHT = 0.7

#: Neighbouring trigrams depend on each other, so a text counts as at most this many independent ones.
TEXT_WEIGHT = 60

#: Documents that a site's prior from the level above counts for.
PRIOR_WEIGHT = 20


#: Bytes of words: letters, whatever belongs to a character beyond ASCII, and the space between words.
_WORDLIKE = np.array([chr(b).isalpha() or b >= 128 or b == 32 for b in range(256)])


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Bucket of the trigram at each byte but the last two; ``BUCKETS`` where it holds digits or signs."""
    wordlike = _WORDLIKE[data]
    data = LOWER[data].astype(np.uint64)
    grams = mix(data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:]) >> np.uint64(50)
    return np.where(wordlike[:-2] & wordlike[1:-1] & wordlike[2:], grams.astype(np.int64), BUCKETS)


def trigram_counts(docs: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """Trigrams of the texts that declare each language: an array of languages by buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                if len(data) < 3:
                    continue
                grams = _trigrams(data)
                for i, language in enumerate(rows.column("declared").to_pylist()):
                    if language in languages:
                        own = grams[offsets[i] : max(offsets[i], offsets[i + 1] - 2)]
                        total[languages.index(language)] += np.bincount(own, minlength=BUCKETS + 1)[:-1]
        language, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language), pa.array(bucket), pa.array(total[language, bucket])], ["language", "bucket", "n"]
        )

    counts = docs.select("text", "declared").mapInArrow(count, "language long, bucket long, n long")
    result = np.zeros((len(languages), BUCKETS))
    for r in counts.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        result[r.language, r.bucket] = r.n
    return result


def site_priors(docs: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """``host, prior``: each host's log probabilities by language, smoothed with those of its parent
    site (the host without its first label), and these with those of the whole table."""
    counts = [F.count_if(F.col("declared") == x).cast("double").alias(f"n{i}") for i, x in enumerate(languages)]
    names = [f"n{i}" for i in range(len(languages))]
    parent = F.regexp_replace("host", r"^[^.]*\.", "").alias("parent")
    hosts = docs.filter("host IS NOT NULL").groupBy("host").agg(*counts).select("host", parent, *names)
    totals = hosts.agg(*(F.sum(n).alias(f"all_{n}") for n in names))
    parents = hosts.groupBy("parent").agg(*(F.sum(n).alias(f"site_{n}") for n in names))

    def smoothed(prefix: str, above: list) -> list:
        own = [F.col(prefix + n) for n in names]
        return [(n + PRIOR_WEIGHT * a) / (sum(own) + PRIOR_WEIGHT) for n, a in zip(own, above)]

    everywhere = [(F.col(f"all_{n}") + 1) / (sum(F.col(f"all_{m}") for m in names) + len(names)) for n in names]
    priors = smoothed("", smoothed("site_", everywhere))
    # The totals are one row.
    return hosts.join(parents, "parent").join(F.broadcast(totals)).select("host", F.array(*map(F.log, priors)).alias("prior"))


def identify_languages(
    docs: DataFrame,
    text_column: str = "text",
    declared_column: str | None = "lang",
    host_column: str | None = "source",
    address_column: str | None = None,
    languages: tuple[str, ...] = LANGUAGES,
    least: float = 0.5,
) -> DataFrame:
    """The most probable language of each row.

    Returns one row per input row: ``row`` (the input row as a struct), ``language``, ``probability`` and
    ``kept`` (a language reached the probability ``least``). An unknown language, under which all
    trigrams are equally likely, competes with ``languages``. Missing evidence of any kind changes
    nothing. Null and empty texts have no language: they give null and 0 and are not kept.
    """
    null = F.lit(None).cast("string")
    columns = {"text": text_column, "declared": declared_column, "host": host_column, "address": address_column}
    docs = docs.select(F.struct("*").alias("row"), *((F.col(c) if c else null).alias(k) for k, c in columns.items()))
    declared = F.lower(F.regexp_extract("declared", "^[A-Za-z]+", 0))
    suffix = F.regexp_extract(F.lower("address"), r"^[a-z]+://[^/:?#]*\.([a-z]+)(?:[/:?#]|$)", 1)
    docs = docs.withColumns({"declared": declared, "suffix": suffix}).drop("address")
    counts = trigram_counts(docs, languages) + 0.5
    likely = np.log(counts / counts.sum(axis=1, keepdims=True) * BUCKETS).T.astype(np.float32)  # against the unknown language
    # Trigrams with digits or signs say nothing.
    likely = np.vstack([likely, np.zeros_like(likely[:1])])
    # Stored, the size of the priors is known, and Spark sends them to the texts if they are few.
    priors = stored(site_priors(docs, languages), "site-priors")
    docs = docs.join(priors, "host", "left")
    suffixes = {k: languages.index(v) for k, v in SUFFIXES.items() if v in languages}

    def evidence(value: int | None, right: float) -> np.ndarray:
        """Log likelihoods of naming the language at ``value``; the last place is the unknown language."""
        result = np.zeros(len(languages) + 1)
        if value is not None:
            result[:] = np.log((1 - right) / len(languages))
            result[value] = np.log(right)
        return result

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                grams = _trigrams(data) if len(data) > 2 else np.zeros(0, np.int64)
                names, chances = [], []
                facts = zip(*(rows.column(c).to_pylist() for c in ("declared", "suffix", "prior")))
                for i, (declared, suffix, prior) in enumerate(facts):
                    if offsets[i] == offsets[i + 1]:
                        names.append(None)
                        chances.append(0.0)
                        continue
                    own = grams[offsets[i] : max(offsets[i], offsets[i + 1] - 2)]
                    own = own[own < BUCKETS]
                    weight = min(1.0, TEXT_WEIGHT / max(1, len(own)))
                    log = np.append(likely[own].sum(axis=0, dtype=np.float64) * weight, 0)
                    log += np.append(prior or [-np.log(len(languages))] * len(languages), np.log(0.01))
                    log += evidence(languages.index(declared) if declared in languages else None, DECLARED_RIGHT)
                    log += evidence(suffixes.get(suffix), SUFFIX_RIGHT)
                    chance = np.exp(log - log.max())
                    best = int(np.argmax(log[:-1]))
                    names.append(languages[best])
                    chances.append(float(chance[best] / chance.sum()))
                columns = [rows.column("row"), pa.array(names, pa.string()), pa.array(chances, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["row", "language", "probability"])

    schema = docs.select("row").schema.add("language", "string").add("probability", "double")
    found = docs.select("row", "text", "declared", "suffix", "prior").mapInArrow(classify, schema)
    return found.withColumn("kept", F.col("language").isNotNull() & (F.col("probability") >= least))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language is known."""
    return identify_languages(docs).filter("kept").select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from its text, its declared language and its source."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return identify_languages(docs).select("row.doc_id", "language", "probability", "kept")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup, address and host."""
    html = F.regexp_replace("html", r"(?s)<(script|style|nav)\b.*?</\1>|<[^>]*>", " ")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        "url",
        html.alias("text"),
        F.regexp_extract("html", r"<html[^>]*\blang=[\"']?([A-Za-z-]+)", 1).alias("lang"),
        F.regexp_extract("url", r"^[a-z]+://([^/:?#]+)", 1).alias("host"),
    )
    found = identify_languages(pages, host_column="host", address_column="url")
    return found.select("row.page_id", "language", "probability", "kept")
