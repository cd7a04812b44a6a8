"""Clean a corpus for language-model training and mix its sources.

Each stage takes the documents that the one before kept, and all but the last return
documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarefind.llm.decontamination import remove_contaminated
from rarefind.llm.exact_dedup import drop_copies
from rarefind.llm.language import keep_known_languages
from rarefind.llm.mixing import mix_sources
from rarefind.llm.near_dedup import drop_near_duplicates
from rarefind.llm.storage import read_table, stored


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language is not known."""
    return keep_known_languages(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """How often training takes each document."""
    return mix_sources(docs)


STAGES = [
    ("known languages", known_languages),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("benchmark passages", benchmark_passages),
    ("source mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents table; every stage's result is stored before the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
