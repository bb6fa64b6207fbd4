"""A training corpus from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

``run(spark, "/data/corpus")`` reads ``documents.parquet`` and ``benchmark.parquet`` in that folder. Every stage gets all
rows that the one before kept, from a table in the shared work folder; all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stampwise.llm.common import read_table
from stampwise.llm.decontamination import drop_contaminated
from stampwise.llm.mixing import mix
from stampwise.llm.quality import keep_good
from stampwise.llm.queries import SOURCE_WEIGHTS, token_digests
from stampwise.llm.simhash import drop_near_duplicates
from stampwise.sources.sinks import write_out


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of four-word shingles differ in up to four bits."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin documents so that the sources come near their weights."""
    return mix(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store and return where each document lies in it."""
    return token_digests(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_out(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
