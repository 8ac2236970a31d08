"""From raw documents to token files for training, in five stages.

Toxic documents go, one document of each group of near-duplicates stays,
documents with benchmark passages go, sources are mixed to their target
weights, and the result is written as token files. Each stage works on all that
the one before kept; ``run`` writes every stage's documents to the shared
checkpoint folder, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marigold.llm import decontaminate, mixing, simhash, token_files, toxicity
from marigold.llm.tables import stored
from marigold.session import new_workspace
from marigold.sources.raw import read_records


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = read_records(spark, sf_dir, "labels")
    return toxicity.without_toxic(docs, labels, "doc_id", "text", "toxic")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_one_per_group(docs, "doc_id", "text", simhash.SHINGLE_WORDS, simhash.MAX_BITS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    items = read_records(spark, sf_dir, "benchmark")
    return decontaminate.without_passages(docs, items, "doc_id", "text", "item_id", "text")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_sources(docs, "doc_id", "source", "text")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return token_files.round_trip(docs, "doc_id", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns what the token files
    hold per document: doc_id, start, n_tokens and ids_crc32."""
    docs = read_records(spark, sf_dir, "documents")
    folder = new_workspace(spark, "corpus")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
