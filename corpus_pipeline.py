"""From raw documents to a training mix: the stages of corpus preparation, each written before the next begins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowcheck.llm import decontamination, language, mixing, quality, simhash
from rowcheck.sources.tables import materialize, read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in a language that the labelled documents teach."""
    return language.in_known_language(docs, language.learn(docs))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are probably junk."""
    return quality.good_documents(docs)


def one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share of the training mix; ``copies`` says how often a document is in it."""
    return mixing.mixed_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("language identification", known_language),
    ("quality rules", good_quality),
    ("near-duplicates", one_per_group),
    ("benchmark decontamination", no_benchmark_text),
    ("source mix", weighted_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored and read back by the next stage."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
