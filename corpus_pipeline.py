"""From raw documents to training batches.

Each stage gets the documents that the one before it kept, as a stored table: texts in one clear
language, of good quality, one of each group of near copies, free of benchmark passages; the last
stage packs what is left into batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm import byte_cnn, languages, ngram_join, packing, queries, tiling
from tallyloom.llm.scratch import written
from tallyloom.sources.tables import read_source


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with letters, most of them in one of the languages that the corpus has."""
    return languages.in_one_language(docs, queries.language_model(docs))


def good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that a classifier learned from ``labels`` takes for good."""
    return byte_cnn.of_quality(docs, queries.quality_network(docs, read_source(spark, source_dir, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages of ``benchmark``."""
    return tiling.without_passages(docs, read_source(spark, source_dir, "benchmark"))


def batches(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The batch of each document."""
    return packing.pack(docs)


STAGES = [
    ("known_language", known_language),
    ("good_quality", good_quality),
    ("one_of_each", one_of_each),
    ("without_benchmark", without_benchmark),
    ("batches", batches),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table under ``source_dir``."""
    docs = read_source(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name)
    return docs
