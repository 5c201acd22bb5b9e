"""Each operator applied to a whole table, with its production parameters."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import (
    byte_cnn,
    embedding_links,
    languages,
    ngram_join,
    packing,
    pieces,
    samples,
    source_terms,
    suffix_tree,
    tiling,
    token_counts,
    url_rules,
    vector_codes,
    wrappers,
)
from tallyloom.llm.url_rules import Rule
from tallyloom.sources.tables import read_source

#: Models never learn from rows whose doc_id has this remainder.
HELD_OUT = 2


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its number of near copies and the group that they form."""
    found = ngram_join.join_near_texts(read_source(spark, source_dir, "documents"))
    return found.select("doc_id", "n_links", "component_id", "kept")


def near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector with its number of near duplicates under the same label and their group."""
    return embedding_links.link_vectors(read_source(spark, source_dir, "embeddings"))


#: Hosts and path prefixes that the crawl leaves out, and exceptions from them.
CRAWL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read_source(spark, source_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, CRAWL_RULES).select("page_id", "host", "path", "rule", "verdict")


def length_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The batch of every document."""
    return packing.pack(read_source(spark, source_dir, "documents"))


def line_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of every line of every document."""
    return token_counts.count_section_tokens(read_source(spark, source_dir, "documents"))


def leaked_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, one row for each pair."""
    return tiling.find_passages(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark"))


def language_model(docs: DataFrame) -> languages.Model:
    """Languages learned from the rows that aren't held out."""
    return languages.learn(docs.where(samples.remainder("doc_id", 4) != HELD_OUT))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_source(spark, source_dir, "documents")
    found = languages.identify(docs, language_model(docs))
    return found.select("doc_id", _held_out(4), "lang_pred", "score")


def quality_network(docs: DataFrame, labels: DataFrame) -> byte_cnn.Network | None:
    """A quality classifier learned from the labelled rows that aren't held out."""
    labels = labels.where(samples.remainder("doc_id", 4) != HELD_OUT).groupBy("doc_id").agg(F.min("quality").alias("label"))
    return byte_cnn.learn(docs, labels)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = read_source(spark, source_dir, "documents")
    found = byte_cnn.score(docs, quality_network(docs, read_source(spark, source_dir, "labels")))
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return found.select("doc_id", _held_out(4), "score", predicted)


def _held_out(divisor: int) -> Column:
    return F.coalesce(samples.remainder("doc_id", divisor) == HELD_OUT, F.lit(False)).alias("held_out")


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    docs = read_source(spark, source_dir, "documents")
    found = suffix_tree.score_texts(docs, docs.where(samples.remainder("doc_id", 7) != HELD_OUT))
    return found.select("doc_id", _held_out(7), *found.columns[1:])


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return wrappers.extract(read_source(spark, source_dir, "pages"))


def source_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the wording of each source differs from the other sources of its language."""
    return source_terms.compare_sources(read_source(spark, source_dir, "documents"))


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The code of every usable vector, with its error, that of its label, and a digest of the codebooks."""
    found = vector_codes.compress(read_source(spark, source_dir, "embeddings"))
    numbers = ",".join(map(str, found.codebooks.ravel().tolist()))
    code = F.array_join(F.transform("code", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "").alias("code")
    digest = F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")
    return vector_codes.with_label_errors(found.vectors).select("vec_id", code, "error", "label_error", digest)


def piece_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and a digest of the text decoded from them."""
    found = pieces.encode(read_source(spark, source_dir, "documents"), decoded=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    digests = (F.sha2(x, 256).alias(name) for x, name in ((ids, "ids_sha256"), (F.col("decoded"), "decoded_sha256")))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), *digests)
