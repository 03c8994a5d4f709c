"""Queries that run each corpus operator with production settings on a full table in a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic), `pages`
(page_id, url, html) and `embeddings` (vec_id, embedding, label), each stored as `<name>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    bpe,
    embedding_dedup,
    html_extraction,
    language,
    mixing,
    quality,
    sharding,
    simhash,
    toxicity,
    url_filter,
)
from skyledger.llm.support.sieve import semi_filtered_join
from skyledger.llm.url_filter import Rule
from skyledger.runtime.checkpoints import materialize
from skyledger.runtime.sizing import repartition_for_parallelism

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
SIMHASH_CONFIG = simhash.SimHashConfig(shingle_words=3, max_distance=2)
SHARDING_CONFIG = sharding.ShardingConfig(shards=24)
EMBEDDING_DEDUP_CONFIG = embedding_dedup.SearchConfig(threshold=0.93)
MIXTURE_CONFIG = mixing.MixtureConfig(target_entropy=0.999, max_epochs=2.0)
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if it is too small to use all cores. For work far costlier than a shuffle."""
    return repartition_for_parallelism(read_table(spark, data_dir, name))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to a model trained on the seed labels."""
    model = url_filter.fit_url_model(url_filter.seed_labels(spark))
    classified = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), model, URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, distances to the nearest language profile and `kept` flag."""
    docs = read_texts(spark, data_dir, "documents")
    return quality.score_quality(
        docs.select("doc_id", "text"), quality.fit_language_profiles(docs)
    ).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_texts(spark, data_dir, "documents"), method=SIMHASH_CONFIG
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing shards by size in bytes.

    A document's size is its UTF-8 text length plus eight bytes for its id. Assignment depends on the data rather than
    a key, so `grown_shard` (the document's shard if one more were added) is always null.
    """
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("bigint") + 8).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
    )
    docs = materialize(doc_metadata)
    sharded = sharding.assign_shards(
        docs, sharding.equal_value_links(docs, "digest"), SHARDING_CONFIG, "size"
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    return tokenize_documents(read_texts(spark, data_dir, "documents")).drop("ids")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vector's near-duplicates with the same label, and flag the representative kept for each group."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), EMBEDDING_DEDUP_CONFIG
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized mixture with near-uniform source weights, with one row per sampled document and epoch."""
    docs = read_table(spark, data_dir, "documents")
    token_counts = materialize(
        docs.select("doc_id", "source", mixing.word_count("text").alias("n_tokens"))
    )
    return mixing.mix_sources(token_counts, "n_tokens", MIXTURE_CONFIG)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The third of the documents marked `held_out` is excluded from training."""
    docs = read_texts(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(3, 1)
    )
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site template boilerplate."""
    pages = read_texts(spark, data_dir, "pages")
    extracted = html_extraction.extract_main_text(
        pages, html_extraction.learn_templates(pages)
    )
    length = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", length, "template_blocks")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The fifth of the documents marked `held_out` is excluded from training."""
    scored = toxicity.score_toxicity(
        read_texts(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_held_out(5, 0),
        "score",
        predicted,
        "n_terms",
        "n_misspelled",
        "n_quoted",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labelled documents in `data_dir`, excluding the held-out fifth."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out(5, 0))
        .select("doc_id", "toxic")
        .distinct()
    )
    docs = read_texts(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.fit_toxicity_model(semi_filtered_join(docs, labels, "doc_id"))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the `token_digests` columns plus token `ids`. Reads the rank file from the local TOKENIZER_DIR by default."""
    vocabulary_dir = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    vocabulary = bpe.Vocabulary.read(docs.sparkSession, f"{vocabulary_dir}/{RANK_FILE}")
    return bpe.round_trip(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _is_held_out(num_folds: int, fold: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )
