"""The corpus operations with production settings, as named queries.

Every function takes a session and the folder that holds ``<table>.parquet``
and returns one row per document, page or query vector as its docstring says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (attention_lm, bit_slices, bpe, jaccard_join, mixing, near_dedup, quality, sharding,
               simhash, toxicity, url_filter, vector_codes)
from .totals import with_group_total

# Weights that sources take in turn, in the order of their names.
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = [f"shard-{i:02d}" for i in range(64)]
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"),
             ("org/fr/", "allow")]


def fold(parts: int):
    """Which of ``parts`` folds a document falls in: crc32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from the labels outside fold 0 of 5."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    model = quality.fit_quality(docs, labels.where(fold(5) != 0))
    return (quality.score_quality(docs.select("doc_id", "text"), model)
            .select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside fold 0 of 5."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(fold(5) != 0))
    return (toxicity.score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, base, "documents")
    return bpe.encode_documents(docs, bpe.rank_file(), decode=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, similarity of 0.85 or more."""
    return near_dedup.near_duplicates(read_table(spark, base, "documents"), 3, 85)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, SOURCE_WEIGHTS, 3).select(
        "doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The slot and the shard, of 64, that every document is placed on."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", "n_chars")
    return sharding.place_rows(docs, F.col("doc_id"), SHARDS)


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether to allow or block the URL of every page."""
    return url_filter.judge_urls(read_table(spark, base, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 highest inner products for every vector whose id is divisible by 20."""
    return bit_slices.top_inner_products(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every text and of the text with its end replaced by the next one's beginning."""
    return simhash.edited_fingerprints(read_table(spark, base, "documents"))


def text_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """How likely every text is to a word-count baseline and to the attention model, learned outside fold 2 of 7."""
    return attention_lm.score_texts(read_table(spark, base, "documents"), fold(7) == 2, bpe.rank_file())


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """The code of every vector, 16 indexes of 64 entries, with its error and that of its label."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", "label", "embedding")
    books = vector_codes.train_codebooks(vectors, "vec_id", "embedding")
    coded = vector_codes.encode(vectors, "embedding", books).select(
        "vec_id", "label", F.lower(F.hex("code")).alias("code"), "error")
    return with_group_total(coded, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error",
        F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Components of documents whose sets of 5-word shingles have a similarity of 0.8 or more."""
    return jaccard_join.joined_sets(read_table(spark, base, "documents"), 5, 80)
