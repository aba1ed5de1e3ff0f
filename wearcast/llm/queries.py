"""The corpus operators applied to the whole tables of a folder, each with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm import (
    bpe,
    chunk_reuse,
    decontamination,
    embedding_dedup,
    fill_middle,
    language_id,
    line_dedup,
    ngram_join,
    pii,
    quality,
    token_shards,
)
from wearcast.operators.common import shared_folder, stable_store

# One in this many documents is held out of training, by a checksum of its id.
HOLD_OUT = 5
# Key of the training order.
ORDER_KEY = 2024
# A document counts as good from this estimated chance on.
GOOD_FROM = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % HOLD_OUT == 0


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, text, n_removed): every document with the lines that stay after line deduplication."""
    return line_dedup.dedup_lines(_table(spark, data_dir, "documents")).select("doc_id", "text", "n_removed")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document, encoded and decoded again."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANKS)
    return bpe.round_trip_digests(_table(spark, data_dir, "documents"), ranks)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score): the language of every document, learned from the others' labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", _held_out().alias("held_out"))
    model = language_id.fit(docs.where(~F.col("held_out")))
    return language_id.predict(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, item_id, coverage, n_tiles): every document that holds most of a benchmark item."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_shingles, component_id): groups of documents alike to 0.9 or more in three-word shingles."""
    return ngram_join.similar_groups(_table(spark, data_dir, "documents"), words=3, similarity="0.9")


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """(slot, shard, place, doc_ids, n_tokens, tokens, path): all documents as token sequences in training order.

    The sequences are written to binary shards in the shared folder; path names the file of each.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANKS)
    sequences = token_shards.token_sequences(_table(spark, data_dir, "documents"), ranks)
    return token_shards.through_shards(
        token_shards.in_training_order(sequences, ORDER_KEY), shared_folder(spark, "shards"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(vec_id, n_links, component_id, kept): groups of vectors of one label with a cosine of 0.98 or more."""
    return embedding_dedup.near_duplicates(_table(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: counts, digest and list of the personal data found in its text."""
    return pii.span_summary(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted): the quality of every document, learned from the others' labels."""
    stats = stable_store(quality.with_statistics(_table(spark, data_dir, "documents"))
                         .withColumn("held_out", _held_out()))
    labels = _table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality.fit(stats.where(~F.col("held_out")).join(labels, "doc_id"))
    return quality.score(stats, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def middle_filling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256) of every document."""
    rows = fill_middle.rearrange(_table(spark, data_dir, "documents").select("doc_id", "text"))
    restored = fill_middle.restore(F.col("fim.output"), F.col("fim.form"))
    return rows.select("doc_id", F.col("fim.n_units").alias("n"), "fim.form", "fim.prefix_chars", "fim.middle_chars",
                       F.sha2("fim.output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def shared_chunk_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document, encoded with shared chunks and decoded."""
    docs = _table(spark, data_dir, "documents")
    vocabulary = chunk_reuse.shared_vocabulary(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], chunk_reuse.DEFAULT_VOCABULARY))
    encoded = docs.select("doc_id", chunk_reuse.encode(F.col("text"), vocabulary).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2(chunk_reuse.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"))
