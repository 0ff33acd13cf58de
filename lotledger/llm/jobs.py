"""The operators of this package as named jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import (bpe, chunk_dedup, embedding_dedup, mixing, quality, quality_model, repeat_removal, resampling, simhash,
                           token_files, toxicity, warc)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    return simhash.near_duplicates(_read(spark, folder, "documents"), words_per_shingle=3, max_bits=3)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that an earlier document or place already has."""
    docs = chunk_dedup.remove_repeats(_read(spark, folder, "documents"))
    return docs.select("doc_id", "removed_bytes", "removed_spans", "text")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's line-first quality counts, its verdict and the text without failing lines."""
    return quality.clean_lines(_read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from every document."""
    plan = mixing.plan_mix(mixing.with_sizes(_read(spark, folder, "documents")))
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learnt without the fifth of the labels that is held out for measuring."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.with_scores(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt without the fifth of the labels that is held out for measuring."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_model.fit(docs, labels.where(~held_out))
    return quality_model.with_scores(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def drawn_towards_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight against the benchmark's texts and its rank among the twentieth that is drawn."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    scored = resampling.with_scores(docs, _read(spark, folder, "benchmark")).drop("text")
    return resampling.draw(scored, percent=5, min_words=20).select("doc_id", "n_features", "weight", "score", "rank")


def byte_bpe_round_trip(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Every document's token ids and the bytes they decode to, as digests; ``ranks`` is a rank file."""
    table = bpe.read_ranks(spark, ranks or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    docs = bpe.with_ids(_read(spark, folder, "documents").select("doc_id", "text"), table)
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(bpe.packed(F.col("ids"), table), 256).alias("ids_sha256"),
        F.sha2(bpe.decoded(F.col("ids"), table), 256).alias("decoded_sha256"),
    )


def pages_through_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, as read back from the WARC archives that all pages were written to."""
    return warc.read_archives(spark, warc.write_archives(_read(spark, folder, "pages")))


def documents_through_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's place in the token files that all documents were written to, and the checksum of its ids as read."""
    path = token_files.write_token_files(
        _read(spark, folder, "documents"), tokenizer or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's number of near duplicates and the smallest id of its group."""
    return embedding_dedup.near_duplicate_vectors(_read(spark, folder, "embeddings"), cosine=0.9)


def documents_without_seen_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after removal of all 100-byte strings seen before: sizes and a digest of what is left."""
    docs = repeat_removal.remove_seen(_read(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
