"""Named corpus jobs: each takes ``(spark, data_dir)`` and covers the whole table it reads."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.llm import (byte_bpe, embedding_dedup, fingerprints, line_dedup, minhash_dedup, mixing, packing, pii,
                            quality, ranked_search, secret_scan, toxicity)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, for five-word shingle sets that are 85 % alike."""
    return minhash_dedup.near_duplicates(_table(spark, data_dir, "documents"), percent=85)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of at most 2,048, in as few as the search finds."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that brings every source to its target weight."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                        F.col("mix_target").alias("target"),
                        (F.col("mix_size") * F.col("mix_repeats")).alias("taken"),
                        F.col("mix_shards").alias("shards"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade and the chance of the best grade for every document."""
    docs = _table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, _ratings(spark, data_dir))
    return quality.score_quality(docs, model).select("doc_id", "expected_grade", "good_chance",
                                                     (F.col("good_chance") >= 0.5).alias("selected"))


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("grade"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a third of the ids are held out for evaluation."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and classes of embeddings of the same label with a cosine of 0.93 or more."""
    return embedding_dedup.near_vectors(_table(spark, data_dir, "embeddings"), cosine=0.93)


def edited_document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every text and of an edited one, and how alike neighbours are."""
    return fingerprints.edited_fingerprints(_table(spark, data_dir, "documents"))


def _spans(column: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(column: str, kind: str) -> Column:
    return F.size(F.filter(column, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every text: those of fixed patterns, and all with learned formats added."""
    docs = _table(spark, data_dir, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.fit_secrets(docs))
    return found.select("doc_id", *(_count("base_secrets", k) for k in secret_scan.KINDS),
                        F.sha2(_spans("base_secrets"), 256).alias("base_sha256"), _spans("secrets").alias("spans"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with passages that repeat across them left only where they first occur."""
    return line_dedup.drop_repeated_passages(_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every text: matches of fixed patterns, and all with the tagger's finds added."""
    docs = _table(spark, data_dir, "documents")
    found = pii.find_personal_data(docs, pii.fit_personal_data(docs))
    return found.select("doc_id", *(_count("base_personal", k) for k in pii.KINDS),
                        F.sha2(_spans("base_personal"), 256).alias("base_sha256"), _spans("personal").alias("spans"))


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text that they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = byte_bpe.encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer,
                                    decoded="decoded")
    return encoded.select("doc_id", F.expr("length(token_ids) div 4").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
