"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps
with the columns of ``docs``; the last returns packed pieces. ``run`` writes
every stage's result to shared storage and hands it to the next, so a failure
costs one stage and no stage recomputes an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.llm import line_dedup, minhash_dedup, mixing, packing, quality
from rarewatch.llm.storage import stored


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely than not of the highest quality grade."""
    grades = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("grade"))
    return quality.select_by_quality(docs, grades)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages of lines that stand in an earlier one."""
    return line_dedup.drop_repeated_passages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each class of near duplicates."""
    classes = minhash_dedup.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(classes, "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights, shuffled by shard."""
    mixed = mixing.mix_sources(docs).select(*docs.columns, F.posexplode("mix_shards").alias("mix_copy", "mix_shard"))
    return (mixed.repartition("mix_shard").sortWithinPartitions("mix_shard", F.xxhash64("doc_id", "mix_copy"))
            .select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of token sequences of at most 2,048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", select_quality),
    ("line dedup", drop_repeated_passages),
    ("near-duplicate documents", drop_near_duplicates),
    ("mixing sources", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents below ``data_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
