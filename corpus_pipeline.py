"""The corpus pipeline: from raw documents to shuffled training shards.

Each stage takes the documents that the one before it kept.  The first four
return documents; the last adds each document's shard.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity import config
from amity.llm import decontamination, mixing, quality, sharding, shingle_join


def _folder(spark: SparkSession) -> str:
    """A new folder on the cluster's shared storage."""
    return f"{config.checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    machine = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.scored(docs, machine, "_quality").where("_quality >= 0.3").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies: 5-word shingles, similarity 0.8 or more."""
    groups = shingle_join.jaccard_groups(docs, width=5, percent=80)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or drop whole documents so that each source reaches its target number of words."""
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("document"), "text", "source")
    mixed = mixing.mixed_documents(rows, mixing.mix_plan(docs, mixing.cyclic_weights(docs)), whole=True)
    return mixed.select("document.*")


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row with its ``virtual_slot`` and its ``shard``, one of 8 with near-equal bytes."""
    return sharding.sharded(docs, 8, _folder(spark))


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_copy),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix_sources),
    ("shards", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written before the next one starts."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), _folder(spark)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
