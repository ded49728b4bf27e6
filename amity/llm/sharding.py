"""Shards of near-equal size through a fixed number of virtual slots.

Every document hashes into one of a few thousand slots that never change.
The bytes of each slot are added up, and a small table maps slots to shards.
Balancing edits that table: slots move only out of shards above the mean.
Each edit is stored as a new version, so readers of an older one still find
their documents.

Documents with equal texts share a slot, and so a shard, except groups of
copies larger than half a shard, whose documents are spread over all slots.
A missing text has no bytes and hashes like an empty one.  Rows that repeat a
``doc_id`` are placed by their texts like any others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amity.llm.layout import running_start
from amity.sinks.tables import materialize

SLOTS = 4096


def byte_size() -> Column:
    """What a document takes in a shard: the UTF-8 bytes of its text and one terminator."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint")


def text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def spread_texts(sizes: DataFrame, shards: int) -> DataFrame:
    """``(text_hash)`` of the groups of copies above half a shard: fewer than twice the shards.

    ``sizes`` has ``text_hash`` and ``size`` of every document.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    groups = sizes.groupBy("text_hash").agg(F.sum("size").alias("bytes"))
    return groups.where(F.col("bytes") > total / (2 * shards)).select("text_hash")


def slot_of(docs: DataFrame, spread: DataFrame) -> DataFrame:
    """``docs`` with its ``virtual_slot``, from ``text_hash`` and, for the texts in ``spread``, ``doc_id``."""
    marked = F.broadcast(spread.select(F.col("text_hash").alias("_spread")))
    key = F.when(F.col("_spread").isNull(), F.xxhash64("text_hash")).otherwise(F.xxhash64("text_hash", "doc_id"))
    return (docs.join(marked, F.col("text_hash") == F.col("_spread"), "left")
            .withColumn("virtual_slot", F.pmod(key, F.lit(SLOTS)).cast("int")).drop("_spread"))


def first_map(spark: SparkSession, shards: int) -> DataFrame:
    """``(virtual_slot, shard)``: slots dealt round to the shards, before any size is known."""
    return spark.range(SLOTS).select(F.col("id").cast("int").alias("virtual_slot"),
                                     (F.col("id") % shards).cast("int").alias("shard"))


def rebalanced(slot_map: DataFrame, slot_bytes: DataFrame, shards: int) -> DataFrame:
    """The map with slots moved from shards above the mean to the lightest ones.

    Each shard keeps its largest slots as long as they fit into the mean;
    the others are dealt, largest first, to the shard that is lightest then.
    All steps work on one row per slot.
    """
    sized = slot_map.join(slot_bytes, "virtual_slot", "left").select(
        "virtual_slot", "shard", F.coalesce("bytes", F.lit(0)).alias("bytes"))
    mean = F.sum("bytes").over(Window.partitionBy()) / shards
    largest_first = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    marked = sized.select("*", (F.sum("bytes").over(largest_first.rowsBetween(Window.unboundedPreceding, 0)) <= mean).alias("stays"))
    moving = F.sort_array(F.collect_list(F.when(~F.col("stays"), F.struct("bytes", "virtual_slot"))), asc=False)
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.aggregate(
        F.col("kept"), F.lit(0).cast("bigint"), lambda n, k: n + F.when(k["shard"] == s, k["bytes"]).otherwise(0)))

    def deal(state: Column, slot: Column) -> Column:
        lightest = F.array_position(state["loads"], F.array_min(state["loads"])) - 1
        return F.struct(
            F.transform(state["loads"], lambda n, i: n + F.when(i == lightest, slot["bytes"]).otherwise(0)).alias("loads"),
            F.concat(state["dealt"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"),
                                                      lightest.cast("int").alias("shard")))).alias("dealt"))

    start = F.struct(F.col("loads"), F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("dealt"))
    dealt = (marked.agg(moving.alias("moving"), F.collect_list(F.when(F.col("stays"), F.struct("shard", "bytes"))).alias("kept"))
             .select("moving", loads.alias("loads"))
             .select(F.explode(F.aggregate("moving", start, deal)["dealt"]).alias("d")).select("d.*"))
    return marked.where("stays").select("virtual_slot", "shard").union(dealt)


def save_map(slot_map: DataFrame, path: str, version: int) -> DataFrame:
    """Store the map as ``version`` under ``path`` and return it as stored; versions are never overwritten."""
    target = f"{path.rstrip('/')}/version={version}"
    slot_map.coalesce(1).write.parquet(target)
    return slot_map.sparkSession.read.schema("virtual_slot int, shard int").parquet(target)


def balanced_map(placed: DataFrame, shards: int, path: str) -> DataFrame:
    """The stored slot map for documents with ``virtual_slot`` and ``size``: version 1 even, version 2 balanced."""
    even = save_map(first_map(placed.sparkSession, shards), path, 1)
    slot_bytes = placed.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    return save_map(rebalanced(even, slot_bytes, shards), path, 2)


def sharded(docs: DataFrame, shards: int, path: str) -> DataFrame:
    """``docs`` with ``virtual_slot`` and ``shard``, which replace columns of these names; the slot map is stored under ``path``."""
    sizes = materialize(docs.select("doc_id", byte_size().alias("size"), text_hash().alias("text_hash")))
    spread = materialize(spread_texts(sizes, shards))
    slot_map = balanced_map(slot_of(sizes, spread), shards, path)
    kept = [c for c in docs.columns if c not in ("virtual_slot", "shard")]
    rows = docs.select(F.struct(*kept).alias("document"), "doc_id", text_hash().alias("text_hash"))
    return slot_of(rows, spread).join(F.broadcast(slot_map), "virtual_slot").select("document.*", "virtual_slot", "shard")


def shard_places(docs: DataFrame, shards: int, path: str) -> DataFrame:
    """``(doc_id, size, text_crc32, virtual_slot, shard, slot)``: where each document lies.

    ``slot`` numbers the rows of a shard from 0 without gaps.  The texts are
    read once; all later steps work on a few numbers per document.
    """
    sizes = materialize(docs.select("doc_id", byte_size().alias("size"), text_hash().alias("text_hash"),
                                    F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")))
    placed = slot_of(sizes, materialize(spread_texts(sizes, shards)))
    placed = placed.join(F.broadcast(balanced_map(placed, shards, path)), "virtual_slot")
    numbered = running_start(placed, "shard", [F.col("doc_id"), F.col("text_hash")], F.lit(1), "slot")
    return numbered.select("doc_id", "size", "text_crc32", "virtual_slot", "shard", "slot")
