"""Mixing sources to target weights, in exact numbers of words.

A mix takes a target number of words from each source.  The texts of a source
form one stream in pseudo-random document order, read again from its start
when the target exceeds the source.  The stream is cut into blocks of equal
length, and the source's quota is a whole number of blocks, the last one cut
to meet the target exactly.

The quotas are divided among output shards by a splitting tree: each node
divides its blocks between two halves of its shards, drawing the left half's
share of every source from the multivariate hypergeometric distribution, as if
all blocks had been shuffled and cut.  Every shard so gets its exact number of
blocks and a random sample of the mix.  A shard then takes the next free
blocks of each source, which are disjoint and random since the stream is, and
orders its pieces by a random key.

Everything is the same on every run.  A source may hold most of the words: its
documents are numbered in buckets, never in one task.  Missing and wordless
texts have no words and are never taken; a missing source is a source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.llm.layout import let, running_start
from amity.llm.words import WORD_PATTERN
from amity.sinks.tables import materialize

_BROADCAST_SOURCES = 50_000


def word_count(text: str = "text") -> Column:
    """Words of a text: runs of characters other than white space; none for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """``(source, weight)``: the weights repeated over the distinct sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (sources.select("source").distinct()
            .select("source", F.array(*map(F.lit, weights))[(place % len(weights)).cast("int")].alias("weight")))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, repeats: int) -> DataFrame:
    """``(source, source_size, target)``: the words to take from each source.

    The targets add up to ``share`` times all words, in proportion to the
    weights, but none exceeds ``repeats`` times its source: what such a source
    leaves goes to the others by weight.  A source's words per weight unit is
    its level.  With the sources sorted by the level that uses them up, the
    level left after taking out the first ones rises as long as those are used
    up and falls afterwards, so its maximum is the common level of the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    w = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    rows = totals.join(w, F.col("source").eqNullSafe(F.col("_source"))).select(
        "source", "source_size", "weight", (F.col("source_size") * F.lit(float(repeats))).alias("most"))
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    wanted = F.sum("source_size").over(everything) * share
    used = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    levels = rows.select("*", ((wanted - used) / left).alias("level"))
    final = F.max("level").over(everything)
    return levels.select("source", "source_size", F.least("most", final * F.col("weight")).alias("target"))


def _hypergeometric(total: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """How many of ``drawn`` blocks out of ``total`` are among the ``marked`` ones, for a uniform ``u``.

    Inverts the distribution function over nine standard deviations to each
    side of the mean, building the probabilities by their recurrence.
    """
    mean = drawn * marked / F.greatest(total, F.lit(1))
    spread = F.sqrt(F.greatest(mean * (1 - marked / F.greatest(total, F.lit(1))), F.lit(0.0))) * 9 + 2
    low = F.greatest(F.lit(0).cast("bigint"), drawn + marked - total, F.floor(mean - spread))
    high = F.least(marked, drawn, F.ceil(mean + spread))

    def next_weight(p: Column, x: Column) -> Column:
        return p * ((marked - x).cast("double") * (drawn - x)) / ((x + 1).cast("double") * (total - marked - drawn + x + 1))

    def draw(values: Column) -> Column:
        whole = F.aggregate(values, F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum")), lambda s, x: F.struct(
            next_weight(s["p"], x).alias("p"), (s["sum"] + s["p"]).alias("sum")))["sum"]
        return let(whole * u, lambda limit: F.aggregate(
            values, F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum"), values[0].alias("x")),
            lambda s, x: F.struct(next_weight(s["p"], x).alias("p"), (s["sum"] + s["p"]).alias("sum"),
                                  F.when(s["sum"] + s["p"] <= limit, F.least(x + 1, high)).otherwise(s["x"]).alias("x")))["x"])

    return let(F.sequence(low, high), draw)


def _left_share(blocks: Column, drawn: Column, node: Column, seed: int) -> Column:
    """Of ``drawn`` blocks, how many come from each source, drawn source after source."""
    total = F.aggregate(blocks, F.lit(0).cast("bigint"), lambda n, b: n + b)
    start = F.struct(total.alias("total"), drawn.alias("drawn"), F.array().cast("array<bigint>").alias("share"))

    def add(state: Column, marked: Column) -> Column:
        u = F.pmod(F.xxhash64(F.lit(seed), node, F.size(state["share"])), F.lit(1 << 52)) / float(1 << 52)
        return let(_hypergeometric(state["total"], marked, state["drawn"], u), lambda n: F.struct(
            (state["total"] - marked).alias("total"), (state["drawn"] - n).alias("drawn"),
            F.concat(state["share"], F.array(n)).alias("share")))

    return F.aggregate(blocks, start, add)["share"]


def shard_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``(source, ends)``: for each source, its blocks dealt up to the end of each shard.

    ``quotas`` has ``source`` and ``blocks``, one row per source; they travel
    down the splitting tree as one array.
    """
    root = quotas.agg(F.sort_array(F.collect_list(F.struct(F.col("source").isNull().alias("missing"), "source", "blocks"))).alias("q"))
    nodes = root.select("q.source", "q.blocks", F.lit(0).alias("first"), F.lit(shards).alias("width"))
    for _ in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        half = F.floor(F.col("width") / 2).cast("int")
        total = F.aggregate("blocks", F.lit(0).cast("bigint"), lambda n, b: n + b)
        share = _left_share(F.col("blocks"), F.floor(total * half / F.col("width")), F.col("first") * shards + F.col("width"), seed)
        split = materialize(nodes.select("source", "blocks", "first", "width", half.alias("half"), share.alias("share")))
        nodes = (split.where("half > 0").select("source", F.col("share").alias("blocks"), "first", F.col("half").alias("width"))
                 .union(split.select("source", F.zip_with("blocks", "share", lambda b, s: b - s),
                                     F.col("first") + F.col("half"), F.col("width") - F.col("half"))))
    rows = nodes.select(F.col("first").alias("shard"), F.explode(F.arrays_zip("source", "blocks")).alias("s"))
    rows = rows.select("shard", "s.source", F.sum("s.blocks").over(Window.partitionBy("s.source").orderBy("shard")).alias("end"))
    return rows.groupBy("source").agg(F.transform(F.sort_array(F.collect_list(F.struct("shard", "end"))), lambda r: r["end"]).alias("ends"))


def mix_plan(docs: DataFrame, weights: DataFrame, share: float = 1.5, repeats: int = 2, shards: int = 8,
             block_words: int = 1024, seed: int = 0) -> DataFrame:
    """``(doc_id, source, size, source_size, target, pieces)``: what the mix takes of each document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; ``weights`` has one
    row per source.  A piece is ``(shard, pass, first_word, words,
    shuffle_key)``; ``pass`` counts the readings of the source.
    """
    sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    targets = materialize(source_targets(sizes, weights, share, repeats).withColumn("quota", F.round("target").cast("bigint")))
    ends = shard_quotas(targets.select("source", F.ceil(F.col("quota") / block_words).alias("blocks")), shards, seed)
    plan = targets.join(ends.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).select(
        F.col("source").alias("_source"), "source_size", "target", "quota", "ends")
    plan = materialize(plan)
    placed = running_start(sizes, "source", [F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id"), F.col("size")], F.col("size"), "start")
    small = plan.count() <= _BROADCAST_SOURCES
    placed = placed.join(F.broadcast(plan) if small else plan, F.col("source").eqNullSafe(F.col("_source")))

    def pieces_of(turn: Column) -> Column:
        begin = turn * F.col("source_size") + F.col("start")
        return F.transform("ends", lambda end, shard: let(F.struct(
            F.greatest(begin, F.when(shard > 0, F.get("ends", shard - 1)).otherwise(0) * block_words).alias("a"),
            F.least(begin + F.col("size"), end * block_words, F.col("quota")).alias("b")), lambda r: F.struct(
                shard.alias("shard"), turn.cast("int").alias("pass"), (r["a"] - begin).alias("first_word"),
                (r["b"] - r["a"]).alias("words"), F.xxhash64(F.lit(seed), "doc_id", turn, shard).alias("shuffle_key"))))

    pieces = F.filter(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), pieces_of)), lambda p: p["words"] > 0)
    return placed.select("doc_id", "source", "size", "source_size", "target", pieces.alias("pieces"))


def words_taken() -> Column:
    """Words of a document's ``pieces``."""
    return F.aggregate("pieces", F.lit(0).cast("bigint"), lambda n, p: n + p["words"])


def mixed_documents(docs: DataFrame, plan: DataFrame, whole: bool = False) -> DataFrame:
    """One row of ``docs`` per piece of the plan, with the piece's part of the text, ``shard`` and ``shuffle_key``.

    ``doc_id`` must be unique in ``docs``; columns named like the added ones are
    replaced.  Only documents at the edge of a shard's blocks are cut, between
    words.  With ``whole`` none is cut: each goes to the shard where it starts,
    and a source's target is met to within one document.  Writing the rows by ``shard``,
    sorted by ``shuffle_key``, gives shuffled shards.
    """
    pieces = plan.select("doc_id", F.col("size").alias("_size"), F.explode("pieces").alias("_piece"))
    if whole:
        pieces = pieces.where("_piece.first_word = 0")
    words = F.regexp_extract_all("text", F.lit(f"{WORD_PATTERN}[\\x20\\x09-\\x0D]*"), F.lit(0))
    part = F.when(F.lit(whole) | (F.col("_piece.words") == F.col("_size")), F.col("text")).otherwise(F.array_join(
        F.slice(words, (F.col("_piece.first_word") + 1).cast("int"), F.col("_piece.words").cast("int")), ""))
    return (docs.join(pieces, "doc_id").withColumn("text", part)
            .select(*[c for c in docs.columns if c not in ("shard", "shuffle_key")], F.col("_piece.shard").alias("shard"), F.col("_piece.shuffle_key").alias("shuffle_key")))
