"""Near-duplicate vectors through a pivot-permutation index.

Reference vectors, the pivots, are a bounded sample of the data.  Every vector
is described by its nearest pivots in order, and each pivot keeps the list of
vectors that have it among their nearest.  Vectors that are close to each
other see the same pivots, so pairs with enough pivots in common are the
candidates, and their cosine decides.

Equal vectors of one label count once, however many there are.  A pair is
judged in the list of its first common pivot only.  Long lists are cut into
blocks and each pair of blocks is one group, so no task holds a whole list; a
group reports one row per vector, never its pairs.

Vectors that are missing, zero or hold a missing or non-finite number, and
vectors without a label, link with nothing.  Only vectors of the same length
are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.graph import connected_components
from amity.sinks.tables import materialize

_BLOCK = 1500


def _units(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows ** 2).sum(axis=1, keepdims=True))


def spread_points(units: np.ndarray, closest: float = 0.6) -> np.ndarray:
    """The vectors that are not too close to an earlier one.

    Were a dense group to hold many pivots, its members would each see others
    of them first; with one pivot in the group they see the same ones.
    """
    free = np.ones(len(units), bool)
    for i in range(len(units)):
        if free[i]:
            free[i + 1:] &= units[i + 1:] @ units[i] < closest
    return units[free]


def _described(classes: DataFrame, pivots: dict[int, np.ndarray], nearest: int) -> DataFrame:
    """``classes`` with ``seen``, the numbers of its nearest pivots, nearest first."""
    shared = classes.sparkSession.sparkContext.broadcast(pivots)
    names = [*classes.columns, "seen"]
    at = names.index("embedding")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column(at)])
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                points = shared.value[int(size)]
                for start in range(0, len(rows), 2000):
                    part = rows.slice(start, 2000)
                    order = np.argsort(-(_units(part.column(at)) @ points.T), axis=1, kind="stable")[:, :nearest]
                    seen = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * order.shape[1]),
                                                    pa.array(order.ravel().astype(np.int32)))
                    yield pa.RecordBatch.from_arrays([*part.columns, seen], names=names)

    return classes.mapInArrow(describe, classes.withColumn("seen", F.array(F.lit(0))).schema)


def judge(pivot: int, blocks: np.ndarray, ids: np.ndarray, copies: np.ndarray, units: np.ndarray, seen: np.ndarray,
          least: float, common: int) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a group: copies of the others linked with it here, and the smallest id it reaches.

    ``blocks`` holds the block of each vector; if there are two, only pairs
    across them are judged.
    """
    numbers, place = np.unique(seen, return_inverse=True)
    sees = np.zeros((len(ids), len(numbers)), np.float32)
    np.put_along_axis(sees, place.reshape(seen.shape), 1, axis=1)
    earlier = sees[:, numbers < pivot]
    linked = (sees @ sees.T >= min(common, seen.shape[1])) & (earlier @ earlier.T == 0) & (units @ units.T >= least)
    linked &= (blocks[:, None] != blocks) if len(np.unique(blocks)) > 1 else ~np.eye(len(ids), dtype=bool)
    reached = ids.copy()
    while True:
        after = np.minimum(reached, np.where(linked, reached, np.iinfo(np.int64).max).min(axis=1))
        if np.array_equal(after, reached):
            return linked @ copies, reached
        reached = after


def vector_groups(vectors: DataFrame, least: float = 0.93, pivots: int = 512, nearest: int = 10, common: int = 2) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Two vectors link when their labels are equal, they have at least
    ``common`` of their ``nearest`` pivots in common and their cosine is
    ``least`` or more.  ``component_id`` is the smallest id reachable by
    links, and ``kept`` marks the vector that has it.  ``pivots`` bounds the
    sample that the pivots come from.
    """
    value = F.col("embedding")
    sound = (F.col("label").isNotNull() & (F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
             & F.exists(value, lambda x: x != 0))
    keyed = vectors.select("vec_id", "label", "embedding", F.coalesce(sound, F.lit(False)).alias("sound"),
                           F.xxhash64("label", value).alias("key"), F.xxhash64(F.lit(1), value, "label").alias("key2"))
    classes = materialize(keyed.where("sound").groupBy("key", "key2").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")))
    sample = classes.orderBy(F.xxhash64("id")).limit(pivots).select("embedding").toArrow()["embedding"].combine_chunks()
    lengths = np.array([len(v) for v in sample])
    points = {int(n): spread_points(_units(sample.filter(pa.array(lengths == n)))) for n in np.unique(lengths)}
    for row in classes.select(F.size("embedding").alias("n")).distinct().toLocalIterator():
        # A length that the sample lacks gets one pivot, which all its vectors see.
        points.setdefault(row["n"], np.ones((1, row["n"])))
    rows = (materialize(_described(classes.drop("key", "key2"), points, nearest))
            .withColumn("size", F.size("embedding")).withColumn("pivot", F.explode("seen")))
    lists = rows.groupBy("label", "size", "pivot").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (rows.join(materialize(lists), ["label", "size", "pivot"]).withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def link(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        seen = table["seen"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        links, reached = judge(table["pivot"][0].as_py(), table["block"].to_numpy(), ids, table["copies"].to_numpy(),
                               _units(table["embedding"]), seen, least, common)
        found = links > 0
        return pa.table({"id": ids[found], "links": links[found], "leader": reached[found]})

    links = materialize(dealt.groupBy("label", "size", "pivot", "low", "high").applyInArrow(link, "id long, links long, leader long"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    edges = links.where("leader < id").select(F.col("leader").alias("user1"), F.col("id").alias("user2")).distinct()
    groups = connected_components(classes.select(F.col("id").alias("user_id")), edges).withColumnRenamed("user_id", "id")
    found = materialize(classes.select("key", "key2", "id", "copies").join(groups, "id").join(counts, "id", "left").select(
        "key", "key2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"))
    # Unsound vectors share no key with any class, so they keep their own id.
    labelled = keyed.withColumn("key", F.when(F.col("sound"), F.col("key"))).join(found, ["key", "key2"], "left")
    component = F.coalesce("component_id", "vec_id")
    return labelled.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                           component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
