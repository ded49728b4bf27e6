"""Jaccard join of documents on word shingles, by pivots, regions and windows.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold; the result labels every document with its group (the documents
reachable by links).  The Jaccard distance is a metric, so a pivot's distances
tell which documents can be close to each other.  The join runs in three
steps:

1. Equal sets collapse to one class, however many copies there are.
2. Nearly all unrelated documents are at distance 1 from each other and from
   every other document, where no document can serve as a pivot.  So the
   first pivots are shingles.  Every set is nearest to the shingles it holds,
   and a random order of all shingles breaks the tie.  Sets that have the same
   nearest pivot in each of six orders share a region; sets at the threshold
   do so with probability ``t ** 6``.  Enough such regions are drawn, 61 for
   a similarity of 0.8 and 25 for 0.9, that a pair at the threshold misses all
   of them once in 100 million times, and a closer pair hardly ever.  Each
   region links its members to its first class, which costs one row per
   member, and the connected regions are the candidate clusters.
3. Within a cluster distances vary, and documents are the pivots: each
   document goes to the region of its nearest pivot and, by the triangle
   inequality, to every region whose pivot is at most ``2 (1 - t)`` farther.
   Documents far from all pivots form one more region.  Regions are joined
   recursively.  A cluster too large for one task is joined by many tasks,
   which compare the members of each region of step 2 with pivots among them.

A missing or wordless text has no shingles and links with nothing.  A text
shorter than a shingle is one shingle.  Rows that repeat a ``doc_id`` count as
copies or near copies of each other by their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.words import byte_views, mix, shingle_set, word_hashes
from amity.operators.graph import connected_components
from amity.operators.joins import own_shuffle
from amity.sinks.tables import materialize

_ORDERS = 6
_MISSED = 1e-8


def region_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The regions of a set: for each, its nearest pivots in six random orders of all shingles."""
    regions = int(np.ceil(np.log(_MISSED) / np.log(1 - (min(percent, 99) / 100) ** _ORDERS)))
    # Half of each hash is enough to order a set, and twice as fast or more.
    codes = (mix(np.arange(2 * regions * _ORDERS)) >> np.uint64(32)).astype(np.uint32).reshape(2, -1, 1)
    halves = (shingles >> np.uint64(32)).astype(np.uint32)
    first = np.full(regions * _ORDERS, np.iinfo(np.uint32).max)
    for start in range(0, len(halves), 512):
        part = halves[start:start + 512] ^ codes[0]
        part *= codes[1] | np.uint32(1)
        first = np.minimum(first, part.min(axis=1))
    return mix(mix(first).reshape(regions, _ORDERS).sum(axis=1) + np.arange(regions, dtype=np.uint64))


def _described(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, class, regions)``: a set's size, its hash and its regions."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, regions = [], [], []
            for data in byte_views(batch.column(1)):
                shingles = shingle_set(word_hashes(data), width)
                n = len(shingles)
                sizes.append(n)
                classes.append(int(mix(mix(shingles).sum(keepdims=True) + np.uint64(n)).view(np.int64)[0]) if n else None)
                regions.append((region_keys(shingles, percent) if n else shingles).view(np.int64))
            bounds = np.cumsum([0] + [len(r) for r in regions]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(regions) if regions else [], pa.int64()))],
                names=["doc_id", "n_shingles", "class", "regions"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, class long, regions array<long>")


def linked(shared: np.ndarray, sizes: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Whether sets of ``sizes`` sharing ``shared`` shingles with a set of ``size`` reach the similarity."""
    return 100 * shared >= percent * (sizes + size - shared)


class Cluster:
    """The shingle sets of one candidate cluster and the groups found among them so far."""

    LEAF = 48

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        self.ends = np.cumsum(self.sizes)
        names, self.tokens = np.unique(np.concatenate(sets), return_inverse=True)
        self.n_tokens = len(names)
        self.group = np.arange(len(sets))

    def _tokens_of(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.sizes[members]
        first = np.cumsum(sizes) - sizes
        at = np.arange(int(sizes.sum())) + np.repeat(self.ends[members] - sizes - first, sizes)
        return self.tokens[at], first

    def _compare(self, pivot: int, members: np.ndarray, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Distances of the members to the pivot; members that link with it join its group."""
        mark = np.zeros(self.n_tokens, np.int64)
        mark[self.tokens[self.ends[pivot] - self.sizes[pivot]:self.ends[pivot]]] = 1
        shared = np.add.reduceat(mark[tokens], first)
        near = members[linked(shared, self.sizes[members], self.sizes[pivot], self.percent)]
        joined = np.unique(self.group[near])
        if len(joined) > 1:
            self.group[np.isin(self.group, joined)] = joined[0]
        return 1 - shared / (self.sizes[members] + self.sizes[pivot] - shared)

    def _join_leaf(self, members: np.ndarray) -> None:
        """Compare every member outside the largest group with all members; pairs inside a group are settled."""
        tokens, first = self._tokens_of(members)
        done = np.zeros(len(members), bool)
        while True:
            groups, sizes = np.unique(self.group[members], return_counts=True)
            open_ = np.flatnonzero(~done & (self.group[members] != groups[np.argmax(sizes)]))
            if not len(open_):
                return
            done[open_[0]] = True
            self._compare(members[open_[0]], members, tokens, first)

    def join(self) -> np.ndarray:
        """The group of every set: the position of one member of it."""
        reach = 1 - self.percent / 100 + 1e-9
        regions = [np.arange(len(self.sizes))]
        while regions:
            members = regions.pop()
            if len(members) <= self.LEAF:
                self._join_leaf(members)
                continue
            tokens, first = self._tokens_of(members)
            pivots = members[np.linspace(0, len(members) - 1, 8).astype(int)]
            distances = np.stack([self._compare(p, members, tokens, first) for p in pivots])
            if len(np.unique(self.group[members])) == 1:
                continue
            nearest = distances.min(axis=0)
            parts = [members[nearest > 1 - 3 * reach]]
            close = nearest < 1 - 2 * reach
            own = distances.argmin(axis=0)
            for j in range(len(pivots)):
                if np.any(close & (own == j)):
                    parts.append(members[close & (distances[j] <= nearest + 2 * reach)])
            if max(map(len, parts)) > 0.8 * len(members):
                self._join_leaf(members)
            else:
                regions += [p for p in parts if len(p) > 1]
        return self.group


def _join_clusters(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``(class, leader)`` for clusters that fit a task: each class with one class of its group."""
    def join(table: pa.Table) -> pa.Table:
        classes = table.column("class").to_numpy()
        sets = [shingle_set(word_hashes(data), width) for data in byte_views(table.column("text"))]
        return pa.table({"class": classes, "leader": classes[Cluster(sets, percent).join()]})

    return texts.groupBy("cluster").applyInArrow(join, "class long, leader long")


def _shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """``(class, shingles)``: the shingle set of every text."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(word_hashes(data), width).view(np.int64) for data in byte_views(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["class"], pa.array(sets, pa.list_(pa.int64()))], names=["class", "shingles"])

    return texts.select("class", "text").mapInArrow(describe, "class long, shingles array<long>")


def _join_large_clusters(texts: DataFrame, regions: DataFrame, width: int, percent: int) -> DataFrame:
    """``(class, leader)`` for clusters of any size, joined region by region by all tasks.

    ``regions`` has ``class`` and ``region``.  In each round every region
    picks pivots among the members outside its largest group and compares
    them with its members in other groups, until each member left outside has
    been a pivot.  All regions go on at once and the pivots double each round,
    so the rounds grow with the logarithm of the groups that meet in a region,
    not with the cluster.  An eighth of the regions comes first: it joins most
    near copies, which the other regions then need not compare again.
    """
    sets = materialize(_shingle_sets(texts, width))
    groups = sets.select("class", F.col("class").alias("leader"))
    regions = materialize(regions)
    tested = regions.select("region", F.col("class").alias("pivot")).limit(0)
    shared = F.size(F.array_intersect("shingles", "theirs"))
    for part in (regions.where(F.pmod("region", F.lit(8)) == 0), regions):
        pivots = 1
        while True:
            members = part.join(own_shuffle(groups), "class")
            largest = (members.groupBy("region", "leader").agg(F.count(F.lit(1)).alias("n"))
                       .groupBy("region").agg(F.max(F.struct("n", "leader"))["leader"].alias("largest")))
            outside = (members.join(own_shuffle(largest), "region").where(F.col("leader") != F.col("largest"))
                       .select("region", F.col("class").alias("pivot"), F.col("leader").alias("their_leader"))
                       .join(tested, ["region", "pivot"], "left_anti"))
            chosen = materialize(outside.groupBy("region", F.pmod(F.xxhash64("pivot"), F.lit(pivots))).agg(
                F.min(F.struct("pivot", "their_leader")).alias("p")).select("region", "p.*"))
            if not chosen.limit(1).count():
                break
            pairs = (members.join(own_shuffle(chosen), "region").where(F.col("leader") != F.col("their_leader"))
                     .select("class", "leader", "pivot", "their_leader").distinct())
            links = (pairs.join(sets, "class").join(sets.toDF("pivot", "theirs"), "pivot")
                     .where(100 * shared >= percent * (F.size("shingles") + F.size("theirs") - shared))
                     .select(F.least("leader", "their_leader").alias("user1"), F.greatest("leader", "their_leader").alias("user2")))
            merged = connected_components(groups.select(F.col("leader").alias("user_id")).distinct(), links)
            groups = materialize(groups.join(own_shuffle(merged), F.col("leader") == F.col("user_id"))
                                 .select("class", F.col("component_id").alias("leader")))
            tested = materialize(tested.union(chosen.select("region", "pivot")))
            pivots *= 2
    return groups


def jaccard_groups(docs: DataFrame, width: int = 5, percent: int = 80, task_shingles: int = 2_000_000) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: each row of ``docs`` with the smallest doc_id of its group.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Two
    documents link when 100 times their common shingles of ``width`` words
    reach ``percent`` times their united shingles.  Clusters of more than
    ``task_shingles`` shingles are spread over tasks.
    """
    described = materialize(_described(docs, width, percent))
    classes = materialize(described.where("class IS NOT NULL").groupBy("class").agg(
        F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("size")))
    entries = described.where("class IS NOT NULL").select("class", F.explode("regions").alias("region"))
    regions = (entries.groupBy("region").agg(F.min("class").alias("user1"), F.max("class").alias("last"))
               .where(F.col("user1") < F.col("last")).select("region", "user1"))
    regions = materialize(regions)
    star = materialize(entries.join(regions, "region").where(F.col("class") != F.col("user1"))
                       .select("user1", F.col("class").alias("user2")).distinct())
    nodes = star.select(F.col("user1").alias("user_id")).union(star.select("user2")).distinct()
    clusters = materialize(connected_components(nodes, star).select(
        F.col("user_id").alias("class"), F.col("component_id").alias("cluster")).join(classes, "class"))
    weights = clusters.groupBy("cluster").agg(F.sum("size").alias("weight"))
    large = materialize(weights.where(F.col("weight") > task_shingles).select("cluster"))
    # One text per class: the first document whose set it is.
    firsts = clusters.select("class", "cluster", F.col("first_id").alias("doc_id"))
    own = described.join(firsts, ["doc_id", "class"]).select("doc_id", "class", "cluster").distinct()
    texts = (docs.select("doc_id", "text").join(own, "doc_id").select("class", "cluster", "text"))
    leaders = _join_clusters(texts.join(large, "cluster", "left_anti"), width, percent)
    if large.limit(1).count():
        spread = clusters.join(large, "cluster", "left_semi").select("class")
        met = entries.join(regions, "region").join(own_shuffle(spread), "class").select("class", "region").distinct()
        leaders = leaders.union(_join_large_clusters(texts.join(large, "cluster", "left_semi"), met, width, percent))
    leaders = materialize(leaders)
    grouped = classes.join(leaders, "class", "left").withColumn("leader", F.coalesce("leader", "class"))
    smallest = grouped.groupBy("leader").agg(F.min("first_id").alias("component_id"))
    labels = materialize(grouped.join(smallest, "leader").select("class", "component_id"))
    return described.join(labels, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
