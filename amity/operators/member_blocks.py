"""Rounds over a friend graph whose links stay in place.

Members are dealt into blocks, each with all links of its members.  A round
sends one value per member to the blocks where it has friends, however many
friends it has there, and nothing else moves: no link is shuffled after the
blocks are built.  What a block does with the values it gets is a few numpy
operations over its links.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Links in one block at most, on average.
_BLOCK_LINKS = 1_000_000

_VALUES = "block int, sender int, numbers binary, moved double"


@dataclass
class Links:
    """The links of one block: link i joins the block's member ``ids[own[i]]`` to one of its friends."""

    ids: np.ndarray
    own: np.ndarray

    def totals(self, per_link: np.ndarray | None = None) -> np.ndarray:
        """Per member, the sum over its links, or their number."""
        return np.bincount(self.own, per_link, minlength=len(self.ids))


# From the links, the members' numbers kept from the last round and one number per link, told by
# the friend: the numbers to keep, what to tell the friends, and how much this round moved.
Step = Callable[[Links, list[np.ndarray], np.ndarray], tuple[list[np.ndarray], np.ndarray, float]]


def _packed(links: pa.Table) -> pa.Table:
    """One row for a block; friends are numbered by their block and id, as their values will arrive."""
    block, other, user, friend = (links[c].to_numpy() for c in ("block", "other", "user_id", "friend_id"))
    order = np.lexsort((friend, other))
    other, friend = other[order], friend[order]
    ids, own = np.unique(user[order], return_inverse=True)
    fresh = np.append(True, (other[1:] != other[:-1]) | (friend[1:] != friend[:-1]))
    # The friends' blocks need this block's members in the same order: by id.
    told_to, told = np.divmod(np.unique(other.astype(np.int64) * len(ids) + own), len(ids))
    others, sizes = np.unique(told_to, return_counts=True)
    columns = {"ids": ids, "own": own.astype(np.int32), "friend": (np.cumsum(fresh) - 1).astype(np.int32),
               "told": told.astype(np.int32), "others": others.astype(np.int32), "sizes": sizes.astype(np.int64)}
    return pa.table({"block": pa.array(block[:1])} | {c: pa.array([v.tobytes()], pa.binary()) for c, v in columns.items()})


def _unpacked(blocks: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(blocks[column][0].as_buffer(), kind)


def _stepped(step: Step, kind: type):
    def run(blocks: pa.Table, values: pa.Table) -> pa.Table:
        block, links = blocks["block"][0].as_py(), Links(_unpacked(blocks, "ids", np.int64), _unpacked(blocks, "own", np.int32))
        sender = values["sender"].to_numpy()
        told = [np.frombuffer(values["numbers"][int(i)].as_buffer(), kind) for i in np.argsort(sender)]
        kept = np.count_nonzero(sender < 0)
        heard = np.concatenate(told[kept:])[_unpacked(blocks, "friend", np.int32)]
        keep, tell, moved = step(links, told[:kept], heard)
        bounds = np.cumsum(_unpacked(blocks, "sizes", np.int64))[:-1]
        parts = np.split(np.asarray(tell, kind)[_unpacked(blocks, "told", np.int32)], bounds)
        others = _unpacked(blocks, "others", np.int32)
        return pa.table({
            "block": pa.array(np.append(np.full(len(keep), block, np.int32), others)),
            "sender": pa.array(np.append(np.arange(-len(keep), 0), np.full(len(others), block)).astype(np.int32)),
            "numbers": pa.array([np.asarray(v, kind).tobytes() for v in [*keep, *parts]], pa.binary()),
            "moved": pa.array([float(moved)] + [None] * (len(keep) + len(others) - 1), pa.float64())})

    return run


class MemberBlocks:
    """The blocks of a graph, cached until ``drop``.

    ``adjacency`` holds both directions of every friendship once, as
    ``(user_id, friend_id)``; members without friends are in no block.
    """

    def __init__(self, adjacency: DataFrame):
        context = adjacency.sparkSession.sparkContext
        self.count = max(2 * context.defaultParallelism, -(-adjacency.count() // _BLOCK_LINKS))
        of = lambda column: F.pmod(F.xxhash64(column), F.lit(self.count)).cast("int")
        self.blocks = (adjacency.select(of("user_id").alias("block"), of("friend_id").alias("other"), "user_id", "friend_id")
                       .repartition(self.count, "block").groupBy("block")
                       .applyInArrow(_packed, "block int, ids binary, own binary, friend binary, told binary, others binary, sizes binary")
                       .repartition(self.count, "block").persist(StorageLevel.MEMORY_AND_DISK))

    def begin(self, kind: type = np.int64) -> DataFrame:
        """Values that tell every member's id to its friends."""
        def tell(blocks: pa.Table) -> pa.Table:
            ids, told = _unpacked(blocks, "ids", np.int64), _unpacked(blocks, "told", np.int32)
            parts = np.split(ids[told].astype(kind), np.cumsum(_unpacked(blocks, "sizes", np.int64))[:-1])
            others = _unpacked(blocks, "others", np.int32)
            return pa.table({"block": pa.array(others), "sender": pa.array(np.full(len(others), blocks["block"][0].as_py(), np.int32)),
                             "numbers": pa.array([p.tobytes() for p in parts], pa.binary()), "moved": pa.nulls(len(others), pa.float64())})

        return self.blocks.groupBy("block").applyInArrow(tell, _VALUES)

    def step(self, values: DataFrame, step: Step, kind: type = np.int64) -> DataFrame:
        """The values after one more round."""
        return self.blocks.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(_stepped(step, kind), _VALUES)

    def kept(self, values: DataFrame, name: str, kind: type = np.int64) -> DataFrame:
        """``(user_id, name)``: the first of the numbers kept for each member."""
        def listed(blocks: pa.Table, values: pa.Table) -> pa.Table:
            numbers = values.sort_by("sender")["numbers"][0]
            found = np.frombuffer(numbers.as_buffer(), kind)
            return pa.table({"user_id": _unpacked(blocks, "ids", np.int64), name: found if kind is np.float64 else found.astype(np.int64)})

        return (self.blocks.groupBy("block").cogroup(values.where(F.col("sender") < 0).groupBy("block"))
                .applyInArrow(listed, f"user_id long, {name} {'double' if kind is np.float64 else 'long'}"))

    def drop(self) -> None:
        self.blocks.unpersist()
