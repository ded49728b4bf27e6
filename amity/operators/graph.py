"""Algorithms on the graph of mutual friendships.

The graph is an edge list ``(user_id, friend_id)`` holding both directions
of every friend pair, plus the member list (members without friends are
isolated nodes).  Iterative algorithms run one shuffled step per round; the
long ones (PageRank, k-cores, label propagation) leave the edges in place and
shuffle one value per node and block (``MemberBlocks``).  Their state is cut
from its lineage by reliable checkpoints in the cluster's checkpoint folder:
every round for the short ones (BFS, connected groups), every few rounds with
the rounds in between cached (``RoundState``) for the long ones.  Either way a lost executor recomputes a bounded number of
rounds and the plan does not grow with the number of rounds.  Each round's
convergence test is a single aggregate returned to the driver.

The two-step top-k operator (``common_neighbour_top_k``) counts paths where a
node's block lies, so only each node's best candidates are written.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.functions.hashes import xxhash64
from amity.operators import friends as fr
from amity.operators.joins import own_shuffle
from amity.operators.member_blocks import MemberBlocks
from amity.operators.ranking import top_k_per_group
from amity.operators.shared_items import best_shared
from amity.sinks.tables import RoundState, materialize


def triangle_corners(pairs: DataFrame) -> DataFrame:
    """``(user1, user2, friend_id)``: each triangle once per edge, with its third corner.

    Counts what each friend pair shares in the friend graph, walking the
    neighbours of the pair's lower-degree end, so the work is bounded by the
    sum over edges of the smaller degree.
    """
    adjacency = fr.friend_adjacency(pairs)
    return fr.shared_neighbours(fr.oriented_pairs(adjacency), adjacency)


def member_triangles(pairs: DataFrame) -> DataFrame:
    """``(user_id, triangles)`` for members in at least one triangle.

    Every triangle appears exactly once with each of its corners as the
    corner opposite an edge, so counting corners counts triangles per member.
    """
    return (triangle_corners(pairs).groupBy(F.col("friend_id").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("triangles")))


def triangle_total(pairs: DataFrame) -> DataFrame:
    """One row: the number of triangles (corners over three)."""
    return triangle_corners(pairs).agg((F.count(F.lit(1)) / 3).cast("bigint").alias("triangles"))


def local_clustering(pairs: DataFrame) -> DataFrame:
    """``(user_id, friend_count, clustering)`` for members with at least two friends."""
    degrees = fr.friend_degrees(pairs).where(F.col("friend_count") >= 2)
    triangles = member_triangles(pairs)
    f = F.col("friend_count")
    return (degrees.join(triangles, "user_id", "left")
            .select("user_id", f.cast("bigint").alias("friend_count"),
                    (F.coalesce(F.col("triangles"), F.lit(0)) / (f * (f - 1) / 2)).alias("clustering")))


# Positions of a via's list of candidates that travel together, on average.
_POSITION_BLOCK = 1024


def common_neighbour_top_k(first: DataFrame, second: DataFrame, exclude: DataFrame | None, k: int,
                           heavy_degree: int = 1000) -> DataFrame:
    """``(user_id, candidate_id, common_count, rank)``: per node, its k best two-step candidates.

    ``first`` holds ``(user_id, via)`` steps and ``second`` holds ``(via,
    candidate_id)`` steps.  A candidate of u is any v other than u reached
    by some via, and not in ``exclude`` ``(user_id, candidate_id)``;
    ``common_count`` is the number of vias u and v share.  Candidates are
    ranked by it (descending), then by id.  The result is exact.

    Paths are counted in blocks of nodes and never written (``best_shared``);
    those through vias with more than ``heavy_degree`` second steps are not
    listed either.
    """
    counted = best_shared(first, second, exclude, k, heavy_degree, _POSITION_BLOCK)
    return top_k_per_group(counted, ["user_id"], [F.desc("common_count"), F.asc("candidate_id")], k).select(
        "user_id", "candidate_id", "common_count", "rank")


def friend_recommendations(adjacency: DataFrame, listed: DataFrame, k: int = 10,
                           heavy_degree: int = 1000) -> DataFrame:
    """``(user_id, candidate_id, common_count, rank)``: per member, the k best people it does not list.

    A candidate is a member v other than u, not listed by u, sharing at
    least one friend w with u; ``common_count`` is the number of such w.
    Two-step paths through friends with more than ``heavy_degree`` friends
    are never listed one by one (see ``common_neighbour_top_k``).
    """
    first = adjacency.select("user_id", F.col("friend_id").alias("via"))
    second = adjacency.select(F.col("user_id").alias("via"), F.col("friend_id").alias("candidate_id"))
    exclude = listed.select("user_id", F.col("friend_id").alias("candidate_id"))
    return common_neighbour_top_k(first, second, exclude, k, heavy_degree)


def _converged(changed: DataFrame) -> bool:
    return changed.limit(1).count() == 0


def _smaller_neighbour_min(edges: DataFrame) -> DataFrame:
    """``(node, m)``: for every node with a smaller neighbour, the smallest one."""
    return edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach every neighbour larger than a node to the smallest id of that node's neighbourhood.

    Each edge ``(hi, lo)`` becomes ``(hi, m(lo))`` where m(lo) is the
    smallest of lo and its neighbours; a neighbourhood's minimum is always
    one of its smaller neighbours, so m comes from ``_smaller_neighbour_min``.
    """
    m = _smaller_neighbour_min(edges).withColumnRenamed("node", "lo")
    return edges.join(own_shuffle(m), "lo", "left").select("hi", F.coalesce("m", "lo").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach every node and its smaller neighbours to the smallest of those neighbours.

    For a node u with smaller neighbours N and m = min(N): each v in N other
    than m gets the edge ``(v, m)`` and u gets ``(u, m)``.
    """
    m = _smaller_neighbour_min(edges)
    moved = (edges.join(own_shuffle(m.withColumnRenamed("node", "hi")), "hi")
             .where(F.col("lo") != F.col("m"))
             .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
    anchored = m.select(F.col("node").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(anchored).distinct()


def _edge_digest(edges: DataFrame) -> tuple:
    """Number and combined hash of a set of edges: equal for equal sets, and one row to the driver."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(user_id, component_id)``: the smallest member id of each member's component.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", SoCC 2014) rewire the edges, each
    kept once as ``(hi, lo)`` with hi > lo, until every component is a star
    around its smallest id; then a member's component is its smallest
    neighbour (or itself).  The number of rounds is O(log² n) whatever the
    graph's diameter, where propagating labels along edges needs as many
    rounds as the longest path.

    Every step is a group-by minimum (partially aggregated, so a hub's
    edges spread over tasks) and a join of edges to one row per node.  Near
    the end most edges of a large component share one ``lo`` key; the
    other side has a shuffle of its own, so adaptive execution splits it.
    Rounds stop when a round leaves the edge set unchanged.
    """
    edges = materialize(pairs.select(F.col("user2").alias("hi"), F.col("user1").alias("lo")).distinct())
    before = None
    while before != (now := _edge_digest(edges)):
        before = now
        edges = materialize(_small_star(_large_star(edges)))
    centre = _smaller_neighbour_min(edges).withColumnRenamed("node", "user_id")
    return (nodes.join(centre, "user_id", "left")
            .select("user_id", F.coalesce("m", "user_id").alias("component_id")))


def hop_distances(nodes: DataFrame, adjacency: DataFrame, source: int) -> DataFrame:
    """``(user_id, hops)``: breadth-first distance from ``source`` to every reachable member.

    The rounds number the source's eccentricity, which is small in friend
    graphs, so each round's frontier and visited set are checkpointed.
    """
    adjacency = materialize(adjacency)
    visited = materialize(nodes.where(F.col("user_id") == source).select("user_id", F.lit(0).cast("bigint").alias("hops")))
    frontier = visited
    depth = 0
    while not _converged(frontier):
        depth += 1
        reached = (frontier.join(adjacency, "user_id").select(F.col("friend_id").alias("user_id")).distinct()
                   .join(visited, "user_id", "left_anti")
                   .withColumn("hops", F.lit(depth).cast("bigint")))
        frontier = materialize(reached)
        visited = materialize(visited.unionByName(frontier))
    return visited


def _moved(values: DataFrame, total=F.sum) -> float:
    """How much a round moved, by a full pass (so every partition of a cached state is computed)."""
    return values.agg(total("moved")).first()[0] or 0.0


def _with_loners(nodes: DataFrame, found: DataFrame, name: str, loner) -> DataFrame:
    """Every node with its number from ``found``, or ``loner`` if it has no edge."""
    return nodes.join(found, "user_id", "left").select("user_id", F.coalesce(name, loner).alias(name))


def _pagerank_step(base: float, damping: float, start: float | None):
    def step(links, kept, heard):
        degree = links.totals()
        if start is not None:
            return [np.full(len(degree), start)], start / degree, 0.0
        rank = base + damping * links.totals(heard)
        return [rank], rank / degree, np.max(np.abs(rank - kept[0]) / kept[0])

    return step


def pagerank(nodes: DataFrame, adjacency: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``(user_id, rank)``: PageRank with dangling members spreading their rank evenly.

    r(v) = (1-d)/N + d * (sum over friends u of r(u)/deg(u) + dangling/N).
    Rounds stop when no rank moves by more than ``tolerance`` relative to its
    value; since one round contracts the error by ``damping``, the result is
    then within about tolerance * d / (1 - d) of the fixed point.  The links
    stay in place (``MemberBlocks``); a round sends each member's share to the
    blocks of its friends.  Members without friends all have the same rank.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("user_id", F.lit(0.0).alias("rank"))
    blocks = MemberBlocks(adjacency)
    loners = n - adjacency.select("user_id").distinct().count()
    loner, state = 1.0 / n, RoundState()
    values = blocks.step(blocks.begin(np.float64), _pagerank_step(0.0, damping, loner), np.float64)
    while True:
        base = (1.0 - damping) / n + damping * loners * loner / n
        values = state.keep(blocks.step(values, _pagerank_step(base, damping, None), np.float64))
        change = max(_moved(values, F.max), abs(base - loner) / loner if loners else 0.0)
        state.computed()
        loner = base
        if change <= tolerance:
            break
    ranks = state.finish(_with_loners(nodes, blocks.kept(values, "rank", np.float64), "rank", F.lit(loner)))
    blocks.drop()
    return ranks


def _core_start(links, kept, heard):
    degree = links.totals()
    return [degree], degree, len(degree)


def _core_step(links, kept, heard):
    """Each member's h-index of what its friends hold, none above its own number."""
    # Sorted by member, then from the largest value down.
    ordered = np.sort((links.own.astype(np.int64) << 32) - np.minimum(heard, kept[0][links.own]))
    degree = links.totals()
    starts = np.cumsum(degree) - degree
    values = (np.repeat(np.arange(len(degree)), degree) << 32) - ordered
    places = np.arange(1, len(ordered) + 1) - np.repeat(starts, degree)
    core = np.maximum.reduceat(np.minimum(values, places), starts)
    return [core], core, np.count_nonzero(core != kept[0])


def core_numbers(nodes: DataFrame, adjacency: DataFrame) -> DataFrame:
    """``(user_id, core)``: the k-core number of every member.

    Starts from the degree and repeatedly replaces a member's value by the
    h-index of its friends' values (the largest h such that h friends hold
    at least h), which decreases to the core number (Lü et al., Nature
    Communications 2016).  The links stay in place (``MemberBlocks``); a round
    sends each member's value to the blocks of its friends.
    """
    blocks, state = MemberBlocks(adjacency), RoundState()
    values = blocks.step(blocks.begin(np.int32), _core_start, np.int32)
    while True:
        values = state.keep(blocks.step(values, _core_step, np.int32))
        done = _moved(values) == 0
        state.computed()
        if done:
            break
    cores = state.finish(_with_loners(nodes, blocks.kept(values, "core", np.int32), "core", F.lit(0).cast("bigint")))
    blocks.drop()
    return cores


_NO_TURN = np.iinfo(np.int64).min


def _first_labels(links, kept, heard):
    """The label of whoever has the smallest hash among a member and its friends."""
    by_hash = np.lexsort((heard, xxhash64(heard), links.own))
    degree = links.totals()
    friend = heard[by_hash][np.cumsum(degree) - degree]
    label = np.where(xxhash64(friend) < xxhash64(links.ids), friend, links.ids)
    return [label], label, 0


def _wanted_labels(seed: int):
    """Which label each member wants and what it gains; those who want to change tell their turn."""
    def step(links, kept, heard):
        own_label = kept[0]
        ordered = np.lexsort((heard, links.own))
        own, label = links.own[ordered], heard[ordered]
        starts = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (label[1:] != label[:-1])))
        own, label, n = own[starts], label[starts], np.diff(np.append(starts, len(ordered)))
        held = np.zeros(len(own_label), np.int64)
        mine = label == own_label[own]
        held[own[mine]] = n[mine]
        most = np.maximum.reduceat(n, np.flatnonzero(np.append(True, own[1:] != own[:-1])))
        best = n == most[own]
        own, label = own[best], label[best]
        ties = np.lexsort((label, xxhash64(label, xxhash64(links.ids[own])), own))
        wanted = label[ties][np.flatnonzero(np.append(own[1:] != own[:-1], True))]
        turn = np.where(most > held, xxhash64(links.ids, seed), _NO_TURN)
        return [own_label, wanted, most - held, turn], turn, np.count_nonzero(most > held)

    return step


def _changed_labels(links, kept, heard):
    """Those change who gain more than their rivals can spoil."""
    own_label, wanted, gain, turn = kept
    rivals = links.totals(heard > turn[links.own])
    label = np.where(gain > 2 * rivals, wanted, own_label)
    return [label], label, 0


def label_propagation(nodes: DataFrame, adjacency: DataFrame) -> DataFrame:
    """``(user_id, community_id)``: communities by label propagation (Raghavan et al. 2007).

    Every member starts with the label of whoever has the smallest hash among
    itself and its friends.  In each round a member wants the label most
    frequent among its friends if it is more frequent there than its own, and
    changes if what it gains exceeds twice the number of friends who want to
    change as well and whom a hash of the round favours.  Two friends who
    change together can spoil at most that much, so every round raises the
    number of friendships within a community, and the rounds end by
    themselves when nobody wants to change.

    The links stay in place (``MemberBlocks``).  A round sends each member's
    label to the blocks of its friends, then who wants to change.
    """
    blocks, state, round_ = MemberBlocks(adjacency), RoundState(), 0
    labels = blocks.step(blocks.begin(), _first_labels)
    while True:
        round_ += 1
        seed = nodes.sparkSession.range(1).select(F.xxhash64(F.lit(round_))).first()[0]
        wanted = state.keep(blocks.step(labels, _wanted_labels(seed)))
        done = _moved(wanted) == 0
        state.computed()
        if done:
            break
        labels = blocks.step(wanted, _changed_labels)
    communities = state.finish(_with_loners(nodes, blocks.kept(wanted, "community_id"), "community_id", F.col("user_id")))
    blocks.drop()
    return communities
