"""What each text filter removes, in every order in which the filters could run.

For one part of the corpus, ``v(S)`` is the number of documents that fail at
least one filter of the set S.  These few numbers say all: a filter that runs
after the set T removes ``v(T + it) - v(T)`` documents.  What it removes on
average over all orders, its Shapley value, is the difference of two
potentials, that of all filters and that of all but this one, where
``P(none) = 0`` and ``P(S) = (v(S) + sum of P(S less one)) / |S|``
(Hart and Mas-Colell, 1989).  Potentials are kept times the number of orders,
which makes them whole numbers.

Missing texts and sources count as empty ones, missing labels as 0.  Without
documents there are no rows.  Of documents with equal texts, the one with the
smallest ``doc_id`` is the original; the others are copies.  Rows that repeat a
``doc_id`` with the same text and source are all originals or all copies.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.layout import let
from amity.llm.words import WORD_PATTERN
from amity.sinks.tables import materialize


def text_faults(text: Column) -> dict[str, Column]:
    """Filters by name, each true for the texts that fail it: short, repetitive, shouting, or with symbols."""
    words = F.regexp_extract_all(text, F.lit(f"({WORD_PATTERN})"), F.lit(1))
    counts = let(words, lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))
    return {
        "A": counts["all"] < 200,
        "B": 100 * counts["distinct"] < 50 * counts["all"],
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def _bits(names: str) -> dict[str, int]:
    return {name: 1 << i for i, name in enumerate(names)}


def failure_counts(docs: DataFrame, labels: DataFrame, copies: str = "E") -> DataFrame:
    """``(part, failing, n, good, toxic)``: documents by the set of filters that they fail, as a bit mask.

    ``docs`` needs ``doc_id``, ``text`` and ``source``, ``labels`` needs
    ``doc_id``, ``quality`` and ``toxic``.  ``copies`` names the filter that
    copies fail.  One document per text leaves the group of its copies, so a
    text with very many of them is combined before it is sent anywhere.
    """
    text = F.coalesce("text", F.lit(""))
    faults = text_faults(text)
    bits = _bits("".join(faults) + copies)
    failing = sum((F.when(fault, bits[name]).otherwise(0) for name, fault in faults.items()), F.lit(0))
    marked = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), failing.alias("failing"),
                         F.unhex(F.sha2(text, 256)).alias("text_key"))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kind = ["part", "failing", "good", "toxic"]
    rows = materialize(marked.join(known, "doc_id", "left").na.fill(0, ["good", "toxic"])
                       .groupBy("text_key", "doc_id", *kind).agg(F.count(F.lit(1)).alias("n")))
    firsts = rows.groupBy("text_key").agg(F.min(F.struct("doc_id", *kind, "n")).alias("first")).select("first.*")
    as_copy = F.col("failing").bitwiseOR(F.lit(bits[copies])).alias("failing")
    # All documents as copies; then the originals move from there to where they belong.
    return (rows.select("part", as_copy, "good", "toxic", "n")
            .union(firsts.select("part", as_copy, "good", "toxic", -F.col("n")))
            .union(firsts.select(*kind, "n"))
            .groupBy("part", "failing").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
                                            F.sum(F.col("n") * F.col("toxic")).alias("toxic")))


def _potentials(removed: Column, filters: int) -> Column:
    """The potential of every set of filters, by bit mask, times the number of orders."""
    def potential(known: Column, members: Column) -> Column:
        smaller = sum((F.when(members.bitwiseAND(F.lit(1 << i)) != 0, F.get(known, members - (1 << i))).otherwise(0)
                       for i in range(filters)), F.lit(0))
        total = F.get(removed, members) * factorial(filters) + smaller
        return F.concat(known, F.array((total / F.bit_count(members)).cast("bigint")))

    # A set less one filter has a smaller mask, so its potential is there already.
    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << filters) - 1)), F.array(F.lit(0).cast("bigint")), potential)


def order_report(counts: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """One row per part, order of the filters and step, from the result of ``failure_counts``.

    ``kept`` documents are left after the step, ``removed`` go in it, and
    ``redundant`` ones would have gone but were removed before.
    ``unique_fails`` fail this filter only.  ``good_lost`` and ``toxic_lost``
    count labelled documents among those removed.  ``shapley`` is what the
    filter removes over all orders together.
    """
    bits, everything = _bits(filters), (1 << len(filters)) - 1
    fails = F.col("failing").bitwiseAND(F.col("members")) != 0
    sums = [F.sum(F.when(fails, F.col(c)).otherwise(0)).alias(c) for c in ("n", "good", "toxic")]
    # One row per set of filters and part, then one per part.
    games = (counts.withColumn("members", F.explode(F.sequence(F.lit(0), F.lit(everything))))
             .groupBy("part", "members").agg(F.sum("n").alias("documents"), *sums)
             .groupBy("part").agg(F.max("documents").alias("documents"),
                                  F.array_sort(F.collect_list(F.struct("members", "n", "good", "toxic"))).alias("game"))
             .withColumn("potential", _potentials(F.col("game.n"), len(filters))))
    orders = F.lit(["".join(order) for order in permutations(filters)])
    steps = (games.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters))))))
    place = {name: F.instr("filter_order", name) for name in filters}
    steps = (steps.withColumn("own", sum((F.when(place[f] == F.col("step"), bit).otherwise(0) for f, bit in bits.items()), F.lit(0)))
             .withColumn("before", sum((F.when(place[f] < F.col("step"), bit).otherwise(0) for f, bit in bits.items()), F.lit(0))))
    own, before = F.col("own"), F.col("before")

    def value(members: Column, column: str = "n") -> Column:
        return F.get(F.col("game"), members)[column]

    def gone(column: str) -> Column:
        return value(before + own, column) - value(before, column)

    rest = F.lit(everything) - own
    return steps.select(
        "part", "filter_order", "step", (F.col("documents") - value(before + own)).alias("kept"), gone("n").alias("removed"),
        (value(own) - gone("n")).alias("redundant"), (value(F.lit(everything)) - value(rest)).alias("unique_fails"),
        gone("good").alias("good_lost"), gone("toxic").alias("toxic_lost"),
        (F.get("potential", F.lit(everything)) - F.get("potential", rest)).alias("shapley"))
