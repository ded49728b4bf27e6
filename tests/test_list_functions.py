"""List functions against plain-Python versions on made-up lists with repeats and nulls."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from amity.functions.lists import list_intersection, list_size, multiset_intersection

SCHEMA = T.StructType([T.StructField("a", T.ArrayType(T.LongType())), T.StructField("b", T.ArrayType(T.LongType()))])


def _cases():
    rng = random.Random(3)
    cases = [([], []), ([1, 1, 2], [1]), ([1, 1, 2], [1, 1, 1]), ([5, 3, 5, 5], [5, 5]), ([None, 1], [1, None])]
    for _ in range(40):
        a = [rng.randrange(6) for _ in range(rng.randrange(8))]
        b = [rng.randrange(6) for _ in range(rng.randrange(8))]
        cases.append((a, b))
    return cases


def test_list_functions(spark):
    cases = _cases()
    df = spark.createDataFrame(cases + [(None, [1])], SCHEMA)
    rows = df.select(list_intersection(F.col("a"), F.col("b")).alias("i"),
                     multiset_intersection(F.col("a"), F.col("b")).alias("m"),
                     list_size(F.col("a")).alias("n")).collect()
    for (a, b), row in zip(cases, rows):
        seen, want_i = set(), []
        for x in a:
            if x in b and x not in seen:
                seen.add(x)
                want_i.append(x)
        remaining, want_m = Counter(b), []
        for x in a:
            if remaining[x] > 0:
                remaining[x] -= 1
                want_m.append(x)
        assert row["i"] == want_i
        assert row["m"] == want_m
        assert row["n"] == len(a)
    assert rows[-1]["n"] == 0


def test_multiset_intersection_of_long_lists(spark):
    # Every id occurs many times; a scan per entry would take 10 billion steps.
    lists = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(100_000)), lambda x: x % 700).alias("a"),
                                  F.transform(F.sequence(F.lit(1), F.lit(100_000)), lambda x: x % 1000).alias("b"))
    found = lists.select(multiset_intersection(F.col("a"), F.col("b")).alias("m")).first()["m"]
    a, b = Counter(x % 700 for x in range(1, 100_001)), Counter(x % 1000 for x in range(1, 100_001))
    assert Counter(found) == a & b
    assert found[:700] == [x % 700 for x in range(1, 701)]
