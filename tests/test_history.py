"""Listing versions on made-up lines, against a plain walk through them, in one delivery or several."""

from __future__ import annotations

import random

import pytest

from amity.operators.history import extended_history
from amity.plans import landing
from amity.sinks.tables import materialize
from tests.helpers import rows_of

LINES = "business_id string, address string, categories string, line_id long"


def _walk(lines):
    versions = {}
    for business, address, categories, line in sorted(lines, key=lambda r: r[3]):
        own = versions.setdefault(business, [])
        if own and own[-1][:2] == [address, categories]:
            own[-1][3] += 1
        else:
            if own:
                own[-1][4] = line
            own.append([address, categories, line, 1, None])
    return {(b, n + 1, *v) for b, own in versions.items() for n, v in enumerate(own)}


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(5)
    return [("hot" if i % 3 else f"b{rng.randrange(9)}", rng.choice([None, "a", "a", "A "]), rng.choice([None, "List()", "List()"]), i)
            for i in range(600)]


@pytest.mark.parametrize("stretch", [1, 7, 1_000_000])
@pytest.mark.parametrize("cuts", [[600], [1, 250, 251, 600]])
def test_any_split_into_deliveries_gives_the_same_versions(spark, lines, stretch, cuts):
    history, start = None, 0
    for end in cuts:
        # Each delivery repeats a part of the one before.
        part = spark.createDataFrame(lines[max(0, start - 40):end], LINES)
        history, start = materialize(extended_history(history, part, stretch)), end
    assert {tuple(r) for r in history.drop("last_line").collect()} == _walk(lines)
    again = extended_history(history, spark.createDataFrame(lines, LINES), stretch)
    assert set(rows_of(again)) == set(rows_of(history))


def test_rerun_changes_nothing(spark, root):
    first = rows_of(landing.listing_history(spark, f"{root}/sf0.001"))
    assert set(rows_of(landing.listing_history(spark, f"{root}/sf0.001"))) == set(first)
    assert len(first) == len({(r[0], r[1]) for r in first})
