"""Column functions on friend lists held as arrays.

The jobs keep the friend graph as links, but lists arrive as arrays
(``member_links.friends``) and teams compare two lists in place; these
functions do that inside Spark's generated code, with no Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def list_intersection(a: Column, b: Column) -> Column:
    """Ids present in both lists, each once, in the order of ``a``."""
    return F.array_intersect(a, b)


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def multiset_intersection(a: Column, b: Column) -> Column:
    """Ids present in both lists, an id kept as often as it occurs in both.

    The i-th occurrence of an id in ``a`` is kept when ``b`` holds at least
    i copies of it, so the result keeps the order of ``a``.  A null entry
    equals a null entry.  Both lists are sorted together, so that each id's
    copies are one run, and each run is counted once: the cost does not
    depend on how often ids repeat.
    """
    def entries(side: Column, own: int) -> Column:
        return F.transform(side, lambda x, i: F.struct(x.alias("x"), F.lit(own).alias("side"), i.alias("i")))

    def common(rows: Column) -> Column:
        places = F.transform(rows, lambda _, i: i)
        starts = F.filter(places, lambda i: (i == 0) | ~F.get(rows, i)["x"].eqNullSafe(F.get(rows, i - 1)["x"]))
        runs = _bound(starts, lambda at: F.transform(
            at, lambda start, n: F.slice(rows, start + 1, F.coalesce(F.get(at, n + 1), F.size(rows)) - start)))
        shared = F.transform(runs, lambda run: _bound(
            F.size(F.filter(run, lambda e: e["side"] == 1)), lambda copies: F.slice(run, 1, F.least(copies, F.size(run) - copies))))
        kept = F.transform(F.flatten(shared), lambda e: F.struct(e["i"].alias("i"), e["x"].alias("x")))
        return F.transform(F.array_sort(kept), lambda e: e["x"])

    return _bound(F.array_sort(F.concat(entries(a, 0), entries(b, 1))), common)


def list_size(a: Column) -> Column:
    """Number of entries of a list, repeats included; 0 for a null list."""
    return F.coalesce(F.size(a), F.lit(0)).cast("bigint")
