"""Which places free-text addresses name, for any number of places at once.

An address names a place if it contains the city, one or more commas, white
space and the state, directly after one another.  There is no pattern per
place and no comparison of every address with every place: each stretch of
commas and white space in an address is where a city may end, so the texts
that lie before and after it are cut to the lengths that cities and states
have, and looked up by an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.operators.joins import own_shuffle

# Java's \s: space, tab, line feed, vertical tab, form feed and carriage return.
_SEPARATOR = r",+\s+"


def distinct_places(places: DataFrame) -> DataFrame:
    """``(city, state)``: each place once, without those that lack a city or a state."""
    return places.where((F.col("city") != "") & (F.col("state") != "")).select("city", "state").distinct()


def _keyed(places: DataFrame) -> DataFrame:
    """Places with what an address must hold around its commas and white space.

    Commas that end a city, and white space that begins a state, belong to the
    separator in an address; it must be longer by as many.
    """
    core, head = F.regexp_replace("city", r",+\z", ""), F.regexp_replace("state", r"\A\s+", "")
    return places.select("city", "state", core.alias("before"), head.alias("after"),
                         (F.length("city") - F.length(core)).alias("own_commas"), (F.length("state") - F.length(head)).alias("own_spaces"))


def _total(lengths: Column, count: Column) -> Column:
    return F.aggregate(F.slice(lengths, F.lit(1), count), F.lit(0), lambda total, n: total + n)


def _boundaries(addresses: DataFrame, longest_city: int, longest_state: int) -> DataFrame:
    """One row per separator of an address, with its commas and spaces and the texts on both sides."""
    found = addresses.withColumn("seps", F.regexp_extract_all("address", F.lit(f"({_SEPARATOR})"), F.lit(1)))
    sizes = found.withColumn("sep_sizes", F.transform("seps", F.length)).withColumn(
        "piece_sizes", F.transform(F.split("address", _SEPARATOR, -1), F.length))
    rows = sizes.select("business_id", "address", "sep_sizes", "piece_sizes", F.posexplode("seps").alias("i", "sep"))
    rows = rows.withColumn("end", _total(F.col("piece_sizes"), F.col("i") + 1) + _total(F.col("sep_sizes"), F.col("i")))
    start = F.greatest(F.col("end") - longest_city, F.lit(0))
    return rows.select(
        "business_id", "address", F.length(F.regexp_extract("sep", ",+", 0)).alias("commas"), F.length(F.regexp_extract("sep", r"\s+", 0)).alias("spaces"),
        F.substring("address", start + 1, F.col("end") - start).alias("left"),
        F.substring("address", F.col("end") + F.length("sep") + 1, F.lit(longest_state)).alias("right"))


def named_places(listings: DataFrame, places: DataFrame) -> DataFrame:
    """``(business_id, city, state)``: the places that each business's addresses name.

    ``listings`` needs ``business_id`` and ``address``, ``places`` is the result of
    ``distinct_places``.  Of the places that one address names, only those
    with the longest city count, so East Palo Alto is not in Palo Alto.
    """
    keyed = _keyed(places)
    # One row: the different lengths that names have, at most as many as the longest has characters.
    sizes = keyed.agg(F.collect_set(F.length("before")).alias("before"), F.collect_set(F.length("after")).alias("after")).first()
    if not sizes["before"]:
        return listings.select("business_id", F.lit("").alias("city"), F.lit("").alias("state")).limit(0)
    addresses = listings.where(F.col("address").isNotNull()).select("business_id", "address").distinct()
    cuts = (_boundaries(addresses, max(sizes["before"]), max(sizes["after"]))
            .withColumn("n", F.explode(F.lit(sorted(sizes["after"])))).where(F.length("right") >= F.col("n"))
            .withColumn("after", F.left("right", F.col("n")))
            .withColumn("n", F.explode(F.lit(sorted(sizes["before"])))).where(F.length("left") >= F.col("n"))
            .withColumn("before", F.right("left", F.col("n"))))
    named = (cuts.select("business_id", "address", "commas", "spaces", "before", "after").join(own_shuffle(keyed), ["before", "after"])
             .where((F.col("commas") > F.col("own_commas")) & (F.col("spaces") > F.col("own_spaces"))))
    longest = F.array_max("named.size")
    return (named.groupBy("business_id", "address")
            .agg(F.collect_set(F.struct(F.length("city").alias("size"), "city", "state")).alias("named"))
            .select("business_id", F.inline(F.filter("named", lambda p: p["size"] == longest)))
            .select("business_id", "city", "state").distinct())
