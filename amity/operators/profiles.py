"""Member profile dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_FIELDS = ["first_name", "last_name", "address", "city", "state", "zip"]
NAME_FIELDS = ["first_name", "last_name", "address"]


def best_profile(profiles: DataFrame, order_fields: list[str] = NAME_FIELDS,
                 keep_fields: list[str] | None = None) -> DataFrame:
    """One profile per user_id: the row whose ``order_fields`` are greatest.

    Strings compare by code point, column by column, null lowest, so the
    choice is the same on every run whatever the row order.  Also returns
    ``profile_rows``, the number of rows the choice was made from.  The
    aggregate is partial, so repeated ids are combined before the shuffle.
    """
    keep = keep_fields or order_fields
    extra = [c for c in keep if c not in order_fields]
    best = F.max(F.struct(*order_fields, *extra)).alias("best")
    return (profiles.groupBy("user_id")
            .agg(best, F.count(F.lit(1)).alias("profile_rows"))
            .select("user_id", *[F.col("best." + c).alias(c) for c in keep], "profile_rows"))


def side(profiles: DataFrame, key: str, suffix: str, fields: list[str] = NAME_FIELDS) -> DataFrame:
    """Profile columns renamed for one end of a pair (``first_name1`` ...)."""
    return profiles.select(F.col("user_id").alias(key), *[F.col(c).alias(c + suffix) for c in fields])
