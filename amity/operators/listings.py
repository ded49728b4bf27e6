"""Business-listing operators: de-duplication, area matching and categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The default area: one or more commas, then one or more white-space
# characters (Java's \s: space, tab, line feed, vertical tab, form feed,
# carriage return), then CA.  It matches anywhere in the address, case-sensitively.
PALO_ALTO = r"Palo Alto,+\s+CA"

LISTING_COLUMNS = ["business_id", "address", "categories"]


def distinct_listings(listings: DataFrame) -> DataFrame:
    """Listings without verbatim repeats; null equals null, text compared exactly."""
    return listings.select(*LISTING_COLUMNS).distinct()


def in_area(address: Column, pattern: str = PALO_ALTO) -> Column:
    """True when the address contains a match of ``pattern``; null addresses never match."""
    return F.coalesce(address.rlike(pattern), F.lit(False))


def area_listings(listings: DataFrame, pattern: str = PALO_ALTO) -> DataFrame:
    """Distinct listing rows whose address lies in the area."""
    return distinct_listings(listings.where(in_area(F.col("address"), pattern)))


def area_business_ids(listings: DataFrame, pattern: str = PALO_ALTO) -> DataFrame:
    """``(business_id)`` of businesses with at least one listing row in the area."""
    return listings.where(in_area(F.col("address"), pattern)).select("business_id").distinct()


def category_names(categories: Column) -> Column:
    """The names in ``List(a, b)`` text, split at each ``', '`` exactly as written.

    ``List()``, null and text of any other shape name no category.
    """
    shaped = categories.startswith("List(") & categories.endswith(")") & (F.length(categories) >= 6)
    inner = categories.substr(F.lit(6), F.length(categories) - 6)
    return (F.when(shaped & (inner != F.lit("")), F.split(inner, ", ", -1))
            .otherwise(F.array().cast("array<string>")))


def business_categories(listings: DataFrame) -> DataFrame:
    """``(category, business_id)``: each category a business carries on any of its rows."""
    return (listings.select("business_id", F.explode(category_names(F.col("categories"))).alias("category"))
            .distinct())
