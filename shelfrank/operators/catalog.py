"""Catalog operators: the ratings-to-catalog join and representative listings.

The join matches ISBN texts exactly, with null matching null, and pairs a
rating with every listing of its ISBN (a listing repeated in the catalog
counts its ratings twice). It is an equi-join, so Spark picks a broadcast
hash join when the projected catalog is under the broadcast threshold and a
sort-merge join otherwise; adaptive skew handling then splits the hot ISBN,
which carries about a tenth of all ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODES = {"book": "title", "author": "author"}


def item_column(mode: str) -> str:
    """The catalog column that names an item: title for books, else author."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {sorted(MODES)}")
    return MODES[mode]


def join_catalog(ratings: DataFrame, catalog: DataFrame, columns: list[str]) -> DataFrame:
    """Pair each rating row with every listing of the same ISBN (null-safe).

    ``columns`` are the catalog columns to carry along; the result keeps all
    rating columns plus those.
    """
    listings = catalog.select(F.col("isbn").alias("_listing_isbn"), *columns)
    joined = ratings.join(listings, ratings["isbn"].eqNullSafe(listings["_listing_isbn"]),
                          "inner")
    return joined.drop("_listing_isbn")


def ratings_with_catalog(valid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Joined rows as every later count sees them, one per (rating, listing)."""
    joined = join_catalog(valid.select("user_id", "isbn", "rating", "rated_at"),
                          catalog, ["title", "author", "publisher", "catalog_pos"])
    return joined.select("user_id", "isbn", "rating", "rated_at",
                         "title", "author", "publisher", "catalog_pos")


def interactions(valid: DataFrame, catalog: DataFrame, mode: str) -> DataFrame:
    """Joined rows reduced to user, item and rating (null items kept)."""
    key = item_column(mode)
    joined = join_catalog(valid.select("user_id", "isbn", "rating"), catalog, [key])
    return joined.select("user_id", F.col(key).alias("item"), "rating")


def representatives(catalog: DataFrame, mode: str) -> DataFrame:
    """For each item, its listing with the smallest catalog position.

    ``min_by`` is an ordinary aggregate, so it combines map-side and a title
    or author with very many listings does not gather into one task.
    """
    key = item_column(mode)
    listing = F.struct("isbn", "title", "author", "publisher", "catalog_pos")
    firsts = (catalog.where(F.col(key).isNotNull())
              .groupBy(F.col(key).alias("item"))
              .agg(F.min_by(listing, F.col("catalog_pos")).alias("first")))
    return firsts.select("item", "first.isbn", "first.title", "first.author",
                         "first.publisher", "first.catalog_pos")


def listing_counts(catalog: DataFrame) -> DataFrame:
    """Number of listings per ISBN text (null ISBN forms one group)."""
    return catalog.groupBy("isbn").agg(F.count(F.lit(1)).alias("listings"))


def duplicate_isbns(catalog: DataFrame) -> DataFrame:
    """ISBNs listed more than once, with distinct titles and first position."""
    return (catalog.where(F.col("isbn").isNotNull())
            .groupBy("isbn")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.countDistinct("title").alias("distinct_titles"),
                 F.min("catalog_pos").alias("first_pos"))
            .where(F.col("listings") >= 2))


def title_author_conflicts(catalog: DataFrame) -> DataFrame:
    """Titles listed under two or more distinct author texts."""
    return (catalog.where(F.col("title").isNotNull() & F.col("author").isNotNull())
            .groupBy("title")
            .agg(F.countDistinct("author").alias("num_authors"),
                 F.count(F.lit(1)).alias("num_listings"))
            .where(F.col("num_authors") >= 2))


def null_profile(catalog: DataFrame) -> DataFrame:
    """Nulls and distinct non-null values for every catalog column, in one pass."""
    columns = catalog.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        aggs.append(F.countDistinct(F.col(c)).alias(f"d_{c}"))
    row = catalog.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("nulls"),
                 F.col(f"d_{c}").alias("distinct_values")) for c in columns]))
    return (row.select(stacked.alias("p"), F.col("_rows").alias("rows"))
            .select("p.column_name", "p.nulls", "p.distinct_values", "rows"))


def author_name_variants(catalog: DataFrame) -> DataFrame:
    """Author texts that differ only in case, spacing or Unicode form.

    Listings are first counted per exact author text (a map-side combined
    aggregate), so the Python fold runs once per distinct text.
    """
    from shelfrank.functions.ratings import fold_text

    per_text = (catalog.where(F.col("author").isNotNull())
                .groupBy(F.col("author").alias("variant"))
                .agg(F.count(F.lit(1)).alias("listings")))
    folded = per_text.withColumn("folded", fold_text(F.col("variant")))
    groups = (folded.groupBy("folded").agg(F.count(F.lit(1)).alias("_texts"))
              .where(F.col("_texts") >= 2).select("folded"))
    return folded.join(groups, "folded", "left_semi").select("folded", "variant", "listings")
