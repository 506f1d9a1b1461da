"""Data-quality reports on the ratings feed and the catalog.

They size what the recommender silently merges, drops or averages: ISBNs
lost to the join, listings repeated in the catalog, repeated and re-sent
ratings, near-duplicate author spellings, titles shared by several
authors, late arrivals and readers without a profile. All are grouped
aggregates with map-side combining; none gathers a group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.ratings import utc_day
from shelfrank.operators import catalog as cat
from shelfrank.operators import validation as val
from shelfrank.sources import tables


def unknown_isbn_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings whose ISBN matches no listing, per ISBN text."""
    valid = val.valid_ratings(tables.ratings(spark, data_dir))
    listed = tables.catalog(spark, data_dir).select(F.col("isbn").alias("_isbn")).distinct()
    lost = valid.join(listed, valid["isbn"].eqNullSafe(listed["_isbn"]), "left_anti")
    return lost.groupBy("isbn").agg(F.count(F.lit(1)).alias("num_rating"),
                                    F.countDistinct("user_id").alias("num_users"))


def duplicate_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.duplicate_isbns(tables.catalog(spark, data_dir))


def title_author_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.title_author_conflicts(tables.catalog(spark, data_dir))


def author_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfrank.session import ship_package
    ship_package(spark)
    return cat.author_name_variants(tables.catalog(spark, data_dir))


def catalog_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.null_profile(tables.catalog(spark, data_dir))


def repeated_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, ISBN) pairs rated more than once: sizes, mean and latest value."""
    valid = val.valid_ratings(tables.ratings(spark, data_dir))
    latest = F.max_by(F.col("rating"), F.struct(F.col("rated_at"), F.col("rating")))
    return (valid.groupBy("user_id", "isbn")
            .agg(F.count(F.lit(1)).alias("num_rows"),
                 F.countDistinct("rating").alias("num_values"),
                 F.avg("rating").alias("mean_value"),
                 latest.alias("last_value"))
            .where(F.col("num_rows") >= 2))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rating value among valid ratings, and their share."""
    valid = val.valid_ratings(tables.ratings(spark, data_dir))
    counts = valid.groupBy("rating").agg(F.count(F.lit(1)).alias("num_rows"))
    # The distribution has one row per distinct value: a handful of rows.
    total = F.sum("num_rows").over(Window.partitionBy())
    return counts.select("rating", "num_rows", (F.col("num_rows") / total).alias("share"))


DAY_MICROS = 24 * 3600 * 1_000_000


def late_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of arrival: rows that arrived more than a day after being made."""
    raw = tables.ratings(spark, data_dir)
    delay = F.unix_micros("received_at") - F.unix_micros("rated_at")
    per_day = (raw.groupBy(utc_day(F.col("received_at")).alias("day"))
               .agg(F.count_if(delay > DAY_MICROS).alias("late_rows"),
                    F.max(F.when(delay > DAY_MICROS, delay)).alias("_max_delay"),
                    F.count(F.lit(1)).alias("total_rows")))
    return per_day.where(F.col("late_rows") > 0).select(
        "day", "late_rows", (F.col("_max_delay") / F.lit(3600 * 1_000_000.0)).alias(
            "max_delay_hours"), "total_rows")


def ratings_exact_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical raw rows (nulls equal) with at least two copies."""
    raw = tables.ratings(spark, data_dir)
    keys = ["user_id", "isbn", "rating", "rated_at", "received_at"]
    return (raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def rating_users_without_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users in the feed with no reader profile, with their raw volume."""
    raw = tables.ratings(spark, data_dir)
    profiles = tables.readers(spark, data_dir).select("user_id")
    per_user = raw.groupBy("user_id").agg(F.count(F.lit(1)).alias("num_rows"),
                                          F.min("rated_at").alias("first_rated_at"),
                                          F.max("rated_at").alias("last_rated_at"))
    return per_user.join(profiles, "user_id", "left_anti")
