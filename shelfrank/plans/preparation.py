"""Jobs that prepare ratings for the recommender: validation, joins, statistics,
the popular list and the rating matrix.

Every job takes the Spark session and the folder holding the tables and
returns a DataFrame; jobs that keep a table also write it below the shared
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.ratings import rating_sum
from shelfrank.operators import catalog as cat
from shelfrank.operators import matrix as mx
from shelfrank.operators import popularity as pop
from shelfrank.operators import validation as val
from shelfrank.session import fresh_folder, work_folder
from shelfrank.sources import tables


def valid_and_catalog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (val.valid_ratings(tables.ratings(spark, data_dir)),
            tables.catalog(spark, data_dir))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table, replacing what the path held, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# -- validation --------------------------------------------------------------


def rating_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into a clean table and a quarantine table, and check them.

    Both tables are written below a fresh run folder; the job fails when the
    valid and quarantined rows do not add up to the input rows.
    """
    raw = tables.ratings(spark, data_dir)
    valid, bad = val.split_ratings(raw)
    folder = fresh_folder(spark, "rating-validate")
    clean = write_table(valid, f"{folder}/valid")
    quarantine = write_table(bad, f"{folder}/quarantine")
    total, kept, rejected = raw.count(), clean.count(), quarantine.count()
    if kept + rejected != total:
        raise RuntimeError(f"{kept} valid + {rejected} quarantined rows != {total} input rows")
    return clean


def rating_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating rows that fail validation, with 'missing' or 'not_integer'."""
    return val.quarantined_ratings(tables.ratings(spark, data_dir))


# -- joins and statistics ----------------------------------------------------


def ratings_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, catalog = valid_and_catalog(spark, data_dir)
    return cat.ratings_with_catalog(valid, catalog)


def interactions_books(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, catalog = valid_and_catalog(spark, data_dir)
    return cat.interactions(valid, catalog, "book")


def interactions_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, catalog = valid_and_catalog(spark, data_dir)
    return cat.interactions(valid, catalog, "author")


def title_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, catalog = valid_and_catalog(spark, data_dir)
    return pop.item_stats(valid, catalog, "book")


def author_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, catalog = valid_and_catalog(spark, data_dir)
    return pop.item_stats(valid, catalog, "author")


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: joined rows, their mean, and how many are implicit zeros.

    Ratings are first summed per (user, ISBN), then multiplied by the number
    of listings of their ISBN, so the join sees each pair once.
    """
    valid, catalog = valid_and_catalog(spark, data_dir)
    pairs = valid.groupBy("user_id", "isbn").agg(
        F.count(F.lit(1)).alias("cnt"), rating_sum().alias("total"),
        F.count_if(F.col("rating") == 0).alias("zeros"))
    listings = cat.listing_counts(catalog).withColumnRenamed("isbn", "_isbn")
    joined = pairs.join(listings, pairs["isbn"].eqNullSafe(listings["_isbn"]))
    per_user = joined.groupBy("user_id").agg(
        F.sum(F.col("cnt") * F.col("listings")).alias("num_rating"),
        F.sum(F.col("total") * F.col("listings")).alias("_total"),
        F.sum(F.col("zeros") * F.col("listings")).alias("num_zero"))
    return per_user.select("user_id", "num_rating",
                           (F.col("_total").cast("double") / F.col("num_rating")).alias("avg_rating"),
                           "num_zero")


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per number of joined rows, and how many users have more."""
    from pyspark.sql import Window
    valid, catalog = valid_and_catalog(spark, data_dir)
    activity = mx.user_activity(mx.user_item_totals(valid, catalog, "book"))
    hist = activity.groupBy(F.col("num_rating")).agg(F.count(F.lit(1)).alias("num_users"))
    # The histogram has one row per distinct activity count, far fewer than users.
    above = Window.orderBy(F.desc("num_rating")).rowsBetween(Window.unboundedPreceding, -1)
    return hist.select("num_rating", "num_users",
                       F.coalesce(F.sum("num_users").over(above), F.lit(0)).cast("long")
                       .alias("users_above"))


def user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of joined rows per user (relative error 0.0005)."""
    valid, catalog = valid_and_catalog(spark, data_dir)
    activity = mx.user_activity(mx.user_item_totals(valid, catalog, "book"))
    qs = [0.5, 0.9, 0.99, 0.999]
    row = activity.agg(F.percentile_approx("num_rating", qs, 2000).alias("v"))
    return row.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                             F.col("v").alias("num_rating"))).alias("z")) \
        .select(F.col("z.q").cast("double").alias("q"),
                F.col("z.num_rating").cast("long").alias("num_rating"))


def approx_title_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct readers per title (HyperLogLog, standard error 0.8%).

    Readers are sketched per ISBN before any shuffle; only the sketches meet the
    catalog and are merged per title.
    """
    valid, catalog = valid_and_catalog(spark, data_dir)
    sketches = valid.groupBy("isbn").agg(F.hll_sketch_agg("user_id", 14).alias("readers"))
    joined = cat.join_catalog(sketches, catalog, ["title"]).where(F.col("title").isNotNull())
    return joined.groupBy(F.col("title").alias("item")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("readers")).alias("approx_users"))


# -- activity filters and the matrix -----------------------------------------


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, catalog = valid_and_catalog(spark, data_dir)
    return mx.active_users(mx.user_item_totals(valid, catalog, "book"))


def _frequent(spark, data_dir, mode):
    valid, catalog = valid_and_catalog(spark, data_dir)
    totals = mx.user_item_totals(valid, catalog, mode).checkpoint()
    return mx.frequent_items(totals, mx.active_users(totals))


def frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _frequent(spark, data_dir, "book")


def frequent_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _frequent(spark, data_dir, "author")


def rating_matrix(spark: SparkSession, data_dir: str, mode: str,
                  min_user_ratings: int = mx.MIN_USER_RATINGS,
                  min_item_ratings: int = mx.MIN_ITEM_RATINGS) -> DataFrame:
    valid, catalog = valid_and_catalog(spark, data_dir)
    return mx.rating_cells(valid, catalog, mode, min_user_ratings, min_item_ratings)


def rating_matrix_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_matrix(spark, data_dir, "book")


def rating_matrix_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_matrix(spark, data_dir, "author")


def rated_pairs_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.rated_pairs(rating_matrix_books(spark, data_dir))


def zero_only_items_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.zero_only_items(rating_matrix_books(spark, data_dir))


def matrix_profile_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.profile(rating_matrix_books(spark, data_dir))


def matrix_profile_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.profile(rating_matrix_authors(spark, data_dir))


SWEEP_USER_THRESHOLDS = [50, 100, 250, 500]
SWEEP_ITEM_THRESHOLDS = [10, 20, 50, 100]


def matrix_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, catalog = valid_and_catalog(spark, data_dir)
    return mx.size_sweep(valid, catalog, "book", SWEEP_USER_THRESHOLDS,
                         SWEEP_ITEM_THRESHOLDS).unionByName(
        mx.size_sweep(valid, catalog, "author", SWEEP_USER_THRESHOLDS, SWEEP_ITEM_THRESHOLDS))


def dense_matrix_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (item, user) pair of the book matrix's axes, 0 where no cell exists."""
    from shelfrank.operators.blocks import block_count, item_axis, user_blocks
    from shelfrank.operators.ranking import dense_values, with_item_labels
    cells = rating_matrix_books(spark, data_dir).persist()
    axis = item_axis(spark, cells, 1)
    blocks = user_blocks(cells, axis, block_count(cells.count()))
    return with_item_labels(dense_values(blocks, axis.size), axis.frame).select(
        "item", "user_id", "value")


# -- representatives and the popular list ------------------------------------


def title_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.representatives(tables.catalog(spark, data_dir), "book")


def author_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.representatives(tables.catalog(spark, data_dir), "author")


def popular_books(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, catalog = valid_and_catalog(spark, data_dir)
    return pop.popular(valid, catalog, "book")


def popular_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, catalog = valid_and_catalog(spark, data_dir)
    return pop.popular(valid, catalog, "author")


POPULAR_LIST_TABLE = "popular_list"


def popular_list_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the popular-titles list, replacing the stored list entirely."""
    path = work_folder(spark, "tables", POPULAR_LIST_TABLE)
    return write_table(popular_books(spark, data_dir), path).orderBy("position")


def reader_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who reads what, by country of the reader profiles."""
    valid, catalog = valid_and_catalog(spark, data_dir)
    totals = mx.user_item_totals(valid, catalog, "book").checkpoint()
    return pop.reader_segments(tables.readers(spark, data_dir), tables.ratings(spark, data_dir),
                               totals, mx.MIN_USER_RATINGS, mx.MIN_ITEM_RATINGS)
