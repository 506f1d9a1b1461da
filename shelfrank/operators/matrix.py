"""The filtered item-by-user rating matrix, in long form.

Preparation follows one pass, users first:

1. valid ratings are summed per (user, ISBN): count and total. Repeats,
   re-ratings and re-sent copies collapse here, map-side, before any shuffle;
2. those sums meet the catalog on ISBN (null-safe) and are summed again per
   (user, item), keeping rows whose listing has no title or author, because
   they count toward a user's activity;
3. active users have strictly more than ``min_user_ratings`` joined rows;
4. frequent items are non-null items with at least ``min_item_ratings`` rows
   among active users (inclusive); users are not re-checked afterwards;
5. a cell is the mean of a pair's values, ``total / count``. Cells equal to 0
   are kept: they can be all that puts an item or a user on an axis.

The matrix is never pivoted: a pivot would make one column per user. An
absent (item, user) pair means 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.catalog import item_column, join_catalog
from shelfrank.functions.ratings import rating_sum

MIN_USER_RATINGS = 250
MIN_ITEM_RATINGS = 50


def pair_totals(valid: DataFrame) -> DataFrame:
    """Count and total of valid ratings per (user, ISBN)."""
    return valid.groupBy("user_id", "isbn").agg(F.count(F.lit(1)).alias("cnt"),
                                                rating_sum().alias("total"))


def user_item_totals(valid: DataFrame, catalog: DataFrame, mode: str) -> DataFrame:
    """Count and total of joined rows per (user, item); the item may be null."""
    key = item_column(mode)
    joined = join_catalog(pair_totals(valid), catalog, [key])
    return (joined.groupBy("user_id", F.col(key).alias("item"))
            .agg(F.sum("cnt").alias("cnt"), F.sum("total").alias("total")))


def user_activity(totals: DataFrame) -> DataFrame:
    """Joined rows per user, null items included."""
    return totals.groupBy("user_id").agg(F.sum("cnt").alias("num_rating"))


def active_users(totals: DataFrame, min_user_ratings: int = MIN_USER_RATINGS) -> DataFrame:
    """Users with strictly more than ``min_user_ratings`` joined rows."""
    return user_activity(totals).where(F.col("num_rating") > min_user_ratings)


def frequent_items(totals: DataFrame, active: DataFrame,
                   min_item_ratings: int = MIN_ITEM_RATINGS) -> DataFrame:
    """Non-null items with at least ``min_item_ratings`` rows among active users."""
    return (totals.where(F.col("item").isNotNull())
            .join(active.select("user_id"), "user_id", "left_semi")
            .groupBy("item").agg(F.sum("cnt").alias("num_rating"))
            .where(F.col("num_rating") >= min_item_ratings))


def cells_from_totals(totals: DataFrame, min_user_ratings: int = MIN_USER_RATINGS,
                      min_item_ratings: int = MIN_ITEM_RATINGS) -> DataFrame:
    """Matrix cells (item, user_id, value) from per-(user, item) totals."""
    active = active_users(totals, min_user_ratings)
    frequent = frequent_items(totals, active, min_item_ratings)
    kept = (totals.join(active.select("user_id"), "user_id", "left_semi")
            .join(frequent.select("item"), "item", "left_semi"))
    return kept.select("item", "user_id",
                       (F.col("total").cast("double") / F.col("cnt")).alias("value"))


def rating_cells(valid: DataFrame, catalog: DataFrame, mode: str,
                 min_user_ratings: int = MIN_USER_RATINGS,
                 min_item_ratings: int = MIN_ITEM_RATINGS) -> DataFrame:
    """The filtered rating matrix in long form: (item, user_id, value).

    The per-(user, item) totals feed three branches (activity, frequency and
    the cells); they are checkpointed once so the ratings are scanned,
    aggregated and joined to the catalog a single time.
    """
    totals = user_item_totals(valid, catalog, mode).checkpoint()
    return cells_from_totals(totals, min_user_ratings, min_item_ratings)


def rated_pairs(cells: DataFrame) -> DataFrame:
    """Pairs treated as already rated: cells whose averaged value is not 0."""
    return cells.where(F.col("value") != 0).select("item", "user_id")


def zero_only_items(cells: DataFrame) -> DataFrame:
    """Items all of whose cells are 0, with their number of cells."""
    return (cells.groupBy("item")
            .agg(F.count(F.lit(1)).alias("num_users"),
                 F.count_if(F.col("value") != 0).alias("_nonzero"))
            .where(F.col("_nonzero") == 0).select("item", "num_users"))


def profile(cells: DataFrame) -> DataFrame:
    """Shape and value range of a matrix, and the automatic-rank bound.

    ``max_rank`` is the largest r with r < m*n/(m+n), i.e. (m*n - 1) div
    (m + n), and 0 for an empty matrix.
    """
    positive = F.when(F.col("value") > 0, F.col("value"))
    row = cells.agg(F.count_distinct("item").alias("m"),
                    F.count_distinct("user_id").alias("n"),
                    F.count(F.lit(1)).alias("cells"),
                    F.count_if(F.col("value") == 0).alias("zero_cells"),
                    F.min(positive).alias("low"), F.max(positive).alias("high"))
    m, n = F.col("m"), F.col("n")
    bound = F.when((m + n) > 0, F.floor((m * n - 1) / (m + n))).otherwise(F.lit(0))
    return row.select(m.cast("long").alias("m"), n.cast("long").alias("n"),
                      F.col("cells").cast("long").alias("cells"),
                      F.col("zero_cells").cast("long").alias("zero_cells"),
                      F.col("low").cast("double").alias("low"),
                      F.col("high").cast("double").alias("high"),
                      F.greatest(bound, F.lit(0)).cast("long").alias("max_rank"))


def size_sweep(valid: DataFrame, catalog: DataFrame, mode: str,
               user_thresholds: list[int], item_thresholds: list[int]) -> DataFrame:
    """Matrix size (m, n, cells) for every pair of thresholds, in a single pass.

    Each (user, item) total row learns its user's activity and, for each user
    threshold, its item's count among users above that threshold; the
    combinations are then conditional counts, so the input is joined and
    aggregated once rather than once per combination.
    """
    totals = user_item_totals(valid, catalog, mode).checkpoint()
    activity = user_activity(totals).withColumnRenamed("num_rating", "_activity")
    rows = totals.join(activity, "user_id")
    item_counts = (rows.where(F.col("item").isNotNull()).groupBy("item")
                   .agg(*[F.sum(F.when(F.col("_activity") > t, F.col("cnt")).otherwise(0))
                          .alias(f"_c{i}") for i, t in enumerate(user_thresholds)]))
    combos = [(iu, tu, ii, ti) for iu, tu in enumerate(user_thresholds)
              for ii, ti in enumerate(item_thresholds)]

    def kept(iu, tu, ti):
        return (F.col("_activity") > tu) & (F.col(f"_c{iu}") >= ti)

    per_user = (rows.join(item_counts, "item")
                .groupBy("user_id")
                .agg(*[F.count_if(kept(iu, tu, ti)).alias(f"_cells{iu}_{ii}")
                       for iu, tu, ii, ti in combos]))
    cell_sums = per_user.agg(
        *[F.sum(f"_cells{iu}_{ii}").alias(f"cells{iu}_{ii}") for iu, tu, ii, ti in combos],
        *[F.count_if(F.col(f"_cells{iu}_{ii}") > 0).alias(f"n{iu}_{ii}")
          for iu, tu, ii, ti in combos])
    # Items kept need a kept cell: an item counted only by users above the
    # threshold always has one, since its count is a sum over such rows.
    item_sums = item_counts.agg(
        *[F.count_if(F.col(f"_c{iu}") >= F.lit(max(ti, 1))).alias(f"m{iu}_{ii}")
          for iu, tu, ii, ti in combos])
    def stack(row: DataFrame, fields) -> DataFrame:
        structs = [F.struct(F.lit(tu).cast("int").alias("min_user_ratings"),
                            F.lit(ti).cast("int").alias("min_item_ratings"),
                            *[F.coalesce(F.col(f"{p}{iu}_{ii}"), F.lit(0)).cast("long").alias(name)
                              for p, name in fields])
                   for iu, tu, ii, ti in combos]
        return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")

    sizes = stack(cell_sums, [("n", "n"), ("cells", "cells")])
    axes = stack(item_sums, [("m", "m")])
    return (axes.join(sizes, ["min_user_ratings", "min_item_ratings"])
            .select(F.lit(mode).alias("mode"), "min_user_ratings", "min_item_ratings",
                    "m", "n", "cells"))
