"""Structured Streaming jobs over the ratings feed.

The feed arrives as Parquet files in a landing folder, oldest first; each
micro-batch reads ``files_per_batch`` new files. Every job writes through
``foreachBatch`` into folders named by batch id, replacing a folder when a
batch is replayed after a failure, so each batch lands exactly once; the
query checkpoint (offsets and aggregation state) lives below the job's
folder, so a stopped job restarts where it left off without loss or double
counting. Aggregations run in update mode: a batch writes only the keys it
changed, and the current value of a key is its row from the newest batch.

The catalog is a static table joined to each micro-batch (a stream-static
inner join: no state is kept for it).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.ratings import is_integer_rating, rating_sum, rating_value, utc_day
from shelfrank.operators import catalog as cat
from shelfrank.operators import matrix as mx
from shelfrank.operators import popularity as pop
from shelfrank.operators import validation as val
from shelfrank.session import child_names, path_exists
from shelfrank.sources.tables import RATINGS_SCHEMA

FILES_PER_BATCH = 1
# Parts of the stored title totals that are rewritten on their own.
TOTAL_BUCKETS = 32


def feed(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The ratings feed as a stream of the landing folder's Parquet files."""
    return (spark.readStream.schema(RATINGS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def _batch_writer(folder: str, keyed: bool = True) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode(
            "overwrite").parquet(f"{folder}/batch={batch_id:08d}")
    return write


def run(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
        output_mode: str = "append", stop_after_batches: int | None = None) -> None:
    """Process every available file, optionally stopping after some batches.

    A run stopped early leaves its offsets and state in ``checkpoint``; the
    next run with the same checkpoint continues from there.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    query = writer.start()
    try:
        if stop_after_batches is None:
            query.awaitTermination()
        else:
            while query.isActive:
                progress = query.recentProgress
                done = [p for p in progress if _input_rows(p) > 0]
                if len(done) >= stop_after_batches:
                    break
                query.awaitTermination(0.2)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def _input_rows(progress) -> int:
    if isinstance(progress, dict):
        return int(progress.get("numInputRows", 0) or 0)
    return int(getattr(progress, "numInputRows", 0) or 0)


def batches(spark: SparkSession, folder: str) -> DataFrame | None:
    """All batch outputs written below a folder (None before the first batch)."""
    if not any(name.startswith("batch=") for name in child_names(spark, folder)):
        return None
    return spark.read.parquet(folder)


def newest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from the newest batch that wrote it."""
    columns = [c for c in updates.columns if c not in keys and c not in ("_batch", "batch")]
    latest = F.max_by(F.struct(*columns), F.col("_batch")).alias("v")
    return updates.groupBy(*keys).agg(latest).select(*keys, "v.*")


# -- jobs -------------------------------------------------------------------------


def ingest(spark: SparkSession, landing: str, folder: str,
           stop_after_batches: int | None = None,
           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Validate the feed as it arrives: clean rows and quarantined rows per batch."""
    clean, quarantine = f"{folder}/clean", f"{folder}/quarantine"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good, bad = val.split_ratings(batch)
        good.write.mode("overwrite").parquet(f"{clean}/batch={batch_id:08d}")
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id:08d}")
        batch.unpersist()

    run(feed(spark, landing, files_per_batch), sink, f"{folder}/checkpoint",
        stop_after_batches=stop_after_batches)
    out = batches(spark, clean)
    return out.drop("batch") if out is not None else None


def _joined_stream(spark, landing, catalog, mode_columns, files_per_batch):
    rows = feed(spark, landing, files_per_batch)
    valid = rows.where(is_integer_rating(F.col("rating"))).select(
        "user_id", "isbn", rating_value(F.col("rating")).alias("rating"))
    return cat.join_catalog(valid, catalog, mode_columns)


def item_stats(spark: SparkSession, landing: str, catalog: DataFrame, mode: str, folder: str,
               stop_after_batches: int | None = None,
               files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Per-item count and mean kept current as ratings arrive."""
    key = cat.item_column(mode)
    joined = _joined_stream(spark, landing, catalog, [key], files_per_batch)
    counts = (joined.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("item"))
              .agg(F.count(F.lit(1)).alias("num_rating"), rating_sum().alias("total")))
    run(counts, _batch_writer(f"{folder}/updates"), f"{folder}/checkpoint", "update",
        stop_after_batches)
    current = newest_per_key(batches(spark, f"{folder}/updates"), ["item"])
    return current.select("item", "num_rating",
                          (F.col("total").cast("double") / F.col("num_rating")).alias("avg_rating"))


def active_users(spark: SparkSession, landing: str, catalog: DataFrame, folder: str,
                 min_user_ratings: int = mx.MIN_USER_RATINGS,
                 stop_after_batches: int | None = None,
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Users whose joined rows exceed the activity threshold, kept current."""
    joined = _joined_stream(spark, landing, catalog, ["title"], files_per_batch)
    counts = joined.groupBy("user_id").agg(F.count(F.lit(1)).alias("num_rating"))
    run(counts, _batch_writer(f"{folder}/updates"), f"{folder}/checkpoint", "update",
        stop_after_batches)
    current = newest_per_key(batches(spark, f"{folder}/updates"), ["user_id"])
    return current.where(F.col("num_rating") > min_user_ratings).select("user_id", "num_rating")


def bucket_versions(spark: SparkSession, totals: str, before: int | None = None) -> dict[int, str]:
    """The folder with the current totals of each bucket, as of the last finished batch.

    With ``before``, batches from that one on don't count, so that a replayed batch starts
    from the same totals. There are at most ``TOTAL_BUCKETS`` entries.
    """
    done = [name for name in child_names(spark, f"{totals}-versions")
            if (before is None or name < f"batch={before:08d}")
            and path_exists(spark, f"{totals}-versions/{name}/_SUCCESS")]
    if not done:
        return {}
    return {row["bucket"]: row["path"]
            for row in spark.read.parquet(f"{totals}-versions/{done[-1]}").collect()}


def popular_list(spark: SparkSession, landing: str, catalog: DataFrame, folder: str,
                 min_popular_ratings: int = pop.POPULAR_MIN_RATINGS, k: int = pop.POPULAR_SIZE,
                 stop_after_batches: int | None = None,
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The popular-titles list, replaced after every batch.

    Title totals are kept in hash buckets. A batch rewrites only the buckets of the
    titles it updates, and the list table from all current buckets.
    """
    joined = _joined_stream(spark, landing, catalog, ["title"], files_per_batch)
    counts = (joined.where(F.col("title").isNotNull()).groupBy(F.col("title").alias("item"))
              .agg(F.count(F.lit(1)).alias("num_rating"), rating_sum().alias("total")))
    shown = cat.representatives(catalog, "book")
    totals, list_path = f"{folder}/totals", f"{folder}/list"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("item", "num_rating", "total", F.pmod(
            F.xxhash64("item"), F.lit(TOTAL_BUCKETS)).cast("int").alias("bucket")).persist()
        touched = [row["bucket"] for row in batch.select("bucket").distinct().collect()]
        current = bucket_versions(spark, totals, before=batch_id)
        merged, old = batch, [current[b] for b in touched if b in current]
        if old:
            kept = spark.read.option("basePath", totals).parquet(*old).drop("batch")
            merged = kept.join(batch, "item", "left_anti").unionByName(batch)
        name = f"batch={batch_id:08d}"
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket") \
              .parquet(f"{totals}/{name}")
        current |= {b: f"{totals}/{name}/bucket={b}" for b in touched}
        spark.createDataFrame(list(current.items()), "bucket int, path string").coalesce(1) \
             .write.mode("overwrite").parquet(f"{totals}-versions/{name}")
        stored = spark.read.schema(batch.drop("bucket").schema)
        rows = stored.parquet(*current.values()) if current else batch
        stats = rows.select("item", "num_rating", (
            F.col("total").cast("double") / F.col("num_rating")).alias("avg_rating"))
        ranked = pop.top_rated(pop.well_supported(stats, min_popular_ratings), k)
        listed = shown.join(F.broadcast(ranked), "item").select(
            "position", "isbn", "title", "author", "publisher", "num_rating", "avg_rating")
        listed.write.mode("overwrite").parquet(list_path)
        batch.unpersist()

    run(counts, sink, f"{folder}/checkpoint", "update", stop_after_batches)
    return spark.read.parquet(list_path).orderBy("position")


def rating_matrix(spark: SparkSession, landing: str, catalog: DataFrame, mode: str,
                  folder: str, min_user_ratings: int = mx.MIN_USER_RATINGS,
                  min_item_ratings: int = mx.MIN_ITEM_RATINGS,
                  stop_after_batches: int | None = None,
                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The rating matrix, maintained from per-(user, item) totals.

    The stream keeps count and total per (user, item), null items included
    (they count toward activity). The filters are applied to the current
    totals, so users and items enter or leave the matrix as counts grow.
    """
    key = cat.item_column(mode)
    joined = _joined_stream(spark, landing, catalog, [key], files_per_batch)
    totals = (joined.groupBy("user_id", F.col(key).alias("item"))
              .agg(F.count(F.lit(1)).alias("cnt"), rating_sum().alias("total")))
    run(totals, _batch_writer(f"{folder}/updates"), f"{folder}/checkpoint", "update",
        stop_after_batches)
    current = newest_per_key(batches(spark, f"{folder}/updates"), ["user_id", "item"])
    return mx.cells_from_totals(current, min_user_ratings, min_item_ratings)


def ratings_per_day(spark: SparkSession, landing: str, folder: str,
                    stop_after_batches: int | None = None,
                    files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Daily volume by the UTC day a rating was made, however late it arrives.

    No watermark drops late rows or old state: the state is one row for each day that
    has ratings, so it stays small without.
    """
    ok = is_integer_rating(F.col("rating"))
    counts = (feed(spark, landing, files_per_batch).groupBy(utc_day(F.col("rated_at")).alias("day"))
              .agg(F.count(F.lit(1)).alias("num_rows"), F.count_if(ok).alias("num_valid"),
                   F.count_if(ok & (rating_value(F.col("rating")) == 0)).alias("num_zero")))
    run(counts, _batch_writer(f"{folder}/updates"), f"{folder}/checkpoint", "update",
        stop_after_batches)
    return newest_per_key(batches(spark, f"{folder}/updates"), ["day"]).select(
        "day", "num_rows", "num_valid", "num_zero")
