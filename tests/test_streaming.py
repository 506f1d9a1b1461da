"""Streaming jobs equal their batch counterparts, across a stop and a restart."""

import datetime as dt

from pyspark.sql import functions as F
from shelfrank.streaming import jobs


def landing(spark, tmp_path):
    # Made-up feed rows in three arrival files, with a late row and bad ratings.
    base = dt.datetime(2024, 1, 1)
    rows = []
    for n in range(90):
        rated = base + dt.timedelta(hours=n)
        rows.append((n % 7, f"b{n % 5}", ["8", "0", " 5", "x", ""][n % 5], rated,
                     rated + dt.timedelta(minutes=5)))
    rows.append((1, "b1", "9", base, base + dt.timedelta(days=40)))
    frame = spark.createDataFrame(rows, "user_id long, isbn string, rating string, "
                                        "rated_at timestamp, received_at timestamp")
    folder = str(tmp_path / "landing")
    for part in range(3):
        frame.where(F.col("user_id") % 3 == part).coalesce(1).write.mode("append").parquet(folder)
    catalog = spark.createDataFrame(
        [(f"b{i}", f"T{i % 3}", f"A{i % 2}", None, None, None, i) for i in range(5)],
        "isbn string, title string, author string, year_published int, publisher string, "
        "image_url string, catalog_pos long")
    return folder, frame, catalog


def test_daily_counts_include_late_rows(spark, tmp_path):
    folder, frame, _ = landing(spark, tmp_path)
    out = str(tmp_path / "days")
    jobs.ratings_per_day(spark, folder, out)
    # Made-up ratings that arrive 100 days after the newest one so far.
    late = frame.limit(5).withColumn("rated_at", F.col("rated_at") - F.expr("INTERVAL 100 DAYS"))
    late.coalesce(1).write.mode("append").parquet(folder)
    per_day = jobs.ratings_per_day(spark, folder, out)
    want = frame.unionByName(late).groupBy(F.to_date("rated_at").alias("day")).count()
    assert {(r["day"], r["num_rows"]) for r in per_day.collect()} == {tuple(r) for r in want.collect()}
