"""Line dedup: delete later copies of line runs, found by a suffix array over lines.

Each document is a sequence of line ids. Suffixes that start with a line that occurs
once are unlike all others and are left out; the rest are ranked by prefix doubling:
from ranks over the first h lines, the pair (own rank, rank of the suffix h lines on)
gives the ranks over 2h lines. Suffixes of equal rank are an interval of the suffix
array whose common prefix has at least h lines, which is a run that repeats. All but
the first suffix of an interval (by document id, then line) start a later copy.
Intervals that overlap merge into maximal runs, and their lines are deleted.

A stretch of 1, 2, 4, 8, ... lines counts if it has at least ``min_chars`` characters,
by default however short it is, and longer runs are made of such stretches. Stretches
without any letter or digit, such as blank lines and closing brackets, give a text its
form and count from ``WORDLESS_CHARS`` characters. Lines are cut at line feeds and
compared as they are. A null text stays null. Of rows with the same id and text, one is
treated as above; the others lose all their lines if the text as a whole counts.

All work is done by DataFrame functions; ranks and copies are found by grouping, so a
line that very many documents share is counted where it is read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.session import checkpoint_root
from shelfrank.sources.tables import table_path

MIN_CHARS = 1
WORDLESS_CHARS = 30
RANK_RANGES = 4096
ROW = ["id_key", "text_key"]


def _has_words(text: Column) -> Column:
    return text.rlike(r"[\p{L}\p{N}]")


def _counts(chars: Column, wordy: Column, min_chars: int) -> Column:
    """Whether a repeated stretch is long enough to be deleted."""
    return (chars >= min_chars) & (wordy | (chars >= WORDLESS_CHARS))


def _first_ranks(lines: DataFrame) -> DataFrame:
    """Ranks of the suffixes whose first line repeats, by that line alone.

    Ranks count the suffixes before in order of line id: first those in lower ranges
    of ids, of which there are ``RANK_RANGES``, then those before in the same range.
    """
    span = F.shiftright("line_id", 52)
    repeated = (lines.groupBy("line_id")
                .agg(F.count("*").alias("size"), F.min(F.struct(*ROW, "line")).alias("first"))
                .where(F.col("size") > 1).withColumn("span", span))
    below = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("span").orderBy("line_id").rowsBetween(
        Window.unboundedPreceding, -1)
    spans = (repeated.groupBy("span").agg(F.sum("size").alias("total"))
             .select("span", F.coalesce(F.sum("total").over(below), F.lit(0)).alias("below")))
    ranks = (repeated.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
             .join(F.broadcast(spans), "span")
             .select(F.bitwise_not("line_id").alias("key"), "first",
                     (F.col("below") + F.col("within")).alias("rank")))
    return (lines.withColumn("key", F.bitwise_not("line_id")).join(ranks, "key")
            .select(*ROW, "line", "chars", "wordy", "rank",
                    (F.struct(*ROW, "line") != F.col("first")).alias("later")))


def _doubled(suffixes: DataFrame, lines: int) -> DataFrame:
    """Ranks over twice as many lines, of the suffixes that still share one."""
    ahead = Window.partitionBy(*ROW).orderBy("line").rangeBetween(lines, lines)
    longer = (suffixes.select(*ROW, "line", "rank", F.first("rank").over(ahead).alias("next"),
                              (F.col("chars") + F.first("chars").over(ahead)).alias("chars"),
                              (F.col("wordy") | F.first("wordy").over(ahead)).alias("wordy"))
              .where(F.col("next").isNotNull()))
    before = Window.partitionBy("rank").orderBy("next").rowsBetween(Window.unboundedPreceding, -1)
    shared = (longer.groupBy("rank", "next")
              .agg(F.count("*").alias("size"), F.min(F.struct(*ROW, "line")).alias("first"))
              .withColumn("new", F.col("rank") + F.coalesce(F.sum("size").over(before), F.lit(0)))
              .where(F.col("size") > 1)
              .select(F.bitwise_not("rank").alias("key"), "next", "first", "new"))
    return (longer.withColumn("key", F.bitwise_not("rank")).join(shared, ["key", "next"])
            .select(*ROW, "line", "chars", "wordy", F.col("new").alias("rank"),
                    (F.struct(*ROW, "line") != F.col("first")).alias("later")))


def repeated_runs(texts: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Maximal later copies of line runs: (id_key, text_key, first_line, end_line)."""
    checkpoint_root(texts.sparkSession)
    lines = (texts.select(*ROW, F.posexplode(F.split("text", "\n")).alias("line", "content"))
             .select(*ROW, "line", F.xxhash64("content").alias("line_id"),
                     F.length("content").cast("long").alias("chars"),
                     _has_words(F.col("content")).alias("wordy")))
    suffixes = _first_ranks(lines).checkpoint()
    length, copies = 1, []
    while not suffixes.isEmpty():
        long_enough = _counts(F.col("chars"), F.col("wordy"), min_chars)
        copies.append(suffixes.where(F.col("later") & long_enough)
                      .select(*ROW, "line", (F.col("line") + length).alias("end")))
        suffixes = _doubled(suffixes, length).checkpoint()
        length *= 2
    if not copies:
        copies = [suffixes.select(*ROW, "line", F.col("line").alias("end"))]
    before = Window.partitionBy(*ROW).orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*ROW).orderBy("line")
    return (reduce(DataFrame.unionByName, copies)
            .groupBy(*ROW, "line").agg(F.max("end").alias("end"))
            .withColumn("apart", F.coalesce(F.col("line") > F.max("end").over(before), F.lit(True)))
            .withColumn("run", F.sum(F.col("apart").cast("int")).over(so_far))
            .groupBy(*ROW, "run").agg(F.min("line").alias("first_line"),
                                      F.max("end").alias("end_line")).drop("run"))


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Documents without later copies, with ``n_lines`` and ``n_deleted`` added."""
    keys = (F.coalesce(documents["doc_id"].cast("long"), F.lit(-1)).alias("id_key"),
            F.xxhash64(documents["text"]).alias("text_key"))
    runs = (repeated_runs(documents.select(*keys, documents["text"].alias("text")), min_chars)
            .groupBy(*ROW).agg(F.collect_list(F.struct("first_line", "end_line")).alias("runs")))
    whole = F.struct(*[documents[c] for c in documents.columns]).alias("document")
    copy = F.row_number().over(Window.partitionBy(*ROW).orderBy("id_key"))
    lines = F.split("document.text", "\n")
    others = F.filter("lines", lambda _, i: ~F.exists(
        "runs", lambda run: (run["first_line"] <= i) & (i < run["end_line"])))
    text = F.col("document.text")
    again = (F.col("copy") > 1) & _counts(F.length(text), _has_words(text), min_chars)
    kept = (F.when(again, F.array().cast("array<string>"))
            .when(F.col("runs").isNull(), F.col("lines")).otherwise(others))
    same = [F.col(f"document.`{c}`").alias(c) for c in documents.columns
            if c not in ("text", "n_lines", "n_deleted")]
    n_lines = F.coalesce(F.size("lines"), F.lit(0))
    return (documents.select(*keys, whole).join(runs, ROW, "left")
            .withColumn("copy", copy).withColumn("lines", lines).withColumn("kept", kept)
            .select(*same, F.array_join("kept", "\n").alias("text"), n_lines.alias("n_lines"),
                    (n_lines - F.coalesce(F.size("kept"), F.lit(0))).alias("n_deleted")))


def without_repeated_lines(spark, data_dir: str) -> DataFrame:
    """All documents without later copies of line runs."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return drop_repeated_lines(documents.select("doc_id", "text"))
