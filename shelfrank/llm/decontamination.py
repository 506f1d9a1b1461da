"""Benchmark decontamination by templates, which also finds re-parameterised questions.

Words become template tokens: numbers, units behind a number, and capitalised words
turn into typed placeholders, all others lose their case and outer punctuation. Two
words match if their tokens are equal or if they are the same word in any case, so that
a copy in capitals or in small letters is found as well. A document holds an item if windows of their templates match, one after another at
the same distance, over most of the item, and if the slots agree: wherever the item
repeats a number, name or unit, the document repeats whatever stands in its place. If
it keeps the item's own word in some of these places and changes others, only the
changed ones don't count as held. If it keeps none and fills them differently, it asks
something else.

Each window of the benchmark is looked up by its longest plain word, or by its longest
word if it has no plain one, so that only words of the documents are joined, and
templates are made and compared where one matches. The benchmark is broadcast in shares of a fixed number of windows.

Where a window has no plain word, only that longest word's own copies are found. Null texts hold and match nothing. Repeated
items and rows are reported once.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.sources.tables import table_path

WINDOW_WORDS = 8
LEAST_SHARE = 0.5
SHARE_WINDOWS = 50_000
MARKS = ".,;:!?()[]{}\"'`*_<>«»“”‘’„…–—-"
# Units of measure that take part as such behind a number.
UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ml l s sec min h hr hrs day days week weeks "
         "month months year years hour hours minute minutes second seconds metre metres meter "
         "meters kilometre kilometres kilometer kilometers mile miles foot feet inch inches gram "
         "grams kilogram kilograms pound pounds litre litres liter liters dollar dollars cent "
         "cents euro euros percent % degrees mph km/h").split()


def words_of(text: Column) -> Column:
    """The words of a text, as they are."""
    return F.split(F.btrim(F.regexp_replace(text, r"\s+", " ")), " ")


def plain(word: Column) -> Column:
    """A word without outer marks, the same for all its cases (also of ß and final sigma)."""
    return F.upper(F.lower(F.btrim(word, F.lit(MARKS))))


def slot(word: Column) -> Column:
    """The placeholder type of a word on its own, or null for a plain word."""
    return (F.when(word.rlike(r"^[^\p{L}\d]*\d[\d.,:/%]*[^\p{L}\d]*$"), F.lit("<number>"))
            .when(word.rlike(r"^[^\p{L}\d]*\p{Lu}[\p{Ll}'’-]*[^\p{L}\d]*$"), F.lit("<name>")))


def token(words: Column, i: Column) -> Column:
    """The template token of one word of an array."""
    word = F.get(words, i)
    after_number = (i > 0) & (slot(F.get(words, i - 1)) == "<number>")
    unit = F.coalesce(after_number, F.lit(False)) & plain(word).isin([u.upper() for u in UNITS])
    return F.coalesce(F.when(unit, F.lit("<unit>")), slot(word), plain(word))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Windows of each item's words and tokens, with the word to look them up by."""
    items = (benchmark.where(F.col("text").isNotNull() & (F.btrim("text") != ""))
             .select("item_id", words_of(F.col("text")).alias("words")).distinct())
    size = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    windows = items.select(
        "item_id", F.size("words").alias("item_words"), size.alias("size"),
        F.posexplode(F.transform(F.sequence(F.lit(1), F.size("words") - size + 1),
                                 lambda at: F.slice("words", at, size))).alias("at", "words"))
    tokens = windows.withColumn("window", F.transform("words", lambda word, i: F.struct(
        i.alias("i"), plain(word).alias("asked"), token(F.col("words"), i).alias("token"))))
    anchors = F.transform("window", lambda word: F.struct(
        (~word["token"].startswith("<") & (word["asked"] != "")).alias("plain"),
        F.length(word["asked"]).alias("letters"), (-word["i"]).alias("place"),
        word["asked"].alias("word")))
    return (tokens.withColumn("best", F.array_max(anchors)).where(F.col("best.letters") > 0)
            .select("item_id", "item_words", "size", "at", "window",
                    F.col("best.word").alias("anchor"), (-F.col("best.place")).alias("place")))


def leaks(documents: DataFrame, benchmark: DataFrame,
          least_share: float = LEAST_SHARE) -> DataFrame:
    """(doc_id, item_id, share, changed_slots) of the items that documents hold.

    ``share`` is the part of the item's words that matching windows cover, and
    ``changed_slots`` counts its numbers, names and units that read differently.
    """
    return (_held_items(documents, benchmark, least_share).groupBy("doc_id", "item_id")
            .agg(F.max("share").alias("share"), F.min("changed_slots").alias("changed_slots")))


def _held_items(documents: DataFrame, benchmark: DataFrame, least_share: float) -> DataFrame:
    """The same for each text of a document id, with the text's hash."""
    windows = benchmark_windows(benchmark).persist()
    shares = max(1, math.ceil(windows.count() / SHARE_WINDOWS))
    texts = documents.select(F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                             words_of(F.col("text")).alias("words"))
    words = (texts.select("*", F.posexplode("words").alias("found", "word"))
             .withColumn("anchor", plain(F.col("word"))))
    part = F.pmod(F.xxhash64("item_id", "at"), F.lit(shares))
    start = F.col("found") - F.col("place")
    matches = reduce(DataFrame.unionByName, [
        words.join(F.broadcast(windows.where(part == i)), "anchor")
        .where((start >= 0) & (start + F.col("size") <= F.size("words")))
        .select("doc_id", "text_key", "item_id", "item_words", "at", "window",
                (start - F.col("at")).alias("distance"),
                F.slice("words", start + 1, F.col("size")).alias("here")) for i in range(shares)])
    # Words are compared inside explode: as a filter, the test would move into the
    # join, which would then copy a document's words for each of them.
    here = F.col("here")
    same = F.forall("window", lambda word: (plain(F.get(here, word["i"])) == word["asked"]) | (
        word["token"].startswith("<") & (token(here, word["i"]) == word["token"])))
    pairs = F.explode(F.when(same, F.transform("window", lambda word: F.struct(
        (F.col("at") + word["i"]).alias("place"), word["token"].startswith("<").alias("slot"),
        word["asked"], plain(F.get(here, word["i"])).alias("given")))))
    row = ["doc_id", "text_key", "item_id", "item_words", "distance"]
    changed = F.col("asked") != F.col("given")
    fillings = (matches.select(*row, pairs.alias("pair")).select(*row, "pair.*")
                .groupBy(*row, "slot", "asked").agg(
                    F.collect_set("place").alias("places"),
                    F.collect_set(F.when(~changed, F.col("place"))).alias("kept"),
                    F.collect_set(F.when(changed, F.col("place"))).alias("changed"),
                    (F.min("given") == F.max("given")).alias("agree")))
    aligned = fillings.groupBy(*row).agg(
        F.flatten(F.collect_list(F.when(F.col("agree"), F.col("places"))
                                 .otherwise(F.col("kept")))).alias("places"),
        F.every(F.col("agree") | (F.size("kept") > 0)).alias("agree"),
        F.sum(F.size("changed")).alias("changed"))
    share = F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.col("item_words")
    return (aligned.where("agree").groupBy("doc_id", "text_key", "item_id", "item_words")
            .agg(share.alias("share"), F.sum("changed").alias("changed_slots"))
            .where(F.col("share") >= least_share))


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no item; rows are told apart by id and text."""
    found = _held_items(documents, benchmark, LEAST_SHARE).select(
        F.col("doc_id").alias("leaked_id"), F.col("text_key").alias("leaked_text")).distinct()
    same = (documents["doc_id"].eqNullSafe(found["leaked_id"]) &
            (F.xxhash64(documents["text"]) == found["leaked_text"]))
    return documents.join(found, same, "left_anti")


def contaminated_documents(spark, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return leaks(spark.read.parquet(table_path(data_dir, "documents")),
                 spark.read.parquet(table_path(data_dir, "benchmark")))
