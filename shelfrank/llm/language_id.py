"""Language identification of web pages by Bayesian fusion of evidence.

Four sources are combined: how likely the visible text is under each language's
character trigrams (learned from documents whose language is known), the language
that the markup declares, the suffix of the host's address, and the other pages of
the host. What a declaration is worth is measured: grouped sums of the text evidence
tell how often pages of a language declare it. Host priors are smoothed towards their
suffix's prior, and that towards all pages' prior; a page's own evidence is taken out
of its host's.

Pages without text, markup or address keep the evidence that is left. With no known
language in the documents there is nothing to choose from and the language is null.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import words as wd
from shelfrank.session import ship_package
from shelfrank.sources.tables import table_path

TABLE_BITS = 14
GRAM = 3
# Neighbouring trigrams overlap, so a text speaks with no more than so many voices.
MOST_VOICES = 50.0
HOST_WEIGHT, SUFFIX_WEIGHT, DECLARED_WEIGHT = 5.0, 20.0, 5.0
_FOLDED = np.random.Generator(np.random.PCG64(10)).integers(1, 2**63, 256, dtype=np.uint64)[wd.LOWER]
_HIDDEN = re.compile(r"<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.S | re.I)


def gram_slots(piece: wd.Piece) -> np.ndarray:
    """Table slots of the trigram that starts at each byte of a piece."""
    grams = wd.Sums(_FOLDED[piece.data]).grams(GRAM)
    return (grams >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def gram_counts(documents: DataFrame) -> DataFrame:
    """(lang, slot, count) over all texts of known language."""
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for piece in wd.pieces(batch.column(1)):
                slots = gram_slots(piece)
                for i in range(piece.rows):
                    own = slots[piece.bounds[i]:max(piece.bounds[i + 1] - GRAM + 1, piece.bounds[i])]
                    total = counts.setdefault(langs[piece.first + i],
                                              np.zeros(1 << TABLE_BITS, dtype=np.int64))
                    total += np.bincount(own, minlength=len(total))
        for lang, total in counts.items():
            slots = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(slots)), pa.array(slots), pa.array(total[slots])],
                names=["lang", "slot", "count"])

    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    return (known.select("lang", "text").mapInArrow(run, "lang string, slot long, count long")
            .groupBy("lang", "slot").agg(F.sum("count").alias("count")))


def fit(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages, and each one's smoothed log share of every trigram slot."""
    rows = gram_counts(documents).toPandas()  # a row for each language and slot at most
    langs = sorted(rows["lang"].unique())
    counts = np.full((len(langs), 1 << TABLE_BITS), 0.5)
    counts[np.searchsorted(langs, rows["lang"]), rows["slot"]] += rows["count"]
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True))


def visible_text(page: str | None) -> str:
    return html.unescape(_HIDDEN.sub(" ", page or ""))


def text_evidence(pages: DataFrame, shares: np.ndarray) -> DataFrame:
    """Each page's host, suffix, declared language and normalised text likelihoods."""
    ship_package(pages.sparkSession)
    model = pages.sparkSession.sparkContext.broadcast(shares)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares = model.value
        for batch in batches:
            found = np.zeros((batch.num_rows, len(shares)))
            for i, page in enumerate(batch.column(3)):
                for piece in wd.pieces(pa.array([visible_text(page.as_py())])):
                    slots = gram_slots(piece)
                    if len(slots):
                        found[i] = shares[:, slots].mean(axis=1) * min(len(slots), MOST_VOICES)
            found = np.exp(found - found.max(axis=1, keepdims=True))
            found /= found.sum(axis=1, keepdims=True)
            bounds = pa.array(np.arange(len(found) + 1, dtype=np.int32) * len(shares))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], batch.column(4),
                 pa.ListArray.from_arrays(bounds, pa.array(found.ravel()))],
                names=["page_id", "host", "suffix", "declared", "text"])

    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract(
        "html", r"(?is)<html\b[^>]*?\slang\s*=\s*[\"']?([A-Za-z]+)", 1))
    return (pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(host, r"\.([^.]+)$", 1), F.lit("")).alias("suffix"), "html",
        F.coalesce(declared, F.lit("")).alias("declared"))
        .mapInArrow(run, "page_id long, host string, suffix string, declared string, "
                         "text array<double>"))


def _sums(pages: DataFrame, langs: int, *keys: str) -> DataFrame:
    """The text evidence of each group, added up language by language."""
    sums = [F.sum(F.col("text")[i]) for i in range(langs)]
    return pages.groupBy(*keys).agg(F.array(*sums).alias("sums"))


def _smoothed(sums: Column, prior: Column, weight: float) -> Column:
    """Shares of the sums, with ``weight`` more pages that follow the prior."""
    total = F.aggregate(sums, F.lit(0.0), lambda a, b: a + b) + weight
    return F.zip_with(sums, prior, lambda a, b: (a + b * weight) / total)


def identify(pages: DataFrame, langs: list[str], shares: np.ndarray) -> DataFrame:
    """(page_id, host, declared, lang, probability) for every page."""
    if not langs:
        return pages.select(F.col("page_id").cast("long").alias("page_id"),
                            F.lit(None).cast("string").alias("lang"),
                            F.lit(None).cast("double").alias("probability"))
    known = text_evidence(pages, shares)
    count = len(langs)
    even = F.array(*[F.lit(1.0 / count)] * count)
    every = _sums(known, count).select(_smoothed(F.col("sums"), even, 1.0).alias("base"))
    base = F.array(*[F.lit(float(v)) for v in every.first()["base"] or [1.0 / count] * count])
    suffixes = _sums(known, count, "suffix").select(
        F.col("suffix").alias("suffix_key"),
        _smoothed(F.col("sums"), base, SUFFIX_WEIGHT).alias("suffix_prior"))
    hosts = _sums(known, count, "host").select(
        F.xxhash64("host").alias("host_key"), F.col("sums").alias("host_sums"))
    # How often pages of each language make a declaration, for any number of languages.
    made = _sums(known, count, "declared").select(
        F.col("declared").alias("declared_key"),
        F.zip_with("sums", F.array(*[F.lit(float(v)) for v in _totals(known, count)]),
                   lambda a, b: (a + DECLARED_WEIGHT / 100) / (b + DECLARED_WEIGHT)).alias("made"))
    rest = F.zip_with("host_sums", "text", lambda a, b: F.greatest(a - b, F.lit(0.0)))
    prior = _smoothed(rest, F.col("suffix_prior"), HOST_WEIGHT)
    product = F.zip_with(F.zip_with(prior, "made", lambda a, b: a * b), "text", lambda a, b: a * b)
    best = F.array_max(F.zip_with("product", F.array(*[F.lit(x) for x in langs]),
                                  lambda p, x: F.struct(p.alias("p"), x.alias("lang"))))
    total = F.aggregate("product", F.lit(0.0), lambda a, b: a + b)
    return (known.withColumn("host_key", F.xxhash64("host")).join(hosts, "host_key")
            .join(suffixes, F.col("suffix") == F.col("suffix_key"))
            .join(made, F.col("declared") == F.col("declared_key"))
            .withColumn("product", product).withColumn("best", best)
            .select("page_id", "host", "declared", F.col("best.lang").alias("lang"),
                    (F.col("best.p") / total).alias("probability")))


def _totals(known: DataFrame, count: int) -> list[float]:
    return _sums(known, count).first()["sums"]


def page_languages(spark, data_dir: str) -> DataFrame:
    """The language of every page, learned from all documents of known language."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return identify(spark.read.parquet(table_path(data_dir, "pages")), *fit(documents))
