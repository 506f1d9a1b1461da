"""Validation of the raw ratings feed and of queued recommendation requests.

Both are single narrow passes (a filter and a projection per row), so they
run inside one whole-stage-codegen span and never shuffle. Requests carry
identical re-deliveries under one id; those collapse with a distinct on the
id, which Spark plans as a partial (map-side) aggregate before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.ratings import is_integer_rating, rating_problem, rating_value

RATING_COLUMNS = ["user_id", "isbn", "rating", "rated_at", "received_at"]


def valid_ratings(raw: DataFrame) -> DataFrame:
    """Rows whose rating is an integer text, with the rating as a long.

    Every valid row is kept as often as it occurs; isbn is not trimmed.
    """
    return (raw.where(is_integer_rating(F.col("rating")))
            .select("user_id", "isbn", rating_value(F.col("rating")).alias("rating"),
                    "rated_at", "received_at"))


def quarantined_ratings(raw: DataFrame) -> DataFrame:
    """Rows whose rating is not an integer text, unchanged, with the reason."""
    return (raw.where(~is_integer_rating(F.col("rating")))
            .select(*RATING_COLUMNS, rating_problem(F.col("rating")).alias("reason")))


def split_ratings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid and the quarantined part of the feed; together they are the input."""
    return valid_ratings(raw), quarantined_ratings(raw)


# Accepted request values. Mode and start are compared exactly: case and
# spaces matter, so ' book' or 'NNDSVD' are rejected rather than guessed.
REQUEST_MODES = ("book", "author")
REQUEST_INITS = ("nndsvd", "random")
DEFAULT_INIT = "nndsvd"
DEFAULT_RANK = 15
DEFAULT_TOP_N = 10

REQUEST_COLUMNS = ["request_id", "user_id", "mode", "init", "rank", "top_n", "requested_at"]


def request_problem() -> F.Column:
    """The first failed check of a request, in the order mode, init, rank, top_n."""
    mode, init = F.col("mode"), F.col("init")
    rank, top_n = F.col("rank"), F.col("top_n")
    return (F.when(mode.isNull() | ~mode.isin(*REQUEST_MODES), F.lit("bad_mode"))
            .when(init.isNotNull() & ~init.isin(*REQUEST_INITS), F.lit("bad_init"))
            .when(rank.isNotNull() & (rank < 1), F.lit("bad_rank"))
            .when(top_n.isNotNull() & (top_n < 1), F.lit("bad_top_n")))


def delivered_once(requests: DataFrame) -> DataFrame:
    """One row per request id (re-deliveries of an id are identical copies)."""
    return requests.dropDuplicates(["request_id"])


def valid_requests(requests: DataFrame) -> DataFrame:
    """Valid requests, one per id, with the default start, rank and size filled in."""
    checked = delivered_once(requests).withColumn("_problem", request_problem())
    return (checked.where(F.col("_problem").isNull())
            .select("request_id", "user_id", "mode",
                    F.coalesce("init", F.lit(DEFAULT_INIT)).alias("init"),
                    F.coalesce("rank", F.lit(DEFAULT_RANK)).cast("int").alias("rank"),
                    F.coalesce("top_n", F.lit(DEFAULT_TOP_N)).cast("int").alias("top_n"),
                    "requested_at"))


def quarantined_requests(requests: DataFrame) -> DataFrame:
    """Invalid requests, one per id, with the first reason found."""
    checked = delivered_once(requests).withColumn("reason", request_problem())
    return checked.where(F.col("reason").isNotNull()).select(*REQUEST_COLUMNS, "reason")
