"""Column expressions for rating values, seeded draws and text folding.

All of these are built-in Spark expressions (they stay inside whole-stage
code generation), except ``fold_text``, a vectorized pandas UDF for the
Unicode normalization Spark SQL has no function for.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A rating text is an integer when, after trimming ASCII spaces, it is an
# optional minus sign and 1 to 18 ASCII digits (so the value fits a long).
INTEGER_TEXT = r"\A-?[0-9]{1,18}\z"


def trimmed(col: Column) -> Column:
    """The text without leading and trailing ASCII spaces (only U+0020)."""
    return F.trim(col)


def is_integer_rating(col: Column) -> Column:
    """True when the rating text is a valid integer; never null."""
    return F.coalesce(trimmed(col).rlike(INTEGER_TEXT), F.lit(False))


def rating_sum() -> Column:
    """The sum of ratings. Ratings have up to 18 digits, so a few of them overflow a
    long; decimals hold 10^20 such rows."""
    return F.sum(F.col("rating").cast("decimal(20,0)"))


def rating_value(col: Column) -> Column:
    """The integer value of a valid rating text (null otherwise)."""
    return F.when(is_integer_rating(col), trimmed(col).cast("long"))


def rating_problem(col: Column) -> Column:
    """Why a rating text is rejected: 'missing', 'not_integer', or null."""
    t = trimmed(col)
    return (F.when(col.isNull() | (t == ""), F.lit("missing"))
            .when(~is_integer_rating(col), F.lit("not_integer")))


# Seeded uniform draws that any engine can reproduce: the first 13 hex
# digits of md5('<seed>|<side>|<k>|<id>') as an integer, divided by 2^52.
UNIFORM_DIGITS = 13
UNIFORM_SCALE = float(2 ** 52)


def seeded_uniform(seed: int, side: str, k: Column, entity: Column) -> Column:
    """A draw in [0, 1) keyed by seed, factor side, component and entity id."""
    key = F.concat_ws("|", F.lit(str(seed)), F.lit(side), k.cast("string"),
                      entity.cast("string"))
    digits = F.substring(F.md5(key), 1, UNIFORM_DIGITS)
    return F.conv(digits, 16, 10).cast("long").cast("double") / F.lit(UNIFORM_SCALE)


def seeded_uniform_py(seed: int, side: str, k: int, entity: str) -> float:
    """The same draw computed in Python, for checks on the driver side."""
    import hashlib
    digest = hashlib.md5(f"{seed}|{side}|{k}|{entity}".encode("utf-8")).hexdigest()
    return int(digest[:UNIFORM_DIGITS], 16) / UNIFORM_SCALE


def fold_text_py(text: str | None) -> str | None:
    """NFKC form, full lower-case mapping, white space runs collapsed and trimmed."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).lower().split())


@F.pandas_udf(T.StringType())
def fold_text(texts: pd.Series) -> pd.Series:
    """Vectorized ``fold_text_py`` over an Arrow batch."""
    return texts.map(fold_text_py, na_action="ignore")


def utc_day(time: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))
