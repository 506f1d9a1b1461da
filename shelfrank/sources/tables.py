"""Readers for the four tables of the rating service, stored as Parquet.

Each table is one Parquet file (or folder) named after the table inside a
data folder. Only the columns a job selects are read: Catalyst prunes the
scan, and filters on plain columns reach it as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS = "book_ratings"
CATALOG = "book_catalog"
READERS = "readers"
REQUESTS = "rec_requests"

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("isbn", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("year_published", T.IntegerType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("catalog_pos", T.LongType()),
])

READERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("mode", T.StringType()),
    T.StructField("init", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("top_n", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

SCHEMAS = {RATINGS: RATINGS_SCHEMA, CATALOG: CATALOG_SCHEMA,
           READERS: READERS_SCHEMA, REQUESTS: REQUESTS_SCHEMA}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table, checking that its declared columns are present."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is not None:
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"{name} lacks columns {missing}")
        df = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RATINGS)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CATALOG)


def readers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, READERS)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REQUESTS)
