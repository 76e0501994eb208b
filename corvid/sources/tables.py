"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema means a file whose columns drift (a widened
type, a missing column) fails at the scan instead of silently changing
results, and Spark never has to sample files to infer types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_at", T.LongType()),
    ]
)

TITLES = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
    ]
)

PEOPLE = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("num_friends", T.IntegerType()),
    ]
)

# Only the first four fields of an observation are read; the flags and the
# observation time that follow are ignored by every weather job.
WEATHER = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("obs_date", T.IntegerType()),
        T.StructField("measure_type", T.StringType()),
        T.StructField("temperature", T.IntegerType()),
    ]
)

# The full observation, with flags and time, for jobs that judge reading quality.
WEATHER_FLAGGED = T.StructType(
    WEATHER.fields
    + [
        T.StructField("m_flag", T.StringType()),
        T.StructField("q_flag", T.StringType()),
        T.StructField("s_flag", T.StringType()),
        T.StructField("obs_time", T.StringType()),
    ]
)

PURCHASES = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("amount", T.DecimalType(12, 2)),
    ]
)

BOOK_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

HERO_LINKS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

HERO_NAMES = T.StructType(
    [
        T.StructField("hero_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

POINTS = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("x", T.DoubleType()),
    ]
)

POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "ratings": RATINGS,
    "titles": TITLES,
    "people": PEOPLE,
    "weather_obs": WEATHER,
    "purchases": PURCHASES,
    "book_lines": BOOK_LINES,
    "hero_links": HERO_LINKS,
    "hero_names": HERO_NAMES,
    "points": POINTS,
    "posts": POSTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table of ``data_dir`` with its declared schema (or ``schema``)."""
    return spark.read.schema(schema or SCHEMAS[name]).parquet(table_path(data_dir, name))
