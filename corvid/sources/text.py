"""Readers for the delimited text formats the jobs accept, and a sorted text sink.

Every reader is a ``spark.read`` call plus column expressions, so files are
split across tasks, only the needed fields are materialised, and typed
columns come out with no Python in the path. Two parsing regimes exist:

* strict (:func:`parse_delimited`): a short line or a field that does not
  parse as its type fails the job, whatever the session's ANSI setting;
* permissive (:func:`read_csv`): a bad field becomes null and surplus
  fields are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvid.functions.tokens import blank_tokens


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line in ``value``, blank lines kept; local or object-store paths."""
    return spark.read.text(path)


def parse_delimited(lines: DataFrame, sep: str, fields: Sequence[tuple[str, str]], column: str = "value") -> DataFrame:
    """Split each line at the literal ``sep`` and cast the leading fields by position.

    ``fields`` is ``[(name, spark_type), ...]``. A line with too few fields,
    or a field that does not parse as its type, fails the job whatever the
    session's ANSI setting; surplus fields are ignored.
    """
    parts = F.split(F.col(column), _literal(sep), -1)
    n = F.size(parts)
    cols: list[Column] = []
    for i, (name, dtype) in enumerate(fields):
        raw = F.when(n > i, parts.getItem(i))
        value = raw if dtype == "string" else raw.try_cast(dtype)
        problem = F.lit(f"field {i + 1} ({name}) is missing or not a valid {dtype}")
        cols.append(F.when((n <= i) | value.isNull(), F.raise_error(problem)).otherwise(value).alias(name))
    return lines.select(*cols)


def _literal(sep: str) -> str:
    """``sep`` as a regex that matches it literally."""
    return "".join("\\" + c if not c.isalnum() else c for c in sep)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """Headerless CSV with a declared schema: bad fields become null, surplus fields are ignored."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("encoding", encoding)
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str, names: Sequence[str], sep: str = ",") -> DataFrame:
    """Headerless CSV with types inferred from a sampling pass, then named by position."""
    df = spark.read.option("sep", sep).option("header", "false").option("inferSchema", "true").csv(path)
    return df.toDF(*names[: len(df.columns)])


RATINGS_TEXT = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_at", T.LongType()),
    ]
)


def read_ratings(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Ratings ``user, item, rating, time`` separated by ``sep`` (tab, or ``::`` for the large layout)."""
    return read_csv(spark, path, RATINGS_TEXT, sep=sep)


def read_titles(spark: SparkSession, path: str, sep: str = "|", encoding: str = "ISO-8859-1") -> DataFrame:
    """``(item_id, title)`` from the first two fields; lines without a title are skipped.

    With ``encoding="UTF-8"`` undecodable bytes become U+FFFD instead of
    failing. If an id repeats, the later line wins: lines are ordered by
    file and byte offset of their block, then by position within the task.
    """
    schema = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("title", T.StringType())])
    raw = read_csv(spark, path, schema, sep=sep, encoding=encoding).select(
        "item_id",
        "title",
        F.struct(
            F.col("_metadata.file_path"),
            F.col("_metadata.file_block_start"),
            F.monotonically_increasing_id(),
        ).alias("pos"),
    )
    return (
        raw.filter(F.col("item_id").isNotNull() & F.col("title").isNotNull())
        .groupBy("item_id")
        .agg(F.max_by("title", "pos").alias("title"))
    )


def read_node_names(spark: SparkSession, path: str, require_quotes: bool = True) -> DataFrame:
    """``(node_id, name)`` from ``id "name"`` lines.

    With ``require_quotes`` a line whose name is not in double quotes is
    dropped; otherwise the rest of the line after the id is the name, with
    surrounding quotes removed.
    """
    lines = read_lines(spark, path)
    quoted = F.regexp_extract("value", r'^\s*(\d+)\s+"(.*)"\s*$', 2)
    node = F.regexp_extract("value", r"^\s*(\d+)", 1)
    if require_quotes:
        ok = F.col("value").rlike(r'^\s*\d+\s+".*"\s*$')
        return lines.filter(ok).select(node.cast("bigint").alias("node_id"), quoted.alias("name"))
    bare = F.regexp_replace(F.regexp_extract("value", r"^\s*\d+\s+(.*)$", 1), r'^"|"\s*$', "")
    return lines.filter(node != "").select(node.cast("bigint").alias("node_id"), bare.alias("name"))


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """``(node_id, neighbors)`` per line: the first whitespace-separated id and the rest."""
    toks = blank_tokens("value").cast("array<bigint>")
    return (
        read_lines(spark, path)
        .select(toks.alias("t"))
        .filter(F.size("t") > 0)
        .select(F.col("t")[0].alias("node_id"), F.slice("t", 2, F.size("t")).alias("neighbors"))
    )


def to_edges(adjacency: DataFrame) -> DataFrame:
    """``(src, dst)`` for every neighbour of every adjacency row."""
    return adjacency.select(F.col("node_id").alias("src"), F.explode("neighbors").alias("dst"))


def read_labeled_points(spark: SparkSession, path: str) -> DataFrame:
    """``label,feature`` lines (label first) as ``(label, x, features)`` for MLlib."""
    from pyspark.ml.feature import VectorAssembler

    schema = T.StructType([T.StructField("label", T.DoubleType()), T.StructField("x", T.DoubleType())])
    points = read_csv(spark, path, schema).filter(F.col("label").isNotNull() & F.col("x").isNotNull())
    return VectorAssembler(inputCols=["x"], outputCol="features").transform(points)


def write_sorted(df: DataFrame, path: str, by: Sequence[str], sep: str = ",") -> str:
    """Write ``df`` as headerless delimited text, globally sorted by ``by``.

    The sort is a range partitioning plus a per-partition sort, so file
    ``part-00000`` holds the smallest keys and each file is in order.
    """
    df.orderBy(*by).write.option("sep", sep).option("header", "false").csv(path)
    return path
