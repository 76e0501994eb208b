"""Split a table into valid rows and a quarantine in one pass.

Both outputs are written by a single Spark job as two partitions of one
dataset (``part=clean`` and ``part=quarantine``), so the input is scanned
once and the commit protocol makes the pair appear together or not at all.
Quarantined rows are stored exactly as they came in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

PART = "part"
CLEAN = "clean"
QUARANTINE = "quarantine"


def write_validated(df: DataFrame, is_valid: Column, out_dir: str) -> str:
    """Write ``df`` under ``out_dir``, partitioned into clean and quarantined rows.

    ``is_valid`` may evaluate to null; a null counts as invalid.
    """
    flagged = df.withColumn(
        PART, F.when(F.coalesce(is_valid, F.lit(False)), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    )
    flagged.write.mode("errorifexists").partitionBy(PART).parquet(out_dir)
    return out_dir


def read_part(spark: SparkSession, out_dir: str, part: str, schema: StructType) -> DataFrame:
    """Read one side of a dataset written by :func:`write_validated`.

    The filter on the partition column prunes the other side's files. The
    schema is given, so a dataset without rows reads as an empty table.
    """
    stored = StructType([*schema.fields, StructField(PART, StringType())])
    df = spark.read.schema(stored).option("basePath", out_dir).parquet(out_dir)
    return df.filter(F.col(PART) == part).select(*schema.names)
