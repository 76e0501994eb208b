"""Whole people jobs: read the members table, answer, and write side outputs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from corvid.operators import people as ops
from corvid.operators.quality import CLEAN, QUARANTINE, read_part, write_validated
from corvid.session import run_dir
from corvid.sources.tables import PEOPLE, read_table


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people")


def people_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.names(_people(spark, data_dir))


def people_younger_than(spark: SparkSession, data_dir: str, age: int = 21) -> DataFrame:
    return ops.younger_than(_people(spark, data_dir), age)


def people_age_shifted(spark: SparkSession, data_dir: str, years: int = 10) -> DataFrame:
    return ops.shift_age(_people(spark, data_dir), years)


def teenagers_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.in_age_range(_people(spark, data_dir), 13, 19)


def friends_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.friends_by_age(_people(spark, data_dir))


def people_census(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count members per age, writing three side outputs under ``out_dir``.

    The side outputs are every name, the members under 21, and each name
    with age plus ten. The members table is persisted so the four outputs
    read it once; the returned census is also written.
    """
    out_dir = out_dir or run_dir(spark, "people_census")
    members = _people(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    ops.names(members).write.parquet(f"{out_dir}/names")
    ops.younger_than(members, 21).write.parquet(f"{out_dir}/younger_than_21")
    ops.shift_age(members, 10).write.parquet(f"{out_dir}/age_plus_10")
    ops.count_by_age(members).write.parquet(f"{out_dir}/census")
    members.unpersist()
    return spark.read.parquet(f"{out_dir}/census")


def ingest_people(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid members to the clean table and the rest to quarantine; return the clean rows."""
    out_dir = out_dir or run_dir(spark, "ingest_people")
    members = _people(spark, data_dir)
    write_validated(members, ops.is_valid_member(members), out_dir)
    return read_part(spark, out_dir, CLEAN, PEOPLE)


def people_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined member rows of an :func:`ingest_people` run."""
    return read_part(spark, out_dir, QUARANTINE, PEOPLE)
