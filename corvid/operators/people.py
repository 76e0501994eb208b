"""Social-network members: projections, filters, SQL and per-age aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PEOPLE_COLUMNS = ["person_id", "name", "age", "num_friends"]


def names(people: DataFrame) -> DataFrame:
    """Every member's name, repeats and nulls kept."""
    return people.select("name")


def younger_than(people: DataFrame, age: int = 21) -> DataFrame:
    """Members strictly younger than ``age``; null ages are left out."""
    return people.filter(F.col("age") < F.lit(age)).select(*PEOPLE_COLUMNS)


def shift_age(people: DataFrame, years: int = 10) -> DataFrame:
    """Each member's name with the age ``years`` on; a null age stays null."""
    return people.select("person_id", "name", (F.col("age") + F.lit(years)).alias("age"))


def in_age_range(people: DataFrame, low: int = 13, high: int = 19, view: str = "people") -> DataFrame:
    """Members with ``low <= age <= high``, answered by SQL over a named view."""
    people.createOrReplaceTempView(view)
    return people.sparkSession.sql(
        f"SELECT person_id, name, age, num_friends FROM {view} WHERE age BETWEEN :low AND :high",
        args={"low": low, "high": high},
    )


def count_by_age(people: DataFrame) -> DataFrame:
    """Members per age; a null age forms its own group."""
    return people.groupBy("age").agg(F.count(F.lit(1)).alias("n"))


def friends_by_age(people: DataFrame) -> DataFrame:
    """Total friends, members and integer-truncated mean friends per age, by age."""
    return (
        people.filter(F.col("age").isNotNull() & F.col("num_friends").isNotNull())
        .groupBy("age")
        .agg(F.sum("num_friends").alias("total_friends"), F.count(F.lit(1)).alias("n"))
        .withColumn("avg_friends", F.expr("total_friends div n"))
        .orderBy("age")
    )


def is_valid_member(people: DataFrame):
    """Rule for a usable member row: all fields present, plausible age and friends."""
    return (
        F.col("name").isNotNull()
        & F.col("age").isNotNull()
        & F.col("num_friends").isNotNull()
        & F.col("age").between(0, 150)
        & (F.col("num_friends") >= 0)
    )


# Reference SQL (DuckDB) for the people queries; tables are views by name.
PEOPLE_NAMES_SQL = "SELECT name FROM people"

PEOPLE_YOUNGER_THAN_SQL = "SELECT person_id, name, age, num_friends FROM people WHERE age < 21"

PEOPLE_AGE_SHIFTED_SQL = "SELECT person_id, name, age + 10 AS age FROM people"

TEENAGERS_SQL = "SELECT person_id, name, age, num_friends FROM people WHERE age BETWEEN 13 AND 19"

PEOPLE_CENSUS_SQL = "SELECT age, count(*) AS n FROM people GROUP BY age"

FRIENDS_BY_AGE_SQL = """
SELECT age, CAST(sum(num_friends) AS BIGINT) AS total_friends, count(*) AS n,
       CAST(sum(num_friends) // count(*) AS BIGINT) AS avg_friends
FROM people WHERE age IS NOT NULL AND num_friends IS NOT NULL
GROUP BY age ORDER BY age
"""

INGEST_PEOPLE_SQL = """
SELECT person_id, name, age, num_friends FROM people
WHERE name IS NOT NULL AND age IS NOT NULL AND num_friends IS NOT NULL
  AND age BETWEEN 0 AND 150 AND num_friends >= 0
"""
