"""Whole hero-graph jobs: ingest, degrees, extremes and searches."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import graph as ops
from corvid.operators import influence
from corvid.session import run_dir
from corvid.sources.tables import read_table

SOURCE_HERO = 1
TARGET_HERO = 1000
MAX_DEPTH = 10


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hero_links")


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hero_names")


def ingest_hero_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the edge table and the quarantine of malformed lines; return the edges.

    The lines are tokenised once and kept while both outputs are written.
    """
    out_dir = out_dir or run_dir(spark, "ingest_hero_graph")
    links = _links(spark, data_dir)
    parsed = ops.parse_lines(links).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ops.malformed_lines(links, parsed).write.parquet(f"{out_dir}/quarantine")
        ops.edges(links, parsed).write.parquet(f"{out_dir}/edges")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out_dir}/edges")


def hero_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.adjacency(_links(spark, data_dir))


def ingest_hero_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_names(_names(spark, data_dir))


def hero_name_lookup(spark: SparkSession, data_dir: str, hero_id: int = SOURCE_HERO) -> DataFrame:
    return ops.lookup_name(_names(spark, data_dir), hero_id)


def hero_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.degrees(_links(spark, data_dir))


def hero_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.degrees(_links(spark, data_dir), count_self=True)


def hero_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.degree_distribution(_links(spark, data_dir))


def most_connected_hero(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.most_connected(_links(spark, data_dir), _names(spark, data_dir))


def most_connected_hero_by_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.most_connected_by_tokens(_links(spark, data_dir), _names(spark, data_dir))


def least_connected_heroes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.least_connected(_links(spark, data_dir), _names(spark, data_dir))


def bfs_distances(spark: SparkSession, data_dir: str, source: int = SOURCE_HERO) -> DataFrame:
    return ops.bfs(ops.edges(_links(spark, data_dir)), source, MAX_DEPTH)


def hero_reachability_counts(spark: SparkSession, data_dir: str, source: int = SOURCE_HERO) -> DataFrame:
    return ops.reachability_counts(ops.edges(_links(spark, data_dir)), source, MAX_DEPTH)


def degrees_of_separation(
    spark: SparkSession, data_dir: str, source: int = SOURCE_HERO, target: int = TARGET_HERO
) -> DataFrame:
    return ops.separation(ops.edges(_links(spark, data_dir)), source, target, MAX_DEPTH)


def hero_mutual_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.mutual_links(_links(spark, data_dir))


def _named(spark: SparkSession, data_dir: str, rows: DataFrame, hero: str, name: str) -> DataFrame:
    names = _names(spark, data_dir).select(F.col("hero_id").alias(hero), F.col("name").alias(name))
    return rows.join(names, hero, "left")


def hero_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hero's PageRank, within 0.1% of the exact value, with its name."""
    scored = influence.influence(_links(spark, data_dir), tolerance=1e-3)
    return _named(spark, data_dir, scored, "hero_id", "name").select("hero_id", "name", "score")


def hero_suggested_partners(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every hero, the ten it has never appeared with that share the most partners with it."""
    found = influence.suggested_partners(_links(spark, data_dir), k)
    named = _named(spark, data_dir, found, "partner_id", "partner_name")
    return named.select("hero_id", "rank", "partner_id", "partner_name", "n_common")
