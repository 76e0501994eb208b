"""Whole spending jobs over the purchase lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.operators import spending as ops
from corvid.sources.tables import read_table


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.total_spent(_purchases(spark, data_dir))


def customer_spend_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.total_spent_sorted(_purchases(spark, data_dir))


def top_customers_by_spend(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ops.top_spenders(_purchases(spark, data_dir), k)


def purchase_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.amount_quantiles(_purchases(spark, data_dir))


def customer_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customers from best to worst, with the revenue that each and those above it bring together."""
    return ops.revenue_shares(_purchases(spark, data_dir))
