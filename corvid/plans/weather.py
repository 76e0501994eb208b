"""Whole weather jobs over the daily station readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.operators import weather as ops
from corvid.sources.tables import WEATHER_FLAGGED, read_table


def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_obs")


def weather_by_measure(spark: SparkSession, data_dir: str, measure: str = "TMIN") -> DataFrame:
    return ops.readings(_weather(spark, data_dir), measure)


def weather_fahrenheit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.with_fahrenheit(_weather(spark, data_dir))


def station_min_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.extreme_temperature(_weather(spark, data_dir), "TMIN", "F")


def station_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.extreme_temperature(_weather(spark, data_dir), "TMAX", "F")


def station_min_temperature_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.extreme_temperature(_weather(spark, data_dir), "TMIN", "raw")


def station_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.temperature_range(_weather(spark, data_dir))


def station_monthly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_extremes(_weather(spark, data_dir))


def station_precipitation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.precipitation_totals(_weather(spark, data_dir))


def flagged_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flag_summary(read_table(spark, data_dir, "weather_obs", WEATHER_FLAGGED))


def station_daily_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_consensus(_weather(spark, data_dir))


def station_heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spell of three or more days in a row on which a station reached 30 degrees Celsius."""
    return ops.heat_waves(_weather(spark, data_dir))
