"""Daily station readings: filters, unit conversion and per-station extremes.

Readings are in tenths of a degree Celsius (temperatures) or tenths of a mm
(precipitation). Aggregates are plain ``groupBy`` with map-side partial
aggregation, so a station holding a large share of all rows costs one
pre-aggregated row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TEMPERATURE_MEASURES = ["TMAX", "TMIN", "TAVG"]


def fahrenheit(tenths_celsius: Column) -> Column:
    """Tenths of °C to °F with two decimals: ``t * 0.1 * 9 / 5 + 32``.

    Computed as ``(18 t + 3200) / 100`` so the exact two-decimal value is
    divided once, with no intermediate rounding.
    """
    return (tenths_celsius.cast("bigint") * 18 + 3200) / F.lit(100.0)


def readings(weather: DataFrame, measure: str = "TMIN") -> DataFrame:
    """Station and raw reading of every observation of one measure type."""
    return weather.filter(F.col("measure_type") == F.lit(measure)).select("station_id", "temperature")


def with_fahrenheit(weather: DataFrame) -> DataFrame:
    """Each observation with ``temp_f``; null for non-temperature measures."""
    return weather.select(
        "station_id",
        "obs_date",
        "measure_type",
        "temperature",
        F.when(F.col("measure_type").isin(TEMPERATURE_MEASURES), fahrenheit(F.col("temperature"))).alias(
            "temp_f"
        ),
    )


def _extreme(weather: DataFrame, measure: str, pick) -> DataFrame:
    return (
        weather.filter((F.col("measure_type") == F.lit(measure)) & F.col("temperature").isNotNull())
        .groupBy("station_id")
        .agg(pick("temperature").alias("reading"))
    )


def extreme_temperature(weather: DataFrame, measure: str = "TMIN", unit: str = "F") -> DataFrame:
    """Lowest ``TMIN`` (or highest ``TMAX``) per station.

    ``unit="F"`` converts to °F, adds a printed label and orders by station;
    ``unit="raw"`` keeps tenths of °C, unordered.
    """
    pick = F.min if measure == "TMIN" else F.max
    if unit == "raw":
        return (
            weather.filter(F.col("measure_type") == F.lit(measure))
            .groupBy("station_id")
            .agg(pick("temperature").alias("temperature"))
        )
    return (
        _extreme(weather, measure, pick)
        .select("station_id", fahrenheit(F.col("reading")).alias("temperature"))
        .withColumn("label", F.format_string("%.2f F", F.col("temperature")))
        .orderBy("station_id")
    )


def _tmin_tmax(weather: DataFrame) -> DataFrame:
    return weather.filter(F.col("measure_type").isin("TMIN", "TMAX") & F.col("temperature").isNotNull())


def temperature_range(weather: DataFrame) -> DataFrame:
    """Per station: lowest TMIN, highest TMAX and their spread."""
    return (
        _tmin_tmax(weather)
        .groupBy("station_id")
        .agg(
            F.min(F.when(F.col("measure_type") == "TMIN", F.col("temperature"))).alias("min_tmin"),
            F.max(F.when(F.col("measure_type") == "TMAX", F.col("temperature"))).alias("max_tmax"),
        )
        .withColumn("spread", F.col("max_tmax") - F.col("min_tmin"))
    )


def monthly_extremes(weather: DataFrame) -> DataFrame:
    """Per station and month (``yyyymm``): lowest TMIN, highest TMAX and readings used."""
    return (
        _tmin_tmax(weather)
        .withColumn("month", F.expr("obs_date div 100").cast("int"))
        .groupBy("station_id", "month")
        .agg(
            F.min(F.when(F.col("measure_type") == "TMIN", F.col("temperature"))).alias("min_tmin"),
            F.max(F.when(F.col("measure_type") == "TMAX", F.col("temperature"))).alias("max_tmax"),
            F.count(F.lit(1)).alias("n_readings"),
        )
    )


def daily_consensus(weather: DataFrame) -> DataFrame:
    """One agreed value per station, day and measure: the median reading, with spread and number of readings.

    Equal readings all count. Readings are first counted by value, so a station that sends a day's
    reading a million times gives one row per task and value to the median.
    """
    counted = (
        weather.filter(F.col("temperature").isNotNull())
        .groupBy("station_id", "obs_date", "measure_type", "temperature")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counted.groupBy("station_id", "obs_date", "measure_type").agg(
        F.percentile("temperature", 0.5, F.col("n")).alias("reading"),
        (F.max("temperature").cast("bigint") - F.min("temperature")).alias("spread"),
        F.sum("n").alias("n_readings"),
    )


STATION_DAILY_CONSENSUS_SQL = """
SELECT station_id, obs_date, measure_type, CAST(median(temperature) AS DOUBLE) AS reading,
       CAST(max(temperature) AS BIGINT) - min(temperature) AS spread, count(*) AS n_readings
FROM weather_obs WHERE temperature IS NOT NULL GROUP BY ALL
"""


# Reference SQL (DuckDB) for the weather queries.
WEATHER_BY_MEASURE_SQL = "SELECT station_id, temperature FROM weather_obs WHERE measure_type = 'TMIN'"

WEATHER_FAHRENHEIT_SQL = """
SELECT station_id, obs_date, measure_type, temperature,
       CASE WHEN measure_type IN ('TMAX', 'TMIN', 'TAVG')
            THEN round(temperature * 0.1 * 9 / 5 + 32, 2) END AS temp_f
FROM weather_obs
"""

STATION_MIN_TEMPERATURE_SQL = """
SELECT station_id, round(min(temperature) * 0.1 * 9 / 5 + 32, 2) AS temperature,
       printf('%.2f F', round(min(temperature) * 0.1 * 9 / 5 + 32, 2)) AS label
FROM weather_obs WHERE measure_type = 'TMIN' AND temperature IS NOT NULL
GROUP BY station_id ORDER BY station_id
"""

STATION_MAX_TEMPERATURE_SQL = """
SELECT station_id, round(max(temperature) * 0.1 * 9 / 5 + 32, 2) AS temperature,
       printf('%.2f F', round(max(temperature) * 0.1 * 9 / 5 + 32, 2)) AS label
FROM weather_obs WHERE measure_type = 'TMAX' AND temperature IS NOT NULL
GROUP BY station_id ORDER BY station_id
"""

STATION_MIN_TEMPERATURE_RAW_SQL = """
SELECT station_id, min(temperature) AS temperature
FROM weather_obs WHERE measure_type = 'TMIN' GROUP BY station_id
"""

STATION_TEMPERATURE_RANGE_SQL = """
SELECT station_id,
       min(CASE WHEN measure_type = 'TMIN' THEN temperature END) AS min_tmin,
       max(CASE WHEN measure_type = 'TMAX' THEN temperature END) AS max_tmax,
       max(CASE WHEN measure_type = 'TMAX' THEN temperature END)
         - min(CASE WHEN measure_type = 'TMIN' THEN temperature END) AS spread
FROM weather_obs WHERE measure_type IN ('TMIN', 'TMAX') AND temperature IS NOT NULL
GROUP BY station_id
"""

STATION_MONTHLY_EXTREMES_SQL = """
SELECT station_id, CAST(obs_date // 100 AS INTEGER) AS month,
       min(CASE WHEN measure_type = 'TMIN' THEN temperature END) AS min_tmin,
       max(CASE WHEN measure_type = 'TMAX' THEN temperature END) AS max_tmax,
       count(*) AS n_readings
FROM weather_obs WHERE measure_type IN ('TMIN', 'TMAX') AND temperature IS NOT NULL
GROUP BY station_id, obs_date // 100
"""


def precipitation_totals(weather: DataFrame) -> DataFrame:
    """Per station and month (``yyyymm``): rain and snow totals and wet days.

    A station can send several readings for a day, and re-sent copies
    repeat them, so each day counts once with its largest reading; monthly
    totals sum those daily values. ``total_prcp`` is in tenths of a mm,
    ``total_snow`` in mm; ``wet_days`` counts days with rain above zero.
    """
    daily = (
        weather.filter(F.col("measure_type").isin("PRCP", "SNOW") & F.col("temperature").isNotNull())
        .groupBy("station_id", "obs_date", "measure_type")
        .agg(F.max("temperature").alias("amount"))
    )
    rain = F.when(F.col("measure_type") == "PRCP", F.col("amount"))
    return (
        daily.withColumn("month", F.expr("obs_date div 100").cast("int"))
        .groupBy("station_id", "month")
        .agg(
            F.sum(rain).cast("bigint").alias("total_prcp"),
            F.sum(F.when(F.col("measure_type") == "SNOW", F.col("amount"))).cast("bigint").alias("total_snow"),
            F.count(F.when(rain > 0, F.lit(1))).alias("wet_days"),
        )
    )


STATION_PRECIPITATION_TOTALS_SQL = """
SELECT station_id, CAST(obs_date // 100 AS INTEGER) AS month,
       CAST(sum(CASE WHEN measure_type = 'PRCP' THEN amount END) AS BIGINT) AS total_prcp,
       CAST(sum(CASE WHEN measure_type = 'SNOW' THEN amount END) AS BIGINT) AS total_snow,
       count(CASE WHEN measure_type = 'PRCP' AND amount > 0 THEN 1 END) AS wet_days
FROM (SELECT station_id, obs_date, measure_type, max(temperature) AS amount FROM weather_obs
      WHERE measure_type IN ('PRCP', 'SNOW') AND temperature IS NOT NULL
      GROUP BY station_id, obs_date, measure_type)
GROUP BY station_id, obs_date // 100
"""


def flag_summary(weather: DataFrame) -> DataFrame:
    """Per station: readings, readings that failed a quality check, and extremes with and without them.

    A reading failed a check when its quality flag is set. ``min_tmin`` and
    ``max_tmax`` use every reading; the ``_passed`` variants leave the
    failed ones out, so a change between them shows flagged values that
    would move the station's extremes.
    """
    failed = F.col("q_flag").isNotNull() & (F.trim(F.col("q_flag")) != "")
    tmin = F.when(F.col("measure_type") == "TMIN", F.col("temperature"))
    tmax = F.when(F.col("measure_type") == "TMAX", F.col("temperature"))
    return weather.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(failed, F.lit(1))).alias("n_failed"),
        F.min(tmin).alias("min_tmin"),
        F.min(F.when(~failed, tmin)).alias("min_tmin_passed"),
        F.max(tmax).alias("max_tmax"),
        F.max(F.when(~failed, tmax)).alias("max_tmax_passed"),
    )


FLAGGED_WEATHER_READINGS_SQL = """
SELECT station_id, count(*) AS n_readings,
       count(CASE WHEN q_flag IS NOT NULL AND trim(q_flag) <> '' THEN 1 END) AS n_failed,
       min(CASE WHEN measure_type = 'TMIN' THEN temperature END) AS min_tmin,
       min(CASE WHEN measure_type = 'TMIN' AND NOT (q_flag IS NOT NULL AND trim(q_flag) <> '')
                THEN temperature END) AS min_tmin_passed,
       max(CASE WHEN measure_type = 'TMAX' THEN temperature END) AS max_tmax,
       max(CASE WHEN measure_type = 'TMAX' AND NOT (q_flag IS NOT NULL AND trim(q_flag) <> '')
                THEN temperature END) AS max_tmax_passed
FROM weather_obs GROUP BY station_id
"""


def heat_waves(weather: DataFrame, hot: int = 300, least_days: int = 3) -> DataFrame:
    """Every longest run of at least ``least_days`` consecutive days on which a station reached ``hot``.

    A day counts by its highest TMAX reading, in tenths of a degree Celsius. A day is hot exactly if one of its
    readings is, so cooler readings are dropped at the scan. Dates must be real ones written yyyymmdd; others are
    left out. A run goes on across month and year ends, and a day without a reading ends it. Copies are folded
    into one row for each station and day before days are put in order.
    """
    days = (
        weather.filter((F.col("measure_type") == "TMAX") & (F.col("temperature") >= hot))
        .groupBy("station_id", "obs_date")
        .agg(F.max("temperature").alias("reading"))
    )
    written = F.when(F.col("obs_date").between(1000_01_01, 9999_12_31), F.col("obs_date").cast("string"))
    days = days.withColumn("day", F.try_to_timestamp(written, F.lit("yyyyMMdd")).cast("date")).filter("day is not null")
    # Days in a row keep the same distance to their number in the station's list of hot days.
    number = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    runs = days.withColumn("run", F.date_sub("day", number)).groupBy("station_id", "run")
    waves = runs.agg(
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.max("reading").alias("max_temperature"),
    )
    return waves.filter(F.col("n_days") >= least_days).drop("run")


STATION_HEAT_WAVES_SQL = """
WITH days AS (
  SELECT station_id, obs_date, CAST(try_strptime(CAST(obs_date AS VARCHAR), '%Y%m%d') AS DATE) AS day,
         max(temperature) AS reading
  FROM weather_obs
  WHERE measure_type = 'TMAX' AND regexp_full_match(CAST(obs_date AS VARCHAR), '[0-9]{8}')
  GROUP BY station_id, obs_date),
hot AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY station_id ORDER BY day) AS INTEGER) AS run
  FROM days WHERE reading >= 300 AND day IS NOT NULL)
SELECT station_id, min(obs_date) AS first_date, max(obs_date) AS last_date, CAST(count(*) AS INTEGER) AS n_days,
       max(reading) AS max_temperature
FROM hot GROUP BY station_id, run HAVING count(*) >= 3
"""
