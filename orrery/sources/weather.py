"""Weather stations and daily readings: loading, date checks and the null-safe location join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.functions.geo import checked_date, is_valid_date, to_celsius

KEY = ["stn", "wban"]


def located_stations(stations: DataFrame) -> DataFrame:
    """Stations with both coordinates; ids stay strings as stored, repeats stay."""
    return stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("stn", "wban", "lat", "lon")


def key_match(left: DataFrame, right: DataFrame):
    """Join condition on both station ids, each compared null-safely."""
    return (left["stn"].eqNullSafe(right["stn"])) & (left["wban"].eqNullSafe(right["wban"]))


def split_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readings with a real calendar date (plus ``date``) and the rejected rest with a reason."""
    valid = is_valid_date("year", "month", "day")
    good = readings.where(valid).withColumn("date", checked_date("year", "month", "day"))
    bad = readings.where(~valid).withColumn(
        "reason", F.when(F.col("month").isNull() | F.col("day").isNull(), F.lit("missing month or day"))
                   .otherwise(F.lit("no such date")))
    return good, bad


def locate_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings with valid dates and temperatures joined to located stations on both ids.

    Columns: stn, wban, year, date, lat, lon, temperature (Celsius).  Every
    matching (station, reading) pair counts, so repeated rows multiply.  The
    station list is a dimension table: Spark broadcasts it when its measured
    size is under the broadcast threshold and shuffles both sides otherwise.
    """
    good, _ = split_readings(readings)
    r = good.where(F.col("temp_f").isNotNull()).alias("r")
    s = located_stations(stations).alias("s")
    return r.join(s, key_match(r, s)).select(
        F.col("r.stn").alias("stn"), F.col("r.wban").alias("wban"), F.col("r.year").alias("year"),
        F.col("r.date").alias("date"), F.col("s.lat").alias("lat"), F.col("s.lon").alias("lon"),
        to_celsius(F.col("r.temp_f")).alias("temperature"))


def location_averages(located: DataFrame) -> DataFrame:
    """Mean temperature and reading count per year and exact (lat, lon)."""
    return located.groupBy("year", "lat", "lon").agg(
        F.avg("temperature").alias("temperature"), F.count(F.lit(1)).alias("readings"))
