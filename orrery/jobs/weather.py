"""Weather jobs on stations and readings: loading, location join, yearly averages,
data quality, key set operations, coldest readings and station cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.session import new_run_dir
from orrery.sources.csv_files import PATH, READABLE, REJECTED, read_typed_csv, year_in_name
from orrery.sources.sinks import write_quarantine, write_table
from orrery.sources.tables import SCHEMAS, read_table
from orrery.sources.weather import (KEY, key_match, locate_readings, located_stations, location_averages,
                                    split_readings)
from orrery.functions.geo import is_valid_date
from orrery.plans.nearest import nearest_stations
from orrery.plans.seasons import forecast


def _stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stations")


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def located(spark: SparkSession, folder: str) -> DataFrame:
    return locate_readings(_readings(spark, folder), _stations(spark, folder))


def yearly_averages(spark: SparkSession, folder: str) -> DataFrame:
    """``(year, lat, lon, temperature, readings)``: the observations maps interpolate from."""
    return location_averages(located(spark, folder))


def import_weather_csv(spark: SparkSession, stations: str, readings: str, out_dir: str,
                       line_end: str | None = None) -> DataFrame:
    """Load headerless CSV files into the ``stations`` and ``readings`` tables in ``out_dir``; returns the readings.

    Station files hold stn, wban, lat and lon; reading files hold stn, wban, month, day and temp_f, and their year stands
    only in the name of the file or its folder.  Only stations with both coordinates are kept.  Records that do not fit,
    and readings from files without a year in their name, go to ``out_dir``/rejected with a reason.  The other jobs on
    weather and maps then run on ``out_dir``.
    """
    kind = SCHEMAS["readings"]
    places, bad_places = read_typed_csv(spark, stations, SCHEMAS["stations"], line_end)
    rows, bad_rows = read_typed_csv(spark, readings, type(kind)([f for f in kind if f.name != "year"]), line_end)
    rows = rows.withColumn("year", year_in_name(PATH))
    undated = rows.where("year IS NULL").select(
        F.lit(None).cast("string").alias(REJECTED), F.to_json(F.struct(*[c for c in kind.names if c != "year"])).alias(READABLE),
        PATH, F.lit("no year in the file's name").alias("reason"))
    unfit = bad_places.unionByName(bad_rows).withColumn("reason", F.lit("fields do not fit the columns"))
    write_quarantine(unfit.unionByName(undated), f"{out_dir}/rejected")
    write_table(located_stations(places), f"{out_dir}/stations.parquet")
    return write_table(rows.where("year IS NOT NULL").select(*kind.names), f"{out_dir}/readings.parquet")


def station_load(spark: SparkSession, folder: str) -> DataFrame:
    return located_stations(_stations(spark, folder))


def located_readings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Located readings in Celsius, written partitioned by year; impossible dates quarantined."""
    out = out_dir or new_run_dir(spark, "located_readings")
    _, bad = split_readings(_readings(spark, folder))
    write_quarantine(bad, f"{out}/rejected_readings")
    written = write_table(located(spark, folder), f"{out}/located", partition_by=["year"])
    return written.select("stn", "wban", "date", "lat", "lon", "temperature")


def location_yearly_averages(spark: SparkSession, folder: str) -> DataFrame:
    return yearly_averages(spark, folder).select("year", "lat", "lon", "temperature", "readings")


def temperature_forecast(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The last year's daily temperatures per location as the years before predict them, beside what was measured."""
    out = out_dir or new_run_dir(spark, "temperature_forecast")
    rows = write_table(located(spark, folder).select("year", "date", "lat", "lon", "temperature"), f"{out}/located",
                       partition_by=["year"])
    last = rows.agg(F.max("year")).first()[0] or 0
    days = rows.where(F.col("year") == last).groupBy("date", "lat", "lon").agg(F.avg("temperature").alias("observed"))
    return forecast(rows.where(F.col("year") < last), days).select("date", "lat", "lon", "observed", "predicted")


def warming_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per location with averages in two years or more: the slope of its least-squares line, in degrees per decade."""
    trends = yearly_averages(spark, folder).groupBy("lat", "lon").agg(
        F.count(F.lit(1)).cast("int").alias("years"), (F.regr_slope("temperature", "year") * 10).alias("trend"))
    return trends.where("years >= 2")


def station_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and year: days with a valid located reading, and the most consecutive days without one.

    A station's year holds at most 366 different days, so they are gathered as a set while aggregating.
    """
    stations = located_stations(_stations(spark, folder)).dropDuplicates(KEY)
    seen = locate_readings(_readings(spark, folder), stations).groupBy("stn", "wban", "year").agg(
        F.sort_array(F.collect_set(F.dayofyear("date"))).alias("_days"))
    after = F.dayofyear(F.make_date("year", F.lit(12), F.lit(31))) + 1
    gaps = F.zip_with(F.concat("_days", F.array(after)), F.concat(F.array(F.lit(0)), "_days"), lambda b, a: b - a - 1)
    return seen.select("stn", "wban", "year", F.size("_days").alias("days"), F.array_max(gaps).alias("longest_gap"))


def station_reading_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per (stn, wban, year): rows, bad dates, missing temperatures, repeated rows, located flag.

    Rows are first counted per distinct row (all six columns), which both finds
    repeats and pre-aggregates a hot station before the per-key shuffle.
    """
    r = _readings(spark, folder)
    per_row = r.groupBy("stn", "wban", "month", "day", "temp_f", "year").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy("stn", "wban", "year").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(~is_valid_date("year", "month", "day"), F.col("n")).otherwise(0)).alias("bad_dates"),
        F.sum(F.when(F.col("temp_f").isNull(), F.col("n")).otherwise(0)).alias("missing_temp"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated"))
    keys = located_stations(_stations(spark, folder)).select(*KEY).distinct().withColumn("_hit", F.lit(True))
    q = per_key.alias("q")
    k = keys.alias("k")
    return q.join(k, key_match(q, k), "left").select(
        "q.stn", "q.wban", "q.year",
        F.col("rows").cast("long").alias("rows"), F.col("bad_dates").cast("long").alias("bad_dates"),
        F.col("missing_temp").cast("long").alias("missing_temp"), F.col("repeated").cast("long").alias("repeated"),
        F.coalesce(F.col("_hit"), F.lit(False)).alias("located"))


def _station_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _stations(spark, folder).select(*KEY)


def _reading_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _readings(spark, folder).select(*KEY)


def station_keys_both(spark: SparkSession, folder: str) -> DataFrame:
    """Keys in both tables; set operations compare nulls as equal values."""
    return _station_keys(spark, folder).intersect(_reading_keys(spark, folder))


def station_keys_all(spark: SparkSession, folder: str) -> DataFrame:
    return _station_keys(spark, folder).union(_reading_keys(spark, folder)).distinct()


def readings_without_station(spark: SparkSession, folder: str) -> DataFrame:
    """Reading keys with no station row (null-safe), with their reading counts."""
    counts = _readings(spark, folder).groupBy(*KEY).agg(F.count(F.lit(1)).alias("readings")).alias("c")
    keys = _station_keys(spark, folder).distinct().alias("s")
    return counts.join(keys, key_match(counts, keys), "left_anti").select("stn", "wban", "readings")


def coldest_readings(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` coldest located readings per year, duplicates kept, ranked.

    A row-number filter lets Spark keep only the first ``k`` rows per year in
    each task before the shuffle, so a year's full data never meets in one task.
    """
    order = [F.col("temperature").asc(), F.col("stn").asc_nulls_first(), F.col("wban").asc_nulls_first(),
             F.col("date").asc(), F.col("lat").asc(), F.col("lon").asc()]
    w = Window.partitionBy("year").orderBy(*order)
    return (located(spark, folder).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("year", F.col("rank").cast("int").alias("rank"), "stn", "wban", "date", "lat", "lon",
                    "temperature"))


def station_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct one-degree cells holding a located station, with station rows per cell."""
    return (station_load(spark, folder)
            .groupBy(F.floor("lat").cast("int").alias("cell_lat"), F.floor("lon").cast("int").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("stations")))


# Equivalent SQL for DuckDB over views named stations and readings.
_VALID_DATE_SQL = """month BETWEEN 1 AND 12 AND day >= 1 AND day <= CASE
    WHEN month = 2 THEN CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 29 ELSE 28 END
    WHEN month IN (4, 6, 9, 11) THEN 30 ELSE 31 END"""

LOCATED_READINGS_CTE = f"""
WITH located AS (
    SELECT r.stn, r.wban, r.year, make_date(r.year, r.month, r.day) AS date, s.lat, s.lon,
           (r.temp_f - 32) * 5 / 9 AS temperature
    FROM readings r JOIN stations s
      ON r.stn IS NOT DISTINCT FROM s.stn AND r.wban IS NOT DISTINCT FROM s.wban
    WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL AND r.temp_f IS NOT NULL
      AND coalesce({_VALID_DATE_SQL}, false)
)"""

STATION_LOAD_SQL = "SELECT stn, wban, lat, lon FROM stations WHERE lat IS NOT NULL AND lon IS NOT NULL"

LOCATED_READINGS_SQL = LOCATED_READINGS_CTE + "\nSELECT stn, wban, date, lat, lon, temperature FROM located"

LOCATION_YEARLY_AVERAGES_SQL = LOCATED_READINGS_CTE + """
SELECT year, lat, lon, avg(temperature) AS temperature, count(*)::BIGINT AS readings
FROM located GROUP BY year, lat, lon"""

WARMING_TRENDS_SQL = f"""
SELECT lat, lon, count(*)::INTEGER AS years, regr_slope(temperature, year) * 10 AS trend
FROM ({LOCATION_YEARLY_AVERAGES_SQL}) GROUP BY lat, lon HAVING count(*) >= 2"""

STATION_YEAR_COVERAGE_SQL = LOCATED_READINGS_CTE + """, days AS (
    SELECT DISTINCT stn, wban, year, date FROM located
), gaps AS (
    SELECT *, date - lag(date, 1, make_date(year - 1, 12, 31)) OVER w - 1 AS before,
           lead(date, 1, make_date(year + 1, 1, 1)) OVER w - date - 1 AS behind
    FROM days WINDOW w AS (PARTITION BY stn, wban, year ORDER BY date)
)
SELECT stn, wban, year, count(*)::INTEGER AS days, max(greatest(before, behind))::INTEGER AS longest_gap
FROM gaps GROUP BY stn, wban, year"""

STATION_READING_QUALITY_SQL = f"""
WITH keys AS (SELECT DISTINCT stn, wban FROM stations WHERE lat IS NOT NULL AND lon IS NOT NULL),
per_key AS (
    SELECT stn, wban, year, count(*) AS rows,
           count(*) FILTER (WHERE NOT coalesce({_VALID_DATE_SQL}, false)) AS bad_dates,
           count(*) FILTER (WHERE temp_f IS NULL) AS missing_temp
    FROM readings GROUP BY stn, wban, year
),
distinct_rows AS (
    SELECT stn, wban, year, count(*) AS n FROM (SELECT DISTINCT stn, wban, month, day, temp_f, year FROM readings)
    GROUP BY stn, wban, year
)
SELECT p.stn, p.wban, p.year, p.rows::BIGINT AS rows, p.bad_dates::BIGINT AS bad_dates,
       p.missing_temp::BIGINT AS missing_temp, (p.rows - d.n)::BIGINT AS repeated,
       EXISTS (SELECT 1 FROM keys k WHERE k.stn IS NOT DISTINCT FROM p.stn AND k.wban IS NOT DISTINCT FROM p.wban) AS located
FROM per_key p JOIN distinct_rows d
  ON p.stn IS NOT DISTINCT FROM d.stn AND p.wban IS NOT DISTINCT FROM d.wban AND p.year = d.year"""

STATION_KEYS_BOTH_SQL = "SELECT stn, wban FROM stations INTERSECT SELECT stn, wban FROM readings"

STATION_KEYS_ALL_SQL = "SELECT stn, wban FROM stations UNION SELECT stn, wban FROM readings"

READINGS_WITHOUT_STATION_SQL = """
SELECT r.stn, r.wban, count(*)::BIGINT AS readings FROM readings r
WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.stn IS NOT DISTINCT FROM r.stn AND s.wban IS NOT DISTINCT FROM r.wban)
GROUP BY r.stn, r.wban"""

COLDEST_READINGS_SQL = LOCATED_READINGS_CTE + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY temperature, stn NULLS FIRST, wban NULLS FIRST,
                                 date, lat, lon) AS rank
    FROM located
)
SELECT year, rank::INTEGER AS rank, stn, wban, date, lat, lon, temperature FROM ranked WHERE rank <= 10"""

STATION_CELLS_SQL = """
SELECT floor(lat)::INTEGER AS cell_lat, floor(lon)::INTEGER AS cell_lon, count(*)::BIGINT AS stations
FROM stations WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2"""


def station_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """For every located station, its nearest station with another key, by great-circle km."""
    return nearest_stations(station_load(spark, folder))


STATION_NEAREST_SQL = """
WITH s AS (SELECT DISTINCT stn, wban, lat, lon FROM stations WHERE lat IS NOT NULL AND lon IS NOT NULL),
pairs AS (
    SELECT a.stn, a.wban, a.lat, a.lon, b.stn AS nearest_stn, b.wban AS nearest_wban, b.lat AS blat, b.lon AS blon,
           6371 * CASE WHEN a.lat = b.lat AND a.lon = b.lon THEN 0
                       WHEN a.lat = -b.lat AND abs(a.lon - b.lon) = 180 THEN pi()
                       ELSE acos(greatest(-1, least(1, sin(radians(a.lat)) * sin(radians(b.lat))
                            + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lon) - radians(b.lon)))))
                  END AS distance_km
    FROM s a JOIN s b ON NOT (a.stn IS NOT DISTINCT FROM b.stn AND a.wban IS NOT DISTINCT FROM b.wban)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY stn, wban, lat, lon
        ORDER BY distance_km, blat, blon, nearest_stn NULLS FIRST, nearest_wban NULLS FIRST) AS r
    FROM pairs
)
SELECT stn, wban, lat, lon, nearest_stn, nearest_wban, distance_km FROM ranked WHERE r = 1"""
