"""Map jobs: yearly interpolated grids, climate normals, anomalies, world images,
web-map tile pyramids, grid residuals at stations, and the tile catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions.color import DEVIATION_SCALE, TEMPERATURE_SCALE, scale_colors
from orrery.jobs.weather import LOCATED_READINGS_CTE as _LOCATED, yearly_averages
from orrery.plans.interpolation import interpolate_points, sample_at_points, world_grid
from orrery.plans.tiles import dense_grids, interpolated_tiles, read_tile_pngs, sampled_tiles, tiles_per_year
from orrery.session import new_folder, new_run_dir
from orrery.sources.sinks import write_table

NORMAL_YEARS = (2005, 2009)
ANOMALY_YEARS = (2010, 2014)
COMPARED_YEARS = (NORMAL_YEARS[0], ANOMALY_YEARS[1])
TILE_ALPHA = 127


def _observations(spark: SparkSession, folder: str) -> DataFrame:
    return yearly_averages(spark, folder).select("year", "lat", "lon", "temperature")


def grids(spark: SparkSession, folder: str, years: tuple[int, int] | None = None) -> DataFrame:
    """Yearly grids; with ``years`` (first, last) only those years are read and interpolated."""
    observations = _observations(spark, folder)
    return world_grid(observations.where(F.col("year").between(*years)) if years else observations)


def temperature_grid(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Yearly whole-degree grids by inverse-distance weighting, written partitioned by year."""
    out = out_dir or new_run_dir(spark, "temperature_grid")
    written = write_table(grids(spark, folder), f"{out}/grid", partition_by=["year"])
    return written.select("year", "lat", "lon", "temperature")


def normals_of(grid: DataFrame) -> DataFrame:
    lo, hi = NORMAL_YEARS
    return (grid.where(F.col("year").between(lo, hi)).groupBy("lat", "lon")
            .agg(F.avg("temperature").alias("temperature")))


def anomalies_of(grid: DataFrame) -> DataFrame:
    lo, hi = ANOMALY_YEARS
    normals = normals_of(grid).withColumnRenamed("temperature", "_normal")
    return (grid.where(F.col("year").between(lo, hi)).join(normals, ["lat", "lon"])
            .select("year", "lat", "lon", (F.col("temperature") - F.col("_normal")).alias("deviation")))


def climate_normals(spark: SparkSession, folder: str) -> DataFrame:
    return normals_of(grids(spark, folder, NORMAL_YEARS)).select("lat", "lon", "temperature")


def temperature_anomalies(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per year 2010-2014 and cell: temperature minus the 2005-2009 normal, written by year."""
    out = out_dir or new_run_dir(spark, "temperature_anomalies")
    grid = write_table(grids(spark, folder, COMPARED_YEARS), f"{out}/grid")
    written = write_table(anomalies_of(grid), f"{out}/anomalies", partition_by=["year"])
    return written.select("year", "lat", "lon", "deviation")


def world_temperature_image(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's grid as a 360 x 180 image coloured with the temperature scale."""
    g = grids(spark, folder)
    return g.select("year", (F.col("lon") + 180).cast("int").alias("x"), (F.lit(90) - F.col("lat")).cast("int").alias("y"),
                    *scale_colors("temperature", TEMPERATURE_SCALE), F.lit(255).alias("alpha"))


def _written_tiles(spark: SparkSession, files: DataFrame, out: str, layer: str) -> DataFrame:
    """Write the tiles and return their pixels; tiles that earlier runs left for other years do not count."""
    years = write_table(files, new_folder(f"{out}/files")).select("year").distinct().collect()
    return read_tile_pngs(spark, out, layer, sorted(r["year"] for r in years))


def temperature_tiles(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """End to end: readings to a zoom 0-3 pyramid of coloured 256-pixel tiles per year, as PNGs.

    A rerun into the same folder replaces the tiles.
    """
    out = out_dir or new_run_dir(spark, "temperature_tiles")
    observations = write_table(_observations(spark, folder), new_folder(f"{out}/observations"))
    files = interpolated_tiles(observations, TEMPERATURE_SCALE, TILE_ALPHA, out, "temperatures")
    return _written_tiles(spark, files, out, "temperatures")


def anomaly_tiles(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Anomaly grids of 2010-2014 rendered as zoom 0-3 tiles by bilinear sampling, as PNGs."""
    out = out_dir or new_run_dir(spark, "anomaly_tiles")
    grid = write_table(grids(spark, folder, COMPARED_YEARS), new_folder(f"{out}/grid"))
    anomalies = write_table(anomalies_of(grid), new_folder(f"{out}/anomalies"))
    files = sampled_tiles(dense_grids(anomalies, "deviation"), DEVIATION_SCALE, TILE_ALPHA, out, "deviations")
    return _written_tiles(spark, files, out, "deviations")


def grid_at_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Each yearly location average against the year's grid sampled bilinearly there."""
    obs = _observations(spark, folder)
    points = obs.select("year", "lat", "lon", F.col("temperature").alias("observed"))
    sampled = sample_at_points(obs, points, "cell_temperature")
    return sampled.select("year", "lat", "lon", "observed", "sampled",
                          (F.col("observed") - F.col("sampled")).alias("residual"))


def interpolation_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Each yearly location average against what all other locations of the year predict for its place."""
    out = new_run_dir(spark, "interpolation_errors")
    obs = write_table(_observations(spark, folder), f"{out}/observations")
    obs = obs.where((F.abs("lat") < float("inf")) & (F.abs("lon") < float("inf")))  # NaN is larger than infinity
    keys = {"at_lat": "lat", "at_lon": "lon", "observed": "temperature"}
    targets = obs.select("year", "lat", "lon", *[F.col(c).alias(k) for k, c in keys.items()])
    found = interpolate_points(obs, targets, list(keys), "at_lat double, at_lon double, observed double", apart=True)
    return found.select("year", F.col("at_lat").alias("lat"), F.col("at_lon").alias("lon"), "observed",
                        F.col("temperature").alias("predicted"), (F.col("observed") - F.col("temperature")).alias("error"))


def tile_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every tile to publish per layer and year, with its file path and caption."""
    years = _observations(spark, folder).select("year").distinct().persist()
    lo, hi = NORMAL_YEARS
    has_normals = years.where(F.col("year").between(lo, hi)).limit(1).count() > 0
    a_lo, a_hi = ANOMALY_YEARS
    deviation_years = years.where(F.col("year").between(a_lo, a_hi) & F.lit(has_normals))
    layers = (years.select(F.lit("temperatures").alias("layer"), "year")
              .unionByName(deviation_years.select(F.lit("deviations").alias("layer"), "year")))
    tiles = tiles_per_year(layers.select("year").distinct()).join(layers, "year")
    return tiles.select(
        "layer", "year", "zoom", "tile_x", "tile_y",
        F.format_string("generated/%s/%d/%d/%d/%d.png", "layer", "year", "zoom", "tile_x", "tile_y").alias("path"),
        F.format_string("%s (%d)", F.initcap("layer"), "year").alias("caption"))


# Equivalent SQL for DuckDB over views named stations and readings, using the law of
# cosines exactly as stated (the Spark plan uses the equivalent dot-product form).
def _scale_sql(value: str, stops, channel: int) -> str:
    s = sorted(stops, key=lambda x: x[0])
    parts = [f"WHEN {value} <= {s[0][0]} THEN {s[0][1][channel]}"]
    for (v0, c0), (v1, c1) in zip(s, s[1:]):
        a, b = c0[channel], c1[channel]
        parts.append(f"WHEN {value} <= {v1} THEN floor({a} + ({b} - {a}) * ({value} - ({v0})) / ({v1} - ({v0})) + 0.5)")
    return "(CASE " + " ".join(parts) + f" ELSE {s[-1][1][channel]} END)::INTEGER"



GRID_CTE = _LOCATED + """,
obs AS (SELECT year, lat, lon, avg(temperature) AS t FROM located GROUP BY year, lat, lon),
cells AS (SELECT a.la::INTEGER AS lat, b.lo::INTEGER AS lon FROM range(-89, 91) a(la), range(-180, 180) b(lo)),
pairs AS (
    SELECT o.year, c.lat, c.lon, o.lat AS olat, o.lon AS olon, o.t,
           6371 * CASE WHEN c.lat = o.lat AND c.lon = o.lon THEN 0
                       WHEN c.lat = -o.lat AND abs(c.lon - o.lon) = 180 THEN pi()
                       ELSE acos(greatest(-1, least(1, sin(radians(c.lat)) * sin(radians(o.lat))
                            + cos(radians(c.lat)) * cos(radians(o.lat)) * cos(radians(c.lon) - radians(o.lon)))))
                  END AS d
    FROM cells c JOIN obs o ON true
),
grid AS (
    SELECT year, lat, lon,
           CASE WHEN min(d) < 1 THEN arg_min(t, [d, olat, olon]) ELSE sum(t / d) / sum(1 / d) END AS temperature
    FROM pairs GROUP BY year, lat, lon
)"""

TEMPERATURE_GRID_SQL = GRID_CTE + "\nSELECT year, lat, lon, temperature FROM grid"

CLIMATE_NORMALS_SQL = GRID_CTE + """
SELECT lat, lon, avg(temperature) AS temperature FROM grid WHERE year BETWEEN 2005 AND 2009 GROUP BY lat, lon"""

TEMPERATURE_ANOMALIES_SQL = GRID_CTE + """,
normals AS (SELECT lat, lon, avg(temperature) AS n FROM grid WHERE year BETWEEN 2005 AND 2009 GROUP BY lat, lon)
SELECT g.year, g.lat, g.lon, g.temperature - n.n AS deviation
FROM grid g JOIN normals n USING (lat, lon) WHERE g.year BETWEEN 2010 AND 2014"""

WORLD_TEMPERATURE_IMAGE_SQL = GRID_CTE + f"""
SELECT year, (lon + 180)::INTEGER AS x, (90 - lat)::INTEGER AS y,
       {_scale_sql("temperature", TEMPERATURE_SCALE, 0)} AS red,
       {_scale_sql("temperature", TEMPERATURE_SCALE, 1)} AS green,
       {_scale_sql("temperature", TEMPERATURE_SCALE, 2)} AS blue,
       255 AS alpha
FROM grid"""

GRID_AT_STATIONS_SQL = GRID_CTE + """,
corners AS (
    SELECT o.year, o.lat, o.lon, o.t, o.lon - floor(o.lon) AS fx, o.lat - floor(o.lat) AS fy,
           least(greatest(floor(o.lat), -89), 90)::INTEGER AS y0, least(greatest(ceil(o.lat), -89), 90)::INTEGER AS y1,
           (((floor(o.lon)::INTEGER + 180) % 360 + 360) % 360 - 180) AS x0,
           (((ceil(o.lon)::INTEGER + 180) % 360 + 360) % 360 - 180) AS x1
    FROM obs o
), sampled AS (
    SELECT c.*, g00.temperature AS g00, g01.temperature AS g01, g10.temperature AS g10, g11.temperature AS g11
    FROM corners c
    JOIN grid g00 ON g00.year = c.year AND g00.lat = c.y0 AND g00.lon = c.x0
    JOIN grid g01 ON g01.year = c.year AND g01.lat = c.y0 AND g01.lon = c.x1
    JOIN grid g10 ON g10.year = c.year AND g10.lat = c.y1 AND g10.lon = c.x0
    JOIN grid g11 ON g11.year = c.year AND g11.lat = c.y1 AND g11.lon = c.x1
)
SELECT year, lat, lon, t AS observed,
       (g00 + fx * (g01 - g00)) + fy * ((g10 + fx * (g11 - g10)) - (g00 + fx * (g01 - g00))) AS sampled,
       t - ((g00 + fx * (g01 - g00)) + fy * ((g10 + fx * (g11 - g10)) - (g00 + fx * (g01 - g00)))) AS residual
FROM sampled"""

TILE_CATALOG_SQL = _LOCATED + """,
years AS (SELECT DISTINCT year FROM located),
layers AS (
    SELECT 'temperatures' AS layer, year FROM years
    UNION ALL
    SELECT 'deviations', year FROM years
    WHERE year BETWEEN 2010 AND 2014 AND EXISTS (SELECT 1 FROM years WHERE year BETWEEN 2005 AND 2009)
), zooms AS (SELECT range::INTEGER AS zoom FROM range(4)),
tiles AS (
    SELECT l.layer, l.year, z.zoom, x.range::INTEGER AS tile_x, y.range::INTEGER AS tile_y
    FROM layers l, zooms z, range(16) x, range(16) y
    WHERE x.range < pow(2, z.zoom) AND y.range < pow(2, z.zoom)
)
SELECT layer, year, zoom, tile_x, tile_y,
       'generated/' || layer || '/' || year || '/' || zoom || '/' || tile_x || '/' || tile_y || '.png' AS path,
       upper(substr(layer, 1, 1)) || substr(layer, 2) || ' (' || year || ')' AS caption
FROM tiles"""
