"""Seasonal temperature forecasts: a yearly wave for every location, learned from sums.

A location's temperature is taken as a level plus a wave over the year.  Their three
coefficients follow from nine sums over its readings, which Spark adds up in one pass.  A
location with few readings leans on the wave of its latitude band, and a band on that of the
whole world, so there is a forecast for every place and day.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.session import ship_package

BAND = 15  # degrees of latitude
LEAN = 3.0  # readings that the wider area's wave counts as
SUMS = ["n", "s", "c", "ss", "sc", "cc", "t", "st", "ct"]
WAVE = ["level", "sine", "cosine"]


def _season(date: str = "date") -> tuple[Column, Column]:
    angle = F.dayofyear(date) * (2 * math.pi / 365.25)
    return F.sin(angle), F.cos(angle)


def _band(lat: str = "lat") -> Column:
    return F.greatest(F.least(F.floor(F.col(lat) / BAND), F.lit(90 // BAND - 1)), F.lit(-90 // BAND)).cast("int")


def fitted(sums: np.ndarray, wider: np.ndarray) -> np.ndarray:
    """One wave for each row of ``sums`` (in the order of ``SUMS``), drawn towards that of ``wider``."""
    n, s, c, ss, sc, cc, t, st, ct = sums.T
    left = np.stack([np.stack([n, s, c], -1), np.stack([s, ss, sc], -1), np.stack([c, sc, cc], -1)], 1)
    right = np.stack([t, st, ct], -1) + LEAN * wider
    return np.linalg.solve(left + LEAN * np.eye(3), right[..., None])[..., 0]


def forecast(readings: DataFrame, days: DataFrame) -> DataFrame:
    """``days`` (date, lat, lon and more) plus ``predicted``, from ``readings`` (date, lat, lon, temperature).

    Without any reading all forecasts are null.  At most one row for each latitude band reaches Spark's driver.
    """
    ship_package(readings.sparkSession)
    s, c = _season()
    terms = dict(zip(SUMS, [F.lit(1.0), s, c, s * s, s * c, c * c, *[F.col("temperature") * x for x in (F.lit(1.0), s, c)]]))
    places = readings.groupBy("lat", "lon").agg(*[F.sum(x).alias(name) for name, x in terms.items()])
    bands = places.groupBy(_band().alias("band")).agg(*[F.sum(name).alias(name) for name in SUMS]).toPandas()
    if bands.empty:
        return days.withColumn("predicted", F.lit(None).cast("double"))
    total = bands[SUMS].to_numpy(float).sum(axis=0, keepdims=True)
    world = fitted(total, np.array([[total[0, 6] / total[0, 0], 0.0, 0.0]]))
    waves = dict(zip(bands["band"], fitted(bands[SUMS].to_numpy(float), world)))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            wider = np.array([waves.get(b, world[0]) for b in pdf["band"]]).reshape(-1, 3)
            found = pd.DataFrame(fitted(pdf[SUMS].to_numpy(float), wider), columns=WAVE)
            yield pd.concat([pdf[["lat", "lon"]].reset_index(drop=True), found], axis=1)

    asked = days.select("lat", "lon").distinct().join(places, ["lat", "lon"], "left").fillna(0.0, SUMS)
    known = asked.withColumn("band", _band()).mapInPandas(solve, "lat double, lon double, level double, sine double, cosine double")
    predicted = F.col("level") + F.col("sine") * s + F.col("cosine") * c
    return days.join(known, ["lat", "lon"]).withColumn("predicted", predicted).drop(*WAVE)
