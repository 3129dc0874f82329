"""Colour expressions: piecewise-linear colour scales and packed 32-bit pixels.

The scale exists twice, as a Spark column expression and as a NumPy function
used inside map-tile tasks; both round half up with ``floor(v + 0.5)``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Stop = tuple[float, tuple[int, int, int]]

# Temperature colour scale in degrees Celsius: (value, (red, green, blue)).
TEMPERATURE_SCALE: list[Stop] = [
    (60, (255, 255, 255)), (32, (255, 0, 0)), (12, (255, 255, 0)), (0, (0, 255, 255)),
    (-15, (0, 0, 255)), (-27, (255, 0, 255)), (-50, (33, 0, 107)), (-60, (0, 0, 0)),
]

# Temperature deviation colour scale in degrees Celsius: (value, (red, green, blue)).
DEVIATION_SCALE: list[Stop] = [
    (7, (0, 0, 0)), (4, (255, 0, 0)), (2, (255, 255, 0)), (0, (255, 255, 255)),
    (-2, (0, 255, 255)), (-7, (0, 0, 255)),
]


def _sorted(stops: Sequence[Stop]) -> list[Stop]:
    return sorted(stops, key=lambda s: s[0])


def scale_channel(value, stops: Sequence[Stop], channel: int) -> Column:
    """One channel (0 red, 1 green, 2 blue) of ``value`` on the colour scale."""
    v = F.col(value) if isinstance(value, str) else value
    s = _sorted(stops)
    expr = F.when(v.isNull(), F.lit(None)).when(v <= s[0][0], F.lit(s[0][1][channel]))
    for (v0, c0), (v1, c1) in zip(s, s[1:]):
        a, b = c0[channel], c1[channel]
        mixed = F.floor(F.lit(float(a)) + F.lit(float(b - a)) * (v - v0) / F.lit(float(v1 - v0)) + 0.5)
        expr = expr.when(v <= v1, mixed)
    return expr.otherwise(F.lit(s[-1][1][channel])).cast("int")


def scale_colors(value, stops: Sequence[Stop]) -> list[Column]:
    """``red``, ``green`` and ``blue`` columns for ``value`` on the scale."""
    return [scale_channel(value, stops, i).alias(name) for i, name in enumerate(("red", "green", "blue"))]


def scale_colors_np(values: np.ndarray, stops: Sequence[Stop]) -> np.ndarray:
    """The same scale over a NumPy array: an ``(n, 3)`` array of channel values."""
    s = _sorted(stops)
    xs = np.array([p[0] for p in s], dtype=np.float64)
    out = np.empty((len(values), 3), dtype=np.int64)
    idx = np.clip(np.searchsorted(xs, values, side="left"), 1, len(xs) - 1)
    v0, v1 = xs[idx - 1], xs[idx]
    for ch in range(3):
        cs = np.array([p[1][ch] for p in s], dtype=np.float64)
        c0, c1 = cs[idx - 1], cs[idx]
        mixed = np.floor(c0 + (c1 - c0) * (values - v0) / (v1 - v0) + 0.5)
        mixed = np.where(values <= xs[0], cs[0], mixed)
        mixed = np.where(values >= xs[-1], cs[-1], mixed)
        out[:, ch] = mixed
    return out


def unpack_channel(packed, shift: int) -> Column:
    """8-bit channel at ``shift`` of a packed 32-bit pixel read as unsigned."""
    p = F.col(packed) if isinstance(packed, str) else packed
    return F.shiftrightunsigned(p.cast("int"), shift).bitwiseAND(255).cast("int")


def pack_rgba(red, green, blue, alpha) -> Column:
    """Pack four 8-bit channels into one 32-bit int: red in bits 24-31, alpha in 0-7."""
    c = [F.col(x) if isinstance(x, str) else x for x in (red, green, blue, alpha)]
    packed = (F.shiftleft(c[0].cast("long"), 24) + F.shiftleft(c[1].cast("long"), 16)
              + F.shiftleft(c[2].cast("long"), 8) + c[3].cast("long"))
    return F.when(packed >= 2 ** 31, packed - 2 ** 32).otherwise(packed).cast("int")
