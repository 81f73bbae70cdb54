"""Precipitation display colours as Column expressions, and of whole pictures as arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Precipitation colour ramp: (mm, r, g, b, a) stops, interpolated linearly between neighbours.
RAMP_STOPS = [
    (0.0, 150, 150, 150, 0.0),
    (0.01, 180, 180, 180, 0.8),
    (0.8, 255, 255, 255, 1.0),
    (2.0, 100, 150, 255, 0.7),
    (25.0, 0, 200, 0, 0.7),
    (50.8, 255, 255, 0, 0.7),
    (76.2, 255, 128, 0, 0.7),
    (101.6, 255, 0, 0, 0.7),
    (152.4, 255, 0, 255, 0.7),
    (203.2, 128, 0, 128, 0.7),
    (254.0, 255, 255, 255, 0.5),
]

# Precipitation classes: (upper bound, exclusive, or None for the last; name, r, g, b, alpha base,
# alpha gain per mm). Values at or below 0.05 mm have no class.
NO_RAIN_MAX = 0.05
PRECIP_CLASSES = [
    (2.0, "light", 0, 255, 255, 0.4, 0.25),
    (10.0, "moderate", 0, 150, 255, 0.6, 0.05),
    (25.0, "heavy", 0, 0, 255, 0.8, 0.0),
    (50.0, "intense", 150, 0, 200, 0.9, 0.0),
    (None, "extreme", 255, 0, 0, 0.9, 0.0),
]

EDGE_LO = 0.05
EDGE_HI = 0.5


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def precip_class(v) -> Column:
    """Struct(class, r, g, b, alpha) of a precipitation value; all NULL at or below 0.05 or NULL."""
    x = _col(v).cast("double")
    expr = None
    for upper, name, r, g, b, base, gain in PRECIP_CLASSES:
        alpha = F.least(F.lit(base) + x * F.lit(gain), F.lit(1.0)) if gain else F.lit(base)
        val = F.struct(F.lit(name).alias("class"), F.lit(r).alias("r"), F.lit(g).alias("g"),
                       F.lit(b).alias("b"), alpha.alias("alpha"))
        cond = x < upper if upper is not None else F.lit(True)
        expr = (F.when(x.isNull() | (x <= NO_RAIN_MAX), F.lit(None)) if expr is None else expr).when(cond, val)
    return expr


def _ramp_channel(x: Column, k: int) -> Column:
    expr = F.when(x <= F.lit(RAMP_STOPS[0][0]), F.lit(float(RAMP_STOPS[0][k])))
    for (v0, *c0), (v1, *c1) in zip(RAMP_STOPS, RAMP_STOPS[1:]):
        a, b = float(c0[k - 1]), float(c1[k - 1])
        t = (x - F.lit(v0)) / F.lit(v1 - v0)
        expr = expr.when(x <= F.lit(v1), F.lit(a) + (F.lit(b) - F.lit(a)) * t)
    return expr.otherwise(F.lit(float(RAMP_STOPS[-1][k])))


def color_ramp(v) -> Column:
    """Struct(r, g, b, a) in double, linear between the ramp stops, value clamped to [0, 254]."""
    x = F.least(F.greatest(_col(v).cast("double"), F.lit(RAMP_STOPS[0][0])), F.lit(RAMP_STOPS[-1][0]))
    return F.struct(*[_ramp_channel(x, k).alias(n) for k, n in zip((1, 2, 3, 4), "rgba")])


def edge_alpha(v, lo: float = EDGE_LO, hi: float = EDGE_HI) -> Column:
    """Smoothstep t^2 (3 - 2t) of the value's clamped position in [lo, hi]."""
    x = _col(v).cast("double")
    t = F.least(F.greatest((x - F.lit(lo)) / F.lit(hi - lo), F.lit(0.0)), F.lit(1.0))
    return F.when(x.isNotNull(), t * t * (F.lit(3.0) - F.lit(2.0) * t))


def picture(values: np.ndarray) -> np.ndarray:
    """Eight-bit red, green, blue and opacity of each value, by :func:`color_ramp` and :func:`edge_alpha`; NaN is transparent."""
    stops = np.array(RAMP_STOPS)
    known = np.nan_to_num(values.astype(np.float64))
    r, g, b, a = (np.interp(known, stops[:, 0], stops[:, k]) for k in (1, 2, 3, 4))
    t = np.clip((known - EDGE_LO) / (EDGE_HI - EDGE_LO), 0, 1)
    rgba = np.stack([r, g, b, 255 * a * t * t * (3 - 2 * t)], axis=-1)
    return np.where(np.isnan(values)[..., None], 0, np.rint(rgba)).astype(np.uint8)
