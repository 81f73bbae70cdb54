"""Meteorological and encoding arithmetic as Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0
KM_PER_DEGREE = 111.0
KELVIN_OFFSET = 273.15
# Latitude at which a Web Mercator map ends, north and south.
MERCATOR_EDGE = 85.0511287798


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wind_speed(u, v) -> Column:
    """sqrt(u^2 + v^2) in double; NULL if either component is NULL."""
    ud = _col(u).cast("double")
    vd = _col(v).cast("double")
    return F.sqrt(ud * ud + vd * vd)


def kelvin_to_celsius(t) -> Column:
    return _col(t).cast("double") - F.lit(KELVIN_OFFSET)


def distance_km(d2) -> Column:
    """Planar degree distance to kilometres: sqrt(d2) * 111."""
    return F.sqrt(_col(d2)) * F.lit(KM_PER_DEGREE)


def nan_to_null(v) -> Column:
    """NULL where the value is NaN (NULL stays NULL)."""
    c = _col(v)
    return F.when(~F.isnan(c), c)


def fill_missing(v, fill: float = 0.0) -> Column:
    """``fill`` where the value is NULL or NaN, else the value (kept as float)."""
    c = _col(v)
    return F.when(c.isNull() | F.isnan(c), F.lit(fill).cast("float")).otherwise(c).cast("float")


def quantize(v, lo, hi) -> Column:
    """8-bit level of ``v`` within [lo, hi], truncating, in float32 steps.

    pixel = floor((v - lo) / r * 255) with r = hi - lo, or 1 when the range is 0;
    every intermediate result is rounded to float32 as the image encoder does.
    """
    vf = _col(v).cast("float")
    lof = _col(lo).cast("float")
    r = (_col(hi).cast("float") - lof).cast("float")
    r = F.when(r == 0, F.lit(1.0).cast("float")).otherwise(r)
    scaled = ((vf - lof).cast("float") / r).cast("float")
    return F.floor((scaled * F.lit(255.0).cast("float")).cast("float")).cast("int")


def dequantize(p, lo, hi) -> Column:
    """lo + p / 255 * (hi - lo), in double."""
    lod = _col(lo).cast("double")
    return lod + _col(p).cast("double") / F.lit(255.0) * (_col(hi).cast("double") - lod)


def wind_displacement(u, v, lat, dt: float = 3600.0) -> tuple[Column, Column]:
    """Degrees moved in ``dt`` seconds: (dlat, dlon).

    dlat = degrees(v dt / R); dlon = degrees(u dt / (R c)), c = cos(radians(lat)),
    with c replaced by 0.001 when |c| < 0.001 so the poles stay finite.
    """
    c = F.cos(F.radians(_col(lat)))
    c = F.when(F.abs(c) < 0.001, F.lit(0.001)).otherwise(c)
    dlat = F.degrees(_col(v).cast("double") * F.lit(dt) / F.lit(EARTH_RADIUS_M))
    dlon = F.degrees(_col(u).cast("double") * F.lit(dt) / (F.lit(EARTH_RADIUS_M) * c))
    return dlat, dlon


def mercator_pixels(lat, lon, zoom) -> tuple[Column, Column]:
    """Web Mercator pixel (px, py) of a point at ``zoom`` (tile size 256)."""
    size = F.lit(256.0) * F.pow(F.lit(2.0), _col(zoom).cast("double"))
    phi = F.radians(_col(lat))
    px = (_col(lon) + 180.0) / 360.0 * size
    py = (F.lit(1.0) - F.log(F.tan(phi) + F.lit(1.0) / F.cos(phi)) / F.lit(math.pi)) / 2.0 * size
    return px, py


def mercator_inverse(px, py, zoom) -> tuple[Column, Column]:
    """Latitude and longitude of a Web Mercator pixel."""
    size = F.lit(256.0) * F.pow(F.lit(2.0), _col(zoom).cast("double"))
    lon = _col(px) / size * 360.0 - 180.0
    lat = F.degrees(F.atan(F.sinh(F.lit(math.pi) * (F.lit(1.0) - F.lit(2.0) * _col(py) / size))))
    return lat, lon
