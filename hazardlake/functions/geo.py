"""Sphere geometry on latitude / longitude columns in degrees.

Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
_BIAS = 1 << 19
_SPAN = 1 << 20


def unit_vector(lat: str, lon: str) -> tuple[Column, Column, Column]:
    """Point on the unit sphere; wraps at the antimeridian and poles by itself."""
    p, l = f"radians({lat})", f"radians({lon})"
    return (F.expr(f"cos({p}) * cos({l})"), F.expr(f"cos({p}) * sin({l})"), F.expr(f"sin({p})"))


def vertex_key_sql(x: str, y: str, z: str, h: float, rounding: str, offsets=(0, 0, 0)) -> str:
    """SQL for the packed integer key of a lattice point of spacing h."""
    parts = [f"(floor({c} / {h!r}D{rounding}) + {o + _BIAS})" for c, o in zip((x, y, z), offsets)]
    return f"CAST({parts[0]} * {_SPAN * _SPAN} + {parts[1]} * {_SPAN} + {parts[2]} AS BIGINT)"


def haversine_km_sql(lat1: str, lon1: str, lat2: str, lon2: str, radius_km: float = EARTH_RADIUS_KM) -> str:
    a = (f"power(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* power(sin((radians({lon2}) - radians({lon1})) / 2), 2)")
    return f"{2 * radius_km} * asin(sqrt(least({a}, 1.0D)))"


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance by the haversine formula."""
    return F.expr(haversine_km_sql(lat1, lon1, lat2, lon2, radius_km))
