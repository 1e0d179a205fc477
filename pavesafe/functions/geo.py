"""Great-circle distance on a sphere (haversine form)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_m: float) -> Column:
    """Distance in metres between two points given in degrees."""
    y1, y2 = F.radians(lat1), F.radians(lat2)
    dy = y2 - y1
    dx = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dy / 2), 2) + F.cos(y1) * F.cos(y2) * F.pow(F.sin(dx / 2), 2)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))
