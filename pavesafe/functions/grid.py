"""Square grid cells in degrees.

A point belongs to the cell whose south-west corner is
``floor(coordinate / precision)``, computed by floating-point division so that
boundary values land exactly where plain double arithmetic puts them.  Cells are
keyed by the integer index; the corner in degrees is only a label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cell_index(c: str | Column, precision: float) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(c / F.lit(float(precision))).cast("bigint")


def cell_corner(index: str | Column, precision: float, decimals: int = 3) -> Column:
    index = F.col(index) if isinstance(index, str) else index
    return F.round(index * F.lit(float(precision)), decimals)
