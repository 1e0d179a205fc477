"""pavesafe: road-hazard analytics on Spark.

The library turns landed pothole service requests and road-damage reports into
validated, near-duplicate-free reports, scores 0.001-degree grid cells as
hotspots, weights a directed road network with those scores, and computes and
compares the shortest and the safest route for whole tables of trips.

Every operator is a function from DataFrames to a DataFrame, built from Spark
SQL expressions so that Catalyst can push filters and projections into the
scans and pick join strategies at run time.
"""

from pavesafe.config import HazardConfig

__all__ = ["HazardConfig"]
