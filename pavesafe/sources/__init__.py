"""Scans and sinks: landed files, stored stage tables and the road network."""
