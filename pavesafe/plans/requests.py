"""Queries over landed service requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pavesafe.config import DEFAULT, HazardConfig
from pavesafe.operators import cleaning, episodes, recurrence, reporting
from pavesafe.operators import requests as req
from pavesafe.sources.files import landed_requests


def current_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of every service request."""
    return req.current_requests(landed_requests(spark, folder))


def latest_requests(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return req.latest_requests(landed_requests(spark, folder), config)


def normalize_requests(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return req.normalize_requests(landed_requests(spark, folder), config)


def severity_from_status(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return req.status_severity_table(landed_requests(spark, folder), config)


def request_history(spark: SparkSession, folder: str) -> DataFrame:
    return req.request_history(landed_requests(spark, folder))


def report_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.report_profile(normalize_requests(spark, folder))


def severity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.severity_distribution(normalize_requests(spark, folder))


def reports_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.reports_by_year(normalize_requests(spark, folder))


def sample_reports(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return reporting.sample_reports(normalize_requests(spark, folder, config), config)


def repair_recurrence(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    """The next request at the place of every closed one, to find repairs that did not last."""
    return recurrence.repair_recurrence(current_requests(spark, folder), config)


def repair_survival(spark: SparkSession, folder: str) -> DataFrame:
    """How long requests stay open, per year of creation."""
    return episodes.repair_survival(current_requests(spark, folder))


def request_reports_clean(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    """Normalised requests through the report cleaning rules, dedup and typing."""
    return cleaning.clean_reports(normalize_requests(spark, folder, config), config)


SEVERITY_FROM_STATUS_SQL = """
SELECT status,
       CAST(CASE status WHEN 'Open - Dup' THEN 2 WHEN 'Open' THEN 3 WHEN 'Closed' THEN 4 ELSE 3 END AS INTEGER)
         AS severity,
       COUNT(*) AS row_count
FROM service_requests
GROUP BY status
"""

# Current version of each request: latest modification time (ISO text read as
# a time), then latest landing, then greatest status, then the greatest
# remaining columns; nulls lowest throughout.  Then the report mapping and the
# drop of rows without id, coordinates or severity.
NORMALIZED_REQUESTS_SQL = r"""
versions AS (
  SELECT *, row_number() OVER (
           PARTITION BY service_request_number
           ORDER BY CASE WHEN regexp_full_match(last_modified_date,
                                                '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?')
                         THEN TRY_CAST(last_modified_date AS TIMESTAMP) END DESC NULLS LAST,
                    landed_at DESC NULLS LAST, status DESC NULLS LAST, sr_type DESC NULLS LAST,
                    creation_date DESC NULLS LAST, closed_date DESC NULLS LAST, street_address DESC NULLS LAST,
                    latitude DESC NULLS LAST, longitude DESC NULLS LAST, last_modified_date DESC NULLS LAST) AS rn
  FROM service_requests),
mapped AS (
  SELECT service_request_number AS report_id,
         CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(latitude AS DOUBLE)
              WHEN latitude = 'NaN' THEN CAST('NaN' AS DOUBLE)
              WHEN latitude IN ('Inf', 'Infinity') THEN CAST('Infinity' AS DOUBLE)
              WHEN latitude IN ('-Inf', '-Infinity') THEN CAST('-Infinity' AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(longitude AS DOUBLE)
              WHEN longitude = 'NaN' THEN CAST('NaN' AS DOUBLE)
              WHEN longitude IN ('Inf', 'Infinity') THEN CAST('Infinity' AS DOUBLE)
              WHEN longitude IN ('-Inf', '-Infinity') THEN CAST('-Infinity' AS DOUBLE) END AS lon,
         CAST(CASE status WHEN 'Open - Dup' THEN 2 WHEN 'Open' THEN 3 WHEN 'Closed' THEN 4 ELSE 3 END AS INTEGER)
           AS severity,
         'D40' AS damage_type, 'city_311' AS source,
         strftime(CASE WHEN regexp_full_match(creation_date,
                                              '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?')
                       THEN TRY_CAST(creation_date AS TIMESTAMP) END, '%Y-%m-%d %H:%M:%S') AS "timestamp"
  FROM versions WHERE rn = 1),
normalized AS (
  SELECT * FROM mapped
  WHERE report_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon))
"""

SEVERITY_DISTRIBUTION_SQL = "WITH " + NORMALIZED_REQUESTS_SQL + """
SELECT severity, COUNT(*) AS report_count FROM normalized GROUP BY severity
"""

NORMALIZE_REQUESTS_SQL = "WITH " + NORMALIZED_REQUESTS_SQL + """
SELECT report_id, lat, lon, severity, damage_type, source, "timestamp" FROM normalized
"""

REPORTS_BY_YEAR_SQL = "WITH " + NORMALIZED_REQUESTS_SQL + """
SELECT CAST(substr("timestamp", 1, 4) AS INTEGER) AS year, COUNT(*) AS report_count
FROM normalized WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

# Newest 50,000 located current requests by creation time (unparsable last),
# then request number.
LATEST_REQUESTS_SQL = "WITH " + NORMALIZED_REQUESTS_SQL + """
SELECT service_request_number, latitude, longitude, creation_date, status
FROM versions
WHERE rn = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL
ORDER BY CASE WHEN regexp_full_match(creation_date,
                                     '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?')
              THEN TRY_CAST(creation_date AS TIMESTAMP) END DESC NULLS LAST,
         service_request_number ASC NULLS FIRST
LIMIT 50000
"""
