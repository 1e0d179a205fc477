"""Queries over landed road-damage reports: cleaning, hotspots and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavesafe.config import DEFAULT, HazardConfig
from pavesafe.operators import cleaning, episodes, hotspots, reporting, zones
from pavesafe.sources.files import landed_reports, read_parquet_table
from pavesafe.sources.workspace import stored


def valid_reports(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return cleaning.valid_reports(landed_reports(spark, folder), config)


def report_rejections(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return cleaning.rejected_reports(read_parquet_table(spark, folder, "road_reports"), config)


def duplicate_report_ids(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.duplicate_report_ids(read_parquet_table(spark, folder, "road_reports"))


def cleaning_audit(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return cleaning.cleaning_audit(landed_reports(spark, folder), config)


def clean_reports(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return cleaning.clean_reports(landed_reports(spark, folder), config)


def dedup_groups(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return cleaning.dedup_groups(landed_reports(spark, folder), config)


def damage_episodes(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    """Separate damages over time: reports at one place that follow closely count as one."""
    return episodes.damage_episodes(valid_reports(spark, folder, config), config=config)


def report_source_mix(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return cleaning.report_source_mix(landed_reports(spark, folder), config)


def reports_by_month(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return reporting.reports_by_month(clean_reports(spark, folder, config))


def cell_stats(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return hotspots.cell_stats(clean_reports(spark, folder, config), config)


def hotspot_backtest(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    """How many of each year's reports fall on hotspots known before it began."""
    return hotspots.hotspot_backtest(landed_reports(spark, folder), config)


def hotspot_significance(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    """How far each cell and its neighbours stand out from the city's average."""
    return hotspots.cell_significance(cell_stats(spark, folder, config))


def hotspot_zones(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    """Neighbouring cells with significantly many reports, joined into zones."""
    return zones.hotspot_zones(stored(cell_stats(spark, folder, config), "cell-stats"), config=config)


def hotspot_scoring(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return hotspots.hotspots(clean_reports(spark, folder, config), config)


def hotspot_summary(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    cells = cell_stats(spark, folder, config)
    return hotspots.hotspot_summary(cells, hotspots.score_hotspots(hotspots.hotspot_cells(cells, config), config))


def top_hotspots(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return hotspots.top_hotspots(hotspot_scoring(spark, folder, config), config)


def hotspot_markers(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return hotspots.hotspot_markers(top_hotspots(spark, folder, config), config)


def danger_histogram(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return hotspots.danger_histogram(hotspot_scoring(spark, folder, config), config)


def hotspot_source_breakdown(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    clean = clean_reports(spark, folder, config)
    return hotspots.hotspot_source_breakdown(clean, hotspots.hotspots(clean, config), config)


def cell_trend(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return hotspots.cell_trend(valid_reports(spark, folder, config), hotspot_scoring(spark, folder, config), config=config)


def hotspots_as_of(spark: SparkSession, folder: str, as_of: str = "2025-01-01 00:00:00",
                   config: HazardConfig = DEFAULT) -> DataFrame:
    return hotspots.hotspots_as_of(landed_reports(spark, folder), as_of, config)


def hotspots_by_year(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return hotspots.hotspots_by_year(landed_reports(spark, folder), config)


def combined_feed_hotspots(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    """Requests and damage reports cleaned and scored as one set."""
    from pavesafe.plans.requests import normalize_requests

    both = normalize_requests(spark, folder, config).unionByName(landed_reports(spark, folder))
    return hotspots.hotspots(cleaning.clean_reports(both, config), config).select(
        "lat_idx", "lon_idx", "report_count", "avg_severity", "pothole_count", "cell_danger_score"
    )


def grid_rollup_benchmark(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return hotspots.grid_rollup(valid_reports(spark, folder, config), config)


def approx_active_cells(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return reporting.approx_active_cells(valid_reports(spark, folder, config), config)


def approx_score_quantiles(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return reporting.approx_score_quantiles(hotspot_scoring(spark, folder, config))


def approx_heavy_cells(spark: SparkSession, folder: str, config: HazardConfig = DEFAULT) -> DataFrame:
    return reporting.approx_heavy_cells(valid_reports(spark, folder, config), config)


# DuckDB statement of the parse and the rules, shared by the oracle queries below.
PARSED_REPORTS_SQL = r"""
parsed AS (
  SELECT NULLIF(report_id, '') AS report_id,
         CASE WHEN regexp_full_match(lat, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(lat AS DOUBLE)
              WHEN lat = 'NaN' THEN CAST('NaN' AS DOUBLE)
              WHEN lat IN ('Inf', 'Infinity') THEN CAST('Infinity' AS DOUBLE)
              WHEN lat IN ('-Inf', '-Infinity') THEN CAST('-Infinity' AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(lon, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(lon AS DOUBLE)
              WHEN lon = 'NaN' THEN CAST('NaN' AS DOUBLE)
              WHEN lon IN ('Inf', 'Infinity') THEN CAST('Infinity' AS DOUBLE)
              WHEN lon IN ('-Inf', '-Infinity') THEN CAST('-Infinity' AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(severity, '[+-]?[0-9]+') THEN TRY_CAST(severity AS INTEGER) END AS severity,
         NULLIF(damage_type, '') AS damage_type,
         NULLIF(source, '') AS source,
         NULLIF("timestamp", '') AS "timestamp",
         report_id AS raw_report_id, lat AS raw_lat, lon AS raw_lon, severity AS raw_severity,
         damage_type AS raw_damage_type, source AS raw_source, "timestamp" AS raw_timestamp
  FROM road_reports),
valid AS (
  SELECT * FROM parsed
  WHERE report_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND severity IS NOT NULL
    AND NOT isnan(lat) AND NOT isnan(lon)
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND severity BETWEEN 1 AND 5)
"""

GRID_ROLLUP_SQL = "WITH " + PARSED_REPORTS_SQL + """
SELECT CAST(floor(lat / 1e-3) AS BIGINT) AS lat_idx, CAST(floor(lon / 1e-3) AS BIGINT) AS lon_idx,
       COUNT(*) AS report_count, AVG(severity) AS avg_severity
FROM valid GROUP BY 1, 2
"""

CLEANING_AUDIT_SQL = "WITH " + PARSED_REPORTS_SQL + """,
judged AS (
  SELECT CASE WHEN report_id IS NULL OR lat IS NULL OR lon IS NULL OR severity IS NULL
                   OR isnan(lat) OR isnan(lon) THEN 'R1'
              WHEN lat NOT BETWEEN -90 AND 90 THEN 'R2'
              WHEN lon NOT BETWEEN -180 AND 180 THEN 'R3'
              WHEN severity NOT BETWEEN 1 AND 5 THEN 'R4' END AS rule
  FROM parsed),
counts AS (
  SELECT COUNT(*) AS raw_rows,
         COUNT(*) FILTER (WHERE rule = 'R1') AS r1_removed,
         COUNT(*) FILTER (WHERE rule = 'R2') AS r2_removed,
         COUNT(*) FILTER (WHERE rule = 'R3') AS r3_removed,
         COUNT(*) FILTER (WHERE rule = 'R4') AS r4_removed,
         COUNT(*) FILTER (WHERE rule IS NULL) AS valid_rows
  FROM judged),
cells AS (
  SELECT COUNT(*) AS clean_rows FROM (
    SELECT DISTINCT floor(lat / 5e-5), floor(lon / 5e-5) FROM valid))
SELECT raw_rows, r1_removed, r2_removed, r3_removed, r4_removed, valid_rows,
       valid_rows - clean_rows AS duplicates_removed, clean_rows
FROM counts, cells
"""

# Survivor of each 0.00005-degree cell: highest severity, then the smallest
# remaining columns (nulls first), as ``clean``; then per 0.001-degree cell
# counts as ``cells``.
CLEAN_AND_CELLS_SQL = PARSED_REPORTS_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY floor(lat / 5e-5), floor(lon / 5e-5)
           ORDER BY severity DESC, report_id ASC NULLS FIRST, lat ASC NULLS FIRST, lon ASC NULLS FIRST,
                    damage_type ASC NULLS FIRST, source ASC NULLS FIRST, "timestamp" ASC NULLS FIRST) AS rn
  FROM valid),
clean AS (SELECT report_id, lat, lon, severity, damage_type, source, "timestamp",
                 damage_type = 'D40' AS is_pothole
          FROM ranked WHERE rn = 1),
cells AS (
  SELECT CAST(floor(lat / 1e-3) AS BIGINT) AS lat_idx, CAST(floor(lon / 1e-3) AS BIGINT) AS lon_idx,
         round(CAST(floor(lat / 1e-3) AS BIGINT) * 1e-3, 3) AS lat_cell,
         round(CAST(floor(lon / 1e-3) AS BIGINT) * 1e-3, 3) AS lon_cell,
         COUNT(*) AS report_count, AVG(severity) AS avg_severity,
         CAST(SUM(CAST(is_pothole AS INTEGER)) AS BIGINT) AS pothole_count
  FROM clean GROUP BY 1, 2)
"""

CELL_STATS_SQL = "WITH " + CLEAN_AND_CELLS_SQL + "SELECT * FROM cells"

# Getis-Ord Gi* of every cell over itself and its occupied neighbours.
HOTSPOT_SIGNIFICANCE_SQL = "WITH " + CLEAN_AND_CELLS_SQL + """,
total AS (SELECT COUNT(*) AS n, SUM(report_count)::DOUBLE AS x, SUM(report_count * report_count)::DOUBLE AS q FROM cells),
blocks AS (
  SELECT c.lat_idx, c.lon_idx, c.report_count, COUNT(*) AS w, CAST(SUM(b.report_count) AS BIGINT) AS t
  FROM cells c JOIN cells b ON b.lat_idx BETWEEN c.lat_idx - 1 AND c.lat_idx + 1
                           AND b.lon_idx BETWEEN c.lon_idx - 1 AND c.lon_idx + 1
  GROUP BY ALL)
SELECT lat_idx, lon_idx, report_count, w AS block_cells, t AS block_reports,
       CASE WHEN n > 1 AND n * q > x * x AND n > w
            THEN (n * t - x * w) / sqrt((n * q - x * x) * (n * w - w * w) / (n - 1)) END AS z_score
FROM blocks, total
"""

# Hotspots: busy (>= 3 reports) and severe (mean >= 2) cells with the weighted
# danger score 0.6 * count / max count + 0.4 * mean severity / 5.
SCORED_CELLS_SQL = CLEAN_AND_CELLS_SQL + """,
hot AS (SELECT * FROM cells WHERE report_count >= 3 AND avg_severity >= 2.0),
normed AS (
  SELECT *, report_count / CAST((SELECT MAX(report_count) FROM hot) AS DOUBLE) AS norm_count,
         avg_severity / 5 AS norm_severity
  FROM hot),
scored AS (SELECT *, round(0.6 * norm_count + 0.4 * norm_severity, 6) AS cell_danger_score FROM normed)
"""

HOTSPOT_SCORING_SQL = "WITH " + SCORED_CELLS_SQL + """
SELECT lat_idx, lon_idx, lat_cell, lon_cell, report_count, avg_severity, pothole_count,
       norm_count, norm_severity, cell_danger_score
FROM scored
"""

TOP_HOTSPOTS_SQL = "WITH " + SCORED_CELLS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY cell_danger_score DESC, lat_idx, lon_idx) AS INTEGER) AS rank,
       lat_idx, lon_idx, lat_cell, lon_cell, report_count, avg_severity, cell_danger_score
FROM scored
ORDER BY rank
LIMIT 300
"""

HOTSPOT_SUMMARY_SQL = "WITH " + SCORED_CELLS_SQL + """,
a AS (SELECT COUNT(*) AS active_cells FROM cells),
h AS (SELECT COUNT(*) AS hotspot_cells, MAX(cell_danger_score) AS max_score,
             AVG(cell_danger_score) AS mean_score FROM scored)
SELECT active_cells, hotspot_cells,
       CASE WHEN active_cells = 0 THEN NULL ELSE hotspot_cells * 100.0 / active_cells END AS coverage_pct,
       max_score, mean_score
FROM a, h
"""

VALID_REPORTS_SQL = "WITH " + PARSED_REPORTS_SQL + """
SELECT report_id, lat, lon, severity, damage_type, source, "timestamp" FROM valid
"""

# Rejected rows as landed text with the first rule they break.
REPORT_REJECTIONS_SQL = "WITH " + PARSED_REPORTS_SQL + """,
judged AS (
  SELECT *, CASE WHEN report_id IS NULL OR lat IS NULL OR lon IS NULL OR severity IS NULL
                      OR isnan(lat) OR isnan(lon) THEN 'R1'
                 WHEN lat NOT BETWEEN -90 AND 90 THEN 'R2'
                 WHEN lon NOT BETWEEN -180 AND 180 THEN 'R3'
                 WHEN severity NOT BETWEEN 1 AND 5 THEN 'R4' END AS rule
  FROM parsed)
SELECT raw_report_id AS report_id, raw_lat AS lat, raw_lon AS lon, raw_severity AS severity,
       raw_damage_type AS damage_type, raw_source AS source, raw_timestamp AS "timestamp", rule
FROM judged WHERE rule IS NOT NULL
"""

DUPLICATE_REPORT_IDS_SQL = """
WITH rows_per_id AS (
  SELECT report_id, COUNT(*) AS row_count FROM road_reports
  WHERE report_id IS NOT NULL GROUP BY report_id HAVING COUNT(*) >= 2),
distinct_per_id AS (
  SELECT report_id, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM road_reports)
  WHERE report_id IS NOT NULL GROUP BY report_id)
SELECT report_id, row_count, distinct_rows, distinct_rows > 1 AS conflicting
FROM rows_per_id JOIN distinct_per_id USING (report_id)
"""

REPORT_SOURCE_MIX_SQL = "WITH " + CLEAN_AND_CELLS_SQL + """,
r AS (SELECT source, damage_type, COUNT(*) AS raw_rows FROM parsed GROUP BY ALL),
v AS (SELECT source, damage_type, COUNT(*) AS valid_rows FROM valid GROUP BY ALL),
c AS (SELECT source, damage_type, COUNT(*) AS clean_rows FROM clean GROUP BY ALL)
SELECT r.source, r.damage_type, r.raw_rows, COALESCE(v.valid_rows, 0) AS valid_rows,
       COALESCE(c.clean_rows, 0) AS clean_rows
FROM r
LEFT JOIN v ON r.source IS NOT DISTINCT FROM v.source AND r.damage_type IS NOT DISTINCT FROM v.damage_type
LEFT JOIN c ON r.source IS NOT DISTINCT FROM c.source AND r.damage_type IS NOT DISTINCT FROM c.damage_type
"""

# Dedup cells with two or more valid rows, with the survivor chosen as in
# ``clean`` (highest severity, then smallest remaining columns).
DEDUP_GROUPS_SQL = "WITH " + CLEAN_AND_CELLS_SQL + """,
g AS (
  SELECT CAST(floor(lat / 5e-5) AS BIGINT) AS lat_idx5, CAST(floor(lon / 5e-5) AS BIGINT) AS lon_idx5,
         COUNT(*) AS row_count, COUNT(DISTINCT report_id) AS distinct_ids
  FROM valid GROUP BY 1, 2 HAVING COUNT(*) >= 2),
s AS (
  SELECT CAST(floor(lat / 5e-5) AS BIGINT) AS lat_idx5, CAST(floor(lon / 5e-5) AS BIGINT) AS lon_idx5,
         report_id AS survivor_id, severity AS max_severity
  FROM clean)
SELECT lat_idx5, lon_idx5, row_count, survivor_id, row_count - 1 AS dropped, distinct_ids, max_severity
FROM g JOIN s USING (lat_idx5, lon_idx5)
"""

HOTSPOT_SOURCE_BREAKDOWN_SQL = "WITH " + SCORED_CELLS_SQL + """
SELECT CAST(floor(lat / 1e-3) AS BIGINT) AS lat_idx, CAST(floor(lon / 1e-3) AS BIGINT) AS lon_idx, source,
       COUNT(*) AS report_count, COUNT(*) FILTER (WHERE is_pothole) AS pothole_count,
       AVG(severity) AS avg_severity
FROM clean
WHERE (CAST(floor(lat / 1e-3) AS BIGINT), CAST(floor(lon / 1e-3) AS BIGINT)) IN (SELECT lat_idx, lon_idx FROM scored)
GROUP BY 1, 2, 3
"""

# Clean reports per calendar month of a parsable report time
# (yyyy-MM-dd with an optional HH:mm:ss and fraction).
REPORTS_BY_MONTH_SQL = "WITH " + CLEAN_AND_CELLS_SQL + """,
timed AS (
  SELECT CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?')
              THEN TRY_CAST("timestamp" AS TIMESTAMP) END AS ts, severity, is_pothole
  FROM clean)
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, COUNT(*) AS report_count,
       COUNT(*) FILTER (WHERE is_pothole) AS pothole_count, AVG(severity) AS avg_severity
FROM timed WHERE ts IS NOT NULL GROUP BY 1
"""

# Reports at one near-duplicate cell with gaps of at most 720 hours.
DAMAGE_EPISODES_SQL = "WITH " + PARSED_REPORTS_SQL + """,
timed AS (
  SELECT CAST(floor(lat / 5e-5) AS BIGINT) AS lat_idx5, CAST(floor(lon / 5e-5) AS BIGINT) AS lon_idx5, report_id, severity,
         CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?')
              THEN TRY_CAST("timestamp" AS TIMESTAMP) END AS ts
  FROM valid),
marked AS (
  SELECT *, COALESCE(ts > lag(ts) OVER (PARTITION BY lat_idx5, lon_idx5 ORDER BY ts) + INTERVAL 720 HOURS, TRUE) AS begins
  FROM timed WHERE ts IS NOT NULL),
numbered AS (
  SELECT *, SUM(begins::INTEGER) OVER (PARTITION BY lat_idx5, lon_idx5 ORDER BY ts) AS episode FROM marked)
SELECT lat_idx5, lon_idx5, MIN(ts) AS started_at, MAX(ts) AS ended_at, COUNT(DISTINCT report_id) AS report_count, MAX(severity) AS max_severity
FROM numbered GROUP BY lat_idx5, lon_idx5, episode
"""

# Hotspots per calendar year of report time: dedup, cell counts and the count
# scale are all taken within one year.
HOTSPOTS_BY_YEAR_SQL = "WITH " + PARSED_REPORTS_SQL + """,
dated AS (
  SELECT *, year(CASE WHEN regexp_full_match("timestamp",
                                             '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?')
                      THEN TRY_CAST("timestamp" AS TIMESTAMP) END) AS yr
  FROM valid),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY yr, floor(lat / 5e-5), floor(lon / 5e-5)
           ORDER BY severity DESC, report_id ASC NULLS FIRST, lat ASC NULLS FIRST, lon ASC NULLS FIRST,
                    damage_type ASC NULLS FIRST, source ASC NULLS FIRST, "timestamp" ASC NULLS FIRST) AS rn
  FROM dated WHERE yr IS NOT NULL),
cells AS (
  SELECT yr, CAST(floor(lat / 1e-3) AS BIGINT) AS lat_idx, CAST(floor(lon / 1e-3) AS BIGINT) AS lon_idx,
         COUNT(*) AS report_count, AVG(severity) AS avg_severity,
         CAST(SUM(CAST(damage_type = 'D40' AS INTEGER)) AS BIGINT) AS pothole_count
  FROM ranked WHERE rn = 1 GROUP BY 1, 2, 3),
hot AS (SELECT * FROM cells WHERE report_count >= 3 AND avg_severity >= 2.0)
SELECT CAST(yr AS INTEGER) AS year, lat_idx, lon_idx, report_count, avg_severity, pothole_count,
       round(0.6 * (report_count / CAST(MAX(report_count) OVER (PARTITION BY yr) AS DOUBLE))
             + 0.4 * (avg_severity / 5), 6) AS cell_danger_score
FROM hot
"""

# Hotspots from the reports stamped at or before 2025-01-01 00:00:00 (the
# default as_of of ``hotspots_as_of``), with dedup and scale over them alone.
HOTSPOTS_AS_OF_SQL = "WITH " + PARSED_REPORTS_SQL + """,
dated AS (
  SELECT * FROM valid
  WHERE CASE WHEN regexp_full_match("timestamp",
                                    '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?')
             THEN TRY_CAST("timestamp" AS TIMESTAMP) END <= TIMESTAMP '2025-01-01 00:00:00'),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY floor(lat / 5e-5), floor(lon / 5e-5)
           ORDER BY severity DESC, report_id ASC NULLS FIRST, lat ASC NULLS FIRST, lon ASC NULLS FIRST,
                    damage_type ASC NULLS FIRST, source ASC NULLS FIRST, "timestamp" ASC NULLS FIRST) AS rn
  FROM dated),
cells AS (
  SELECT CAST(floor(lat / 1e-3) AS BIGINT) AS lat_idx, CAST(floor(lon / 1e-3) AS BIGINT) AS lon_idx,
         COUNT(*) AS report_count, AVG(severity) AS avg_severity,
         CAST(SUM(CAST(damage_type = 'D40' AS INTEGER)) AS BIGINT) AS pothole_count
  FROM ranked WHERE rn = 1 GROUP BY 1, 2),
hot AS (SELECT * FROM cells WHERE report_count >= 3 AND avg_severity >= 2.0),
normed AS (
  SELECT *, report_count / CAST((SELECT MAX(report_count) FROM hot) AS DOUBLE) AS norm_count,
         avg_severity / 5 AS norm_severity
  FROM hot)
SELECT lat_idx, lon_idx, round(lat_idx * 1e-3, 3) AS lat_cell, round(lon_idx * 1e-3, 3) AS lon_cell,
       report_count, avg_severity, pothole_count, norm_count, norm_severity,
       round(0.6 * norm_count + 0.4 * norm_severity, 6) AS cell_danger_score
FROM normed
"""


def as_of_hotspots_sql(prefix: str, as_of: str) -> str:
    """DuckDB CTEs ``{prefix}_scored`` (lat_idx, lon_idx, cell_danger_score):
    hotspots from the valid reports stamped at or before ``as_of`` alone.
    Follows ``PARSED_REPORTS_SQL`` in a WITH list."""
    return f"""
{prefix}_ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY floor(lat / 5e-5), floor(lon / 5e-5)
           ORDER BY severity DESC, report_id ASC NULLS FIRST, lat ASC NULLS FIRST, lon ASC NULLS FIRST,
                    damage_type ASC NULLS FIRST, source ASC NULLS FIRST, "timestamp" ASC NULLS FIRST) AS rn
  FROM valid
  WHERE CASE WHEN regexp_full_match("timestamp",
                                    '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?)?')
             THEN TRY_CAST("timestamp" AS TIMESTAMP) END <= TIMESTAMP '{as_of}'),
{prefix}_hot AS (
  SELECT CAST(floor(lat / 1e-3) AS BIGINT) AS lat_idx, CAST(floor(lon / 1e-3) AS BIGINT) AS lon_idx,
         COUNT(*) AS report_count, AVG(severity) AS avg_severity
  FROM {prefix}_ranked WHERE rn = 1 GROUP BY 1, 2
  HAVING COUNT(*) >= 3 AND AVG(severity) >= 2.0),
{prefix}_scored AS (
  SELECT lat_idx, lon_idx,
         round(0.6 * (report_count / CAST((SELECT MAX(report_count) FROM {prefix}_hot) AS DOUBLE))
               + 0.4 * (avg_severity / 5), 6) AS cell_danger_score
  FROM {prefix}_hot)"""
