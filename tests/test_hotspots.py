import os

import duckdb
import pytest
from pyspark.sql import functions as F

from pavesafe.config import HazardConfig
from pavesafe.operators import cleaning, hotspots
from pavesafe.plans import network as network_plans
from pavesafe.plans import reports as report_plans
from pavesafe.plans import requests as request_plans
from pavesafe.sources import files

LON = -87.63052  # every small-case row sits in longitude cell -87631

# made-up reports: four latitude cells that test dedup ties and both thresholds
SMALL_CASE = [
    ("x1", 41.88012, 4), ("x2", 41.88013, 2), ("x3", 41.88032, 4), ("x4", 41.88033, 4), ("x5", 41.88052, 2),
    ("x6", 41.88072, 2), ("y1", 41.88112, 2), ("y2", 41.88132, 2), ("y3", 41.88152, 2), ("z1", 41.88212, 1),
    ("z2", 41.88222, 1), ("z3", 41.88232, 1), ("z4", 41.88242, 1), ("z5", 41.88252, 1), ("w1", 41.88312, 5),
    ("w2", 41.88332, 5),
]


def _reports(spark, rows):
    return spark.createDataFrame(
        [(i, lat, LON, sev, "D40", "t", "2020-01-01 00:00:00") for i, lat, sev in rows], files.schemas.REPORTS
    )


def test_small_case_dedup_and_scores(spark):
    clean = cleaning.clean_reports(_reports(spark, SMALL_CASE))
    ids = sorted(r.report_id for r in clean.collect())
    assert "x3" in ids and "x4" not in ids and "x1" in ids and "x2" not in ids
    hot = {r.lat_idx: r for r in hotspots.hotspots(clean).collect()}
    assert sorted(hot) == [41880, 41881]
    assert hot[41880].report_count == 4 and hot[41880].avg_severity == 3.0
    assert hot[41880].cell_danger_score == 0.84 and hot[41881].cell_danger_score == 0.61
    assert all(r.lon_idx == -87631 for r in hot.values())


def test_mild_and_sparse_cells_give_no_hotspots(spark):
    rows = [r for r in SMALL_CASE if r[0][0] in "zw"]
    assert hotspots.hotspots(cleaning.clean_reports(_reports(spark, rows))).count() == 0


def test_boundary_value_falls_one_cell_low(spark):
    df = spark.createDataFrame([(41.602,)], "lat double")
    assert df.select(hotspots.grid_keys(HazardConfig(), "lat", "lat")[0]).first()[0] == 41601


def test_dedup_is_idempotent(spark, small):
    clean = cleaning.dedup_reports(cleaning.valid_reports(files.landed_reports(spark, small)))
    again = cleaning.dedup_reports(clean)
    assert clean.exceptAll(again).count() == 0 and again.count() == clean.count()


def test_audit_laws(spark, small):
    a = report_plans.cleaning_audit(spark, small).first()
    assert a.raw_rows == a.r1_removed + a.r2_removed + a.r3_removed + a.r4_removed + a.valid_rows
    assert a.valid_rows == a.duplicates_removed + a.clean_rows
    assert a.clean_rows == report_plans.clean_reports(spark, small).count()
    rules = {r.rule: r["count"] for r in report_plans.report_rejections(spark, small).groupBy("rule").count().collect()}
    assert [rules.get(k, 0) for k in ("R1", "R2", "R3", "R4")] == [a.r1_removed, a.r2_removed, a.r3_removed, a.r4_removed]


def test_histogram_shapes(spark):
    one = spark.createDataFrame([(0.5,)], "cell_danger_score double")
    rows = hotspots.danger_histogram(one).collect()
    assert len(rows) == 35 and sum(r.cell_count for r in rows) == 1
    assert rows[0].bin_start == 0.0 and rows[-1].bin_end == 1.0
    empty = spark.createDataFrame([], "cell_danger_score double")
    assert [r.cell_count for r in hotspots.danger_histogram(empty).collect()] == [0] * 35
    vals = [0.2, 0.3, 0.3, 0.9, 0.2 + 0.7 * 5 / 35]
    many = spark.createDataFrame([(v,) for v in vals], "cell_danger_score double")
    got = {r.bin: r.cell_count for r in hotspots.danger_histogram(many).collect()}
    assert got[35] == 1 and sum(got.values()) == 5


def test_top_hotspots_rank_and_order(spark, small):
    top = report_plans.top_hotspots(spark, small).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    keys = [(-r.cell_danger_score, r.lat_idx, r.lon_idx) for r in top]
    assert keys == sorted(keys)


@pytest.mark.parametrize(
    "name, query, sql",
    [
        ("grid_rollup", report_plans.grid_rollup_benchmark, report_plans.GRID_ROLLUP_SQL),
        ("cell_stats", report_plans.cell_stats, report_plans.CELL_STATS_SQL),
        ("audit", report_plans.cleaning_audit, report_plans.CLEANING_AUDIT_SQL),
        ("status", request_plans.severity_from_status, request_plans.SEVERITY_FROM_STATUS_SQL),
        ("edge_attributes", network_plans.edge_attributes, network_plans.EDGE_ATTRIBUTES_SQL),
        ("edge_midpoints", network_plans.edge_midpoints, network_plans.EDGE_MIDPOINTS_SQL),
        ("hotspot_scoring", report_plans.hotspot_scoring, report_plans.HOTSPOT_SCORING_SQL),
        ("top_hotspots", report_plans.top_hotspots, report_plans.TOP_HOTSPOTS_SQL),
        ("hotspot_summary", report_plans.hotspot_summary, report_plans.HOTSPOT_SUMMARY_SQL),
        ("valid_reports", report_plans.valid_reports, report_plans.VALID_REPORTS_SQL),
        ("report_rejections", report_plans.report_rejections, report_plans.REPORT_REJECTIONS_SQL),
        ("duplicate_report_ids", report_plans.duplicate_report_ids, report_plans.DUPLICATE_REPORT_IDS_SQL),
        ("report_source_mix", report_plans.report_source_mix, report_plans.REPORT_SOURCE_MIX_SQL),
        ("dedup_groups", report_plans.dedup_groups, report_plans.DEDUP_GROUPS_SQL),
        ("hotspot_source_breakdown", report_plans.hotspot_source_breakdown, report_plans.HOTSPOT_SOURCE_BREAKDOWN_SQL),
        ("reports_by_month", report_plans.reports_by_month, report_plans.REPORTS_BY_MONTH_SQL),
        ("hotspots_by_year", report_plans.hotspots_by_year, report_plans.HOTSPOTS_BY_YEAR_SQL),
        ("hotspots_as_of", report_plans.hotspots_as_of, report_plans.HOTSPOTS_AS_OF_SQL),
        ("normalize_requests", request_plans.normalize_requests, request_plans.NORMALIZE_REQUESTS_SQL),
        ("severity_distribution", request_plans.severity_distribution, request_plans.SEVERITY_DISTRIBUTION_SQL),
        ("reports_by_year", request_plans.reports_by_year, request_plans.REPORTS_BY_YEAR_SQL),
        ("latest_requests", request_plans.latest_requests, request_plans.LATEST_REQUESTS_SQL),
        ("edge_danger_scoring", network_plans.edge_danger_scoring, network_plans.EDGE_DANGER_SCORING_SQL),
        ("hotspot_edges", network_plans.hotspot_edges, network_plans.HOTSPOT_EDGES_SQL),
        ("highway_exposure", network_plans.highway_exposure, network_plans.HIGHWAY_EXPOSURE_SQL),
        ("street_danger_ranking", network_plans.street_danger_ranking, network_plans.STREET_DANGER_RANKING_SQL),
        ("network_summary", network_plans.network_summary, network_plans.NETWORK_SUMMARY_SQL),
        ("edge_weight_changes", network_plans.edge_weight_changes, network_plans.EDGE_WEIGHT_CHANGES_SQL),
    ],
)
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, tables, name, query, sql):
    # "odd" holds the same tables with nulls, repeated rows and repeated keys.
    folder = os.path.join(data_dir, tables)
    con = duckdb.connect()
    for t in ("service_requests", "road_reports", "road_nodes", "road_edges"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    got = sorted((tuple(r) for r in query(spark, folder).collect()), key=_sort_key)
    exp = sorted((tuple(r) for r in con.sql(sql).fetchall()), key=_sort_key)
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-9, abs=1e-9, nan_ok=True), (g, e)
            else:
                assert a == b, (g, e)


def _sort_key(row):
    """Order rows by their non-float values first, then by rounded floats, so
    rows differing only in the last bits of a mean line up."""
    exact = tuple(repr(v) for v in row if not isinstance(v, float))
    approx = tuple(round(v, 9) if v == v else float("inf") for v in row if isinstance(v, float))
    return exact, approx


def test_heavy_cells_include_fallback_location(spark, small):
    heavy = report_plans.approx_heavy_cells(spark, small).collect()
    valid = report_plans.valid_reports(spark, small).count()
    assert heavy and all(r.approx_count >= 0.005 * valid for r in heavy)
    exact = report_plans.grid_rollup_benchmark(spark, small).where(F.col("report_count") >= 0.005 * valid).count()
    assert len(heavy) == exact
