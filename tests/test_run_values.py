"""A whole run and its reports on a small made-up city, with results worked out by hand."""

import datetime as dt
import json

import pytest

from pavesafe import schemas
from pavesafe.config import HazardConfig
from pavesafe.operators import cleaning, hotspots, reporting, route_reports
from pavesafe.plans.pipeline import RunPaths, run_pipeline
from pavesafe.sources.files import landed_reports

DANGER = (0.84 + 1e-9, 0.05 + 1e-9)  # on the only hotspot, and elsewhere


def request(number, status, lat, lon, modified="2024-05-02T08:00:00.000"):
    return json.dumps({
        "service_request_number": number, "sr_type": "Pothole", "status": status, "creation_date": "2024-05-01T10:00:00.000",
        "last_modified_date": modified, "closed_date": None, "street_address": None, "latitude": lat, "longitude": lon,
        "landed_at": "2024-05-03T00:00:00.000Z",
    })


def test_whole_run(spark, tmp_dir):
    lines = [
        request("SR1", "Open", "46.70010", "-71.20010", "2024-05-01T12:00:00.000"),  # replaced by the next version
        request("SR1", "Closed", "46.70010", "-71.20010"),  # severity 4
        request("SR2", "Open", "46.70030", "-71.20030"),  # severity 3
        request("SR3", "Open - Dup", "46.70050", "-71.20050"),  # severity 2
        request("SR4", "Open", "95.0", "-71.2"),  # out of range
        request("SR5", "Open", None, None),  # without a place
    ]
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{tmp_dir}/requests")
    nodes = [(1, 46.7001, -71.2001), (2, 46.7005, -71.2005), (3, 46.8, -71.3)]
    spark.createDataFrame(nodes, schemas.NODES).write.parquet(f"{tmp_dir}/nodes")
    edges = [(1, 2, 0, 100.0, ["primary"], True, None), (1, 3, 0, 200.0, None, True, None), (3, 2, 0, 200.0, None, True, None)]
    spark.createDataFrame(edges, schemas.EDGES).write.parquet(f"{tmp_dir}/edges")
    trips = [(7, dt.datetime(2024, 6, 1), 46.7001, -71.2001, 46.7005, -71.2005), (8, dt.datetime(2024, 6, 1), 46.7005, -71.2005, 46.8, -71.3)]
    columns = "trip_id long, requested_at timestamp, origin_lat double, origin_lon double, dest_lat double, dest_lon double"
    spark.createDataFrame(trips, columns).write.parquet(f"{tmp_dir}/trips")
    run = run_pipeline(spark, RunPaths(*(f"{tmp_dir}/{n}" for n in ("requests", "nodes", "edges", "trips", "out"))))

    there, off = sorted(run.summary.collect())
    assert tuple(there)[:5] == (7, 4, 3, 1, 3)  # located requests, clean reports, hotspot cells, scored edges
    assert there.danger_reduction_pct == pytest.approx((DANGER[0] - DANGER[1]) / DANGER[0] * 100)
    assert there.distance_overhead_pct == 300.0 and there.time_overhead_s == pytest.approx(300 / 8.33)
    assert tuple(off) == (8, 4, 3, 1, 3, 0.0, 0.0, 0.0)  # no way back from node 2
    assert [tuple(r) for r in run.funnel.collect()] == [(1, "raw", 4), (2, "cleaned", 3), (3, "deduplicated", 3), (4, "hotspots", 1), (5, "edges", 3)]
    stored = {name: spark.read.parquet(f"{tmp_dir}/out/{name}").collect() for name in ("clean_reports", "hotspot_cells", "scored_edges")}
    at = dt.datetime(2024, 5, 1, 10)
    assert sorted(map(tuple, stored["clean_reports"])) == [
        ("SR1", 46.7001, -71.2001, 4, "D40", "city_311", at, True), ("SR2", 46.7003, -71.2003, 3, "D40", "city_311", at, True),
        ("SR3", 46.7005, -71.2005, 2, "D40", "city_311", at, True)]
    assert [tuple(r) for r in stored["hotspot_cells"]] == [(46700, -71201, 46.7, -71.201, 3, 3.0, 3, 1.0, 0.6, 0.84)]
    assert sorted(map(tuple, stored["scored_edges"])) == [
        (1, 2, 0, 100.0, DANGER[0], "primary"), (1, 3, 0, 200.0, DANGER[1], "unclassified"), (3, 2, 0, 200.0, DANGER[1], "unclassified")]


def test_markers_of_hotspots(spark):
    cells = [(46700, -71201, 46.7, -71.201, 3, 3.0, 0.84), (46701, -71201, 46.701, -71.201, 1200, 2.005, 0.2)]
    top = spark.createDataFrame(cells, "lat_idx long, lon_idx long, lat_cell double, lon_cell double, report_count long, avg_severity double, cell_danger_score double")
    first, second = sorted(hotspots.hotspot_markers(top).collect())
    assert tuple(first) == (46700, -71201, 46.7 + 0.0005, -71.201 + 0.0005, 14 * 0.84, "Danger: 0.840 | Reports: 3 | Avg sev: 3.00")
    # 2.005 is stored as a little less, and a score of 0.2 gives the least radius
    assert tuple(second) == (46701, -71201, 46.701 + 0.0005, -71.201 + 0.0005, 3.0, "Danger: 0.200 | Reports: 1200 | Avg sev: 2.00")


def test_geometry_follows_the_path(spark):
    routes = spark.createDataFrame([(1, "safest", [3, 1, 2, 1]), (2, "shortest", []), (3, "shortest", [2])], "trip_id long, profile string, path array<long>")
    nodes = spark.createDataFrame([(1, 1.0, 10.0), (2, 2.0, 20.0), (3, 3.0, 30.0)], schemas.NODES)
    got = {(r.trip_id, r.profile): [tuple(c) for c in r.coords] for r in route_reports.route_geometry(routes, nodes).collect()}
    assert got == {(1, "safest"): [(3.0, 30.0), (1.0, 10.0), (2.0, 20.0), (1.0, 10.0)], (3, "shortest"): [(2.0, 20.0)]}


def test_profile_takes_all_rows_as_they_are(spark):
    rows = [("a", 95.0, -71.0, 3, "D40", "x", "2024-05-01 10:00:00"), ("b", 46.0, -200.0, 3, "D40", "x", "2023-01-01"), ("c", 46.5, 1.0, 3, "D40", "x", None), ("d", 46.5, 1.0, 3, "D40", "x", "never")]
    reports = spark.createDataFrame(rows, "report_id string, lat double, lon double, severity int, damage_type string, source string, timestamp string")
    assert [tuple(r) for r in reporting.report_profile(reports).collect()] == [(4, dt.datetime(2023, 1, 1), dt.datetime(2024, 5, 1, 10), 46.0, 95.0, -200.0, 1.0)]
    assert [tuple(r) for r in reporting.report_profile(reports.limit(0)).collect()] == [(0,) + (None,) * 6]


def test_sample_has_its_size_and_follows_its_seed(spark):
    rows = [(f"r{i}", float(i), 1.0, 3, "D40", "x", None) for i in range(400)]
    reports = spark.createDataFrame(rows, "report_id string, lat double, lon double, severity int, damage_type string, source string, timestamp string")

    def taken(parts, seed, n=100):
        return sorted(map(tuple, reporting.sample_reports(reports.repartition(parts), HazardConfig(sample_size=n, sample_seed=seed)).collect()))

    one, other = taken(1, 42), taken(7, 43)
    assert one == taken(5, 42) and len(set(one)) == 100 and set(one) < set(rows)
    assert one != other and 5 < len(set(one) & set(other)) < 60
    assert 25 < sum(r[1] < 200 for r in one) < 75
    assert taken(3, 42, 1000) == sorted(rows)


def test_backtest_equals_separate_maps_for_each_year(spark, small):
    landed = landed_reports(spark, small).cache()
    got = {r.year: tuple(r)[1:] for r in hotspots.hotspot_backtest(landed).collect()}

    dated = landed.withColumn("year", hotspots.F.year(hotspots.parse_report_time("timestamp")))
    years = [r.year for r in cleaning.valid_reports(dated).select("year").where("year is not null").distinct().collect()]
    assert got.keys() == set(years) and len(years) > 3
    for year in years:
        before, own = (dated.where(f"year {op} {year}").drop("year") for op in ("<", "="))
        known = {(r.lat_idx, r.lon_idx) for r in hotspots.hotspots(cleaning.clean_reports(before)).collect()}
        tests = [(r.lat_idx, r.lon_idx) for r in cleaning.clean_reports(own).select(*hotspots.grid_keys()).collect()]
        hits = [t for t in tests if t in known]
        assert got[year] == (len(known), len(tests), len(hits), len(set(tests)), len(set(hits)), pytest.approx(len(hits) / len(tests) * 100))
    assert hotspots.hotspot_backtest(landed.limit(0)).count() == 0
