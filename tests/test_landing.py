"""Landed text, persistent merges, streaming ingest and snapping, on small made-up inputs."""

from datetime import date, datetime
from functools import partial
from glob import glob

import pytest
from pyspark.sql import functions as F

from pavesafe import schemas
from pavesafe.functions.parsing import parse_double, parse_int, parse_iso_time, seconds_text
from pavesafe.operators import cleaning, hotspots, nearest, requests, route_search, routing
from pavesafe.plans import incremental
from pavesafe.plans import routing as plans
from pavesafe.sources import files
from pavesafe.streaming import jobs


def request(number, modified, landed, status="Open", address="1 Main St", created="2024-03-10T02:30:00.000"):
    return (number, "Pothole", status, created, modified, None, address, "46.75", "-71.3", landed)


def test_numbers_end_with_the_text(spark):
    got = spark.createDataFrame([("5\n",), ("5",)], "v string").select(parse_double("v").alias("d"), parse_int("v").alias("i")).collect()
    assert [tuple(r) for r in got] == [(None, None), (5.0, 5)]


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago"])
def test_request_time_text_keeps_no_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # 02:30 does not exist on that day in Chicago.
        row = spark.createDataFrame([("2024-03-10T02:30:00.250",)], "t string").select(seconds_text(parse_iso_time("t")).alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.t == "2024-03-10 02:30:00"


def test_report_csv_quoting(spark, tmp_dir):
    odd = ['say "hi" now, ok', "ends with \\", ' D40 ', None]
    rows = spark.createDataFrame([(f"r{i}", "1.5", "2.5", "3", t, "s", "x") for i, t in enumerate(odd)], schemas.REPORTS_TEXT)
    files.write_reports_csv(rows, f"{tmp_dir}/out")
    assert sorted(map(tuple, files.read_reports_text_csv(spark, f"{tmp_dir}/out").collect())) == sorted(map(tuple, rows.collect()))
    with open(f"{tmp_dir}/one.csv", "w") as out:
        out.write('report_id,lat,lon,severity,damage_type,source,timestamp\nr,1,2,3,"say ""hi"" now, ok",s,t\n')
    assert files.read_reports_csv(spark, f"{tmp_dir}/one.csv").first().damage_type == odd[0]


def test_request_table_survives_a_second_run(spark, tmp_dir):
    day = lambda d: datetime(2024, 5, d)
    first = [request("a", "2024-05-01T00:00:00", day(1)), request("b", "2024-05-01T00:00:00", day(1))]
    second = [request("a", "2024-05-03T00:00:00", day(3), "Closed"), request("b", "2024-04-01T00:00:00", day(4), "Late"), request("c", "2024-05-02T00:00:00", day(2))]
    frame = lambda rows: spark.createDataFrame(rows, schemas.REQUESTS)
    incremental.merge_request_batches(spark, f"{tmp_dir}/t", [frame(first)])
    got = incremental.merge_request_batches(spark, f"{tmp_dir}/t", [frame(second), frame(first)])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, requests.current_requests(frame(first + second)).collect()))
    assert {r.service_request_number: r.status for r in got.collect()} == {"a": "Closed", "b": "Open", "c": "Open"}


def test_clean_table_keeps_every_quarantine(spark, tmp_dir):
    row = lambda i, severity: (f"r{i}", f"46.{700 + i}", "-71.3", severity, "D40", "s", "2024-01-01 00:00:00")
    frame = lambda rows: spark.createDataFrame(rows, schemas.REPORTS_TEXT)
    one, two = [row(1, "3"), row(2, "9")], [row(1, "5"), row(3, "0"), row(4, "2")]
    for batch in (one, two, two):
        clean = incremental.merge_report_batches(spark, f"{tmp_dir}/t", [frame(batch)])
    full = cleaning.clean_reports(files.parse_reports(frame(one + two)))
    assert sorted(map(tuple, clean.collect())) == sorted(map(tuple, full.select(*clean.columns).collect()))
    assert sorted(r.report_id for r in incremental.CleanReportsTable(spark, f"{tmp_dir}/t").quarantine().collect()) == ["r2", "r3"]


def test_stream_quarantines_the_text_that_a_batch_does(spark, tmp_dir):
    with open(f"{tmp_dir}/odd.csv", "w") as out:
        out.write('report_id,lat,lon,severity,damage_type,source,timestamp\n"",1,2,3,D40,s,t\n,1,2,3,,s,\nr,1,2,"", D40,s,""\nok,1,2,3,D40,s,t\n')
    table = jobs.run_report_cleaning(spark, f"{tmp_dir}/*.csv", f"{tmp_dir}/table", f"{tmp_dir}/marks")
    batch = cleaning.rejected_reports(files.read_reports_text_csv(spark, f"{tmp_dir}/odd.csv"))
    got = table.quarantine().select(*batch.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, batch.collect()))
    assert {r.report_id for r in got.collect()} == {"", None, "r"}


def test_ingest_keeps_late_and_nearly_equal_rows(spark, tmp_dir):
    newest, late = datetime(2024, 9, 1), datetime(2024, 5, 1)
    rows = [request("a", "2024-05-01T00:00:00", newest), request("a", "2024-05-01T00:00:00", newest, address="2 Main St")]
    files.write_requests_json(spark.createDataFrame(rows + rows[:1], schemas.REQUESTS), f"{tmp_dir}/in/part=1")
    run = lambda: jobs.run_request_ingest(spark, f"{tmp_dir}/in/*", f"{tmp_dir}/table", f"{tmp_dir}/progress").count()
    assert run() == 2
    files.write_requests_json(spark.createDataFrame([request("b", "2024-04-01T00:00:00", late), rows[0]], schemas.REQUESTS), f"{tmp_dir}/in/part=2")
    assert run() == 3 and run() == 3


def test_daily_counts_follow_a_request_to_its_new_day(spark, tmp_dir):
    land = lambda part, *rows: files.write_requests_json(spark.createDataFrame(rows, schemas.REQUESTS), f"{tmp_dir}/in/part={part}")
    run = lambda: sorted(map(tuple, jobs.run_daily_request_counts(spark, f"{tmp_dir}/in/*", f"{tmp_dir}/out", f"{tmp_dir}/progress").collect()))
    first, moved, other = "2024-05-01T08:00:00", "2024-05-02T08:00:00", "2024-05-03T08:00:00"
    land(1, request("a", first, datetime(2024, 5, 1), created=first), request("b", other, datetime(2024, 5, 3), created=other))
    assert run() == [(date(2024, 5, 1), 1, 1), (date(2024, 5, 3), 1, 1)]
    land(2, request("a", moved, datetime(2024, 5, 2), "Completed", created=moved))
    assert run() == [(date(2024, 5, 2), 1, 0), (date(2024, 5, 3), 1, 1)]
    written = spark.read.parquet(f"{tmp_dir}/out/daily").collect()
    newest = max(r.batch for r in written)
    assert sorted((r.day.day, r.gone) for r in written if r.batch == newest) == [(1, True), (2, False)]


def test_nearest_node_across_the_180th_meridian(spark):
    nodes = spark.createDataFrame([(1, 10.0, 179.9995), (2, 10.0, -179.99995), (3, -60.0, 0.0)], schemas.NODES)
    points = spark.createDataFrame([(10.0, 179.99998), (10.0, -179.9994), (80.0, -100.0)], "point_lat double, point_lon double")
    got = {r.point_lon: r.node_id for r in nearest.nearest_nodes(points, nodes).collect()}
    assert got == {179.99998: 2, -179.9994: 2, -100.0: 2}


def test_cell_trend(spark):
    # One cell with two reports long ago and three of late, one of them sent twice; one cell that is no hotspot.
    rows = [("a", "2022-11-05 00:00:00"), ("b", "2022-12-05 00:00:00"), ("c", "2024-01-02 00:00:00"), ("d", "2024-01-09 00:00:00"), ("d", "2024-01-09 00:00:00"), ("e", "2023-12-31 23:59:59"), ("f", "never")]
    reports = spark.createDataFrame([(i, 46.7505, -71.2995, t) for i, t in rows] + [("z", 46.8, -71.3, "2024-02-01")], "report_id string, lat double, lon double, timestamp string")
    hot = reports.where("report_id = 'a'").select(*hotspots.grid_keys())
    got = hotspots.cell_trend(reports, hot).orderBy("month").collect()
    assert [(r.month, r.report_count, r.rising) for r in got] == [(date(2022, 11, 1), 1, True), (date(2022, 12, 1), 1, True), (date(2023, 12, 1), 1, True), (date(2024, 1, 1), 2, True)]
    assert not hotspots.cell_trend(reports, hot, date(2023, 11, 1)).where(F.col("rising")).count()


def test_daily_counts_merge_all_landed_files_at_once(spark, tmp_dir):
    rows = [request(str(i), "2024-05-01T00:00:00", datetime(2024, 5, 1)) for i in range(6)] + [request(None, "2024-05-01T00:00:00", datetime(2024, 5, 1))]
    run = lambda: jobs.run_daily_request_counts(spark, f"{tmp_dir}/in/*", f"{tmp_dir}/out", f"{tmp_dir}/progress").collect()
    for part in (1, 2):
        files.write_requests_json(spark.createDataFrame(rows, schemas.REQUESTS).repartition(3), f"{tmp_dir}/in/part={part}")
        assert [tuple(r) for r in run()] == [(date(2024, 3, 10), 7, 7)]
        assert len(glob(f"{tmp_dir}/out/daily/batch=*")) == part


def test_ingest_looks_for_repeats_in_one_pass(spark, tmp_dir):
    rows = [request(str(i % 6), "2024-05-01T00:00:00", datetime(2024, 1 + i % 6, 1)) for i in range(12)]
    files.write_requests_json(spark.createDataFrame(rows, schemas.REQUESTS).repartition(4), f"{tmp_dir}/in/part=1")
    assert jobs.run_request_ingest(spark, f"{tmp_dir}/in/*", f"{tmp_dir}/table", f"{tmp_dir}/progress").count() == 6
    assert len(glob(f"{tmp_dir}/table/batch=*")) == 1


def merged_cells(spark, folder, **options):
    """Stats of one cell from reports in many files, and how often they were merged."""
    rows = [(f"r{i}", f"46.70{i}5", "-71.3005", str(1 + i % 5), "D40", "s", "2024-01-01 00:00:00") for i in range(8)]
    files.write_reports_csv(spark.createDataFrame(rows, schemas.REPORTS_TEXT).repartition(4), f"{folder}/in/part=1")
    cells = jobs.run_cell_stats(spark, f"{folder}/in/*", f"{folder}/out", f"{folder}/progress", **options)
    return cells, len(glob(f"{folder}/out/cells/batch=*"))


def test_hotspots_are_scored_once_for_all_landed_files(spark, tmp_dir):
    cells, merges = merged_cells(spark, tmp_dir, with_hotspots=True)
    assert merges == 1 and len(glob(f"{tmp_dir}/out/hotspots/v=*")) == 1
    assert "cell_danger_score" in cells.columns


def test_cell_stats_merge_all_landed_files_at_once(spark, tmp_dir):
    cells, merges = merged_cells(spark, tmp_dir)
    assert merges == 1
    assert sorted((r.report_count, r.avg_severity) for r in cells.collect()) == [(1, float(s)) for s in (1, 1, 2, 2, 3, 3, 4, 5)]


def test_streamed_trips_share_one_prepared_network(spark, tmp_dir, monkeypatch):
    nodes = spark.createDataFrame([(1, 10.0, 10.0), (2, 10.0, 10.01), (3, 10.0, 10.02)], schemas.NODES)
    scored = spark.createDataFrame([(u, u + 1, 0, 1000.0, 0.5, "road") for u in (1, 2)], "edge_u bigint, edge_v bigint, edge_key int, length_m double, danger_weight double, highway string")
    roads = routing.road_index(scored, nodes)
    monkeypatch.setattr(route_search, "index_roads", None)  # preparing the network again would fail
    compare = partial(plans.compare_trips, nodes=nodes, scored=scored, roads=roads)
    run = lambda: jobs.run_trip_routing(spark, f"{tmp_dir}/in/*", f"{tmp_dir}/out", f"{tmp_dir}/progress", compare)
    for part in (1, 2):
        trips = [(10 * part + i, datetime(2024, part, 1), 10.0, 10.0, 10.0, 10.0 + i / 100) for i in range(3)]
        spark.createDataFrame(trips, schemas.TRIPS).repartition(3).write.parquet(f"{tmp_dir}/in/part={part}")
        got = {r.trip_id: r.shortest_length_m for r in run().collect()}
        assert got == {10 * p + i: 1000.0 * i for p in range(1, part + 1) for i in range(3)}
        assert len(glob(f"{tmp_dir}/out/batch=*")) == part
