"""Damage episodes, open requests and repair gains against brute force."""

import datetime as dt
import math
import random
from collections import defaultdict

import duckdb
import pytest

from pavesafe import schemas
from pavesafe.operators import episodes, network, route_reports, routing
from pavesafe.plans import reports

VALID = "report_id string, lat double, lon double, severity int, damage_type string, source string, timestamp string"


@pytest.mark.parametrize("gap", (1, 5, 720))
def test_episodes_match_brute_force(spark, gap):
    rnd = random.Random(gap)
    start, rows = dt.datetime(1969, 12, 20), []
    for i in range(500):
        at = start + dt.timedelta(minutes=30 * rnd.randrange(120 * gap))
        rows.append((f"R{rnd.randrange(300)}", rnd.choice([1.0, 1.00001, 2.0, -2.0]), 3.0, rnd.randrange(1, 6), None, None, rnd.choice([str(at)] * 9 + ["N/A", None])))
    rows += rows[:40]
    got = {tuple(r) for r in episodes.damage_episodes(spark.createDataFrame(rows, VALID), gap).collect()}
    places = defaultdict(list)
    for name, lat, lon, severity, _, _, at in rows:
        if at and at != "N/A":
            places[math.floor(lat / 0.00005), math.floor(lon / 0.00005)].append((dt.datetime.fromisoformat(at), name, severity))
    expected = set()
    for place, seen in places.items():
        groups = []
        for r in sorted(seen):
            if groups and r[0] - groups[-1][-1][0] <= dt.timedelta(hours=gap):
                groups[-1].append(r)
            else:
                groups.append([r])
        expected |= {(*place, g[0][0], g[-1][0], len({r[1] for r in g}), max(r[2] for r in g)) for g in groups}
    assert got == expected and len(got) > 10


def test_episodes_equal_sql(spark, small):
    db = duckdb.connect()
    db.execute(f"CREATE VIEW road_reports AS SELECT * FROM '{small}/road_reports.parquet'")
    assert sorted(map(tuple, reports.damage_episodes(spark, small).collect())) == sorted(db.execute(reports.DAMAGE_EPISODES_SQL).fetchall())


def test_open_share_matches_brute_force(spark):
    rnd = random.Random(2)
    latest, rows = dt.datetime(2024, 6, 1, 12), []
    for i in range(400):
        made = latest - dt.timedelta(hours=rnd.randrange(24 * 300))
        closed = made + dt.timedelta(hours=rnd.randrange(-30, 900))
        rows.append((rnd.choice(["Open", "Open - Dup", "Closed", "open", None]), rnd.choice([made.isoformat()] * 9 + ["N/A"]),
                     rnd.choice([None, closed.isoformat() + ".750"]), (latest if i == 7 else made).isoformat()))
    table = spark.createDataFrame(rows, "status string, creation_date string, closed_date string, last_modified_date string")
    years = defaultdict(list)
    for status, made, closed, _ in rows:
        if made != "N/A" and (closed or status in ("Open", "Open - Dup")):
            made = dt.datetime.fromisoformat(made)
            day = ((dt.datetime.fromisoformat(closed[:19]) if closed else latest) - made).days
            if day >= 0:
                years[made.year].append((day, bool(closed)))
    expected = {}
    for year, ages in years.items():
        share = 1.0
        for day in sorted({d for d, closed in ages if closed}):
            at_risk, closed = sum(d >= day for d, _ in ages), sum(a == (day, True) for a in ages)
            share *= 1 - closed / at_risk
            expected[year, day] = (at_risk, closed, pytest.approx(share, abs=1e-12))
    got = {(r.year, r.day): (r.at_risk, r.closed, r.open_share) for r in episodes.repair_survival(table).collect()}
    assert got == expected and len(years) == 2
    assert episodes.repair_survival(table.limit(0)).count() == 0


def test_repair_gain_counts_every_trip(spark):
    nodes = spark.createDataFrame([(1, 10.0002, 10.0002), (2, 10.0004, 10.0006), (3, 10.0004, 10.0104)], schemas.NODES)
    edges = spark.createDataFrame([(1, 2, 0, 50.0, None, False, None), (2, 1, 0, 50.0, None, False, None), (2, 3, 0, 900.0, None, False, None)], schemas.EDGES)
    hot = spark.createDataFrame([(10000, 10000, 0.55), (10000, 10005, 0.85), (7, 7, 0.6)], "lat_idx bigint, lon_idx bigint, cell_danger_score double")
    scored = network.score_edges(edges, nodes, hot)
    snapped = spark.createDataFrame([(1, 1, 3), (2, 1, 3), (3, 2, 1), (4, 3, 1), (5, None, 1), (6, 2, 2)], "trip_id bigint, origin_node bigint, dest_node bigint")
    steps = routing.pair_steps(routing.route_pairs(snapped, scored, nodes), scored)
    got = route_reports.hotspot_repair_gain(hot, network.hotspot_edges(edges, nodes, hot), snapped, steps)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == {
        (10000, 10000): (3, 3, 150.0, pytest.approx(1.5)), (10000, 10005): (2, 2, 1800.0, pytest.approx(1.6)), (7, 7): (0, 0, 0.0, 0.0)
    }


def test_steps_of_routes_are_not_sent_to_every_task(spark, capsys):
    # Many steps that Spark takes for few, and fewer than there are hotspot edges.
    steps = spark.createDataFrame([(1, 2, 0)], "from_node bigint, to_node bigint, edge_key int")
    hot_edges = spark.range(10**7).selectExpr("id edge_u", "id + 1 edge_v", "0 edge_key", "id lat_idx", "id lon_idx")
    found = route_reports.steps_on_hotspots(steps, hot_edges)
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert found.select("lat_idx").collect() == [(1,)]
