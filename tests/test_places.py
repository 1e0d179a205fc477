"""Streets, recurring damage and standing-out cells against brute force."""

import datetime as dt
import math
import random

import duckdb
import pytest

from pavesafe import schemas
from pavesafe.operators import cleaning, hotspots, recurrence, streets, zones
from pavesafe.plans import reports

R = 6_371_009.0


def flat_distance(lat, lon, a, b):
    def flat(p):
        return R * math.cos(math.radians(lat)) * math.radians((p[1] - lon + 180) % 360 - 180), R * math.radians(p[0] - lat)

    (xa, ya), (xb, yb) = flat(a), flat(b)
    dx, dy = xb - xa, yb - ya
    t = max(0.0, min(1.0, -(xa * dx + ya * dy) / (dx * dx + dy * dy))) if dx or dy else 0.0
    return math.hypot(xa + t * dx, ya + t * dy)


@pytest.mark.parametrize("lat_0, lon_0", [(46.7, -71.3), (-60.0, 179.995)])
def test_nearest_streets_match_brute_force(spark, lat_0, lon_0):
    rnd = random.Random(4)
    places = {i: (lat_0 + rnd.random() * 0.02, (lon_0 + rnd.random() * 0.02 + 180) % 360 - 180) for i in range(40)}
    places[40], places[41] = places[3], places[5]  # other nodes at the same places: streets that tie
    pairs = {(rnd.randrange(40), rnd.randrange(40)) for _ in range(30)} | {(3, 5), (40, 41), (3, 40), (41, 77)}
    edges = spark.createDataFrame([(u, v, 0, 1.0, None, False, rnd.choice([None, "b", "a"])) for u, v in pairs], schemas.EDGES)
    nodes = spark.createDataFrame([(i, *p) for i, p in places.items()], schemas.NODES)
    points = [(lat_0 + rnd.random() * 0.022, (lon_0 + rnd.random() * 0.022 + 180) % 360 - 180) for _ in range(200)]
    lines = streets.streets(edges, nodes)
    got = {(r.lat, r.lon): (r.node_a, r.node_b) for r in streets.nearest_streets(spark.createDataFrame(points, "lat double, lon double"), lines).collect()}
    known = sorted({(min(p), max(p)) for p in pairs if p[0] != p[1] and max(p) < 42})
    assert lines.count() == len(known) and 20 < len(got) < 200
    for p in points:
        far = {s: flat_distance(*p, places[s[0]], places[s[1]]) for s in known}
        least = min(far.values())
        assert got.get(p) == (min(s for s in known if far[s] <= least + 0.001) if least <= 100 else None)


def test_repair_list_sums_up_every_report(spark):
    nodes = spark.createDataFrame([(1, 10.0, 10.0), (2, 10.0, 10.01), (3, 10.01, 10.0)], schemas.NODES)
    edges = spark.createDataFrame([(2, 1, 0, 1.0, None, False, "b"), (1, 2, 0, 1.0, None, False, "a"), (1, 3, 0, 1.0, None, False, None)], schemas.EDGES)
    clean = spark.createDataFrame(
        [(10.0001, 10.005, 3, True), (10.0002, 10.006, 5, None), (10.005, 10.0, 2, False), (11.0, 10.0, 1, True)],
        "lat double, lon double, severity int, is_pothole boolean",
    )
    got = sorted(streets.street_repair_list(clean, edges, nodes).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 2, "a", 2, 1, 5, 4.0), (1, 3, None, 1, 0, 2, 2.0), (None, None, None, 1, 1, 1, 1.0)]


def test_next_request_matches_brute_force(spark):
    rnd = random.Random(6)
    start, rows = dt.datetime(2024, 3, 9), []
    for i in range(300):
        # Few times and places, so that many are equal; some requests are closed before they were created.
        made, closed = (start + dt.timedelta(hours=rnd.randrange(120)) for _ in range(2))
        rows.append((f"SR{i:03}", rnd.choice(["1.5", "1.50001", "2.0", "NaN", None, "95"]), "3.0", made.isoformat() + ".250",
                     rnd.choice([None, "N/A", closed.isoformat() + ".900", closed.isoformat() + ".900"])))
    table = spark.createDataFrame(rows, "service_request_number string, latitude string, longitude string, creation_date string, closed_date string")
    got = {r[0]: tuple(r)[1:] for r in recurrence.repair_recurrence(table).collect()}

    def second(text):
        return dt.datetime.fromisoformat(text[:19])

    placed = [r for r in rows if r[1] in ("1.5", "1.50001", "2.0")]
    closed = [r for r in placed if r[4] not in (None, "N/A")]
    assert got.keys() == {r[0] for r in closed}
    for r in closed:
        at = second(r[4])
        later = [(second(o[3]), o[0]) for o in placed if o[0] != r[0] and math.floor(float(o[1]) / 0.00005) == math.floor(float(r[1]) / 0.00005) and second(o[3]) > at]
        new = min(later, default=None)
        assert got[r[0]] == (at, new and new[1], new and (new[0] - at).days)


def test_significance_equals_sql_and_has_no_score_without_spread(spark, small):
    got = {(r.lat_idx, r.lon_idx): tuple(r) for r in reports.hotspot_significance(spark, small).collect()}
    db = duckdb.connect()
    db.execute(f"CREATE VIEW road_reports AS SELECT * FROM '{small}/road_reports.parquet'")
    expected = db.execute(reports.HOTSPOT_SIGNIFICANCE_SQL).fetchall()
    assert len(got) == len(expected) > 100
    for row in expected:
        assert got[row[:2]][:5] == row[:5] and got[row[:2]][5] == pytest.approx(row[5], rel=1e-9)
    cells = spark.createDataFrame([(0, 0, 4), (5, 5, 4)], "lat_idx long, lon_idx long, report_count long")
    assert [r.z_score for r in hotspots.cell_significance(cells).collect()] == [None, None]
    assert [tuple(r) for r in hotspots.cell_significance(cells.limit(1)).collect()] == [(0, 0, 4, 1, 4, None)]
    assert hotspots.cell_significance(cells.limit(0)).count() == 0


@pytest.mark.parametrize("bits", (13, 3))
def test_zones_hold_all_touching_significant_cells(spark, bits):
    """A long snake, a pair that touches at a corner, and quiet cells in between."""
    loud = {(0, -j) for j in range(12)} | {(i, -12) for i in range(1, 9)} | {(20, 5), (21, 6)}
    rows = [(i, j, 50 + i if (i, j) in loud else 1, 3.0 if (i + j) % 2 else 4.0) for i in range(-3, 25) for j in range(-16, 10)]
    cells = spark.createDataFrame(rows, "lat_idx long, lon_idx long, report_count long, avg_severity double")
    high = {(r.lat_idx, r.lon_idx) for r in hotspots.cell_significance(cells).collect() if r.z_score >= 1.96}
    of = {(i, j): (n, round(n * s)) for i, j, n, s in rows}
    expected = []
    while high:
        zone, edge = set(), {min(high)}
        while edge:
            zone |= edge
            high -= edge
            edge = {(i + a, j + b) for i, j in edge for a in (-1, 0, 1) for b in (-1, 0, 1)} & high
        count = sum(of[c][0] for c in zone)
        expected.append((*min(zone), len(zone), count, sum(of[c][1] for c in zone) / count))
    got = sorted(tuple(r) for r in zones.hotspot_zones(cells, region_bits=bits).collect())
    assert len(expected) > 1 and [r[:4] for r in got] == [r[:4] for r in sorted(expected)]
    assert [r[4] for r in got] == pytest.approx([r[4] for r in sorted(expected)])
    assert zones.hotspot_zones(cells.limit(0)).count() == 0


def test_one_pass_gives_the_same_reports_and_audit(spark, small):
    from pavesafe.sources.files import landed_reports

    landed = landed_reports(spark, small)
    for rows in (landed, landed.limit(0)):
        groups = cleaning.judged_groups(rows)
        assert cleaning.audit_of_groups(groups).collect() == cleaning.cleaning_audit(rows).collect()
        kept, clean = cleaning.survivors(groups), cleaning.clean_reports(rows)
        assert kept.schema == clean.schema and kept.exceptAll(clean).isEmpty() and clean.exceptAll(kept).isEmpty()
