import heapq
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pavesafe import schemas
from pavesafe.operators import detours, nearest, network, regions, route_reports, route_search, routing, shortcuts
from pavesafe.operators.components import strongly_connected_components


def brute_routes(arcs, origin, dest):
    """Test-only Dijkstra on (cost, hops, backward node list)."""
    best = {origin: (0, 0, [origin])}
    heap = [(0, 0, [origin][::-1], origin)]
    done = set()
    while heap:
        c, h, rev, x = heapq.heappop(heap)
        if x in done:
            continue
        done.add(x)
        for (u, v), w in arcs.items():
            if u != x or v in done:
                continue
            cand = (c + w, h + 1, [v] + rev)
            if v not in best or cand < (best[v][0], best[v][1], best[v][2][::-1]):
                best[v] = (cand[0], cand[1], cand[2][::-1])
                heapq.heappush(heap, (cand[0], cand[1], cand[2], v))
    return best.get(dest)


def _edges_df(spark, rows):
    return spark.createDataFrame(rows, "edge_u bigint, edge_v bigint, edge_key int, length_m double, danger_weight double")


def _wanted(spark, pairs):
    return spark.createDataFrame([(p, o, d) for p in (0, 1) for o, d in pairs], "profile_id tinyint, origin bigint, dest bigint")


def _random_graph(seed, n=14, m=42):
    """Rows of a random network whose nodes are numbered from ``100 * seed``."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(m):
        u, v = 100 * seed + rnd.randrange(n), 100 * seed + rnd.randrange(n)
        rows.append((u, v, len(rows), float(rnd.choice([100, 150, 200, 200, 250])), rnd.choice([0.050000001, 0.3, 0.8])))
    return rows


@pytest.mark.parametrize("bits, seeds", [(13, (0, 1, 2)), (1, (3, 4))])
def test_search_matches_brute_force_in_one_region_and_in_many(spark, bits, seeds):
    """Networks without a road between them, searched together."""
    n = 14
    nodes = spark.createDataFrame(
        [(100 * s + i, 12.0 * s + i * 7 % 5, float(i * 3 % 11)) for s in seeds for i in range(n)], schemas.NODES
    )
    rows = {s: _random_graph(s, n) for s in seeds}
    pairs = {s: [(100 * s + o, 100 * s + d) for o in range(0, n, 3) for d in range(n)] for s in seeds}
    graph = routing.routing_graph(_edges_df(spark, sum(rows.values(), [])))
    found = route_search.best_routes(graph, nodes, _wanted(spark, sum(pairs.values(), [])), bits)
    got = {(r.profile_id, r.origin, r.dest): (r.cost, r.hops, list(r.path)) for r in found.collect()}
    for seed in seeds:
        for pid, col, scale in ((0, 3, 1000), (1, 4, 1e9)):
            arcs = {}
            for r in rows[seed]:
                if r[0] != r[1]:
                    w = int(round(r[col] * scale))
                    arcs[(r[0], r[1])] = min(arcs.get((r[0], r[1]), w), w)
            for o, d in pairs[seed]:
                assert got.pop((pid, o, d), None) == brute_routes(arcs, o, d), (seed, pid, o, d)
    assert not got


def _every_route(arcs, origin, dest):
    """(danger, length, edges, nodes backwards) of every route that passes no node twice."""
    stack = [(0, 0, 0, [origin])]
    while stack:
        danger, length, hops, back = stack.pop()
        if back[0] == dest:
            yield danger, length, hops, back
            continue
        for v, more_length, more_danger in arcs.get(back[0], ()):
            if v not in back:
                stack.append((danger + more_danger, length + more_length, hops + 1, [v, *back]))


@pytest.mark.parametrize("bits, seeds", [(13, (0, 1)), (2, (2, 5))])
def test_safest_routes_within_caps_match_all_routes(spark, bits, seeds):
    """One region and many, with free edges, ties and pairs without a route."""
    n = 10
    nodes = spark.createDataFrame([(100 * s + i, 12.0 * s + i * 7 % 5, float(i * 3 % 11)) for s in seeds for i in range(n)], schemas.NODES)
    rows = [(u, v, k, 0.0 if k % 9 == 0 else length, danger) for s in seeds for u, v, k, length, danger in _random_graph(s, n, 34)]
    lightest = {}
    for u, v, k, length, danger in rows:
        if u != v:
            lightest[u, v] = min(lightest.get((u, v), (length, k, danger)), (length, k, danger))
    arcs = {}
    for (u, v), (length, _, danger) in lightest.items():
        arcs.setdefault(u, []).append((v, round(length * 1000), round(danger * 1e9)))
    trips = [(100 * s + o, 100 * s + d) for s in seeds for o in range(n) for d in range(n)]
    trips += [(trips[0][0], None), (None, None), trips[5]]
    snapped = spark.createDataFrame([(i, *t) for i, t in enumerate(trips)], "trip_id long, origin_node long, dest_node long")
    got = {(r.trip_id, r.budget_pct): r[2:] for r in detours.trip_alternatives(snapped, _edges_df(spark, rows), nodes, region_bits=bits).collect()}
    assert len(got) == 4 * len(trips)
    differing = 0
    for i, (o, d) in enumerate(trips):
        routes = list(_every_route(arcs, o, d)) if o is not None and d is not None else []
        for budget in (0, 10, 25, 50):
            allowed = [r for r in routes if r[1] * 100 <= (100 + budget) * min(x[1] for x in routes)]
            danger, length, _, back = min(allowed, default=(0, 0, 0, []))
            assert got[i, budget] == (bool(allowed), back[::-1], length / 1000, danger / 1e9), (o, d, budget)
        differing += got[i, 0] != got[i, 50]
    assert differing > 10


def test_regions_hold_every_node_once_and_no_more_than_their_size(spark):
    rows = [(i, 46.7 if i % 2 else i / 10, -71.3) for i in range(100)] + [(100, None, None), (7, 1.0, 1.0)]
    got = regions.node_regions(spark.createDataFrame(rows, schemas.NODES), 3).collect()
    assert sorted(r.node_id for r in got) == list(range(101))
    assert max(Counter(r.region for r in got).values()) <= 8


def _tiny(spark):
    nodes = spark.createDataFrame(
        [(1, 41.8805, -87.6315), (2, 41.8805, -87.6295), (3, 41.8785, -87.6303)], schemas.NODES
    )
    edges = spark.createDataFrame(
        [(1, 2, 0, 200.0, ["primary", "secondary"], False, None), (1, 2, 1, 170.0, ["residential"], False, None),
         (1, 3, 0, 240.0, None, True, None), (3, 2, 0, 240.0, ["residential"], True, None)],
        schemas.EDGES,
    )
    hot = spark.createDataFrame([(41880, -87631, 0.84)], "lat_idx bigint, lon_idx bigint, cell_danger_score double")
    return nodes, edges, hot


def test_small_network_routes_and_comparison(spark):
    nodes, edges, hot = _tiny(spark)
    scored = network.score_edges(edges, nodes, hot)
    weights = {(r.edge_u, r.edge_v, r.edge_key): (r.danger_weight, r.highway) for r in scored.collect()}
    assert weights[(1, 2, 0)] == (0.84 + 1e-9, "primary") and weights[(1, 3, 0)] == (0.05 + 1e-9, "unclassified")
    snapped = spark.createDataFrame([(10, 1, 2), (11, 2, 1), (12, 1, 1), (13, 1, 2), (14, None, 2)], "trip_id bigint, origin_node bigint, dest_node bigint")
    pairs = routing.route_pairs(snapped, scored, nodes)
    routes = routing.trip_routes(snapped, pairs)
    got = {(r.trip_id, r.profile): (r.reachable, list(r.path)) for r in routes.collect()}
    assert got[(10, "shortest")] == (True, [1, 2]) and got[(10, "safest")] == (True, [1, 3, 2])
    assert got[(11, "shortest")] == (False, []) and got[(12, "safest")] == (True, [1])
    steps = routing.pair_steps(pairs, scored)
    assert steps.where("profile = 'safest' and origin_node = 1 and dest_node = 2").count() == 2  # two trips, one set
    assert routing.trip_steps(routes, steps).where("trip_id = 10 and profile = 'shortest'").first().edge_key == 1
    compared = route_reports.compare_pairs(route_reports.pair_metrics(pairs, steps))
    comp = {r.trip_id: r for r in route_reports.compare_routes(snapped, compared).collect()}
    assert comp[13][1:] == comp[10][1:] and comp[14].reachable is False and comp[14].shortest_length_m == 0.0
    summary = {(r.origin_node, r.dest_node): r.trip_count for r in route_reports.od_route_summary(snapped, compared).collect()}
    assert summary == {(1, 2): 2, (2, 1): 1, (1, 1): 1}
    assert round(comp[10].danger_reduction_pct, 4) == 94.0476
    assert round(comp[10].distance_overhead_pct, 4) == 182.3529
    assert round(comp[10].time_overhead_s, 4) == 37.2149
    assert comp[11].danger_reduction_pct == 0.0 and comp[12].distance_overhead_pct == 0.0


def _haversine(a, b, c, d, r=6_371_009.0):
    y1, y2 = math.radians(a), math.radians(c)
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_nodes_match_brute_force(spark):
    rnd = random.Random(3)
    node_rows = [(i, 46.7 + rnd.random() * 0.1, -71.3 + rnd.random() * 0.1) for i in range(60)]
    node_rows.append((99, node_rows[0][1], node_rows[0][2]))  # same place as node 0: the tie goes to 0
    nodes = spark.createDataFrame(node_rows, schemas.NODES)
    pts = [(46.7 + rnd.random() * 0.1, -71.3 + rnd.random() * 0.1) for _ in range(40)]
    pts += [(48.0, -71.25), (45.0, -60.0), (node_rows[0][1], node_rows[0][2]), (-46.7, 108.7)]
    got = {(r.point_lat, r.point_lon): (r.node_id, r.dist_m) for r in nearest.nearest_nodes(
        spark.createDataFrame(pts, "point_lat double, point_lon double"), nodes).collect()}
    for p in pts:
        exp = min((_haversine(p[0], p[1], n[1], n[2]), n[0]) for n in node_rows)
        assert got[p][0] == exp[1] and abs(got[p][1] - exp[0]) < 1e-6


def test_far_points_open_few_boxes_and_match_brute_force(spark):
    rnd = random.Random(8)
    node_rows = [(i, 40 + rnd.random() * 3, rnd.choice([-1, 1]) * (179 + rnd.random())) for i in range(300)]
    node_rows += [(400, 90.0, 0.0), (401, -90.0, 10.0), (399, -90.0, 10.0)]  # two at one place: the tie goes to 399
    nodes = spark.createDataFrame(node_rows, schemas.NODES)
    pts = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(60)] + [(41.0, 180.0), (41.0, -180.0), (-90.0, 0.0)]
    points = spark.createDataFrame(pts, "point_lat double, point_lon double")
    got = {(r.point_lat, r.point_lon): r for r in nearest.far_nodes(points, nodes, 6_371_009.0).collect()}
    for p in pts:
        dist, node = min((_haversine(p[0], p[1], n[1], n[2]), n[0]) for n in node_rows)
        assert abs(got[p].dist_m - dist) < 1e-6 and (got[p].node_id == node or p[0] == -90.0 and got[p].node_id in (399, 401))
    assert [r.node_id for r in nearest.nearest_nodes(points.limit(3), nodes.limit(0)).collect()] == [None] * 3


def test_trip_ends_without_a_place_stay_unsnapped(spark):
    nodes = spark.createDataFrame([(1, 46.7, -71.3)], schemas.NODES)
    trips = spark.createDataFrame(
        [(1, 46.7, -71.3, float("nan"), 1.0), (2, None, 2.0, 46.701, -71.3)],
        "trip_id long, origin_lat double, origin_lon double, dest_lat double, dest_lon double",
    )
    got = {r.trip_id: (r.origin_node, r.dest_node) for r in nearest.snap_trips(trips, nodes).collect()}
    assert got == {1: (1, None), 2: (None, 1)}


@pytest.mark.parametrize("cell", (3, 10, 128))
def test_shortcuts_match_a_plain_search(monkeypatch, cell):
    """Best keys from several entries, over many cells and in one."""
    monkeypatch.setattr(shortcuts, "CELL", cell)
    rnd = random.Random(cell)
    arcs = [(rnd.randrange(60), rnd.randrange(60), rnd.randrange(5)) for _ in range(150)]
    ways = shortcuts.Shortcuts.unpacked(shortcuts.Shortcuts(list(range(60)), arcs).packed())
    for _ in range(30):
        entries = [(rnd.randrange(60), rnd.randrange(9) * shortcuts.ONE_COST) for _ in range(rnd.randrange(1, 4))]
        least = [shortcuts.NO_WAY] * 60
        for node, key in entries:
            least[node] = min(least[node], key)
        for _ in range(60):
            for u, v, w in arcs:
                if least[u] < shortcuts.NO_WAY:
                    least[v] = min(least[v], least[u] + w * shortcuts.ONE_COST + 1)
        assert [min(k, shortcuts.NO_WAY) for k in ways.spread(entries)] == least


@pytest.mark.parametrize("bits", (13, 2))
def test_components_match_brute_force_in_one_region_and_in_many(spark, bits):
    rnd = random.Random(5)
    n = 24
    arcs = {(rnd.randrange(n - 2), rnd.randrange(n - 2)) for _ in range(44)}
    nodes = spark.createDataFrame([(i, float(i * 7 % 5), float(i * 3 % 11)) for i in range(n)], schemas.NODES)
    arc_df = spark.createDataFrame(sorted(arcs) + [(0, 999)], "src bigint, dst bigint")

    def reach(s):
        seen, stack = {s}, [s]
        while stack:
            x = stack.pop()
            for u, v in arcs:
                if u == x and v not in seen:
                    seen.add(v)
                    stack.append(v)
        return seen

    r = {i: reach(i) for i in range(n)}
    exp = {i: min(j for j in range(n) if j in r[i] and i in r[j]) for i in range(n)}
    sizes = Counter(exp.values())
    assert 2 < len(sizes) < n
    found = strongly_connected_components(nodes, arc_df, bits).collect()
    assert sorted(found) == [(i, exp[i], sizes[exp[i]]) for i in range(n)]


def test_edge_attributes_keep_every_edge(spark, small):
    from pavesafe.plans import network as plans

    edges = spark.read.parquet(f"{small}/road_edges.parquet")
    assert plans.edge_attributes(spark, small).count() == edges.count()
    scored = plans.edge_danger_scoring(spark, small)
    assert scored.where(F.col("danger_weight") <= 0).count() == 0


def test_two_cost_searches_are_shared_out(spark, monkeypatch):
    nodes = spark.createDataFrame([(i, 10.0, 10 + i / 1000) for i in range(41)], schemas.NODES)
    scored = spark.createDataFrame([(i, i + 1, 0, 100.0, 0.5, "road") for i in range(40)], "edge_u bigint, edge_v bigint, edge_key int, length_m double, danger_weight double, highway string")
    groups, deal = [], detours.by_group
    monkeypatch.setattr(detours, "by_group", lambda df, keys: groups.append(df.select(*keys).distinct().count()) or deal(df, keys))
    found = detours.safest_within(scored, nodes, spark.createDataFrame([(0, i) for i in range(1, 41)], "origin bigint, dest bigint"), (0,))
    assert {(r.dest, r.length_m) for r in found.collect()} == {(i, 100.0 * i) for i in range(1, 41)}
    assert max(groups) > 12  # 40 destinations in one region make 3 buckets


def test_far_points_get_the_same_node_with_and_without_the_pyramid(spark, monkeypatch):
    rnd = random.Random(5)
    nodes = spark.createDataFrame([(i, rnd.uniform(-80, 80), rnd.uniform(-180, 180)) for i in range(60)], schemas.NODES)
    points = spark.createDataFrame([(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(50)], "point_lat double, point_lon double")

    def found():
        return sorted(tuple(r) for r in nearest.nearest_nodes(points, nodes).collect())

    monkeypatch.setattr(nearest, "FEW_DISTANCES", 0)
    by_boxes = found()
    monkeypatch.setattr(nearest, "FEW_DISTANCES", 60 * 50)
    monkeypatch.setattr(nearest, "far_nodes", None)  # few distances need no pyramid
    assert found() == by_boxes and len(by_boxes) == 50
