from pavesafe import schemas
from pavesafe.plans import stages
from pavesafe.sources import files
from pavesafe.sources.workspace import new_work_dir

# made-up reports: three near one another in a cell, one sent twice, and one per broken rule
REPORTS = [
    ("A-1", "46.70010", "-71.20010", "4", "D40", "app", "2024-05-01 10:00:00"),
    ("A-2", "46.70030", "-71.20030", "2", "D20", "app", "2024-05-02"),
    ("A-3", "46.70050", "-71.20050", "3", None, "app", "never"),
    ("A-3", "46.70050", "-71.20050", "3", None, "app", "never"),
    ("B-1", None, "-71.2", "3", 'said "deep, wide"', "app", None),
    ("B-2", "95.1", "-71.2", "3", "D40", "app", None),
    ("B-3", "46.7", "180.01", "3", "D40", "app", None),
    ("B-4", "46.7", "-71.2", "6", "D40", "app", None),
    ("B-5", "46.7", "-71.2", "", "D40", "app", None),
]


def test_stages_hand_over_through_their_tables(spark):
    out = new_work_dir(spark, "stages-test")
    files.write_reports_csv(spark.createDataFrame(REPORTS, schemas.REPORTS_TEXT), f"{out}/csv")
    for _ in range(2):  # a second run replaces the first one's tables
        clean = stages.clean_report_files(spark, f"{out}/csv", f"{out}/clean", f"{out}/audit")
    assert sorted((r.report_id, r.severity, r.is_pothole) for r in clean.collect()) == [
        ("A-1", 4, True), ("A-2", 2, False), ("A-3", 3, None)]
    audit = spark.read.parquet(f"{out}/audit").first().asDict()
    assert audit == {"raw_rows": 9, "r1_removed": 2, "r2_removed": 1, "r3_removed": 1, "r4_removed": 1,
                     "valid_rows": 4, "duplicates_removed": 1, "clean_rows": 3}

    rejected = stages.quarantine_report_files(spark, f"{out}/csv", f"{out}/quarantine").collect()
    rules = dict(zip(("B-1", "B-2", "B-3", "B-4", "B-5"), ("R1", "R2", "R3", "R4", "R1")))
    assert sorted(map(tuple, rejected)) == sorted((*r, rules[r[0]]) for r in REPORTS if r[0] in rules)

    (cell,) = stages.score_hotspot_cells(spark, f"{out}/clean", f"{out}/cells").collect()
    assert (cell.lat_idx, cell.lon_idx, cell.report_count, cell.avg_severity, cell.pothole_count) == (46700, -71201, 3, 3.0, 1)
    assert cell.cell_danger_score == 0.84  # 0.6 * 3 / 3 + 0.4 * 3 / 5

    spark.createDataFrame([(1, 46.7001, -71.2001), (2, 46.7005, -71.2005), (3, 46.8, -71.3)], schemas.NODES).write.parquet(f"{out}/nodes")
    spark.createDataFrame([(1, 2, 0, None, [], True, None), (2, 3, 0, 9.0, ["trunk", "x"], True, None), (3, 4, 0, 9.0, None, True, None)],
                          schemas.EDGES).write.parquet(f"{out}/edges")
    scored = stages.score_road_edges(spark, f"{out}/nodes", f"{out}/edges", f"{out}/cells", f"{out}/scored")
    assert sorted(map(tuple, scored.collect())) == [
        (1, 2, 0, 0.0, 0.84 + 1e-9, "unclassified"), (2, 3, 0, 9.0, 0.05 + 1e-9, "trunk")]

    (rolled,) = stages.roll_up_report_files(spark, f"{out}/csv").collect()
    assert tuple(rolled) == (46700, -71201, 4, 3.0)
