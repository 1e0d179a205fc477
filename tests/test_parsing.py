import math
import random
import re

from pyspark.sql import functions as F

from pavesafe import schemas
from pavesafe.functions.formatting import fixed_decimals
from pavesafe.functions.parsing import parse_double, parse_int, parse_iso_time, parse_report_time, seconds_text
from pavesafe.operators import cleaning, merge
from pavesafe.sources import files


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {dtype}")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_parse_double_accepts_decimal_nan_and_infinities(spark):
    got = _one(spark, parse_double, ["1.5", "-2", "+3.", ".5", "1e3", "NaN", "Inf", "Infinity", "-Inf", "-Infinity"])
    assert got[:5] == [1.5, -2.0, 3.0, 0.5, 1000.0]
    assert math.isnan(got[5])
    assert got[6:] == [math.inf, math.inf, -math.inf, -math.inf]


def test_parse_double_rejects_other_text(spark):
    assert _one(spark, parse_double, ["abc", "", " 1.5", "1d", "46,7512", "n/a", "unknown", None]) == [None] * 8


def test_parse_int_digits_only(spark):
    assert _one(spark, parse_int, ["3", "-1", "+4", "3.0", "", "99999999999", None]) == [3, -1, 4, None, None, None, None]


def test_report_time_forms(spark):
    got = _one(spark, parse_report_time, ["2024-01-05 10:11:12", "2024-01-05", "2024-01-05 10:11:12.250",
                                          "not-a-date", "31/12/2024", "2024", None])
    assert [str(g) if g else None for g in got] == [
        "2024-01-05 10:11:12", "2024-01-05 00:00:00", "2024-01-05 10:11:12.250000", None, None, None, None]


def test_iso_time_to_seconds_text_drops_fraction(spark):
    got = _one(spark, lambda c: seconds_text(parse_iso_time(c)),
               ["2024-01-05T10:11:12.999", "2024-01-05T10:11:12", "2024-01-05", "N/A", None])
    assert got == ["2024-01-05 10:11:12", "2024-01-05 10:11:12", "2024-01-05 00:00:00", None, None]


def test_fixed_decimals_is_correctly_rounded(spark):
    rnd = random.Random(7)
    values = [0.1235, 3.125, 0.8125, 0.15, 2.675, 0.0005, 1.0, 0.999999]
    values += [round(rnd.uniform(0, 5), rnd.choice([3, 4, 6])) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", fixed_decimals(F.col("x"), 3).alias("a"), fixed_decimals(F.col("x"), 2).alias("b")).collect()
    for r in rows:
        assert r.a == f"{r.x:.3f}", r
        assert r.b == f"{r.x:.2f}", r


# A made-up dirty report file: every line tests one parsing or validity rule.
DIRTY_CSV = """report_id,lat,lon,severity,damage_type,source,timestamp
b01,41.8805,-87.6305,3,D40,t,2018-12-01 00:00:00
b02,90,-180,1,D20,t,2018-12-01 00:00:00
b03,-90,180,5,,t,not-a-date
,41.8805,-87.6305,3,D40,t,2018-12-01 00:00:00
b05,NaN,-87.6305,3,D40,t,2018-12-01 00:00:00
b06,abc,-87.6305,3,D40,t,2018-12-01 00:00:00
b07,41.8805,-87.6305,3.0,D40,t,2018-12-01 00:00:00
b08,41.8805
b09,Inf,-87.6305,3,D40,t,2018-12-01 00:00:00
b10,95,-190,9,D40,t,2018-12-01 00:00:00
b11,41.8805,180.01,3,D40,t,2018-12-01 00:00:00
b12,41.8805,-87.6305,0,D40,t,2018-12-01 00:00:00
b13,41.8805,-87.6305,6,D40,t,2018-12-01 00:00:00
"""


def test_dirty_csv_scan_and_rules(spark, tmp_dir):
    from pavesafe.operators import cleaning

    path = f"{tmp_dir}/dirty.csv"
    with open(path, "w") as fh:
        fh.write(DIRTY_CSV)
    reports = files.read_reports_csv(spark, path)
    assert reports.count() == 13
    b08 = reports.where("report_id = 'b08'").first()
    assert b08.lat == 41.8805 and b08.lon is None and b08.severity is None
    audit = cleaning.cleaning_audit(reports).first()
    assert (audit.raw_rows, audit.r1_removed, audit.r2_removed, audit.r3_removed, audit.r4_removed) == (13, 5, 2, 1, 2)
    assert audit.valid_rows == 3
    clean = {r.report_id: r for r in cleaning.clean_reports(reports).collect()}
    assert sorted(clean) == ["b01", "b02", "b03"]
    assert [clean[k].is_pothole for k in ("b01", "b02", "b03")] == [True, False, None]
    assert clean["b03"].timestamp is None
    text = spark.read.schema(files.schemas.REPORTS_TEXT).option("header", True).csv(path)
    rules = {r.report_id: r.rule for r in cleaning.rejected_reports(text).collect()}
    assert rules["b10"] == "R2" and rules["b11"] == "R3" and rules["b13"] == "R4" and rules["b06"] == "R1"


def test_reports_csv_round_trip(spark, tmp_dir, small):
    reports = files.landed_reports(spark, small)
    files.write_reports_csv(reports, f"{tmp_dir}/out")
    back = files.read_reports_csv(spark, f"{tmp_dir}/out")
    assert back.exceptAll(reports).count() == 0 and reports.exceptAll(back).count() == 0


def test_requests_json_round_trip(spark, tmp_dir, small):
    landed = files.landed_requests(spark, small)
    files.write_requests_json(landed, f"{tmp_dir}/req")
    back = files.read_requests(spark, f"{tmp_dir}/req")
    assert back.exceptAll(landed).count() == 0 and landed.exceptAll(back).count() == 0


def test_request_scan_survives_bad_lines(spark, tmp_dir):
    # made-up landed lines: one good object, one broken line, one unknown field
    with open(f"{tmp_dir}/r.json", "w") as fh:
        fh.write('{"service_request_number": "SR24-1", "status": " Open", "landed_at": "2024-01-01T00:00:00Z"}\n')
        fh.write("not json at all\n")
        fh.write('{"service_request_number": "SR24-2", "extra": 5, "latitude": ""}\n')
    rows = files.read_requests(spark, f"{tmp_dir}/r.json").collect()
    assert len(rows) == 3
    assert rows[0].status == " Open"
    assert rows[2].latitude == ""


def test_each_number_of_a_report_is_parsed_once(spark):
    text = spark.createDataFrame([("a", "46.7", "-71.2", "3", "D40", "s", None)], schemas.REPORTS_TEXT)
    for rows in (cleaning.clean_reports(files.parse_reports(text)), cleaning.rejected_reports(text), merge.clean_state(text)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert [len(re.findall(rf"RLIKE\((text_)?{c}#", plan)) for c in ("lat", "lon", "severity")] == [1, 1, 1]
