"""Report cleaning: four validity rules, near-duplicate removal and typing.

Rules, judged in order; a row that breaks several counts under the first:

* R1: report_id, lat, lon or severity missing, or lat or lon NaN;
* R2: lat outside [-90, 90];
* R3: lon outside [-180, 180];
* R4: severity outside [1, 5].

Near-duplicates share a 0.00005-degree cell.  Each cell keeps its most severe
report, then the smallest report_id, then the smallest remaining columns.  The
survivor is chosen with a ``min(struct)`` aggregate rather than a ranked window:
the aggregate combines map-side, so a cell holding a third of all rows (a depot
where camera vehicles stand) is reduced in every task before the shuffle instead
of being sorted in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pavesafe import schemas
from pavesafe.config import DEFAULT, HazardConfig
from pavesafe.functions.grid import cell_index
from pavesafe.functions.parsing import parse_report_time
from pavesafe.sources.files import parsed_report_columns

RULES = ("R1", "R2", "R3", "R4")


def first_broken_rule(config: HazardConfig = DEFAULT) -> Column:
    """The first rule a parsed report breaks, or null if it passes all four."""
    lat, lon, sev = F.col("lat"), F.col("lon"), F.col("severity")
    missing = (
        F.col("report_id").isNull() | lat.isNull() | lon.isNull() | sev.isNull() | F.isnan(lat) | F.isnan(lon)
    )
    return (
        F.when(missing, F.lit("R1"))
        .when(~lat.between(config.lat_min, config.lat_max), F.lit("R2"))
        .when(~lon.between(config.lon_min, config.lon_max), F.lit("R3"))
        .when(~sev.between(config.severity_min, config.severity_max), F.lit("R4"))
    )


def passes_rules(config: HazardConfig = DEFAULT) -> Column:
    """Conjunctive form of the four rules, so Parquet scans can take the
    range bounds as pushed filters.  A range test is false for NaN (NaN sorts
    above every number) and null for null, so it covers rule R1's null and
    NaN checks; a null result counts as failing (``where`` and ``count_if``
    both read it so).  Each parsed column is referenced only by its range,
    which keeps the number of inlined parses per row low once Catalyst pushes
    this filter into the parsing projection."""
    lat, lon, sev = F.col("lat"), F.col("lon"), F.col("severity")
    return (
        F.col("report_id").isNotNull()
        & lat.between(config.lat_min, config.lat_max)
        & lon.between(config.lon_min, config.lon_max)
        & sev.between(config.severity_min, config.severity_max)
    )


def valid_reports(reports: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """Parsed reports passing R1 to R4; repeated rows stay repeated."""
    return reports.where(passes_rules(config))


def with_rule(reports: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    return reports.withColumn("rule", first_broken_rule(config))


def dedup_cell(config: HazardConfig = DEFAULT) -> list[Column]:
    return [
        cell_index("lat", config.dedup_precision).alias("lat_idx5"),
        cell_index("lon", config.dedup_precision).alias("lon_idx5"),
    ]


def survivor_order() -> Column:
    """Smallest struct wins: highest severity, smallest id, then the rest."""
    return F.struct(
        (-F.col("severity")).alias("_neg_severity"),
        *[F.col(c) for c in schemas.REPORT_COLUMNS if c != "severity"],
        F.col("severity"),
    )


def dedup_reports(valid: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """One report per near-duplicate cell (the survivor), untyped."""
    cells = valid.select(*dedup_cell(config), survivor_order().alias("s"))
    return cells.groupBy("lat_idx5", "lon_idx5").agg(F.min("s").alias("s")).select(
        *[F.col(f"s.{c}") for c in schemas.REPORT_COLUMNS]
    )


def type_reports(reports: DataFrame) -> DataFrame:
    """Zone-less timestamp and the pothole flag (null when the type is null)."""
    return reports.select(
        *[F.col(c) for c in schemas.REPORT_COLUMNS[:6]],
        parse_report_time("timestamp").alias("timestamp"),
        (F.col("damage_type") == F.lit("D40")).alias("is_pothole"),
    )


def clean_reports(reports: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """Parsed reports -> validated, deduplicated, typed clean reports."""
    return type_reports(dedup_reports(valid_reports(reports, config), config))


def rejected_reports(text: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """Quarantine rows: the original text of each row that fails a rule, with
    the first rule it breaks.  Rows are judged on their parsed values."""
    judged = text.select(
        *[F.col(c).alias(f"text_{c}") for c in schemas.REPORT_COLUMNS], *parsed_report_columns()
    )
    return judged.select(
        *[F.col(f"text_{c}").alias(c) for c in schemas.REPORT_COLUMNS], first_broken_rule(config).alias("rule")
    ).where(F.col("rule").isNotNull())


def cleaning_audit(reports: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """One-row audit: raw rows, removals per first broken rule, valid rows,
    near-duplicates removed and clean rows.

    Raw and rule counts are one aggregate pass; clean rows are the number of
    distinct dedup cells among valid rows, from the dedup aggregate.  Empty
    input gives one row of zeros.
    """
    rule = first_broken_rule(config)
    counts = reports.select(rule.alias("rule")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *[F.count_if(F.col("rule") == F.lit(r)).alias(f"{r.lower()}_removed") for r in RULES],
        F.count_if(F.col("rule").isNull()).alias("valid_rows"),
    )
    clean_rows = dedup_reports(valid_reports(reports, config), config).agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("clean_rows", clean_rows).select(
        "raw_rows",
        "r1_removed",
        "r2_removed",
        "r3_removed",
        "r4_removed",
        "valid_rows",
        (F.col("valid_rows") - F.col("clean_rows")).alias("duplicates_removed"),
        "clean_rows",
    )


def judged_groups(reports: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """All that cleaning and its audit need, from one pass over the reports: a row
    for each broken ``rule``, and one with a null rule for each near-duplicate cell
    of valid rows with its survivor ``s``; ``n`` counts their rows."""
    valid = F.col("rule").isNull()
    return (
        with_rule(reports, config)
        .select("rule", *[F.when(valid, c).alias(f"cell_{i}") for i, c in enumerate(dedup_cell(config))],
                F.when(valid, survivor_order()).alias("s"))
        .groupBy("rule", "cell_0", "cell_1")
        .agg(F.count(F.lit(1)).alias("n"), F.min("s").alias("s"))
    )


def survivors(groups: DataFrame) -> DataFrame:
    """The clean reports among ``judged_groups``."""
    kept = groups.where(F.col("rule").isNull())
    return type_reports(kept.select(*[F.col(f"s.{c}").alias(c) for c in schemas.REPORT_COLUMNS]))


def audit_of_groups(groups: DataFrame) -> DataFrame:
    """The row of ``cleaning_audit`` from ``judged_groups``."""
    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    valid = F.col("rule").isNull()
    return groups.agg(
        total(F.lit(True)).alias("raw_rows"),
        *[total(F.col("rule") == F.lit(r)).alias(f"{r.lower()}_removed") for r in RULES],
        total(valid).alias("valid_rows"),
        (total(valid) - F.count_if(valid)).alias("duplicates_removed"),
        F.count_if(valid).alias("clean_rows"),
    )


def dedup_groups(reports: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """Near-duplicate cells with two or more valid rows: size, survivor,
    dropped rows, distinct ids and the survivor's severity."""
    valid = valid_reports(reports, config).select(*dedup_cell(config), "report_id", survivor_order().alias("s"))
    groups = valid.groupBy("lat_idx5", "lon_idx5").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("s").alias("s"),
        F.count_distinct("report_id").alias("distinct_ids"),
    )
    return groups.where(F.col("row_count") >= 2).select(
        "lat_idx5",
        "lon_idx5",
        "row_count",
        F.col("s.report_id").alias("survivor_id"),
        (F.col("row_count") - 1).alias("dropped"),
        "distinct_ids",
        F.col("s.severity").alias("max_severity"),
    )


def duplicate_report_ids(text: DataFrame) -> DataFrame:
    """Ids on two or more landed rows, with how many distinct full rows they
    carry (nulls equal to nulls); more than one means conflicting versions.

    Two aggregates: first per distinct full row (collapsing exact re-sends
    map-side), then per id.
    """
    per_row = text.where(F.col("report_id").isNotNull()).groupBy(*schemas.REPORT_COLUMNS).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_id = per_row.groupBy("report_id").agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_id.where(F.col("row_count") >= 2).select(
        "report_id",
        F.col("row_count").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
        (F.col("distinct_rows") > 1).alias("conflicting"),
    )


def report_source_mix(reports: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """Per source and damage type: raw rows, valid rows and rows surviving dedup.

    Survivors are counted by joining the per-cell survivors' (source, type)
    back as counts; groups with raw rows but no survivors report 0.
    """
    raw = reports.groupBy("source", "damage_type").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(passes_rules(config)).alias("valid_rows")
    )
    clean = (
        dedup_reports(valid_reports(reports, config), config)
        .groupBy("source", "damage_type")
        .agg(F.count(F.lit(1)).alias("clean_rows"))
    )
    joined = raw.join(
        clean,
        (raw["source"].eqNullSafe(clean["source"])) & (raw["damage_type"].eqNullSafe(clean["damage_type"])),
        "left",
    )
    return joined.select(
        raw["source"],
        raw["damage_type"],
        raw["raw_rows"],
        raw["valid_rows"],
        F.coalesce(clean["clean_rows"], F.lit(0)).cast("bigint").alias("clean_rows"),
    )
