"""How damage and requests run over time: episodes of damage at one place, and how long
requests stay open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pavesafe.config import DEFAULT, HazardConfig
from pavesafe.functions.parsing import parse_iso_time, parse_report_time, seconds_text
from pavesafe.operators.cleaning import dedup_cell

PLACE = ["lat_idx5", "lon_idx5"]
GAP_HOURS = 720
OPEN_STATUSES = ("Open", "Open - Dup")


def damage_episodes(valid: DataFrame, gap_hours: int = GAP_HOURS, config: HazardConfig = DEFAULT) -> DataFrame:
    """One row per episode: reports at one near-duplicate cell, each at most
    ``gap_hours`` after the one before.

    ``valid`` holds valid reports; those without a readable time are left out.
    Reports of one stretch of ``gap_hours`` are never further apart than that, so they
    are folded first.  What is then ordered in time is one row per place and stretch,
    few rows even for a place with a large share of all reports.
    """
    seen = valid.select(*dedup_cell(config), "report_id", "severity", parse_report_time("timestamp").alias("at")).where(F.col("at").isNotNull())
    hours = F.datediff(F.col("at").cast("date"), F.lit("1970-01-01").cast("date")) * 24 + F.hour("at")
    per_id = seen.groupBy(*PLACE, F.floor(hours / gap_hours).alias("stretch"), "report_id").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.max("severity").alias("severity")
    )
    stretches = per_id.groupBy(*PLACE, "stretch").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("severity").alias("severity")
    )
    in_time = Window.partitionBy(*PLACE).orderBy("stretch")
    before = F.lag("last").over(in_time)
    begins = F.when(before.isNull() | (F.col("first") > before + F.make_dt_interval(hours=F.lit(gap_hours))), F.col("first"))
    stretches = stretches.withColumn("begins", begins).withColumn("started_at", F.last("begins", ignorenulls=True).over(in_time))
    episodes = stretches.groupBy(*PLACE, "started_at").agg(F.max("last").alias("ended_at"), F.max("severity").alias("max_severity"))
    ids = (
        per_id.select(*PLACE, "stretch", "report_id")
        .join(stretches.select(*PLACE, "stretch", "started_at"), [*PLACE, "stretch"])
        .groupBy(*PLACE, "started_at")
        .agg(F.count_distinct("report_id").alias("report_count"))
    )
    return episodes.join(ids, [*PLACE, "started_at"]).select(*PLACE, "started_at", "ended_at", "report_count", "max_severity")


def _second(column: str) -> Column:
    return seconds_text(parse_iso_time(column)).cast("timestamp_ntz")


def repair_survival(current: DataFrame) -> DataFrame:
    """Share of requests still open after each number of days, per year of creation
    (Kaplan-Meier estimate).

    ``current`` has one row per request.  One with a readable closing time counts as
    closed.  An open one counts up to the latest modification of any request.  Others,
    and those that end before they begin, are left out.  There is a row for each age at
    which requests closed; ages are whole days, so each year has few.
    """
    latest = current.agg(F.max(_second("last_modified_date"))).scalar()
    times = current.select(_second("creation_date").alias("created"), _second("closed_date").alias("closed"), "status")
    end = F.coalesce("closed", F.when(F.col("status").isin(*OPEN_STATUSES), latest))
    ages = times.withColumn("end", end).where(F.col("end") >= F.col("created"))
    per_age = ages.groupBy(
        F.year("created").alias("year"), F.date_part(F.lit("DAY"), F.col("end") - F.col("created")).cast("bigint").alias("day")
    ).agg(F.count(F.lit(1)).alias("n"), F.count("closed").alias("closed"))
    older = Window.partitionBy("year").orderBy(F.desc("day"))
    younger = Window.partitionBy("year").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = per_age.withColumn("at_risk", F.sum("n").over(older)).where(F.col("closed") > 0)
    return at_risk.select("year", "day", "at_risk", "closed", F.product(1 - F.col("closed") / F.col("at_risk")).over(younger).alias("open_share"))
