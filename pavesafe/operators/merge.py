"""Merges of landed batches into current tables.

Merging picks, per key, the least row under a total order, so it is associative,
commutative and idempotent: the result does not depend on how the rows were
split into batches, on their order, or on a batch being merged twice, and a late
row that loses the order never replaces the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pavesafe import schemas
from pavesafe.config import DEFAULT, HazardConfig
from pavesafe.operators import cleaning
from pavesafe.sources.files import parsed_report_columns


def clean_state(batch_text: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """Valid rows of a batch of report text in merge-state form: parsed
    columns plus the dedup cell.  The timestamp stays text until output, as it
    takes part in the survivor order."""
    parsed = batch_text.select(*parsed_report_columns())
    return cleaning.valid_reports(parsed, config).select(*cleaning.dedup_cell(config), *schemas.REPORT_COLUMNS)


def survivors(state: DataFrame) -> DataFrame:
    """One survivor per dedup cell, chosen by the same order as a full clean."""
    return (
        state.select("lat_idx5", "lon_idx5", cleaning.survivor_order().alias("s"))
        .groupBy("lat_idx5", "lon_idx5")
        .agg(F.min("s").alias("s"))
        .select("lat_idx5", "lon_idx5", *[F.col(f"s.{c}").alias(c) for c in schemas.REPORT_COLUMNS])
    )


def clean_output(state: DataFrame) -> DataFrame:
    """The clean reports table from merge state."""
    return cleaning.type_reports(state.select(*schemas.REPORT_COLUMNS))
