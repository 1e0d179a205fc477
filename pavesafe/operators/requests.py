"""Service-request operators: current versions, mapping to reports, history.

A request lands once per version, and a version can land twice.  The current
version of a request is the row with the latest ``last_modified_date`` (read as
a time), then the latest ``landed_at``, then the greatest status text, then the
greatest remaining columns.  It is picked with one ``max(struct)`` aggregate per
request number, which Spark combines map-side before the shuffle, so a request
with many copies never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pavesafe import schemas
from pavesafe.config import DEFAULT, HazardConfig
from pavesafe.functions.parsing import parse_double, parse_iso_time, parse_iso_time_utc, seconds_text

_TIE_COLUMNS = ["sr_type", "creation_date", "closed_date", "street_address", "latitude", "longitude"]


def version_order(df: DataFrame) -> Column:
    """Struct that orders the versions of one request, the current one greatest.

    ``df`` may lack columns from some tie column on; then versions that differ only
    in those count as equal."""
    return F.struct(
        parse_iso_time("last_modified_date").alias("_modified"),
        F.col("landed_at").alias("_landed"),
        F.col("status").alias("_status"),
        *[F.col(c).alias(f"_{c}") for c in _TIE_COLUMNS if c in df.columns],
        F.col("last_modified_date").alias("_modified_text"),
        F.struct(*[F.col(c) for c in schemas.REQUESTS.fieldNames() if c in df.columns]).alias("row"),
    )


def current_requests(requests: DataFrame) -> DataFrame:
    """One row per service_request_number: its current version, unchanged."""
    best = requests.groupBy("service_request_number").agg(F.max(version_order(requests)).alias("v"))
    return best.select("v.row.*")


def severity_from_status(status: str | Column, config: HazardConfig = DEFAULT) -> Column:
    """Exact, case- and space-sensitive lookup of a workflow status; any other
    value, null included, gets the default severity."""
    status = F.col(status) if isinstance(status, str) else status
    expr = None
    for text, severity in config.status_severity.items():
        expr = (F.when if expr is None else expr.when)(status == F.lit(text), F.lit(severity))
    return expr.otherwise(F.lit(config.default_severity)).cast("int")


def status_severity_table(requests: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """Each distinct status value (null is one value), its severity and how many
    landed rows carry it."""
    return requests.groupBy("status").agg(F.count(F.lit(1)).alias("row_count")).select(
        "status", severity_from_status("status", config).alias("severity"), "row_count"
    )


def map_to_reports(requests: DataFrame, config: HazardConfig = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Request rows in the seven-column report shape, before any dropping."""
    return requests.select(
        F.col("service_request_number").alias("report_id"),
        parse_double("latitude").alias("lat"),
        parse_double("longitude").alias("lon"),
        severity_from_status("status", config).alias("severity"),
        F.lit(config.damage_type).alias("damage_type"),
        F.lit(config.source_label).alias("source"),
        seconds_text(parse_iso_time("creation_date")).alias("timestamp"),
        *keep,
    )


def drop_incomplete(reports: DataFrame) -> DataFrame:
    """Rows with an id, both coordinates (NaN counts as missing) and a severity."""
    return reports.where(
        F.col("report_id").isNotNull()
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
        & F.col("severity").isNotNull()
        & ~F.isnan("lat")
        & ~F.isnan("lon")
    )


def normalize_requests(requests: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """Current requests mapped to reports, incomplete rows dropped."""
    return drop_incomplete(map_to_reports(current_requests(requests), config))


def located(requests: DataFrame) -> DataFrame:
    """Requests whose latitude and longitude text are both present."""
    return requests.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def latest_requests(requests: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """The newest located current requests, as the feed's query returned them:
    newest creation time first (unparsable last), then request number, limited.
    Plans as a top-k (TakeOrderedAndProject), not a full sort."""
    created = parse_iso_time("creation_date")
    return (
        located(current_requests(requests))
        .orderBy(created.desc_nulls_last(), F.col("service_request_number").asc())
        .limit(config.request_limit)
        .select("service_request_number", "latitude", "longitude", "creation_date", "status")
    )


def request_history(requests: DataFrame) -> DataFrame:
    """Per request: landed rows, versions, first and last landing, the largest
    lag in whole days from modification (read as UTC) to landing, and the
    current status.  One aggregate pass; the current row comes from the same
    ``max(struct)`` as :func:`current_requests`."""
    lag_days = F.floor(
        (F.unix_micros("landed_at") - F.unix_micros(parse_iso_time_utc("last_modified_date"))) / F.lit(86_400_000_000)
    )
    return requests.groupBy("service_request_number").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_distinct("last_modified_date").alias("versions"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.max(lag_days).cast("bigint").alias("max_lag_days"),
        F.max(version_order(requests)).getField("row").getField("status").alias("current_status"),
    )
