"""Fixed schemas of every input and stored table; nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

REQUEST_TEXT_COLUMNS = [
    "service_request_number",
    "sr_type",
    "status",
    "creation_date",
    "last_modified_date",
    "closed_date",
    "street_address",
    "latitude",
    "longitude",
]

# landed service requests: all text, plus the landing time
REQUESTS = StructType(
    [StructField(c, StringType()) for c in REQUEST_TEXT_COLUMNS] + [StructField("landed_at", TimestampType())]
)

REPORT_COLUMNS = ["report_id", "lat", "lon", "severity", "damage_type", "source", "timestamp"]

# damage reports as landed: seven text columns
REPORTS_TEXT = StructType([StructField(c, StringType()) for c in REPORT_COLUMNS])

# damage reports once parsed
REPORTS = StructType(
    [
        StructField("report_id", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("severity", IntegerType()),
        StructField("damage_type", StringType()),
        StructField("source", StringType()),
        StructField("timestamp", StringType()),
    ]
)

CLEAN_REPORTS = StructType(
    REPORTS.fields[:6]
    + [StructField("timestamp", TimestampNTZType()), StructField("is_pothole", BooleanType())]
)

NODES = StructType(
    [StructField("node_id", LongType()), StructField("lat", DoubleType()), StructField("lon", DoubleType())]
)

EDGES = StructType(
    [
        StructField("edge_u", LongType()),
        StructField("edge_v", LongType()),
        StructField("edge_key", IntegerType()),
        StructField("length_m", DoubleType()),
        StructField("highway", ArrayType(StringType())),
        StructField("oneway", BooleanType()),
        StructField("name", StringType()),
    ]
)

SCORED_EDGES = StructType(
    [
        StructField("edge_u", LongType()),
        StructField("edge_v", LongType()),
        StructField("edge_key", IntegerType()),
        StructField("length_m", DoubleType()),
        StructField("danger_weight", DoubleType()),
        StructField("highway", StringType()),
    ]
)

TRIPS = StructType(
    [
        StructField("trip_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("origin_lat", DoubleType()),
        StructField("origin_lon", DoubleType()),
        StructField("dest_lat", DoubleType()),
        StructField("dest_lon", DoubleType()),
    ]
)
