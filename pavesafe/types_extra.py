"""Schemas of internal merge state."""

from pyspark.sql.types import LongType, StructField, StructType

from pavesafe import schemas

# clean-table merge state: dedup cell and the parsed report columns
CLEAN_STATE = StructType(
    [StructField("lat_idx5", LongType()), StructField("lon_idx5", LongType())] + list(schemas.REPORTS.fields)
)
