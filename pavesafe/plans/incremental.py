"""Incremental jobs: landed batches merged into persistent current tables.

A batch is stored under a name derived from its rows, so later runs add to the
table and merging the same batch again changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from pavesafe import schemas
from pavesafe.config import DEFAULT, HazardConfig
from pavesafe.operators import cleaning, merge, requests
from pavesafe.streaming.tables import DeltaTable, batch_key, path_exists
from pavesafe.types_extra import CLEAN_STATE

QUARANTINE = StructType(list(schemas.REPORTS_TEXT.fields) + [StructField("rule", StringType())])


def merge_request_batches(spark: SparkSession, path: str, batches: Iterable[DataFrame]) -> DataFrame:
    """Upsert batches: new requests are inserted, older versions replaced."""
    table = DeltaTable(spark, path, schemas.REQUESTS, requests.current_requests)
    for batch in batches:
        table.write(batch, batch_key(batch))
    return table.read()


class CleanReportsTable:
    """Persistent clean reports kept equal to a full clean of all landed rows,
    with a quarantine of each batch's rejected rows."""

    def __init__(self, spark: SparkSession, path: str, config: HazardConfig = DEFAULT):
        self.spark = spark
        self.config = config
        self.state = DeltaTable(spark, f"{path}/state", CLEAN_STATE, merge.survivors)
        self.quarantine_path = f"{path}/quarantine"

    def merge(self, batch_text: DataFrame, batch: str | int) -> None:
        batch_text = batch_text.select(*schemas.REPORT_COLUMNS)
        (
            cleaning.rejected_reports(batch_text, self.config)
            .write.mode("overwrite")
            .parquet(f"{self.quarantine_path}/batch={batch}")
        )
        self.state.write(merge.clean_state(batch_text, self.config), batch)

    def clean(self) -> DataFrame:
        return merge.clean_output(self.state.read())

    def quarantine(self) -> DataFrame:
        if not path_exists(self.spark, self.quarantine_path):
            return self.spark.createDataFrame([], QUARANTINE)
        return self.spark.read.schema(QUARANTINE).parquet(self.quarantine_path).select(*QUARANTINE.fieldNames())


def merge_report_batches(spark: SparkSession, path: str, batches: Iterable[DataFrame],
                         config: HazardConfig = DEFAULT) -> DataFrame:
    table = CleanReportsTable(spark, path, config)
    for batch in batches:
        table.merge(batch, batch_key(batch))
    return table.clean()
