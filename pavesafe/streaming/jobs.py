"""Streaming jobs over landed files, each surviving a stop and restart.

Sources are file streams with fixed schemas.  Progress lives in the query's
checkpoint folder.  Jobs that keep a current table merge every micro-batch in
``foreachBatch`` into the tables of :mod:`pavesafe.streaming.tables`, under the batch id:
Spark replays an unfinished batch with the same id and the same rows, so
each batch takes effect exactly once.

Each ``run_*`` function processes everything available and returns when done
(``availableNow`` trigger); a scheduler calls it again for new files.  All files that
landed since the last call make one micro-batch, so the number of merges follows the
calls and not the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from pavesafe import schemas
from pavesafe.config import DEFAULT, HazardConfig
from pavesafe.functions.parsing import parse_iso_time
from pavesafe.operators import hotspots, requests
from pavesafe.operators.merge import clean_output
from pavesafe.plans.incremental import CleanReportsTable
from pavesafe.sources.files import REPORT_CSV
from pavesafe.streaming.tables import DeltaTable, DerivedTable, VersionedTable, path_exists

INGESTED = StructType(
    list(schemas.REPORTS.fields) + [StructField("landed_at", TimestampType())]
)
# What the day and status of a current request depend on
DATED = StructType(
    [schemas.REQUESTS[c] for c in ("service_request_number", "sr_type", "status", "creation_date", "last_modified_date", "landed_at")]
)
DAILY = StructType(
    [
        StructField("day", DateType()),
        StructField("new_requests", LongType()),
        StructField("open_requests", LongType()),
    ]
)
CELLS = StructType(
    [
        StructField("lat_idx", LongType()),
        StructField("lon_idx", LongType()),
        StructField("lat_cell", DoubleType()),
        StructField("lon_cell", DoubleType()),
        StructField("report_count", LongType()),
        StructField("avg_severity", DoubleType()),
        StructField("pothole_count", LongType()),
    ]
)
HOTSPOTS = StructType(
    list(CELLS.fields)
    + [
        StructField("norm_count", DoubleType()),
        StructField("norm_severity", DoubleType()),
        StructField("cell_danger_score", DoubleType()),
    ]
)


def request_stream(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.readStream.schema(schemas.REQUESTS)
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX")
        .json(path)
    )


def report_stream(spark: SparkSession, path: str) -> DataFrame:
    return spark.readStream.schema(schemas.REPORTS_TEXT).options(**REPORT_CSV).csv(path)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_request_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                       config: HazardConfig = DEFAULT) -> DataFrame:
    """Append every distinct landed request row, normalised on its own (no
    current-version pick), to a Parquet reports table.

    Rows are the same only if all landed columns agree, so an exact repeat has
    the same ``landed_at`` and is looked for among stored rows of that month alone,
    however late it comes.  A replayed batch overwrites its own folder."""
    stored = StructType([*INGESTED.fields, StructField("row_key", StringType()), StructField("landed_month", DateType()),
                         StructField("batch", LongType())])
    landed = F.to_json(F.struct(*schemas.REQUESTS.fieldNames()), {"ignoreNullFields": "false"})
    extra = {"row_key": F.sha2(landed, 256), "landed_month": F.trunc(F.to_date("landed_at"), "month")}

    def append(batch: DataFrame, batch_id: int) -> None:
        mapped = requests.map_to_reports(batch.withColumns(extra), config, keep=("landed_at", *extra))
        rows = requests.drop_incomplete(mapped).dropDuplicates(["landed_month", "row_key"])
        if path_exists(spark, table):
            months = [r[0] for r in batch.select(extra["landed_month"]).distinct().collect() if r[0]]
            known = spark.read.schema(stored).parquet(table).where((F.col("batch") != batch_id) & F.col("landed_month").isin(months))
            rows = rows.join(known.select("landed_month", "row_key"), ["landed_month", "row_key"], "left_anti")
        rows.write.mode("overwrite").partitionBy("landed_month").parquet(f"{table}/batch={batch_id}")

    _run(request_stream(spark, source).writeStream.foreachBatch(append), checkpoint)
    return spark.read.schema(stored).parquet(table).select(*INGESTED.fieldNames())


def run_request_upsert(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Keep the current-requests table up to date, one merge per micro-batch."""
    current = DeltaTable(spark, table, schemas.REQUESTS, requests.current_requests)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        current.write(batch, batch_id)

    _run(request_stream(spark, source).writeStream.foreachBatch(upsert), checkpoint)
    return current.read()


def daily_changes(known: DataFrame, landed: DataFrame) -> DataFrame:
    """What ``landed`` requests change in the daily counts of the ``known`` ones: per day
    the requests that come or go, as new_requests, and the open ones, as open_requests."""
    numbers = landed.select(F.col("service_request_number").alias("landed_number"))
    known = known.join(numbers, F.col("service_request_number").eqNullSafe(F.col("landed_number")), "left_semi")
    versions = known.withColumn("known", F.lit(True)).unionByName(landed.withColumn("known", F.lit(False)))
    order = requests.version_order(versions)
    counted = versions.groupBy("service_request_number").agg(F.max(F.when(F.col("known"), order)).alias("was"), F.max(order).alias("now"))
    sides = [F.struct(F.col(f"{side}.row.creation_date"), F.col(f"{side}.row.status"), F.lit(n).alias("n")) for side, n in (("was", -1), ("now", 1))]
    is_open = F.col("status").isin("Open", "Open - Dup")
    return (
        counted.select(F.inline(F.array(*sides)))
        .withColumn("day", F.to_date(parse_iso_time("creation_date")))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.sum("n").alias("new_requests"), F.sum(F.when(is_open, F.col("n")).otherwise(0)).alias("open_requests"))
    )


def run_daily_request_counts(spark: SparkSession, source: str, folder: str, checkpoint: str) -> DataFrame:
    """Daily counts kept current: each batch upserts the current requests and takes
    its new and replaced versions to and from the counts of their days."""
    current = DeltaTable(spark, f"{folder}/current", DATED, requests.current_requests)
    counts = DerivedTable(spark, f"{folder}/daily", DAILY, ["day"])

    def update(batch: DataFrame, batch_id: int) -> None:
        current.write(batch.select(*DATED.fieldNames()), batch_id)
        this = F.col("batch") == str(batch_id)
        changes = daily_changes(current.rows().where(~this).drop("batch"), current.rows().where(this).drop("batch")).persist()
        both = counts.read(batch_id - 1).join(changes.select("day"), "day", "left_semi").unionByName(changes)
        fresh = both.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("new_requests", "open_requests")])
        counts.write(changes.select("day"), fresh.where("new_requests > 0"), batch_id)
        changes.unpersist()

    _run(request_stream(spark, source).writeStream.foreachBatch(update), checkpoint)
    return counts.read()


def run_report_cleaning(spark: SparkSession, source: str, folder: str, checkpoint: str,
                        config: HazardConfig = DEFAULT) -> CleanReportsTable:
    """Clean table and quarantine kept current from a stream of report CSV files."""
    table = CleanReportsTable(spark, folder, config)
    _run(report_stream(spark, source).writeStream.foreachBatch(lambda b, i: table.merge(b, i)), checkpoint)
    return table


def run_cell_stats(spark: SparkSession, source: str, folder: str, checkpoint: str,
                   config: HazardConfig = DEFAULT, with_hotspots: bool = False):
    """Per-cell stats kept current; each batch recomputes only the cells its
    valid rows fall in.  With ``with_hotspots`` the hotspot table is rescored
    after every batch, since a new largest count rescales every score."""
    table = CleanReportsTable(spark, f"{folder}/clean", config)
    cells = DerivedTable(spark, f"{folder}/cells", CELLS, ["lat_idx", "lon_idx"])
    hot = VersionedTable(spark, f"{folder}/hotspots", HOTSPOTS)

    def update(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)
        state = table.state.read()
        landed = table.state.rows().where(F.col("batch") == str(batch_id))
        touched = landed.select(*hotspots.grid_keys(config)).distinct()
        clean = clean_output(state).select("*", *hotspots.grid_keys(config))
        fresh = hotspots.cell_stats(clean.join(touched, ["lat_idx", "lon_idx"], "left_semi"), config)
        cells.write(touched, fresh, batch_id)
        if with_hotspots:
            current = cells.read(batch_id)
            hot.write(hotspots.score_hotspots(hotspots.hotspot_cells(current, config), config), batch_id)

    _run(report_stream(spark, source).writeStream.foreachBatch(update), checkpoint)
    return (hot if with_hotspots else cells).read()


def run_trip_routing(spark: SparkSession, source: str, table: str, checkpoint: str, route_batch) -> DataFrame:
    """Route each micro-batch of trips with ``route_batch`` (trips -> comparison
    rows) and store each batch's rows under its batch id."""
    stream = spark.readStream.schema(schemas.TRIPS).parquet(source)

    def route(batch: DataFrame, batch_id: int) -> None:
        route_batch(batch).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    _run(stream.writeStream.foreachBatch(route), checkpoint)
    return spark.read.parquet(table).drop("batch")
