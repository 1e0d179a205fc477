"""Readers and writers with fixed schemas.

Landed JSON and CSV are read as text and parsed by expressions, so a bad field
becomes null and the row survives instead of failing the job.  Stage outputs are
Parquet, overwritten on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavesafe import schemas
from pavesafe.functions.parsing import empty_as_null, parse_double, parse_int

# JSON timestamps are ISO text with a zone; microseconds are kept
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Scan one stored table ``<folder>/<name>.parquet``; a schema pins its types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Landed service requests from JSON Lines files.

    The schema is fixed (nine text fields and the landing time) and never
    inferred.  Unknown fields are ignored; a line that is not a JSON object
    becomes a row of nulls rather than an error.
    """
    return (
        spark.read.schema(schemas.REQUESTS)
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", JSON_TIME_FORMAT)
        .json(path)
    )


def write_requests_json(df: DataFrame, path: str) -> None:
    """Write service requests as JSON Lines; null fields are omitted."""
    (
        df.select(*schemas.REQUESTS.fieldNames())
        .write.mode("overwrite")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(path)
    )


def parsed_report_columns() -> list:
    """Expressions typing the seven report text columns.

    lat and lon: decimal text, NaN and infinities; severity: integer text;
    other columns: text kept exactly, empty text as null.  Anything that does
    not parse is null.

    The numbers come out of a list of one struct, so each text is parsed once per row;
    a filter on plain expressions would parse it again for every rule.
    """
    numbers = F.struct(parse_double("lat").alias("lat"), parse_double("lon").alias("lon"), parse_int("severity").alias("severity"))
    return [
        empty_as_null("report_id").alias("report_id"),
        F.inline(F.array(numbers)),
        *[empty_as_null(c).alias(c) for c in schemas.REPORT_COLUMNS[4:]],
    ]


def parse_reports(text: DataFrame) -> DataFrame:
    """Type the seven report columns from text (see :func:`parsed_report_columns`)."""
    return text.select(*parsed_report_columns())


#: How report CSV files are read, at once or as a stream.  A quoted empty field is empty
#: text and a bare one null, which needs a null mark other than empty text.
REPORT_CSV = {
    "header": True,
    "nullValue": "\u0000",
    "mode": "PERMISSIVE",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_reports_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Report CSV files with a header, as seven text columns.  A short line
    gives nulls for its missing fields; whitespace is kept."""
    return spark.read.schema(schemas.REPORTS_TEXT).options(**REPORT_CSV).csv(path)


def read_reports_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed scan of report CSV files: fixed seven-column schema, bad fields null."""
    return parse_reports(read_reports_text_csv(spark, path))


def write_reports_csv(df: DataFrame, path: str, folders: tuple[str, ...] = ()) -> None:
    """Write exactly the seven report columns, in order, with a header row,
    overwriting the folder.  Nulls are empty fields; spaces are kept.  Rows go to a
    folder below for each value of the columns ``folders``."""
    (
        df.select(*schemas.REPORT_COLUMNS, *folders)
        .write.mode("overwrite")
        .partitionBy(*folders)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Store a stage output as Parquet, replacing an earlier run's output."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_road_network(spark: SparkSession, nodes_path: str, edges_path: str) -> tuple[DataFrame, DataFrame]:
    """The directed drive network as a node table and an edge table."""
    nodes = spark.read.schema(schemas.NODES).parquet(nodes_path)
    edges = spark.read.schema(schemas.EDGES).parquet(edges_path)
    return nodes, edges


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.TRIPS).parquet(path)


def landed_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The stored road_reports table, typed as a report CSV scan would type it."""
    return parse_reports(read_parquet_table(spark, folder, "road_reports"))


def landed_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "service_requests")


def tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Scans of the five hazard tables in one folder."""
    nodes, edges = read_road_network(spark, table_path(folder, "road_nodes"), table_path(folder, "road_edges"))
    return {
        "service_requests": landed_requests(spark, folder),
        "road_reports": read_parquet_table(spark, folder, "road_reports"),
        "road_nodes": nodes,
        "road_edges": edges,
        "trips": read_trips(spark, table_path(folder, "trips")),
    }


__all__ = [
    "F",
    "landed_reports",
    "landed_requests",
    "parse_reports",
    "parsed_report_columns",
    "read_parquet_table",
    "read_reports_csv",
    "read_reports_text_csv",
    "read_requests",
    "read_road_network",
    "read_table",
    "read_trips",
    "table_path",
    "tables",
    "write_reports_csv",
    "write_requests_json",
    "write_table",
]
