"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pavesafe.llm.words import slices
from pavesafe.sources.workspace import stored


def table(spark, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold_of(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of the key as text, modulo ``folds``; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """All rows, or about ``max_rows`` of them picked by a hash of ``key`` if there are more."""
    n = rows.count()
    if n <= max_rows:
        return rows
    share = int(max_rows / n * 2**30)
    return rows.filter(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(2**30)) < share)


def map_texts(rows: DataFrame, text: str, fn: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``fn`` to runs of rows that hold a bounded amount of text."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                yield from fn(part)

    return rows.mapInArrow(run, schema)


def broadcast_if_small(rows: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """``rows`` marked for broadcast if there are at most ``max_rows``; else Spark joins by shuffle.  Meant for a few narrow columns."""
    return F.broadcast(rows) if rows.count() <= max_rows else rows


def free_name(name: str, columns: list[str]) -> str:
    """``name``, with underscores added until none of ``columns`` has that name."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_key(rows: DataFrame, key: str) -> tuple[DataFrame, str]:
    """``rows`` and the name of a column that is never null and never repeats.

    That is ``key`` itself where it can serve; else a stored copy of the rows gets a number for each.
    """
    if rows.schema[key].dataType.simpleString() == "bigint":
        odd = rows.groupBy(key).count().filter(F.col(key).isNull() | (F.col("count") > 1))
        if odd.isEmpty():
            return rows, key
    name = free_name("_row", rows.columns)
    return stored(rows.withColumn(name, F.monotonically_increasing_id()), "numbered"), name
