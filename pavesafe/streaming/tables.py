"""Persistent tables merged batch by batch, without a table format.

``DeltaTable`` keeps each batch's rows and ``DerivedTable`` what was worked out anew
after each batch; ``VersionedTable`` is for small tables that are replaced whole.
There, each merge writes a complete new version of the table to its own folder,
``v=<n>``, numbered by the batch that produced it, and never modifies an older
version.  Writing version ``n`` again (a rerun of batch ``n``) produces the same
content, so a merge is idempotent; readers take the highest complete version,
marked by the ``_SUCCESS`` file Spark writes last.  Old versions stay until the
owner removes them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

_VERSION = re.compile(r"^v=(\d+)$")


class VersionedTable:
    """Versions of one table under ``path``; the version number orders merges."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf), p, jvm

    def versions(self) -> list[int]:
        fs, root, jvm = self._fs()
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            m = _VERSION.match(status.getPath().getName())
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def latest(self, before: int | None = None) -> int | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def read(self, version: int | None = None) -> DataFrame:
        """The table at ``version`` (default: the latest); empty if none."""
        v = self.latest() if version is None else version
        if v is None:
            return self.empty()
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={v}")

    def before(self, version: int) -> DataFrame:
        """The newest version older than ``version``: the base a rerun of batch
        ``version`` merges into.  Empty if there is none."""
        v = self.latest(before=version)
        return self.empty() if v is None else self.read(v)

    def write(self, df: DataFrame, version: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/v={version}")


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


class DeltaTable:
    """A current table kept as one folder of winning rows per merged batch.

    ``best`` picks the winning row of every key from any rows, under a total
    order, so neither the order of batches nor a batch merged twice matters.  A
    merge writes its own rows only; reading picks the winners over all batches.
    Writing a batch again replaces its folder.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, best: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.best = best

    def write(self, rows: DataFrame, batch: str | int) -> None:
        self.best(rows).select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/batch={batch}")

    def rows(self) -> DataFrame:
        """The winning rows of each batch, with the batch's name as ``batch``."""
        stored = StructType([*self.schema.fields, StructField("batch", StringType())])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], stored)
        return self.spark.read.schema(stored).parquet(self.path)

    def read(self) -> DataFrame:
        """The current rows over all batches."""
        return self.best(self.rows().select(*self.schema.fieldNames())).select(*self.schema.fieldNames())

    def compact_to(self, path: str) -> DeltaTable:
        """A new table under ``path`` that holds the current rows as one batch."""
        table = DeltaTable(self.spark, path, self.schema, self.best)
        table.write(self.read(), "compacted")
        return table


class DerivedTable:
    """Rows worked out from other tables, kept as one folder per batch.

    A batch writes a row for each key it touched and nothing else; the row of the
    highest batch number counts.  A key that has no row any more is marked as gone.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = keys

    def write(self, touched: DataFrame, fresh: DataFrame, batch: int) -> None:
        """Store ``fresh``, which holds the rows of the distinct keys ``touched``."""
        found = fresh.select(*self.schema.fieldNames(), F.lit(False).alias("gone"))
        rows = touched.select(*self.keys).join(found, self.keys, "left").withColumn("gone", F.col("gone").isNull())
        rows.write.mode("overwrite").parquet(f"{self.path}/batch={batch}")

    def read(self, up_to: int | None = None) -> DataFrame:
        """The current rows, or those after the batch ``up_to``."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        kept = [StructField("gone", BooleanType()), StructField("batch", LongType())]
        rows = self.spark.read.schema(StructType([*self.schema.fields, *kept])).parquet(self.path)
        if up_to is not None:
            rows = rows.where(F.col("batch") <= up_to)
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct("gone", *values), "batch").alias("row"))
        return newest.where(~F.col("row.gone")).select(*self.keys, "row.*").select(*self.schema.fieldNames())


def batch_key(batch: DataFrame) -> str:
    """A name that the same rows always get, in any order."""
    seen = batch.agg(F.count("*").alias("n"), *(F.sum(F.xxhash64(F.lit(k), *batch.columns).cast("decimal(38,0)")).alias(f"s{k}") for k in range(2))).first()
    return hashlib.sha256(repr(tuple(seen)).encode()).hexdigest()[:32]
