"""Stored tables that are replaced atomically, without a table format beyond Parquet.

A table lives under ``<root>/<name>/``. Every write goes to a fresh ``data/v=<n>/`` folder and
is published by a one-row Parquet commit record in ``_commits/v=<n>/`` written only after the
data write has succeeded. The record names the table's schema and the folders that make it up, so
an update can write some parts anew and keep the others. Readers take the newest record, so they
see either the old table or the new one, never a half-written folder. Writes never touch older
versions, which also makes a rerun after a lost executor or driver safe.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored results and lineage cuts.

    The cluster names it in ``spark.checkpoint.dir``. Without that setting, the session's warehouse
    is used, which every executor reaches as well. A machine-local temporary folder never is.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_stored"
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared folder, with its lineage cut there."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(storage_root(df.sparkSession))
    return df.checkpoint()


def gathered(df: DataFrame, rows_a_task: int = 100_000) -> DataFrame:
    """Like `checkpointed`, for short rows that may be few: their number decides how many tasks write them.

    Each task writes a file, however small, and a local file system starts a process for each one to set
    its permissions. Until the files are written, executors keep the rows; lost ones are computed again.
    """
    kept = df.persist()
    try:
        tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-kept.count() // rows_a_task))
        return checkpointed(kept.coalesce(tasks))
    finally:
        kept.unpersist()


def written(df: DataFrame, rows_at_once: int | None = None) -> DataFrame:
    """``df``, computed once, written as Parquet to a new shared folder and read from there.

    Like `checkpointed`, it cuts the lineage. Columns are encoded and compressed, and later steps read
    only those they use, so it suits large intermediate tables. Writers and readers hold thousands of rows
    in memory; where a row takes megabytes, ``rows_at_once`` bounds their number.
    """
    path = f"{storage_root(df.sparkSession)}/written-{uuid.uuid4().hex}"
    writer = df.write.option("parquet.block.row.count.limit", rows_at_once) if rows_at_once else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TableStore:
    """Named tables under one root folder, each replaced atomically by versioned writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def version(self, name: str) -> int | None:
        """The newest published version, found by listing the commit records without reading them."""
        try:
            records = self.spark.read.schema("record string").parquet(f"{self.path(name)}/_commits").inputFiles()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":  # no commit yet
                return None
            raise
        return max((int(re.search(r"/v=(\d+)/[^/]*$", file)[1]) for file in records), default=None)

    def exists(self, name: str) -> bool:
        return self.version(name) is not None

    def _record(self, name: str, version: int) -> dict:
        record = self.spark.read.parquet(f"{self.path(name)}/_commits/v={version}")
        return json.loads(record.select("record").first()[0])

    def _publish(self, name: str, version: int, schema: T.StructType, parts: dict[str, str]) -> None:
        record = json.dumps({"schema": schema.jsonValue(), "parts": parts})
        marker = self.spark.range(0, 1, 1, 1).select(F.lit(record).alias("record"))
        marker.write.mode("overwrite").parquet(f"{self.path(name)}/_commits/v={version}")

    def _rows(self, name: str, schema: T.StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.path(name)}/data/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths).select(*[f"`{c}`" for c in schema.names])

    def replace(self, name: str, df: DataFrame, split_by: str | None = None) -> int:
        """Write ``df`` as the new content of table ``name`` and publish it; returns its version.

        ``split_by`` names a column whose values get a folder each, so that filters on it skip the
        other folders. Large values are written by several tasks, small ones by one.
        """
        current = self.version(name)
        version = 0 if current is None else current + 1
        writer = df.hint("rebalance", split_by).write.partitionBy(split_by) if split_by else df.write
        writer.mode("overwrite").parquet(f"{self.path(name)}/data/v={version}")
        self._publish(name, version, df.schema, {"all": f"v={version}"})
        return version

    def update(self, name: str, rows: DataFrame, part: Column, chunk: Column, combine: Callable[[DataFrame], DataFrame]) -> int:
        """Combine ``rows`` with the stored rows of the same parts; all other parts stay as they are.

        ``part`` gives the whole number of a row's part, and ``chunk`` divides parts into pieces that
        different tasks write. ``combine`` takes old and new rows together and returns the part's new rows,
        with the same columns. It must not move rows between parts, and a table must always be updated with
        the same ``part``. Rows come to ``combine`` dealt by their ``_chunk``: if it groups by that column
        too, they are shuffled only once. The driver holds one folder name for each part of the table.
        """
        current = self.version(name)
        version = 0 if current is None else current + 1
        parts = {} if current is None else self._record(name, current)["parts"]
        touched = [str(r[0]) for r in rows.select(part.cast("long")).distinct().collect()]
        stored = self._rows(name, rows.schema, [parts[p] for p in touched if p in parts])
        dealt = stored.unionByName(rows).withColumn("_chunk", chunk).repartition("_chunk")
        merged = combine(dealt).select(*rows.columns).withColumn("_part", part.cast("long"))
        merged.write.mode("overwrite").partitionBy("_part").parquet(f"{self.path(name)}/data/v={version}")
        parts |= {p: f"v={version}/_part={p}" for p in touched}
        self._publish(name, version, rows.schema, parts)
        return version

    def read(self, name: str) -> DataFrame:
        """The newest published version of table ``name``."""
        version = self.version(name)
        if version is None:
            raise FileNotFoundError(f"table {name} has no published version under {self.root}")
        record = self._record(name, version)
        return self._rows(name, T.StructType.fromJson(record["schema"]), list(record["parts"].values()))
