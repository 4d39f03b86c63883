"""Writers: Parquet tables, text folders, and snapshots that switch together.

Parquet folders cannot be updated in place, and a reader must never see one table of a
group rewritten while another is not.  :class:`SnapshotStore` therefore writes every
table of a change to a new folder and only then appends one commit record naming those
folders; readers follow the newest record.  A run that stops before its commit record
leaves folders nobody reads, and a rerun simply writes new ones.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citylens.workspace import join_path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a new Parquet folder; an existing folder is an error."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_lines(lines: DataFrame, path: str) -> str:
    """Write a one-column string DataFrame as plain text lines, nothing quoted."""
    lines.select(F.col(lines.columns[0]).alias("value")).write.mode("errorifexists").text(path)
    return path


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias(column))


COMMIT_SCHEMA = "version string, committed_at string, load_key string, appends map<string, string>, tables map<string, string>"


class SnapshotStore:
    """A folder of tables with an append-only commit log.

    A *snapshot* table is rewritten whole: each version writes ``<root>/<version>/<name>``,
    and each commit record says where every snapshot table now lies.  An *appended* table
    grows by loads: each load writes ``<root>/<name>/load=<version>/``, and its commit record
    names that load alone, with its schema, so records don't grow with the number of loads.
    Readers join the table with the log and so prune to committed loads; one that never
    committed is skipped.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = join_path(self.root, "_commits")
        self._snapshots: dict[str, str] | None = None
        self._staged: dict[str, str] = {}

    def commits(self) -> DataFrame:
        """All commit records; none if nothing was committed yet."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(self.log)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def snapshots(self) -> dict[str, str]:
        """Where each snapshot table lies; read once per store object (one writer is assumed)."""
        if self._snapshots is None:
            newest = self.commits().orderBy(F.desc("version")).first()
            self._snapshots = dict(newest["tables"] or {}) if newest else {}
        return self._snapshots

    def has_load(self, load_key: str) -> bool:
        return not self.commits().where(F.col("load_key") == load_key).isEmpty()

    def _loads(self, name: str) -> DataFrame:
        loads = self.commits().select(F.col("version").alias("load"), F.col("appends")[name].alias("schema"))
        return loads.where("schema IS NOT NULL")

    def has_table(self, name: str) -> bool:
        return name in self.snapshots() or not self._loads(name).isEmpty()

    def new_version(self) -> str:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"v{stamp}-{uuid.uuid4().hex[:8]}"

    def stage(self, version: str, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write a new version of snapshot table ``name``; invisible until committed."""
        return write_parquet(df, join_path(self.root, version, name), partition_by)

    def stage_append(self, version: str, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write one load of appended table ``name``; invisible until committed."""
        self._staged[name] = df.schema.json()
        return write_parquet(df, join_path(self.root, name, f"load={version}"), partition_by)

    def commit(
        self,
        version: str,
        snapshots: dict[str, str] | None = None,
        appends: list[str] | None = None,
        load_key: str | None = None,
    ) -> None:
        """Publish staged tables: new snapshot paths and this version's appended loads."""
        tables = {**self.snapshots(), **(snapshots or {})}
        record = (version, datetime.now(timezone.utc).isoformat(), load_key, {name: self._staged[name] for name in appends or []}, tables)
        self.spark.createDataFrame([record], COMMIT_SCHEMA).coalesce(1).write.mode("append").json(self.log)
        self._snapshots = tables

    def publish(self, tables: dict[str, DataFrame], check: Callable[[dict[str, DataFrame]], None] | None = None) -> None:
        """Write new snapshot tables together; readers switch to them once ``check`` accepts them as written.

        If ``check`` raises, readers keep the snapshot they had.
        """
        version = self.new_version()
        staged = {name: self.stage(version, name, df) for name, df in tables.items()}
        if check:
            check({name: self.spark.read.parquet(path) for name, path in staged.items()})
        self.commit(version, snapshots=staged)

    def read(self, name: str) -> DataFrame:
        if name in self.snapshots():
            return self.spark.read.parquet(self.snapshots()[name])
        loads = self._loads(name)
        newest = loads.orderBy(F.desc("load")).first()
        if newest is None:
            raise KeyError(f"table {name!r} has no committed version under {self.root}")
        schema = StructType.fromJson(json.loads(newest["schema"])).add("load", "string")
        return self.spark.read.schema(schema).parquet(join_path(self.root, name)).join(loads, "load", "left_semi").drop("load")
