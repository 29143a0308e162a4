"""The layered table store: Bronze, Silver and Gold as catalog databases.

Each table is an external Parquet table whose files live in a versioned
folder ``<root>/<layer>/<table>/<version>``. A write goes to a new version
folder and, only once the write has fully succeeded, the catalog entry is
pointed at it (``ALTER TABLE ... SET LOCATION``). A failed write therefore
leaves the previous contents in place, and a rerun replaces instead of
appending. Row counts come from an ``Observation`` on the write itself.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("bronze", "silver", "gold")

# Marks a version that became a table's contents. A finished write alone does
# not: another table of the same load may have failed.
COMMITTED = "_COMMITTED"
# What a version says of itself, such as the last batch merged into it. It is
# written before the switch, so a table and its note always change together.
NOTE = "_NOTE.json"


@dataclass
class WriteResult:
    layer: str
    table_name: str
    status: str
    row_count: int


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def source_stamp(spark: SparkSession, *paths: str) -> str:
    """A digest of the files' paths, lengths and times, which changes when any of them does."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hashlib.sha256(repr((paths, sorted(found))).encode()).hexdigest()[:12]


def default_root(spark: SparkSession) -> str:
    """The store's default root: a folder inside the session's warehouse dir."""
    base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/strata"


@dataclass
class Warehouse:
    """Tables of the three layers under one root folder."""

    spark: SparkSession
    root: str
    audit: list[WriteResult] = field(default_factory=list)
    # Version folders that this object wrote.
    made: list[tuple[str, str, str]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")

    # -- layout -----------------------------------------------------------
    def table(self, layer: str, name: str) -> str:
        return f"{layer}.{name}"

    def _folder(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _new_version(self, layer: str, name: str) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self._folder(layer, name)}/v{stamp}-{uuid.uuid4().hex[:8]}"

    def _committed_versions(self, layer: str, name: str) -> list[str]:
        """Version folders that a table has been switched to."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self._folder(layer, name))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            p = status.getPath()
            if status.isDirectory() and p.getName().startswith("v") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(p, COMMITTED)
            ):
                found.append(p.toString())
        return sorted(found)

    # -- catalog ----------------------------------------------------------
    def create_layers(self) -> None:
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(layer, name))

    def _qualified(self, path: str) -> str:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()

    def create_table(self, layer: str, name: str, schema: T.StructType) -> None:
        """Register the table if absent, at its latest committed version (or an
        empty one), so a new session picks up where the last one ended.

        An entry of the same name that points outside this store's root (left
        by another store in the same session) is re-registered here; the
        tables are external, so dropping the entry leaves its files alone.
        """
        if self.exists(layer, name):
            folder = self._qualified(self._folder(layer, name)) + "/"
            if self._qualified(self.location(layer, name)).startswith(folder):
                return
            self.spark.sql(f"DROP TABLE {self.table(layer, name)}")
        versions = self._committed_versions(layer, name)
        location = versions[-1] if versions else f"{self._folder(layer, name)}/v0-empty"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table(layer, name)} ({_ddl(schema)})"
            f" USING parquet LOCATION '{location}'"
        )

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.table(layer, name))

    def location(self, layer: str, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table(layer, name)}").filter(
            F.col("col_name") == "Location"
        )
        return rows.first()["data_type"]

    # -- writes -----------------------------------------------------------
    def write_version(self, layer: str, name: str, df: DataFrame) -> tuple[str, int]:
        """Write ``df`` as a new, not yet visible version; returns its folder
        and the rows written (observed on the write itself)."""
        self.create_table(layer, name, df.schema)
        target = self._new_version(layer, name)
        self.made.append((layer, name, target))
        obs = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:6]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(target)
        return target, int(obs.get["rows"])

    def note(self, layer: str, name: str) -> dict:
        """What the table's current version says of itself."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.location(layer, name), NOTE)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return {}
        stream = fs.open(path)
        try:
            return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _write_note(self, target: str, note: dict) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target, NOTE)
        stream = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(path)
        stream.write(bytearray(json.dumps(note).encode()))
        stream.close()

    def commit_version(
        self, layer: str, name: str, target: str, schema: T.StructType, note: dict | None = None
    ) -> None:
        """Point the catalog entry at a written version, and mark it for later sessions."""
        if note is not None:
            self._write_note(target, note)
        current = self.spark.table(self.table(layer, name)).schema
        if [(f.name, f.dataType) for f in current.fields] != [(f.name, f.dataType) for f in schema.fields]:
            # A changed layout (such as a type migration) re-registers the table.
            self.spark.sql(f"DROP TABLE IF EXISTS {self.table(layer, name)}")
            self.spark.sql(
                f"CREATE TABLE {self.table(layer, name)} ({_ddl(schema)}) USING parquet LOCATION '{target}'"
            )
        else:
            self.spark.sql(f"ALTER TABLE {self.table(layer, name)} SET LOCATION '{target}'")
        self.spark.catalog.refreshTable(self.table(layer, name))
        jvm = self.spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(target, COMMITTED)
        marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(marker).close()

    def overwrite(
        self, layer: str, name: str, df: DataFrame, record: bool = True, note: dict | None = None
    ) -> int:
        """Replace one table's contents with ``df``; returns the rows written.

        The new version is written first; the catalog switches to it only
        after the write job succeeded. ``df`` may read the table itself.
        """
        written = self.write_all(layer, {name: df}, parallel=False)
        self.commit_all(layer, {name: df}, written, record, {name: note})
        return written[name][1]

    def overwrite_all(
        self, layer: str, frames: dict[str, DataFrame], record: bool = True, parallel: bool = True
    ) -> dict[str, int]:
        """Replace several tables of a layer together.

        Every new version is written first (as concurrent Spark jobs when
        ``parallel``); only when all writes succeeded do the catalog entries
        switch, so a failure in any one leaves every table as it was.
        """
        written = self.write_all(layer, frames, parallel)
        self.commit_all(layer, frames, written, record)
        return {name: rows for name, (_, rows) in written.items()}

    def write_all(
        self, layer: str, frames: dict[str, DataFrame], parallel: bool = True
    ) -> dict[str, tuple[str, int]]:
        """Write new versions of several tables without making them visible."""
        for name, df in frames.items():
            self.create_table(layer, name, df.schema)
        if parallel and len(frames) > 1:
            with ThreadPoolExecutor(max_workers=len(frames)) as pool:
                futures = {name: pool.submit(self.write_version, layer, name, df) for name, df in frames.items()}
                return {name: f.result() for name, f in futures.items()}
        return {name: self.write_version(layer, name, df) for name, df in frames.items()}

    def commit_all(
        self,
        layer: str,
        frames: dict[str, DataFrame],
        written: dict[str, tuple[str, int]],
        record: bool = True,
        notes: dict[str, dict | None] | None = None,
    ) -> None:
        for name, (target, rows) in written.items():
            self.commit_version(layer, name, target, frames[name].schema, (notes or {}).get(name))
            if record:
                self.audit.append(WriteResult(layer, name, "ok", rows))

    def remove_replaced(self) -> list[str]:
        """Delete versions that this object wrote and has replaced since.

        Returns the folders of other replaced versions, written by earlier runs. They
        are left alone, since another run may still read them.
        """
        jvm, left = self.spark.sparkContext._jvm, []
        fs = jvm.org.apache.hadoop.fs.Path(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        for layer, name in sorted({(layer, name) for layer, name, _ in self.made}):
            current = self._qualified(self.location(layer, name))
            for made in [m for m in self.made if m[:2] == (layer, name) and self._qualified(m[2]) != current]:
                fs.delete(jvm.org.apache.hadoop.fs.Path(made[2]), True)
                self.made.remove(made)
            left += [v for v in self._committed_versions(layer, name) if self._qualified(v) != current]
        return left

    def insert_by_position(self, layer: str, name: str, df: DataFrame, record: bool = True) -> int:
        """Replace a stored table's contents with ``df``, binding columns by
        position and casting each to the stored column's type; ``df``'s own
        column names are ignored."""
        target = self.read(layer, name).schema
        if len(df.columns) != len(target.fields):
            raise ValueError(f"{layer}.{name} has {len(target.fields)} columns, the rows have {len(df.columns)}")
        bound = df.select(
            *[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target.fields)]
        )
        return self.overwrite(layer, name, bound, record=record)

    def audit_frame(self) -> DataFrame:
        """The writes of this run as (layer, table_name, status, row_count)."""
        return self.spark.createDataFrame(
            [(r.layer, r.table_name, r.status, r.row_count) for r in self.audit],
            "layer string, table_name string, status string, row_count long",
        )
