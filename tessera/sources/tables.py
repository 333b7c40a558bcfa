"""Layered tables on Parquet, registered in the Spark catalog.

Each layer (raw, stage, prod, quarantine, ...) is a catalog database whose tables are
external Parquet tables.  Tables are replaced by writing complete new versions into fresh
folders and only then switching to them, one or several at a time, so readers never see a
half-written table or half a layer, and a plan that reads a table can also replace it.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, as named by ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for work tables")
    return d.rstrip("/")


def new_run_root(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder under the shared working folder for one job run."""
    return f"{shared_dir(spark)}/tessera/{label}-{uuid.uuid4().hex[:12]}"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


# How a table is stored as text: semicolons, a header line, and \N for NULL.  Blanks, line
# breaks and empty texts survive.
TEXT_OPTIONS = {"sep": ";", "header": "true", "nullValue": "\\N", "escape": '"', "multiLine": "true",
                "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_table(spark: SparkSession, fmt: str, location: str, schema: T.StructType | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """Read a stored table by its format, options and location."""
    reader = spark.read.format(fmt).options(**(options or {}))
    return (reader.schema(schema) if schema else reader).load(location)


def write_modes_table(df: DataFrame, path: str, mode: str) -> None:
    """Write ``df`` as Parquet at ``path`` under a save mode (error, append, ignore, overwrite)."""
    df.write.mode(mode).parquet(path)


def temp_snapshot(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Freeze ``df`` for the session: write it once under ``folder`` (shared storage) and
    register the stored copy as temporary view ``name``.  Unlike a plain view, later
    changes to the inputs do not change the snapshot."""
    df.write.mode("errorifexists").parquet(folder)
    frozen = df.sparkSession.read.parquet(folder)
    frozen.createOrReplaceTempView(name)
    return frozen


def clustered(df: DataFrame, cluster_by: list[str], key: str | None = None,
              partitions: int | None = None) -> DataFrame:
    """Range-partition on the cluster columns (plus the unique key, which spreads
    low-cardinality values over several files) and sort each file by the cluster columns,
    NULLs last, so Parquet min/max statistics let readers skip row groups."""
    order = [F.col(c).asc_nulls_last() for c in cluster_by]
    spread = order + ([F.col(key).asc_nulls_last()] if key else [])
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *spread).sortWithinPartitions(*order)


# Rows from which the ranges of interleaved columns are taken, and bits that number them.
RANGE_SAMPLE = 20_000
RANGE_BITS = 5


def interleaved(df: DataFrame, columns: list[str], key: str | None = None,
                partitions: int | None = None) -> DataFrame:
    """Like :func:`clustered`, but a filter on any one of ``columns`` skips files, not only one on the first.

    Each column is cut into ranges of about equally many rows, NULLs last, and the bits of a row's range
    numbers are interleaved to tell its file.  The ranges come from a random sample of bounded
    size; they decide about the layout only.  ``df`` is read once more for it."""
    order = [F.col(c).asc_nulls_last() for c in columns]
    sample = df.select(*columns).orderBy(F.rand(42)).limit(RANGE_SAMPLE).collect()
    place = F.lit(0).cast("long")
    for i, name in enumerate(columns):
        values = sorted(r[name] for r in sample if r[name] is not None)
        cuts = sorted({values[len(values) * k // 2 ** RANGE_BITS] for k in range(2 ** RANGE_BITS)}) if values else []
        below = sum(((F.col(name) >= cut).cast("int") for cut in cuts), F.lit(0))
        number = F.when(F.col(name).isNull(), len(cuts) + 1).otherwise(below)
        number = F.floor(number * 2 ** RANGE_BITS / (len(cuts) + 2)).cast("long")
        for bit in range(RANGE_BITS):
            place += F.shiftleft(F.shiftright(number, bit).bitwiseAND(1), bit * len(columns) + len(columns) - 1 - i)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = [place, *order, *([F.col(key).asc_nulls_last()] if key else [])]
    return df.repartitionByRange(n, *spread).sortWithinPartitions(*order)


@dataclass
class Warehouse:
    """Catalog databases ``<prefix><layer>`` whose tables live under ``root``."""

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "Warehouse":
        root = new_run_root(spark, label)
        return cls(spark, root, prefix=f"{label.replace('-', '_')}_{root.rsplit('-', 1)[-1]}_")

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Warehouse":
        """The warehouse kept under ``root`` (same databases on every run)."""
        import hashlib
        tag = hashlib.sha1(root.encode()).hexdigest()[:12]
        return cls(spark, root.rstrip("/"), prefix=f"wh_{tag}_")

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"`{self.database(layer)}`.`{table}`"

    def folder(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def ensure_layer(self, layer: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` "
            f"LOCATION '{self.root}/{layer}'")

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"`{self.database(layer)}`.`{table}`")

    def locations(self, layer: str) -> dict[str, str]:
        """The current folder of every table of a layer, as one consistent state."""
        if not self.spark.catalog.databaseExists(f"`{self.database(layer)}`"):
            return {}
        rows = self.spark.sql(f"DESCRIBE DATABASE EXTENDED `{self.database(layer)}`").collect()
        listed = next((r[1] for r in rows if r[0] == "Properties"), "")
        return dict(re.findall(r"\((\w+),(.*?)\)(?=, \(|\)$)", listed))

    def read(self, layer: str, table: str) -> DataFrame:
        folder = self.locations(layer).get(table)
        return self.spark.read.parquet(folder) if folder else self.spark.table(self.name(layer, table))

    def read_together(self, layer: str, tables: list[str]) -> dict[str, DataFrame]:
        """Several tables of a layer as they were at one moment, whatever is published meanwhile."""
        folders = self.locations(layer)
        return {t: self.spark.read.parquet(folders[t]) for t in tables}

    def write(self, layer: str, table: str, df: DataFrame,
              cluster_by: list[str] | None = None, key: str | None = None) -> str:
        """Write ``df`` as a complete version of ``layer.table`` that no reader sees yet.

        Returns the version's folder, for :meth:`switch`."""
        self.ensure_layer(layer)
        version = f"{self.folder(layer, table)}/v-{uuid.uuid4().hex[:12]}"
        out = clustered(df, cluster_by, key) if cluster_by else df
        out.write.mode("errorifexists").parquet(version)
        return version

    def switch(self, layer: str, folders: dict[str, str]) -> None:
        """Make complete Parquet folders the current versions of several tables in one step.

        A single statement on the layer's database names all folders, and :meth:`read` follows
        it: readers see all the old versions or all the new ones.  The catalog's own table
        entries, for queries that name tables in SQL, are re-pointed right after."""
        self.ensure_layer(layer)
        named = ", ".join(f"'{t}'='{folder}'" for t, folder in folders.items())
        self.spark.sql(f"ALTER DATABASE `{self.database(layer)}` SET DBPROPERTIES ({named})")
        for table, folder in folders.items():
            name = self.name(layer, table)
            if self.exists(layer, table):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
                self.spark.sql(f"REFRESH TABLE {name}")
            else:
                self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{folder}'")

    def replace(self, layer: str, table: str, df: DataFrame,
                cluster_by: list[str] | None = None, key: str | None = None) -> str:
        """Write ``df`` as the new version of ``layer.table`` and switch to it.

        The old version's files stay in place, so a plan reading the table can produce its
        replacement.  Returns the new version's folder."""
        version = self.write(layer, table, df, cluster_by, key)
        self.point(layer, table, version)
        return version

    def point(self, layer: str, table: str, location: str) -> None:
        """Register (or re-point) ``layer.table`` at a complete Parquet folder."""
        self.switch(layer, {table: location})

    def tables(self, layer: str) -> list[str]:
        """Names of the catalog tables of a layer; temporary views are left out."""
        return sorted(t.name for t in self.spark.catalog.listTables(self.database(layer))
                      if not t.isTemporary)

    def row_count(self, layer: str, table: str) -> int:
        return self.read(layer, table).count()
