"""Tables kept as a list of Parquet files, so that an upsert rewrites only the files it touches.

Every version of a table is a small list of its files.  An upsert finds the files that hold one of
the source's keys, writes their rows anew together with the new ones, and then stores a list with
the other files and the new ones.  Files never change, so readers of an older version are not
disturbed, and a failure before the list is stored leaves the table as it was.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.merge import merge_upsert
from tessera.operators.sizing import broadcast_if_small
from tessera.sources.tables import clustered

# Inserted rows for which an upsert adds a file.
ROWS_PER_FILE = 5_000_000


@dataclass(frozen=True)
class FileTable:
    """A table under ``root`` whose files are ranges of the columns ``order``; one writer at a time."""

    spark: SparkSession
    root: str
    order: tuple[str, ...]

    def create(self, df: DataFrame, files: int | None = None) -> None:
        """Store ``df`` as the first version, in ``files`` files (default: the session's shuffle partitions)."""
        self._list(0, self._write(df, files))

    def version(self) -> int:
        """The number of the newest version."""
        lists = self.spark.read.parquet(f"{self.root}/versions").inputFiles()
        return max(int(re.search(r"/version=(\d+)/", path)[1]) for path in lists)

    def files(self, version: int | None = None) -> list[str]:
        """The files of a version (default: the newest), by their places under ``root``."""
        n = self.version() if version is None else version
        # One row per file.
        return sorted(r.file for r in self.spark.read.parquet(f"{self.root}/versions/version={n}").collect())

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version (default: the newest)."""
        return self._read(self.files(version))

    def upsert(self, source: DataFrame, key: str) -> int:
        """Update the rows whose ``key`` is in ``source``, insert its other rows; return the number of files rewritten.

        NULL keys match each other.  Several source rows for one row of the table are an error, and
        nothing changes.  An empty source adds no version.  The source is read several times, so
        store it first if it is costly; it may be derived from the table itself."""
        now = self.version()
        files = self.files(now)
        table = self._read(files)
        added = source.count()
        if not added:
            return 0
        keys = broadcast_if_small(source.select(F.col(key).alias("_key")).distinct())
        holding = (table.select(key, F.col("_metadata.file_name").alias("_file"))
                   .join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_semi").select("_file").distinct())
        names = {r["_file"] for r in holding.collect()}
        touched = [f for f in files if f.rsplit("/", 1)[1] in names]
        old = self._read(touched) if touched else table.limit(0)
        merged = merge_upsert(old, source, key, null_safe=True)
        written = self._write(merged, max(1, len(touched)) + added // ROWS_PER_FILE)
        self._list(now + 1, [*(f for f in files if f not in touched), *written])
        return len(touched)

    def _read(self, files: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{f}" for f in files])

    def _write(self, df: DataFrame, files: int | None) -> list[str]:
        folder = f"data/{uuid.uuid4().hex[:12]}"
        clustered(df, list(self.order), partitions=files).write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        written = self.spark.read.parquet(f"{self.root}/{folder}").inputFiles()
        return [f"{folder}/{path.rsplit('/', 1)[1]}" for path in written]

    def _list(self, version: int, files: list[str]) -> None:
        # A single file, so that the version appears at once.
        (self.spark.createDataFrame([(f,) for f in files], "file string").coalesce(1)
         .write.mode("errorifexists").parquet(f"{self.root}/versions/version={version}"))
