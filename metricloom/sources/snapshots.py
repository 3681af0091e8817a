"""Versioned Parquet snapshots of a table.

Parquet has no row-level update, and overwriting a path that the same job
reads deletes the input.  A snapshot table therefore writes every new state
to a new sub-folder ``v=<n>`` and readers take the highest complete one
(Spark writes ``_SUCCESS`` last).  One writer per table is assumed; with a
catalog table format, ``DataFrame.mergeInto`` replaces this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricloom.runtime import list_dirs, path_exists


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, version: int) -> str:
        return f"{self.root}/v={version:010d}"

    def versions(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.root):
            if name.startswith("v=") and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame:
        version = self.latest_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no complete snapshot under {self.root}")
        return self.spark.read.parquet(self._path(version))

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as snapshot ``version`` (default: the next one).

        Writing an explicit version again replaces it, which makes a replayed
        micro-batch that writes its own version harmless.
        """
        if version is None:
            last = self.latest_version()
            version = 1 if last is None else last + 1
        df.write.mode("overwrite").parquet(self._path(version))
        return version
