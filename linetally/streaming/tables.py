"""Result tables that streaming jobs update exactly once.

Structured Streaming records progress in its checkpoint folder; a batch whose
output was written but not yet recorded is run again after a restart, with the
same batch id and the same rows. The tables here make that rerun harmless:

``VersionedTable``
    A table rewritten as numbered versions, one per batch: version ``b`` is
    computed from the newest complete version before ``b`` and written with
    mode ``overwrite`` to ``v=<b>``. Rerunning batch ``b`` recomputes the same
    version from the same predecessor. Readers take the newest complete
    version (one with Spark's ``_SUCCESS`` marker). Used for small tables that
    every batch replaces: the top-N ranking, the latest time per day. A table object removes versions
    that it wrote itself once two newer ones exist; versions from earlier runs
    are left alone.

``AppendTable``
    An append-only table with one partition folder per batch, ``batch=<b>``,
    each written with mode ``overwrite``, so a rerun replaces its own folder and
    never adds rows twice. Used for typed records, answers and quarantined
    lines, and for the totals that a batch changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linetally.sources.files import delete_tree, exists, list_dirs

_VERSION_PREFIX = "v="
_BATCH_COLUMN = "batch"


class VersionedTable:
    """A Parquet table stored as complete numbered versions under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keep: int = 2):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keep = max(keep, 2)
        self._written: list[int] = []

    def _version_path(self, version: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version}"

    def versions(self) -> list[int]:
        """Numbers of the complete versions, oldest first."""
        found = []
        for name in list_dirs(self.spark, self.path):
            if name.startswith(_VERSION_PREFIX):
                number = int(name[len(_VERSION_PREFIX):])
                if exists(self.spark, f"{self._version_path(number)}/_SUCCESS"):
                    found.append(number)
        return sorted(found)

    def latest_before(self, version: int | None = None) -> int | None:
        candidates = [v for v in self.versions() if version is None or v < version]
        return candidates[-1] if candidates else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given version, or the newest complete one; None when there is none."""
        chosen = version if version is not None else self.latest_before()
        if chosen is None:
            return None
        return self.spark.read.schema(self.schema).parquet(self._version_path(chosen))

    def read_or_empty(self) -> DataFrame:
        current = self.read()
        return current if current is not None else self.spark.createDataFrame([], self.schema)

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self._version_path(version))
        if version not in self._written:
            self._written.append(version)
        newest = sorted(self.versions())[-self.keep:]
        for old in [v for v in self._written if newest and v < newest[0]]:
            delete_tree(self.spark, self._version_path(old))
            self._written.remove(old)

    def apply_batch(self, batch_id: int, step: Callable[[DataFrame | None, DataFrame], DataFrame], batch: DataFrame) -> None:
        """Write version ``batch_id`` as ``step(previous version or None, batch)``."""
        previous = self.latest_before(batch_id)
        prior = self.read(previous) if previous is not None else None
        self.write(step(prior, batch), batch_id)


class AppendTable:
    """A Parquet table with one folder per streaming batch.

    With ``partition``, each batch folder is split by that column, so a reader that
    filters on it opens only the matching files. ``schema`` is needed then, because
    a batch without rows leaves no file to take it from.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None, partition: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition = partition

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        writer = df.write if self.partition is None else df.hint("rebalance", self.partition).write.partitionBy(self.partition)
        writer.mode("overwrite").parquet(f"{self.path}/{_BATCH_COLUMN}={batch_id}")

    def read(self, before_batch: int | None = None, with_batch: bool = False) -> DataFrame | None:
        """All rows, or those of batches before ``before_batch``, with their ``batch`` on request; None when there are none.

        Only complete batch folders are read, none that a stopped job left half written.
        """
        batches = []
        for name in list_dirs(self.spark, self.path):
            if name.startswith(_BATCH_COLUMN + "="):
                number = int(name[len(_BATCH_COLUMN) + 1:])
                if (before_batch is None or number < before_batch) and exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                    batches.append(number)
        if not batches:
            return None
        paths = [f"{self.path}/{_BATCH_COLUMN}={b}" for b in sorted(batches)]
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        rows = reader.option("basePath", self.path).parquet(*paths)
        return rows if with_batch else rows.drop(_BATCH_COLUMN)
