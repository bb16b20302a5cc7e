"""Versioned tables on plain Parquet with a commit log.

Every write attempt goes to a fresh folder ``version=V/attempt=A``; only after
all of its files are written is a row ``(V, A)`` appended to the ``_commits``
table. Readers follow the commit log, so a stopped run leaves nothing
visible, a restart simply writes a new attempt, and no folder is ever
overwritten or deleted. A version that is already committed is not written
again, which makes every step safe to repeat.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"
COMMIT_SCHEMA = "version string, attempt string, committed_at timestamp"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commit_log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/{COMMITS}")
        except AnalysisException:
            return None

    def _committed(self) -> dict[str, str]:
        """version -> attempt of its first commit (one small row per version)."""
        log = self._commit_log()
        if log is None:
            return {}
        found: dict[str, tuple] = {}
        for r in log.collect():
            if r.version not in found or r.committed_at < found[r.version][1]:
                found[r.version] = (r.attempt, r.committed_at)
        return {v: a for v, (a, _) in found.items()}

    def versions(self) -> list[str]:
        """Committed versions in ascending order."""
        return sorted(self._committed())

    def is_committed(self, version: str) -> bool:
        return version in self._committed()

    def latest_before(self, version: str) -> str | None:
        older = [v for v in self.versions() if v < version]
        return older[-1] if older else None

    def path(self, version: str, part: str | None = None) -> str:
        attempt = self._committed().get(version)
        if attempt is None:
            raise FileNotFoundError(f"version {version} of {self.root} is not committed")
        folder = f"{self.root}/version={version}/attempt={attempt}"
        return f"{folder}/{part}" if part else folder

    def read(self, version: str, schema: str | None = None, part: str | None = None) -> DataFrame:
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(self.path(version, part))

    def read_all(self, versions: list[str], schema: str) -> DataFrame:
        """The rows of several committed versions together."""
        attempts = self._committed()
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/version={v}/attempt={attempts[v]}" for v in versions))

    def write(self, df: DataFrame, version: str) -> bool:
        """Write and commit one table as ``version``; False if it was already committed."""
        return self.write_parts(version, {None: df})

    def write_parts(self, version: str, parts: dict[str | None, DataFrame]) -> bool:
        """Write several tables under one version and commit them together,
        so the version is readable only once every part is complete."""
        if self.is_committed(version):
            return False
        attempt = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        folder = f"{self.root}/version={version}/attempt={attempt}"
        for part, df in parts.items():
            df.write.mode("errorifexists").parquet(f"{folder}/{part}" if part else folder)
        stamp = self.spark.createDataFrame(
            [(version, attempt, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], COMMIT_SCHEMA
        )
        stamp.coalesce(1).write.mode("append").parquet(f"{self.root}/{COMMITS}")
        return True
