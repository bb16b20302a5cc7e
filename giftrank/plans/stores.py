"""Where the daily jobs keep their state: ledger versions, audiences, offers,
reports, interaction tables and models, each a :class:`VersionedTable`
under one store root."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from giftrank.operators.ledger import record_offers
from giftrank.session import STORE_KEY, store_dir, version_key
from giftrank.sources.tables import SCHEMAS, read_table
from giftrank.sources.versioned import VersionedTable

REFRESHED = "1refreshed"
OFFERED = "2offered"


class StopAfter(Exception):
    """Raised by a daily run told to stop after a step (to exercise restarts)."""


class Store:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = store_dir(spark, root)
        self.kept = bool(root or spark.conf.get(STORE_KEY, None))  # a fresh folder has nothing to reuse

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    # ledger -----------------------------------------------------------------
    def ledger_before(self, base: str, as_of: dt.datetime) -> DataFrame:
        """The ledger a run at ``as_of`` starts from: the latest committed
        version of an earlier day, else the initial ledger table."""
        version = self.table("ledger").latest_before(version_key(dt.datetime.combine(as_of, dt.time())))
        if version is None:
            return read_table(self.spark, base, "ledger")
        return self.table("ledger").read(version, SCHEMAS["ledger"])

    def write_ledger(self, ledger: DataFrame, as_of: dt.datetime, stage: str) -> DataFrame:
        version = f"{version_key(as_of)}-{stage}"
        self.table("ledger").write(ledger, version)
        return self.table("ledger").read(version, SCHEMAS["ledger"])

    def ledger_versions(self) -> list[str]:
        return self.table("ledger").versions()

    def _offered(self, as_of: dt.datetime) -> list[str]:
        return [v for v in self.ledger_versions() if v.startswith(f"{version_key(as_of)}-{OFFERED}")]

    def record_offers(self, ledger: DataFrame, offers: DataFrame, as_of: dt.datetime, key: str) -> None:
        """Commit the ledger after the batch of offers named ``key``, once. A
        further batch of the same run time goes on from the ledger of the one before."""
        done = self._offered(as_of)
        if any(v.endswith(key) for v in done):
            return
        start = self.table("ledger").read(done[-1], SCHEMAS["ledger"]) if done else ledger
        self.write_ledger(record_offers(start, offers), as_of, f"{OFFERED}-{len(done):03d}-{key}")

    def ledger_after(self, as_of: dt.datetime) -> DataFrame:
        """The ledger left by the offers of a run time."""
        return self.table("ledger").read(self._offered(as_of)[-1], SCHEMAS["ledger"])

    # daily outputs ----------------------------------------------------------
    def write_daily(self, name: str, df: DataFrame, as_of: dt.datetime, schema: str | None = None,
                    key: str | dt.date = "") -> DataFrame:
        """Write and read back the version of this run time and ``key``, which
        tells apart runs with other inputs or parameters."""
        version = f"{version_key(as_of)}-{key}"
        self.table(name).write(df, version)
        return self.table(name).read(version, schema)

    def daily(self, name: str, as_of: dt.datetime, schema: str | None = None, key: str | dt.date = "") -> DataFrame | None:
        version = f"{version_key(as_of)}-{key}"
        table = self.table(name)
        return table.read(version, schema) if table.is_committed(version) else None
