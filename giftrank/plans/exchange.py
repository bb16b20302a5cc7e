"""Jobs that write files for other systems and read them back: the
audience CSV, the ledger JSON object, the stored event log and the
incrementally merged interaction table."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftrank import config
from giftrank.operators import interactions as it
from giftrank.plans.audience import build_audience
from giftrank.plans.stores import Store
from giftrank.session import as_of_value, version_key
from giftrank.sources import event_log as log
from giftrank.sources import exchange as ex
from giftrank.sources.dimensions import load_catalog
from giftrank.sources.landed_totals import LandedTotals, landed_between
from giftrank.sources.tables import read_table, table_path


def export_audience_csv(spark: SparkSession, base: str, as_of=None, store: str | None = None) -> DataFrame:
    """The day's audience written as a headed CSV for the outside caller and read back."""
    as_of = as_of_value(spark, as_of)
    st = Store(spark, store)
    audience = build_audience(spark, base, as_of, store=st.root)
    path = f"{st.root}/audience_csv/version={version_key(as_of)}-{uuid.uuid4().hex[:8]}"
    ex.write_audience_csv(audience, path)
    return ex.read_audience_csv(spark, path)


def ledger_json_roundtrip(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """The ledger exported as the caller's JSON object and imported back."""
    st = Store(spark, store)
    path = f"{st.root}/ledger_json/{uuid.uuid4().hex[:8]}"
    ex.write_ledger_json(read_table(spark, base, "ledger"), path)
    return ex.read_ledger_json(spark, path)


def load_event_log(spark: SparkSession, base: str, store: str | None = None, batch: str = "initial") -> DataFrame:
    """Land the raw events as one batch of the partitioned event log, then
    read the log back."""
    st = Store(spark, store)
    raw = log.read_raw_events(spark, table_path(base, "game_events"))
    log.land_events(spark, raw, f"{st.root}/event_log", f"{st.root}/event_quarantine", batch)
    return log.read_event_log(spark, f"{st.root}/event_log")


def landed_spend_totals(events: DataFrame, catalog: DataFrame, first_day: dt.date, last_day: dt.date,
                        since: dt.date = config.SINCE) -> DataFrame:
    """Interaction totals of the free spends that landed (``ingested_at``)
    from ``first_day`` to ``last_day``, whenever they were made."""
    return it.build_interactions(landed_between(events, first_day, last_day), catalog, dt.datetime.max, since)


def merge_daily_interactions(spark: SparkSession, base: str, first_day: dt.date | None = None,
                             last_day: dt.date | None = None, since: dt.date = config.SINCE,
                             store: str | None = None) -> DataFrame:
    """Keep the stored interaction totals current: add those of the free spends
    that landed on each day from ``first_day`` to ``last_day``, all days of the
    log by default, and return the totals of all days stored so far. Days that
    are stored already add nothing, and days may be merged in any order."""
    events, catalog = read_table(spark, base, "game_events"), load_catalog(spark, base)
    if first_day is None or last_day is None:
        span = events.agg(F.to_date(F.min("ingested_at")).alias("first"), F.to_date(F.max("ingested_at")).alias("last")).first()
        first_day, last_day = first_day or span.first, last_day or span.last
    stored = LandedTotals(Store(spark, store).table("interactions_landed"), since)
    stored.add(first_day, last_day, lambda first, last: landed_spend_totals(events, catalog, first, last, since))
    return stored.read()
