"""The daily offer cycle and the jobs built on it: restart after a stop, replay
over past days, a run from raw files, and what became of the offers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from giftrank import config
from giftrank.operators import offers as off
from giftrank.plans.audience import EmptyAudience, build_audience, refreshed_ledger, select_audience
from giftrank.plans.offers import OFFERS_SCHEMA, batch_key, offers_frame, recommend
from giftrank.plans.stores import OFFERED, StopAfter, Store
from giftrank.session import as_of_value
from giftrank.sources import event_log as log
from giftrank.sources.dimensions import CATALOG_SHEET, GIFTS_SHEET, read_sheet_csv
from giftrank.sources.tables import SCHEMAS, Tables, read_table


def daily_offer_cycle(spark: SparkSession, base: str | Tables, as_of=None, since: dt.date = config.SINCE,
                      store: str | None = None, stop_after: str | None = None,
                      allow_empty: bool = False) -> DataFrame:
    """Run the audience job, then the offer job with that audience, and
    return the ledger version left for the next day.

    Steps, each committed before the next starts: audience, offers, report,
    ledger. Running the cycle again for the same run time reuses every
    committed step and finishes the rest, starting from the ledger of the
    latest earlier day, so a restart never offers twice or corrupts the
    ledger. ``stop_after`` ends the run after the named step. With
    ``allow_empty`` a day without audience commits the refreshed ledger as
    its final version instead of failing.
    """
    as_of = as_of_value(spark, as_of)
    st = Store(spark, store)
    try:
        audience = build_audience(spark, base, as_of, since, store=st.root, commit_ledger=False)
    except EmptyAudience:
        if not allow_empty:
            raise
        ledger = refreshed_ledger(spark, base, as_of, st.ledger_before(base, as_of))
        return st.write_ledger(ledger, as_of, OFFERED)
    if stop_after == "audience":
        raise StopAfter("audience")
    ledger = refreshed_ledger(spark, base, as_of, st.ledger_before(base, as_of))
    recommend(spark, base, as_of, since, audience=audience, store=st.root, ledger=ledger, stop_after=stop_after)
    return st.ledger_after(as_of)


def offers_of_day(spark: SparkSession, as_of: dt.datetime, since: dt.date, st: Store) -> DataFrame | None:
    """The offers that the daily cycle has written for a run time, if any."""
    audience = st.daily("audience", as_of, SCHEMAS["audience_list"], since)
    return None if audience is None else st.daily("offers", as_of, OFFERS_SCHEMA, batch_key(audience, since))


def daily_run_from_files(spark: SparkSession, base: str, events: str, catalog: str, gifts: str, as_of=None,
                         since: dt.date = config.SINCE, store: str | None = None) -> DataFrame:
    """The day's offers from files as they arrive.

    ``events`` is a folder of raw event files, one folder ``landed_on=<date>``
    for each day of arrival; files that the stored event log lacks are landed
    first. ``catalog`` and ``gifts`` are CSV exports of the hand-kept sheets.
    The daily cycle then reads events from the stored log alone, and all other
    tables from the folder ``base``.
    """
    as_of = as_of_value(spark, as_of)
    st = Store(spark, store)
    stored = f"{st.root}/event_log"
    log.land_files(spark, events, stored, f"{st.root}/event_quarantine")
    tables = Tables(base, {
        "game_events": log.read_event_log(spark, stored),
        "catalog": read_sheet_csv(spark, catalog, CATALOG_SHEET),
        "gifts": read_sheet_csv(spark, gifts, GIFTS_SHEET),
    })
    daily_offer_cycle(spark, tables, as_of, since, st.root)
    return offers_of_day(spark, as_of, since, st)


def offer_outcomes(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE, days: int = 7,
                   store: str | None = None) -> DataFrame:
    """Accounts offered gifts at ``as_of``, per score tier, and how many of
    them logged in and how many paid within ``days`` days after it.

    Measures the offers that the day's cycle has written, or else those it
    would make. Writes neither offers nor ledger. A tier without offers has zeros.
    """
    as_of = as_of_value(spark, as_of)
    st = Store(spark, store)
    offers = offers_of_day(spark, as_of, since, st)
    if offers is None:
        audience, _ = select_audience(spark, base, as_of, st.ledger_before(base, as_of), since)
        offers = offers_frame(spark, base, as_of, since, audience)
    return off.outcomes(offers, read_table(spark, base, "game_events"), as_of, days)


def rerun_after_stop(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE,
                     store: str | None = None, stopped_after: str = "offers") -> DataFrame:
    """Restart a cycle that stopped part way. The first run here stops after
    ``stopped_after``; the restart completes it from what was committed."""
    as_of = as_of_value(spark, as_of)
    st = Store(spark, store)
    try:
        daily_offer_cycle(spark, base, as_of, since, st.root, stop_after=stopped_after)
    except StopAfter:
        pass
    return daily_offer_cycle(spark, base, as_of, since, st.root)


def replay_ledger_days(spark: SparkSession, base: str, first_day: dt.date | None = None,
                       last_day: dt.date | None = None, run_hour: int = 12, since: dt.date = config.SINCE,
                       store: str | None = None) -> DataFrame:
    """Rebuild the ledger by running the daily cycle for each day in order;
    each day starts from the previous day's ledger, and a day without
    audience only refreshes it. Defaults to the week ending on the default
    run date."""
    default_day = as_of_value(spark).date()
    last_day = last_day or default_day
    first_day = first_day or (last_day - dt.timedelta(days=6))
    st = Store(spark, store)
    ledger = None
    day = first_day
    while day <= last_day:
        ledger = daily_offer_cycle(spark, base, dt.datetime.combine(day, dt.time(run_hour)), since, st.root,
                                   allow_empty=True)
        day += dt.timedelta(days=1)
    return ledger
