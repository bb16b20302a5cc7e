"""Audience-side jobs over a folder of input tables.

Each function takes the session and the folder holding the tables
(``game_events``, ``accounts``, ``ledger``...) and returns a DataFrame; jobs
that keep state also write it under a store root (see :mod:`giftrank.plans.stores`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftrank import config
from giftrank.operators import audience as aud
from giftrank.operators import ledger as led
from giftrank.plans.stores import REFRESHED, Store
from giftrank.session import as_of_value, checkpoint_dir, date_lit, ts_lit
from giftrank.sources.landed_totals import LandedTotals, landed_between
from giftrank.sources.tables import SCHEMAS, read_table


PAYMENTS_SCHEMA = "account_id bigint, first_paid timestamp_ntz"
SETTLING_DAYS = 3  # that rows of a landing day may take to appear in the event log


class EmptyAudience(RuntimeError):
    """Nobody qualified for an offer on this run."""


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "game_events")


def logins_in_window(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Login rows of the trailing 24 hours before the run time."""
    return aud.logins_in_window(_events(spark, base), as_of_value(spark, as_of))


def first_login_date(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Date of each account's earliest login in the trailing window."""
    return aud.first_login_date(logins_in_window(spark, base, as_of))


def tenured_actives(spark: SparkSession, base: str, as_of=None,
                    min_days: int = config.MIN_TENURE_DAYS) -> DataFrame:
    """Active accounts registered at least ``min_days`` days before their login date."""
    accounts = read_table(spark, base, "accounts")
    return aud.tenured_actives(first_login_date(spark, base, as_of), accounts, min_days)


def distinct_payers(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE) -> DataFrame:
    """Accounts with any completed real-money order since the history start."""
    return aud.distinct_payers(_events(spark, base), as_of_value(spark, as_of), since)


def payers_so_far(events: DataFrame, as_of: dt.datetime, since: dt.date, st: Store) -> DataFrame:
    """The accounts of ``distinct_payers``, without reading all orders again.

    The store keeps each payer's first payment by landing day. A run adds the
    days that have settled since the last one and reads later orders, and those
    without a landing time in the history, from the log itself.
    """
    settled = as_of.date() - dt.timedelta(days=SETTLING_DAYS)
    if not st.kept or settled < since:
        return aud.distinct_payers(events, as_of, since)
    stored = LandedTotals(st.table("first_payments"), since, schema=PAYMENTS_SCHEMA, combine=aud.earliest_payments)
    stored.add(since, settled, lambda first, last: aud.first_payments(landed_between(events, first, last), since))
    landed = F.col("ingested_at")
    start, end = (date_lit(day).cast("timestamp_ntz") for day in (since, settled + dt.timedelta(days=1)))
    rest = aud.first_payments(events.where(landed.isNull() | (landed < start) | (landed >= end)), since)
    return stored.read().unionByName(rest).where(F.col("first_paid") <= ts_lit(as_of)).select("account_id").distinct()


def exclude_payers(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE) -> DataFrame:
    """Tenured actives that never paid."""
    return aud.exclude_payers(tenured_actives(spark, base, as_of), distinct_payers(spark, base, as_of, since))


def expire_ledger(spark: SparkSession, base: str, as_of=None, days: int = config.COOLDOWN_DAYS) -> DataFrame:
    """Ledger rows still inside their cool-down, pending ones included."""
    return led.expire_ledger(read_table(spark, base, "ledger"), as_of_value(spark, as_of), days)


def stamp_claims(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Every ledger row, pending rows of tenured actives stamped with their login date."""
    return led.stamp_claims(read_table(spark, base, "ledger"), tenured_actives(spark, base, as_of))


def refreshed_ledger(spark: SparkSession, base: str, as_of: dt.datetime,
                     ledger: DataFrame | None = None) -> DataFrame:
    ledger = read_table(spark, base, "ledger") if ledger is None else ledger
    return led.refresh_ledger(ledger, tenured_actives(spark, base, as_of), as_of)


def refresh_ledger(spark: SparkSession, base: str, as_of=None, store: str | None = None) -> DataFrame:
    """The ledger after today's expiry and stamping, written as the run's
    ledger version and read back."""
    as_of = as_of_value(spark, as_of)
    st = Store(spark, store)
    refreshed = refreshed_ledger(spark, base, as_of, st.ledger_before(base, as_of))
    return st.write_ledger(refreshed, as_of, REFRESHED)


def exclude_cooldown(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Tenured actives not in the refreshed ledger."""
    as_of = as_of_value(spark, as_of)
    return led.exclude_cooldown(tenured_actives(spark, base, as_of), refreshed_ledger(spark, base, as_of))


def select_audience(spark: SparkSession, base: str, as_of: dt.datetime, ledger: DataFrame,
                    since: dt.date = config.SINCE, store: Store | None = None) -> tuple[DataFrame, DataFrame]:
    """(audience, refreshed ledger) for a run starting from ``ledger``. Payers
    are kept in ``store``, if given."""
    tenured = tenured_actives(spark, base, as_of)
    refreshed = led.refresh_ledger(ledger, tenured, as_of)
    events = _events(spark, base)
    payers = payers_so_far(events, as_of, since, store) if store else aud.distinct_payers(events, as_of, since)
    audience = aud.exclude_payers(led.exclude_cooldown(tenured, refreshed), payers).select("account_id")
    return audience, refreshed


def build_audience(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE,
                   store: str | None = None, commit_ledger: bool = True) -> DataFrame:
    """Today's audience: recently active, tenured, never-paying accounts not
    in cool-down. Writes the refreshed ledger as the run's version and the
    audience, and fails the run on an empty audience.

    Starts from the latest ledger version committed for an earlier day (the
    initial ledger table if none), never from a partial or same-day one.
    """
    as_of = as_of_value(spark, as_of)
    st = Store(spark, store)
    checkpoint_dir(spark)
    done = st.daily("audience", as_of, SCHEMAS["audience_list"], since)
    if done is None:
        audience, refreshed = select_audience(spark, base, as_of, st.ledger_before(base, as_of), since, st)
        audience = audience.checkpoint()
        if audience.isEmpty():
            raise EmptyAudience(f"the audience for {as_of} is empty")
        if commit_ledger:
            st.write_ledger(refreshed, as_of, REFRESHED)
        done = st.write_daily("audience", audience, as_of, SCHEMAS["audience_list"], since)
    return done


def audience_funnel_counts(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE) -> DataFrame:
    """Accounts left after each audience filter, from one pass with flags."""
    as_of = as_of_value(spark, as_of)
    events = _events(spark, base)
    firsts = aud.first_login_date(aud.logins_in_window(events, as_of))
    registered = read_table(spark, base, "accounts").select("account_id", "registered_at")
    cooling = led.expire_ledger(read_table(spark, base, "ledger"), as_of).select(
        "account_id", F.lit(True).alias("in_ledger")
    )
    payers = aud.distinct_payers(events, as_of, since).withColumn("payer", F.lit(True))
    flags = (
        firsts.join(registered, "account_id", "left")
        .join(cooling, "account_id", "left")
        .join(payers, "account_id", "left")
        .select(
            (F.datediff("login_date", F.to_date("registered_at")) >= config.MIN_TENURE_DAYS).alias("tenured"),
            F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"),
            F.coalesce("payer", F.lit(False)).alias("payer"),
        )
    )
    tenured = F.coalesce(F.col("tenured"), F.lit(False))
    cooled = tenured & ~F.col("in_ledger")
    counts = flags.agg(
        F.count("*").alias("active"),
        F.count(F.when(tenured, True)).alias("tenured"),
        F.count(F.when(cooled, True)).alias("cooled"),
        F.count(F.when(cooled & ~F.col("payer"), True)).alias("audience"),
    )
    steps = F.array(*[
        F.struct(F.lit(i + 1).alias("step_no"), F.lit(name).alias("step"), F.col(name).cast("bigint").alias("accounts"))
        for i, name in enumerate(["active", "tenured", "cooled", "audience"])
    ])
    return counts.select(F.inline(steps))


def daily_active_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct accounts with a login per calendar day."""
    return aud.daily_active_accounts(_events(spark, base))


def missed_late_logins(spark: SparkSession, base: str, first_run: dt.date | None = None,
                       last_run: dt.date | None = None, run_hour: int = 12) -> DataFrame:
    """Logins each daily run at ``run_hour`` missed because they landed late.

    Without explicit dates the runs cover every day of the log's logins.
    """
    events = _events(spark, base)
    if first_run is None or last_run is None:
        span = events.where(F.col("event_name") == config.LOGIN).agg(
            F.to_date(F.min("event_time")).alias("a"), F.to_date(F.max("event_time")).alias("b")
        ).first()
        first_run = first_run or span.a
        last_run = last_run or span.b
    return aud.missed_late_logins(events, first_run, last_run, run_hour)
