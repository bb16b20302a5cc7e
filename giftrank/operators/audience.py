"""Who may get an offer today: recent logins, tenure and payer checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftrank import config
from giftrank.session import date_lit, ts_lit


def window_bounds(as_of: dt.datetime, hours: int = config.WINDOW_HOURS) -> tuple[dt.datetime, dt.datetime]:
    return as_of - dt.timedelta(hours=hours), as_of


def logins_in_window(events: DataFrame, as_of: dt.datetime, hours: int = config.WINDOW_HOURS) -> DataFrame:
    """Login rows with ``as_of - hours <= event_time <= as_of``.

    Only ``event_time`` counts: a row's ``event_date`` may be any number of days
    off. The reader skips files and row groups by their range of event times.
    """
    start, end = window_bounds(as_of, hours)
    cond = (F.col("event_name") == config.LOGIN) & F.col("event_time").between(ts_lit(start), ts_lit(end))
    return events.where(cond).select("account_id", "event_time")


def first_login_date(logins: DataFrame) -> DataFrame:
    """Calendar date of each account's earliest login in the given rows."""
    return logins.groupBy("account_id").agg(F.to_date(F.min("event_time")).alias("login_date"))


def tenured_actives(first_logins: DataFrame, accounts: DataFrame,
                    min_days: int = config.MIN_TENURE_DAYS) -> DataFrame:
    """Active accounts registered at least ``min_days`` calendar days before
    their login date. Accounts without a registration time drop out."""
    registered = accounts.select("account_id", "registered_at")
    return (
        first_logins.join(registered, "account_id", "inner")
        .where(F.datediff(F.col("login_date"), F.to_date("registered_at")) >= min_days)
        .select("account_id", "login_date")
    )


def payer_events(events: DataFrame, as_of: dt.datetime, since: dt.date = config.SINCE) -> DataFrame:
    return events.where(
        (F.col("event_name") == config.ORDER)
        & (F.col("event_date") >= date_lit(since))
        & (F.col("event_time") <= ts_lit(as_of))
    )


def distinct_payers(events: DataFrame, as_of: dt.datetime, since: dt.date = config.SINCE) -> DataFrame:
    """Every account with a completed real-money order since ``since``."""
    return payer_events(events, as_of, since).select("account_id").distinct()


def first_payments(events: DataFrame, since: dt.date = config.SINCE) -> DataFrame:
    """Time of each payer's first order since ``since``: ``account_id``, ``first_paid``."""
    orders = events.where((F.col("event_name") == config.ORDER) & (F.col("event_date") >= date_lit(since)))
    return earliest_payments(orders.select("account_id", F.col("event_time").alias("first_paid")))


def earliest_payments(payments: DataFrame) -> DataFrame:
    return payments.groupBy("account_id").agg(F.min("first_paid").alias("first_paid"))


def exclude_payers(actives: DataFrame, payers: DataFrame) -> DataFrame:
    return actives.join(payers, "account_id", "left_anti")


def daily_active_accounts(events: DataFrame) -> DataFrame:
    """Distinct accounts with a login per calendar date of the event time."""
    logins = events.where(F.col("event_name") == config.LOGIN)
    return (
        logins.select(F.to_date("event_time").alias("day"), "account_id")
        .groupBy("day")
        .agg(F.countDistinct("account_id").alias("active"))
    )


def missed_late_logins(events: DataFrame, first_run: dt.date, last_run: dt.date,
                       run_hour: int = 12, hours: int = config.WINDOW_HOURS) -> DataFrame:
    """Per daily run at ``run_hour``: logins in its window, how many had
    landed by the run, and how many accounts it missed entirely.

    Each login row is routed to the runs whose window holds it (the first run
    at or after it, and one more when it sits exactly on a run time), so the
    work is one pass and two aggregations, with no join between runs and rows.
    """
    if hours != 24:
        raise ValueError("late-login accounting assumes daily runs with a 24-hour window")
    first_at = dt.datetime.combine(first_run, dt.time(run_hour))
    last_at = dt.datetime.combine(last_run, dt.time(run_hour))
    t = F.col("event_time")
    same_day_run = F.to_timestamp_ntz(F.concat(F.to_date(t).cast("string"), F.lit(f" {run_hour:02d}:00:00")))
    next_run = F.when(t <= same_day_run, same_day_run).otherwise(same_day_run + F.expr("INTERVAL 1 DAY"))
    runs = F.when(t == next_run, F.array(next_run, next_run + F.expr("INTERVAL 1 DAY"))).otherwise(F.array(next_run))
    logins = (
        events.where(
            (F.col("event_name") == config.LOGIN)
            & t.between(ts_lit(first_at - dt.timedelta(hours=hours)), ts_lit(last_at))
        )
        .select("account_id", "ingested_at", F.explode(runs).alias("run_at"))
        .where(F.col("run_at").between(ts_lit(first_at), ts_lit(last_at)))
        .withColumn("arrived", (F.col("ingested_at") <= F.col("run_at")).cast("int"))
    )
    per_account = logins.groupBy("run_at", "account_id").agg(
        F.count("*").alias("rows"), F.sum("arrived").alias("arrived")
    )
    per_run = per_account.groupBy("run_at").agg(
        F.sum("rows").alias("window_logins"),
        F.sum("arrived").alias("arrived_logins"),
        F.count(F.when(F.col("arrived") == 0, True)).alias("accounts_missed"),
    )
    spark = events.sparkSession
    all_runs = spark.range(1).select(
        F.explode(F.sequence(ts_lit(first_at), ts_lit(last_at), F.expr("INTERVAL 1 DAY"))).alias("run_at")
    )
    return all_runs.join(per_run, "run_at", "left").select(
        "run_at",
        F.coalesce("window_logins", F.lit(0)).cast("bigint").alias("window_logins"),
        F.coalesce("arrived_logins", F.lit(0)).cast("bigint").alias("arrived_logins"),
        F.coalesce("accounts_missed", F.lit(0)).cast("bigint").alias("accounts_missed"),
    )
