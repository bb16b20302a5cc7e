"""The cool-down ledger: one row per offered account, ``claimed_on`` NULL while
the offer is pending and the date of the first login after it once claimed.

State moves from one daily run to the next:
absent -> pending (:func:`record_offers`) -> dated (:func:`stamp_claims`)
-> absent (:func:`expire_ledger`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftrank import config
from giftrank.session import date_lit


def expire_ledger(ledger: DataFrame, as_of: dt.datetime, days: int = config.COOLDOWN_DAYS) -> DataFrame:
    """Keep pending entries and entries claimed at most ``days`` days before
    the run date (an entry dated d blocks through d + days)."""
    return ledger.where(
        F.col("claimed_on").isNull()
        | (F.datediff(date_lit(as_of.date()), F.col("claimed_on")) <= days)
    )


def stamp_claims(ledger: DataFrame, tenured: DataFrame) -> DataFrame:
    """A pending entry whose account is among today's tenured actives takes
    that account's login date; dated entries keep theirs."""
    logins = tenured.select("account_id", F.col("login_date"))
    return ledger.join(logins, "account_id", "left").select(
        "account_id", F.coalesce(F.col("claimed_on"), F.col("login_date")).alias("claimed_on")
    )


def refresh_ledger(ledger: DataFrame, tenured: DataFrame, as_of: dt.datetime,
                   days: int = config.COOLDOWN_DAYS) -> DataFrame:
    """Expire first, then stamp, so expiry never sees a date set today."""
    return stamp_claims(expire_ledger(ledger, as_of, days), tenured)


def exclude_cooldown(actives: DataFrame, ledger: DataFrame) -> DataFrame:
    """Drop accounts present in the ledger, pending or dated."""
    return actives.join(ledger.select("account_id"), "account_id", "left_anti")


def record_offers(ledger: DataFrame, offered: DataFrame) -> DataFrame:
    """Set every offered account to pending, adding the ones not yet present."""
    offered_ids = offered.select(F.col("account_id").cast("bigint").alias("account_id")).distinct()
    kept = ledger.join(offered_ids, "account_id", "left_anti")
    pending = offered_ids.select("account_id", F.lit(None).cast("date").alias("claimed_on"))
    return kept.select("account_id", "claimed_on").unionByName(pending)
