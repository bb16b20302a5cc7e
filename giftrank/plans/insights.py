"""Reports that help to choose gifts and to judge the training input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftrank import config
from giftrank.operators import interactions as it
from giftrank.plans.interactions import explode_item_list, interactions
from giftrank.session import as_of_value, checkpoint_dir, date_lit, ts_lit
from giftrank.sources.dimensions import load_catalog
from giftrank.sources.tables import read_table


def first_payment_categories(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE, days: int = 7) -> DataFrame:
    """Per category of free purchases, the accounts that bought from it before
    they ever paid (``buyers``) and those of them whose first payment came at
    most ``days`` times 24 hours after such a purchase (``paid``)."""
    as_of = as_of_value(spark, as_of)
    orders = read_table(spark, base, "game_events").where(
        (F.col("event_name") == config.ORDER) & (F.col("event_date") >= date_lit(since)) & (F.col("event_time") <= ts_lit(as_of))
    )
    payments = orders.groupBy("account_id").agg(F.min("event_time").alias("paid_at"))
    tokens = it.parse_tokens(explode_item_list(spark, base, as_of, since)).where("quantity is not null")
    bought = tokens.join(load_catalog(spark, base).where("category is not null").select("item", "category"), "item")
    soon = F.col("paid_at") <= F.col("event_time") + F.make_dt_interval(days=F.lit(days))
    per_account = bought.join(payments, "account_id", "left").where("paid_at is null or event_time < paid_at").groupBy("account_id", "category").agg(
        F.max(F.coalesce(soon, F.lit(False))).alias("paid")
    )
    return per_account.groupBy("category").agg(F.count("*").alias("buyers"), F.count_if("paid").alias("paid"))


def scaling_outliers(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE) -> DataFrame:
    """How far each item's largest buyer flattens the weights of all others:
    their median weight as it is (``median_weight``) and as it would be in a
    matrix without that account (``median_without``), NULL without other buyers."""
    checkpoint_dir(spark)
    totals = interactions(spark, base, as_of, since).checkpoint()
    accounts = totals.select(F.countDistinct("account_id")).first()[0]
    tops = totals.groupBy("item").agg(F.count("*").alias("buyers"), F.max(F.struct("quantity", -F.col("account_id"))).alias("top"), F.min("quantity").alias("least")).select(
        "item", "buyers", "least", (-F.col("top.col2")).alias("top_account"), F.col("top.quantity").alias("top_quantity")
    )
    others = totals.join(tops.select("item", "top_account"), "item").where("account_id <> top_account").groupBy("item").agg(
        F.median("quantity").alias("median"), F.min("quantity").alias("low"), F.max("quantity").alias("high")
    )

    def scaled(low: Column, high: Column) -> Column:
        everyone = F.col("buyers") == accounts  # then no account counts as 0
        low, high = F.when(everyone, low).otherwise(F.least(low, F.lit(0))), F.when(everyone, high).otherwise(F.greatest(high, F.lit(0)))
        return F.when(F.col("median").isNotNull(), F.when(high > low, (F.col("median") - low) / (high - low)).otherwise(0.0))

    return tops.join(others, "item", "left").select(
        "item", "buyers", "top_account", "top_quantity",
        scaled(F.col("least"), F.col("top_quantity")).alias("median_weight"), scaled(F.col("low"), F.col("high")).alias("median_without"),
    )
