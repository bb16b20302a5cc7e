"""From free-currency spend events to the account x item interaction table.

The table stays long, ``(account_id, item, quantity)``; the wide matrix is an
export format only. Parsing is built-in column expressions; the catalog is a
small broadcast side; totals use a partial (map-side) aggregation, so one
account producing a large share of the events is collapsed per task before
the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftrank import config
from giftrank.functions.items import item_key, item_tokens, rolled_up, token_name, token_quantity
from giftrank.session import date_lit, ts_lit


def free_spend_events(events: DataFrame, as_of: dt.datetime, since: dt.date = config.SINCE) -> DataFrame:
    """Bound-currency spends: ``diamond_consume`` rows with ``paid_amount = 0``."""
    return events.where(
        (F.col("event_name") == config.SPEND)
        & (F.col("paid_amount") == 0)
        & (F.col("event_date") >= date_lit(since))
        & (F.col("event_time") <= ts_lit(as_of))
    ).select("account_id", "event_time", "reason", "item_list")


def explode_item_list(spends: DataFrame) -> DataFrame:
    """One row per tab-separated token of each spend, text unchanged."""
    return spends.select(
        "account_id", "event_time", "reason", F.explode(item_tokens(F.col("item_list"))).alias("token")
    )


def parse_tokens(tokens: DataFrame) -> DataFrame:
    """Add ``item`` and ``quantity`` (NULL for a non-integer quantity)."""
    return tokens.withColumn("quantity", token_quantity(F.col("token"))).withColumn(
        "item", item_key(F.col("reason"), token_name(F.col("token")))
    )


def parse_item_tokens(tokens: DataFrame) -> DataFrame:
    """Valid tokens of spends with a reason, as ``(account_id, item, quantity)``."""
    return (
        parse_tokens(tokens)
        .where(F.col("quantity").isNotNull() & F.col("item").isNotNull())
        .select("account_id", "item", "quantity")
    )


def invalid_item_tokens(tokens: DataFrame) -> DataFrame:
    """Tokens whose quantity field is not a whole number: the quarantine."""
    return (
        tokens.where(F.col("token").contains("*") & token_quantity(F.col("token")).isNull())
        .select("account_id", "event_time", "reason", "token")
    )


def catalog_items(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep rows whose item key equals a catalog key exactly."""
    keys = catalog.select("item")
    return parsed.join(keys, "item", "left_semi").select("account_id", "item", "quantity")


def rollup_items(purchases: DataFrame, catalog: DataFrame, marker: str = config.APPAREL_MARKER) -> DataFrame:
    """Apparel keys become their catalog category; other rows are unchanged."""
    dim = catalog.select("item", "category")
    return purchases.join(dim, "item", "left").select(
        "account_id", rolled_up(F.col("item"), F.col("category"), marker).alias("item"), "quantity"
    )


def catalog_purchases(parsed: DataFrame, catalog: DataFrame, marker: str = config.APPAREL_MARKER) -> DataFrame:
    """Allow-list and roll-up in one broadcast join; apparel without a category is left out."""
    dim = catalog.select("item", "category")
    return parsed.join(dim, "item", "inner").select(
        "account_id", rolled_up(F.col("item"), F.col("category"), marker).alias("item"), "quantity"
    ).where(F.col("item").isNotNull())


def interaction_totals(purchases: DataFrame) -> DataFrame:
    """Total quantity per ``(account_id, item)``."""
    return purchases.groupBy("account_id", "item").agg(F.sum("quantity").cast("bigint").alias("quantity"))


def build_interactions(events: DataFrame, catalog: DataFrame, as_of: dt.datetime,
                       since: dt.date = config.SINCE, marker: str = config.APPAREL_MARKER) -> DataFrame:
    """Spend events -> parsed tokens -> catalog keys -> totals."""
    tokens = explode_item_list(free_spend_events(events, as_of, since))
    return interaction_totals(catalog_purchases(parse_item_tokens(tokens), catalog, marker))


def audience_purchases(totals: DataFrame, audience: DataFrame) -> DataFrame:
    """Interaction rows of the given audience's accounts."""
    ids = audience.where(F.col("account_id").isNotNull()).select("account_id").distinct()
    return totals.join(ids, "account_id", "left_semi")


def item_ranges(totals: DataFrame) -> DataFrame:
    """Per item, the min and max of the quantity over every matrix account,
    an account without a row counting 0. Item-sized output."""
    n_accounts = totals.select(F.countDistinct("account_id").alias("m")).scalar()
    stats = totals.groupBy("item").agg(
        F.count("*").alias("buyers"), F.min("quantity").alias("qmin"), F.max("quantity").alias("qmax")
    )
    everyone = F.col("buyers") == n_accounts
    return stats.select(
        "item",
        F.when(everyone, F.col("qmin")).otherwise(F.least(F.col("qmin"), F.lit(0))).alias("lo"),
        F.when(everyone, F.col("qmax")).otherwise(F.greatest(F.col("qmax"), F.lit(0))).alias("hi"),
    )


def minmax_scale(totals: DataFrame) -> DataFrame:
    """Per-item min-max scaling to weights in (0, 1]; zero weights drop out."""
    ranges = item_ranges(totals)
    weight = F.when(
        F.col("hi") > F.col("lo"),
        (F.col("quantity") - F.col("lo")).cast("double") / (F.col("hi") - F.col("lo")).cast("double"),
    ).otherwise(F.lit(0.0))
    return (
        totals.join(F.broadcast(ranges), "item", "inner")
        .select("account_id", "item", weight.alias("weight"))
        .where(F.col("weight") != 0)
    )


def matrix_items(totals: DataFrame) -> list[str]:
    """Sorted distinct items of the matrix, as many as the hand-kept catalog has at most."""
    return [r.item for r in totals.select("item").distinct().orderBy("item").collect()]


def with_zero_cells(totals: DataFrame) -> DataFrame:
    """``totals`` and a row with quantity 0 for every item that an account in it
    has no row for."""
    items = totals.select(F.collect_set("item").alias("items")).scalar()
    bought = totals.groupBy("account_id").agg(F.collect_set("item").alias("bought"))
    others = bought.select("account_id", F.explode(F.array_except(items, F.col("bought"))).alias("item"))
    return totals.select("account_id", "item", "quantity").unionAll(others.withColumn("quantity", F.lit(0).cast("bigint")))


def interaction_pivot(totals: DataFrame, items: list[str] | None = None) -> DataFrame:
    """Wide matrix: one row per account, one column per item, missing cells 0."""
    if items is None:
        items = matrix_items(totals)
    # Accounts are grouped with the few items that they have; only finished rows are wide.
    cell = F.when(F.col("item").isNotNull(), F.struct("item", "quantity"))
    held = totals.groupBy("account_id", "item").agg(F.sum("quantity").alias("quantity")).groupBy("account_id").agg(
        F.map_from_entries(F.collect_list(cell)).alias("held")
    )
    return held.select("account_id", *(F.coalesce(F.col("held")[c], F.lit(0)).cast("bigint").alias(c) for c in items))


def _numbered(wide: DataFrame) -> DataFrame:
    """Item columns by position, as names may differ in case only."""
    return wide.toDF("account_id", *(f"c{i}" for i in range(len(wide.columns) - 1)))


def interaction_unpivot(wide: DataFrame) -> DataFrame:
    """Wide matrix, accounts first, back to long ``(account_id, item, quantity)``, zeros included."""
    cells = [
        F.struct(F.lit(c).alias("item"), F.col(f"c{i}").cast("bigint").alias("quantity")) for i, c in enumerate(wide.columns[1:])
    ]
    return _numbered(wide).select("account_id", F.inline(F.array(*cells)))
