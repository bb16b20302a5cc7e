"""Interaction-side jobs: parsing spend events into the account x item
totals that training and the unseen-item filter read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftrank import config
from giftrank.operators import interactions as it
from giftrank.operators.indexing import range_index
from giftrank.operators.slates import with_item_categories
from giftrank.plans.stores import Store
from giftrank.session import as_of_value, checkpoint_dir
from giftrank.sources.dimensions import load_catalog
from giftrank.sources.tables import read_table

INTERACTIONS_SCHEMA = "account_id bigint, item string, quantity bigint"
QUARANTINE_SCHEMA = "account_id bigint, event_time timestamp_ntz, reason string, token string"


def _spends(spark: SparkSession, base: str, as_of, since: dt.date) -> DataFrame:
    return it.free_spend_events(read_table(spark, base, "game_events"), as_of_value(spark, as_of), since)


def free_spend_events(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE) -> DataFrame:
    """Bound-currency spend rows since the history start."""
    return _spends(spark, base, as_of, since)


def explode_item_list(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE) -> DataFrame:
    """One row per item token of each free spend."""
    return it.explode_item_list(_spends(spark, base, as_of, since))


def parse_item_tokens(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE) -> DataFrame:
    """Valid tokens as (account_id, item, quantity)."""
    return it.parse_item_tokens(explode_item_list(spark, base, as_of, since))


def invalid_item_tokens(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE) -> DataFrame:
    """Tokens with a non-integer quantity, kept apart instead of failing training."""
    return it.invalid_item_tokens(explode_item_list(spark, base, as_of, since))


def catalog_items(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE) -> DataFrame:
    """Parsed purchases of catalog items."""
    return it.catalog_items(parse_item_tokens(spark, base, as_of, since), load_catalog(spark, base))


def rollup_items(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE,
                 marker: str = config.APPAREL_MARKER) -> DataFrame:
    """Catalog purchases with apparel keys replaced by their category."""
    return it.rollup_items(catalog_items(spark, base, as_of, since), load_catalog(spark, base), marker)


def interactions(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE) -> DataFrame:
    """Total quantity per (account, model item) over the free spends."""
    return it.build_interactions(
        read_table(spark, base, "game_events"), load_catalog(spark, base), as_of_value(spark, as_of), since
    )


def build_interactions(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE,
                       store: str | None = None) -> DataFrame:
    """The training input for ``as_of``: writes the quarantined tokens and
    the interaction table under the run's version, returns the table."""
    as_of = as_of_value(spark, as_of)
    st = Store(spark, store)
    st.write_daily("token_quarantine", invalid_item_tokens(spark, base, as_of, since), as_of, QUARANTINE_SCHEMA, since)
    return st.write_daily("interactions", interactions(spark, base, as_of, since), as_of, INTERACTIONS_SCHEMA, since)


def audience_purchases(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE) -> DataFrame:
    """Interaction rows of the accounts in the given audience list."""
    return it.audience_purchases(interactions(spark, base, as_of, since), read_table(spark, base, "audience_list"))


def minmax_scale(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE, leave_out: str | None = None) -> DataFrame:
    """Implicit-feedback weights in (0, 1] per (account, item), without items
    whose category holds the text ``leave_out``, if given.

    The totals are checkpointed: scaling reads them several times, the event
    log once.
    """
    checkpoint_dir(spark)
    totals = interactions(spark, base, as_of, since)
    if leave_out is not None:
        kept = with_item_categories(totals, load_catalog(spark, base)).where(F.coalesce(~F.col("category").contains(leave_out), F.lit(True)))
        totals = kept.select("account_id", "item", "quantity")
    return it.minmax_scale(totals.checkpoint())


def interaction_pivot(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE) -> DataFrame:
    """Wide export: one row per account, one column per item."""
    return it.interaction_pivot(interactions(spark, base, as_of, since))


def interaction_unpivot(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE) -> DataFrame:
    """The whole matrix as long rows, zero cells included, for any number of items."""
    checkpoint_dir(spark)
    return it.with_zero_cells(interactions(spark, base, as_of, since).checkpoint())


def dense_index(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE) -> DataFrame:
    """Matrix positions: accounts by ascending id, items by code-point order."""
    totals = interactions(spark, base, as_of, since)
    accounts = range_index(totals.select("account_id").distinct(), ["account_id"]).select(
        F.lit("account").alias("kind"), F.col("account_id").cast("string").alias("key"), "idx"
    )
    items = range_index(totals.select("item").distinct(), ["item"]).select(
        F.lit("item").alias("kind"), F.col("item").alias("key"), "idx"
    )
    return accounts.unionByName(items)
