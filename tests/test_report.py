"""The JSON report, default gift ids, and training without progression items."""

import json

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_dir
from giftrank import config
from giftrank.plans import interactions, offers
from giftrank.plans.stores import Store
from giftrank.session import as_of_value
from giftrank.sources.tables import SCHEMAS, Tables, read_table

AS_OF = "2024-03-31 12:00:00"


def test_report_holds_the_offers(spark, store):
    base = data_dir("sf0.001")
    found = offers.deliver_report(spark, base, AS_OF, store=store)
    assert spark_rows(found.drop("type", "ts")) == spark_rows(offers.recommend_offers(spark, base, AS_OF))
    assert [tuple(r) for r in found.select("type", "ts").distinct().collect()] == [("track", 1711886400)]
    pending = {str(r.account_id) for r in Store(spark, store).ledger_after(as_of_value(spark, AS_OF)).where("claimed_on is null").collect()}
    assert {r.account_id for r in found.collect()} <= pending


def test_missing_labels_get_the_default_gift(spark, store):
    base = data_dir("sf0.001")
    gifts = read_table(spark, base, "gifts")
    tables = Tables(base, {"gifts": gifts.where(~F.col("label").endswith("1"))})
    with pytest.raises(RuntimeError):
        offers.recommend_offers(spark, tables, AS_OF)
    full = {r.account_id: r.gift_ids for r in offers.recommend_offers(spark, base, AS_OF).collect()}
    kept = {r.gift_id for r in gifts.where(~F.col("label").endswith("1")).collect()}
    found = {r.account_id: r.gift_ids for r in offers.deliver_report(spark, tables, AS_OF, default="none", store=store).collect()}
    assert found.keys() == full.keys() and any("none" in ids for ids in found.values())
    assert all(got == want or (got == "none" and want not in kept) for a in full for got, want in zip(found[a], full[a]))


def test_no_offers_no_report(spark, store):
    nobody = Tables(data_dir("sf0.001"), {"audience_list": spark.createDataFrame([], SCHEMAS["audience_list"])})
    with pytest.raises(RuntimeError):
        offers.deliver_report(spark, nobody, AS_OF, store=store)
    assert Store(spark, store).ledger_versions() == []


def test_items_left_out_of_training(spark):
    base = data_dir("sf0.001")
    every, some = (interactions.minmax_scale(spark, base, AS_OF, leave_out=x).select("item").distinct() for x in (None, config.EXCLUDE_MARKER))
    gone = {r.item for r in every.subtract(some).collect()}
    listed = {r.item for r in read_table(spark, base, "catalog").where(F.col("category").contains(config.EXCLUDE_MARKER)).collect()}
    assert gone and gone <= listed and some.subtract(every).isEmpty()
