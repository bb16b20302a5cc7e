"""Stored interaction totals whose days arrive in any order (events made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_dir
from giftrank.plans import exchange
from giftrank.sources.landed_totals import LandedTotals, adjoining, missing, outermost
from giftrank.sources.versioned import VersionedTable

JAN = lambda day: dt.date(2024, 1, day)


def test_days_in_any_order_give_the_totals_of_one_call(spark, store):
    base = data_dir("sf0.001")
    for first, last in ((10, 10), (12, 12), (11, 11), (9, 13), (12, 12)):
        merged = exchange.merge_daily_interactions(spark, base, JAN(first), JAN(last), store=store)
    assert spark_rows(merged) == spark_rows(exchange.merge_daily_interactions(spark, base, JAN(9), JAN(13)))
    later = exchange.merge_daily_interactions(spark, base, JAN(9), JAN(13), since=JAN(12), store=store)
    assert 0 < later.agg(F.sum("quantity")).first()[0] < merged.agg(F.sum("quantity")).first()[0]


def test_many_tables_are_summed_into_one(spark, store):
    table = VersionedTable(spark, f"{store}/totals")
    stored = LandedTotals(table, JAN(1), fold_tables=3)
    of = lambda first, last: spark.createDataFrame([(1, "x", 10 ** (first.day - 1))], "account_id bigint, item string, quantity bigint")
    for day in (5, 1, 3, 2):
        stored.add(JAN(day), JAN(day), of)
    assert stored.spans() == [(JAN(1), JAN(3)), (JAN(5), JAN(5))]
    assert [tuple(r) for r in stored.read().collect()] == [(1, "x", 10111)]


def test_spans_of_days():
    spans = [(JAN(3), JAN(4)), (JAN(5), JAN(9)), (JAN(5), JAN(6)), (JAN(12), JAN(12))]
    assert outermost(spans) == [spans[0], spans[1], spans[3]]
    assert missing(outermost(spans), JAN(1), JAN(20)) == [(JAN(1), JAN(2)), (JAN(10), JAN(11)), (JAN(13), JAN(20))]
    assert missing(outermost(spans), JAN(6), JAN(8)) == []
    assert list(adjoining(outermost(spans))) == [spans[:2], [spans[3]]]
