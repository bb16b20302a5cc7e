"""Payers kept from run to run (orders made up for the tests)."""

import datetime as dt

from conftest import data_dir
from giftrank import config
from giftrank.operators import audience as aud
from giftrank.plans.audience import payers_so_far
from giftrank.plans.stores import Store
from giftrank.sources.tables import SCHEMAS, read_table

NOON = lambda month, day: dt.datetime(2024, month, day, 12)
ids = lambda rows: sorted(r.account_id for r in rows.collect())


def orders(spark, rows):
    """Orders of (account, time, landing time)."""
    return spark.createDataFrame(
        [(account, at, (at or NOON(1, 1)).date(), "order_finish", None, None, 5, landed) for account, at, landed in rows], SCHEMAS["game_events"])


def test_runs_in_any_order_find_all_payers(spark, store):
    events = read_table(spark, data_dir("sf0.001"), "game_events")
    for as_of in (NOON(2, 10), NOON(3, 31), NOON(1, 20), NOON(2, 11)):
        expected = ids(aud.distinct_payers(events, as_of))
        assert expected and ids(payers_so_far(events, as_of, config.SINCE, Store(spark, store))) == expected


def test_settled_orders_are_not_read_again(spark, store):
    st, as_of, since = Store(spark, store), NOON(2, 10), dt.date(2024, 1, 1)
    first = orders(spark, [(1, NOON(1, 5), NOON(1, 5)), (2, NOON(2, 9), NOON(2, 9)), (3, NOON(1, 6), None), (4, None, NOON(1, 6)),
                           (5, NOON(1, 7), dt.datetime(2023, 12, 1)), (6, NOON(2, 20), NOON(1, 8)), (1, NOON(2, 1), NOON(2, 1))])
    assert ids(payers_so_far(first, as_of, since, st)) == [1, 2, 3, 5]
    later = orders(spark, [(2, NOON(2, 9), NOON(2, 9)), (7, NOON(1, 9), NOON(2, 21)), (8, NOON(1, 9), NOON(1, 9))])
    # Order 8 claims a landing day that was stored before, so only a reread of that day would find it.
    assert ids(payers_so_far(later, NOON(2, 22), since, st)) == [1, 2, 6, 7]
    assert ids(payers_so_far(first, as_of, dt.date(2024, 2, 9), st)) == [2]
