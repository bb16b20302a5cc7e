"""Reports on purchases, from a few events made up for the tests."""

import datetime as dt

from compare import spark_rows
from conftest import data_dir
from giftrank.plans import insights
from giftrank.sources.tables import SCHEMAS, Tables

START = dt.datetime(2024, 1, 1)


def tables(spark, events):
    """Events as (account, day, reason or None for a payment, quantity)."""
    rows = []
    for account, day, reason, quantity in events:
        at = START + dt.timedelta(days=day)
        name = "diamond_consume" if reason else "order_finish"
        row = {"account_id": account, "event_time": at, "event_date": at.date(), "event_name": name, "reason": reason,
               "item_list": f"x*{quantity}", "paid_amount": 0 if reason else 5, "ingested_at": at}
        rows.append(row)
    catalog = [{"line_no": n, "item": f"{reason}_x", "category": category} for n, (reason, category) in enumerate([("a", "A"), ("b", "B"), ("c", None), ("d", "A")], 1)]
    made = {"game_events": rows, "catalog": catalog}
    return Tables(data_dir("sf0.001"), {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in made.items()})


def test_first_payments_after_purchases(spark):
    events = [(1, 0, "a", 1), (1, 0, "a", 1), (1, 7, None, 0), (1, 8, "b", 1), (2, 0, "a", 1), (2, 0, "b", 1), (2, 8, None, 0), (2, 5, "b", 1),
              (3, 1, "d", 1), (3, 1, "c", 1), (4, 3, None, 0), (4, 3, "a", 1), (4, 9, None, 0)]
    found = insights.first_payment_categories(spark, tables(spark, events), "2024-03-01 00:00:00")
    assert spark_rows(found) == [("A", 3, 1), ("B", 1, 1)]
    assert spark_rows(insights.first_payment_categories(spark, tables(spark, events), "2024-03-01 00:00:00", days=8)) == [("A", 3, 2), ("B", 1, 1)]


def test_largest_buyers_flatten_weights(spark):
    events = [(9, 0, "a", 1000), (2, 0, "a", 10), (3, 0, "a", 5), (4, 0, "a", 1), (5, 0, "b", 7), (6, 0, "b", 7)] + [(n, 0, "d", 2) for n in range(1, 11)]
    found = {r.item: tuple(r)[1:] for r in insights.scaling_outliers(spark, tables(spark, events), "2024-03-01 00:00:00").collect()}
    assert found == {"a_x": (4, 9, 1000, 0.005, 0.5), "b_x": (2, 5, 7, 1.0, 1.0), "d_x": (10, 1, 2, 0.0, 0.0)}
    lone = insights.scaling_outliers(spark, tables(spark, [(1, 0, "a", 3), (2, 0, "b", 4)]), "2024-03-01 00:00:00").collect()
    assert {(r.buyers, r.median_weight, r.median_without) for r in lone} == {(1, None, None)}
