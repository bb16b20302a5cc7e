"""Rules that the sample tables hardly touch, on small made-up rows."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from giftrank.operators import audience as aud
from giftrank.operators import interactions as it
from giftrank.operators import slates as sl
from giftrank.plans.stores import OFFERED, Store


def test_a_login_counts_whatever_its_event_date(spark):
    now = dt.datetime(2024, 3, 31, 12)
    rows = spark.createDataFrame([(1, now, dt.date(2024, 3, 20), "login")], "account_id long, event_time timestamp_ntz, event_date date, event_name string")
    assert aud.logins_in_window(rows, now).count() == 1


def test_apparel_without_a_category_is_left_out(spark):
    bought = spark.createDataFrame([(1, "购买服装_a", 2), (1, "购买服装_b", 3), (1, "c", 4)], "account_id long, item string, quantity long")
    catalog = spark.createDataFrame([("购买服装_a", None), ("购买服装_b", "时装-b"), ("c", None)], "item string, category string")
    assert {r.item for r in it.rollup_items(bought, catalog).collect()} == {None, "时装-b", "c"}
    assert {r.item for r in it.catalog_purchases(bought, catalog).collect()} == {"时装-b", "c"}


def test_a_run_starts_from_an_earlier_day(spark, store):
    ledger = lambda i: spark.createDataFrame([(i, None)], "account_id long, claimed_on date")
    kept = Store(spark, store)
    kept.write_ledger(ledger(1), dt.datetime(2024, 3, 30, 20), OFFERED)
    kept.write_ledger(ledger(2), dt.datetime(2024, 3, 31, 8), OFFERED)
    assert kept.ledger_before("", dt.datetime(2024, 3, 31, 12)).select(F.max("account_id")).first()[0] == 1


def test_wide_export_keeps_items_that_differ_in_case(spark):
    totals = spark.createDataFrame([(1, "card", 2), (1, "Card", 3), (2, "a.b", 4)], "account_id long, item string, quantity long")
    wide = it.interaction_pivot(totals)
    assert wide.columns == ["account_id", "Card", "a.b", "card"]
    rows = {(r.account_id, r.item): r.quantity for r in it.interaction_unpivot(wide).collect()}
    assert rows == {(1, "card"): 2, (1, "Card"): 3, (1, "a.b"): 0, (2, "card"): 0, (2, "Card"): 0, (2, "a.b"): 4}


def test_wide_export_groups_accounts_with_their_few_items(spark):
    totals = spark.createDataFrame([(1, "a", 2), (1, "a", 3), (2, "b", 4)], "account_id long, item string, quantity long")
    wide = it.interaction_pivot(totals, ["a", "b", *(f"i{n}" for n in range(300))])
    assert {(r.account_id, r.a, r.b, r.i299) for r in wide.collect()} == {(1, 5, 0, 0), (2, 0, 4, 0)}
    plan = wide._jdf.queryExecution().optimizedPlan().toString()
    assert "pivotfirst" not in plan and "Aggregate" in plan  # whose buffers hold a value of every item


def test_scores_are_held_for_few_accounts_at_a_time():
    batch = pa.RecordBatch.from_pydict({"account_id": range(10_000)})
    runs = [run.num_rows for run in sl.score_runs([batch], 250)]
    assert sum(runs) == 10_000 and max(runs) * 250 <= 1 << 18


def test_candidates_do_not_depend_on_item_blocks(spark):
    items = spark.createDataFrame([(f"i{i:03d}", [float(i % 5), 1.0], (i * 7 % 11) / 8) for i in range(200)], "item string, factors array<double>, bias double")
    accounts = [(1, [1.0, 0.5], 0.0, ["i004", "i009", "gone"]), (2, [-1.0, 0.25], 1.0, None)]
    known = spark.createDataFrame(accounts, "account_id long, factors array<double>, bias double, seen array<string>")
    for n in (9, None):
        found = [{r.account_id: [tuple(c) for c in r.candidates] for r in sl.ranked_items(known, items, n, size).collect()} for size in (1000, 7)]
        assert found[0] == found[1]
        for account, factors, bias, seen in accounts:
            scores = [(item, y[0] * factors[0] + y[1] * factors[1] + bias + b) for item, y, b in items.collect() if item not in (seen or ())]
            best = sorted(scores, key=lambda s: (-s[1], s[0]))[:n]
            assert found[0][account] == [(rank, *s) for rank, s in enumerate(best, 1)]
    assert [r.candidates for r in sl.ranked_items(known, items.limit(0), 9).collect()] == [[], []]


def test_zero_cells_of_many_items(spark):
    totals = spark.range(50_000).select(F.lit(1).cast("long").alias("account_id"), F.concat(F.lit("i"), "id").alias("item"), F.lit(2).cast("long").alias("quantity"))
    totals = totals.unionAll(spark.createDataFrame([(2, "i7", 5), (2, "new", 1)], totals.schema))
    found = {(r.account_id, r.quantity): r["count"] for r in it.with_zero_cells(totals).groupBy("account_id", "quantity").count().collect()}
    assert found == {(1, 2): 50_000, (1, 0): 1, (2, 5): 1, (2, 1): 1, (2, 0): 49_999}
