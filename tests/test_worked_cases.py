"""Boundary cases of the operators on small hand-built rows (all values are
made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from giftrank.operators import audience as aud
from giftrank.operators import interactions as it
from giftrank.operators import ledger as led
from giftrank.operators import slates as sl
from giftrank.operators.indexing import range_index
from giftrank.sources import dimensions as dims

AS_OF = dt.datetime(2024, 1, 12, 12, 0, 0)
TAB = "\t"


def ts(text):
    return dt.datetime.fromisoformat(text)


def spends(spark, rows):
    return spark.createDataFrame(
        [(1, ts("2024-01-10 10:00:00"), reason, items) for reason, items in rows],
        "account_id bigint, event_time timestamp_ntz, reason string, item_list string",
    )


def test_item_parsing(spark):
    rows = [
        ("shop", f"card*2{TAB}ball*10"),
        ("shop", "card"),
        ("refresh", None),
        ("refresh", ""),
        ("shop", f"card*2{TAB}"),
        ("shop", "card*2*9"),
        ("shop", "*4"),
        ("shop", "card*x"),
        ("shop", "card*"),
        (None, "card*3"),
    ]
    tokens = it.explode_item_list(spends(spark, rows))
    parsed = sorted((r.item, r.quantity) for r in it.parse_item_tokens(tokens).collect())
    assert parsed == sorted([
        ("shop_card", 2), ("shop_ball", 10), ("shop_card", 1), ("refresh", 1), ("refresh", 1),
        ("shop_card", 2), ("shop", 1), ("shop_card", 2), ("shop", 4),
    ])
    invalid = sorted((r.reason, r.token) for r in it.invalid_item_tokens(tokens).collect())
    assert invalid == [("shop", "card*"), ("shop", "card*x")]


def test_minmax_scaling_cases(spark):
    totals = spark.createDataFrame(
        [(1, "a", 4), (2, "a", 2), (1, "b", 2), (2, "b", 4), (3, "b", 6), (1, "c", 3), (2, "c", 3), (3, "c", 3)],
        "account_id bigint, item string, quantity bigint",
    )
    weights = {(r.account_id, r.item): r.weight for r in it.minmax_scale(totals).collect()}
    assert weights == {(1, "a"): 1.0, (2, "a"): 0.5, (2, "b"): 0.5, (3, "b"): 1.0}


def test_audience_and_ledger_cases(spark):
    # Account k logs in at the given times; all registered long ago unless noted.
    logins = [
        (1, "2024-01-12 09:00:00"),
        (2, "2024-01-11 12:00:00"),
        (3, "2024-01-11 11:59:59"),
        (4, "2024-01-12 00:01:00"),
        (5, "2024-01-11 20:00:00"), (5, "2024-01-12 09:00:00"),
        (7, "2024-01-11 20:00:00"), (7, "2024-01-12 09:00:00"),
        (8, "2024-01-12 09:00:00"),
        (9, "2024-01-12 09:00:00"),
        (10, "2024-01-12 09:00:00"),
    ]
    events = spark.createDataFrame(
        [(a, ts(t), ts(t).date(), "login") for a, t in logins]
        + [(8, ts("2023-05-01 10:00:00"), dt.date(2023, 5, 1), "order_finish")],
        "account_id bigint, event_time timestamp_ntz, event_date date, event_name string",
    )
    registered = {4: "2024-01-05 23:59:00", 5: "2024-01-05 08:00:00"}
    accounts = spark.createDataFrame(
        [(a, ts(registered.get(a, "2023-01-01 00:00:00"))) for a in range(1, 11)],
        "account_id bigint, registered_at timestamp_ntz",
    )
    ledger = spark.createDataFrame(
        [(6, None), (7, None), (8, None), (9, dt.date(2024, 1, 5)), (10, dt.date(2024, 1, 4))],
        "account_id bigint, claimed_on date",
    )
    tenured = aud.tenured_actives(aud.first_login_date(aud.logins_in_window(events, AS_OF)), accounts)
    refreshed = led.refresh_ledger(ledger, tenured, AS_OF)
    payers = aud.distinct_payers(events, AS_OF)
    audience = aud.exclude_payers(led.exclude_cooldown(tenured, refreshed), payers)
    assert sorted(r.account_id for r in audience.collect()) == [1, 2, 4, 10]
    assert {r.account_id: r.claimed_on for r in refreshed.collect()} == {
        6: None, 7: dt.date(2024, 1, 11), 8: dt.date(2024, 1, 12), 9: dt.date(2024, 1, 5),
    }
    offered = spark.createDataFrame([("1",), ("9",)], "account_id string")
    after = {r.account_id: r.claimed_on for r in led.record_offers(refreshed, offered).collect()}
    assert after == {1: None, 6: None, 7: dt.date(2024, 1, 11), 8: dt.date(2024, 1, 12), 9: None}


def slate_rows(spark, ranked):
    """One account per entry; candidates given as (item, category, score) in rank order."""
    rows = []
    for account, cands in ranked.items():
        rows.append((account, [(i + 1, item, score, cat) for i, (item, cat, score) in enumerate(cands)]))
    return spark.createDataFrame(
        rows, "account_id bigint, candidates array<struct<rank:int,item:string,score:double,category:string>>"
    )


def test_slates_backfill_and_means(spark):
    df = slate_rows(spark, {
        1: [("x1", "X", 9.0), ("a1", "A", 3.0), ("a2", "A", 2.0), ("b1", "B", 1.0), ("c1", "C", 0.5)],
        2: [("a1", "A", 3.0), ("b1", "B", -1.0), ("c1", "C", -2.0)],
        3: [("x1", "X", 9.0), ("a1", "A", 1.5)],
        4: [("x1", "X", 9.0), ("x2", "X", 8.0)],
    })
    pool = F.array(*[F.lit(c) for c in ["A", "B", "C", "D"]])
    out = sl.with_mean(sl.with_backfill(sl.with_top_slate(sl.with_allowed(df, "X")), pool))
    got = {r.account_id: r for r in out.collect()}
    assert [s.category for s in got[1].slate] == ["A", "A", "B"] and got[1].mean == 2.0
    assert [s.category for s in got[2].slate] == ["A", "B", "C"] and got[2].mean == 1.0
    fill = got[3].slate
    assert len(fill) == 3 and fill[0].item == "a1" and got[3].mean == 0.5
    assert fill[1].category != fill[2].category and {fill[1].item, fill[2].item} == {"隨機補商品"}
    assert got[4].slate is None


@pytest.mark.parametrize("cats,labels", [
    (["A", "B", "C"], ["A1", "B1", "C1"]),
    (["A", "A", "B"], ["A1", "A2", "B1"]),
    (["A", "B", "A"], ["A1", "A2", "B1"]),
    (["A", "B", "B"], ["B1", "A1", "B2"]),
    (["A", "A", "A"], ["A1", "A2", "A3"]),
])
def test_occurrence_labels(spark, cats, labels):
    df = spark.createDataFrame([(cats,)], "c array<string>")
    assert df.select(sl.occurrence_labels(F.col("c")).alias("l")).first().l == labels


def test_range_index_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 10007).alias("k"))
    got = {r.k: r.idx for r in range_index(df, ["k"], num_partitions=7).collect()}
    want = {k: i for i, k in enumerate(sorted(got))}
    assert got == want


def test_dimension_dedupe_keeps_the_right_line(spark):
    catalog = spark.createDataFrame(
        [(1, "k", "old"), (2, "k", "new"), (3, "k ", "blank"), (4, "k", "new")], "line_no int, item string, category string"
    )
    assert {r.item: r.category for r in dims.dedupe_catalog(catalog).collect()} == {"k": "new", "k ": "blank"}
    gifts = spark.createDataFrame([(1, "A1", "0007"), (2, "A1", "0100"), (3, " A1", "0200")], "line_no int, label string, gift_id string")
    assert {r.label: r.gift_id for r in dims.dedupe_gifts(gifts).collect()} == {"A1": "0007", " A1": "0200"}


def test_missing_gift_label_stops_the_batch(spark):
    df = spark.createDataFrame([(1, ["A1", "Z1"])], "account_id bigint, labels array<string>")
    gifts = spark.createDataFrame([("A1", "0001")], "label string, gift_id string")
    row = sl.with_gift_ids(df, dims.gift_map(gifts)).first()
    assert row.gift_ids == ["0001", None] and row.missing_label
