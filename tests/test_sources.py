"""Round trips of the stored and exchanged files (values made up for the tests)."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from giftrank.sources import event_log as log
from giftrank.sources import exchange as ex
from giftrank.sources.tables import SCHEMAS, table_path
from giftrank.sources.versioned import VersionedTable


def test_ledger_json_object_both_layouts(spark, store):
    ledger = spark.createDataFrame(
        [(5, None), (3, dt.date(2024, 1, 2)), (9000000000001, None)], "account_id bigint, claimed_on date"
    )
    path = f"{store}/ledger_json"
    ex.write_ledger_json(ledger, path)
    text = "".join(
        open(os.path.join(path, name), encoding="utf-8").read() for name in sorted(os.listdir(path)) if name.startswith("part-")
    )
    assert json.loads(text) == {"3": "2024-01-02", "5": "", "9000000000001": ""}
    back = sorted(tuple(r) for r in ex.read_ledger_json(spark, path).collect())
    assert back == sorted(tuple(r) for r in ledger.collect())
    compact = os.path.join(tempfile.mkdtemp(dir=store), "ledger.json")
    with open(compact, "w", encoding="utf-8") as fh:
        fh.write('{"7": "", "8": "2024-02-03"}')
    assert sorted(tuple(r) for r in ex.read_ledger_json(spark, compact).collect()) == [(7, None), (8, dt.date(2024, 2, 3))]


def test_audience_csv_header(spark, store):
    audience = spark.createDataFrame([(11,), (12,)], "account_id bigint")
    path = f"{store}/audience_csv"
    ex.write_audience_csv(audience, path)
    first = [open(os.path.join(path, n), encoding="utf-8").readline().strip() for n in os.listdir(path) if n.startswith("part-")]
    assert set(first) == {"#account_id"}
    assert sorted(r.account_id for r in ex.read_audience_csv(spark, path).collect()) == [11, 12]


def test_event_log_landing_is_idempotent_and_pruned(spark, store):
    raw = log.read_raw_events(spark, table_path(data_dir("odd"), "game_events"))
    valid, rejected = log.validate_events(raw)
    assert log.land_events(spark, raw, f"{store}/log", f"{store}/quarantine", "b1")
    assert not log.land_events(spark, raw, f"{store}/log", f"{store}/quarantine", "b1")
    stored = log.read_event_log(spark, f"{store}/log")
    assert stored.count() == valid.count() == raw.where(
        F.col("account_id").isNotNull() & F.col("event_time").isNotNull()
        & F.col("event_date").isNotNull() & F.col("event_name").isNotNull()
    ).count()
    day = valid.select("event_date").first().event_date
    one = stored.where((F.col("event_date") == F.lit(day)) & (F.col("event_name") == "login"))
    want = valid.where((F.col("event_date") == F.lit(day)) & (F.col("event_name") == "login"))
    assert one.exceptAll(want).isEmpty() and want.exceptAll(one).isEmpty()


def test_files_that_arrive_after_a_landing_are_landed_next(spark, store):
    def arrive(account, day):
        row = (account, dt.datetime(2024, 1, 2, 10), dt.date(2024, 1, 2), "login", None, None, None, dt.datetime(2024, 1, 2, 10))
        spark.createDataFrame([row], SCHEMAS["game_events"]).write.mode("append").parquet(f"{store}/raw/landed_on={day}")

    def land(path):
        files = log.land_files(spark, f"{store}/raw", path, f"{path}-quarantine")
        return len(files), sorted(r.account_id for r in log.read_event_log(spark, path).collect())

    arrive(1, "2024-01-02")
    log.land_events(spark, log.read_raw_events(spark, f"{store}/raw"), f"{store}/by_day", f"{store}/quarantine", "2024-01-02")
    assert land(f"{store}/log") == (1, [1])
    assert land(f"{store}/by_day") == (0, [1])
    arrive(2, "2024-01-02")
    arrive(3, "2024-01-03")
    assert land(f"{store}/log") == land(f"{store}/by_day") == (2, [1, 2, 3])
    assert land(f"{store}/log") == (0, [1, 2, 3])


def test_text_events_quarantine_bad_values(spark, store):
    path = f"{store}/raw.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("account_id,event_time,event_date,event_name,reason,item_list,paid_amount,ingested_at\n")
        fh.write("1,2024-01-01 10:00:00,2024-01-01,login,,,,2024-01-01 10:00:05\n")
        fh.write("x,2024-01-01 10:00:00,2024-01-01,login,,,,2024-01-01 10:00:05\n")
        fh.write("2,2024-01-01 10:00:00,,login,,,,2024-01-01 10:00:05\n")
    valid, rejected = log.validate_events(log.read_raw_events(spark, path, "csv"))
    assert [r.account_id for r in valid.collect()] == [1]
    assert sorted(r.reason_rejected for r in rejected.collect()) == ["bad account_id", "missing event_date"]


def test_versions_commit_once(spark, store):
    table = VersionedTable(spark, f"{store}/t")
    df = spark.createDataFrame([(1,)], "a int")
    assert table.write(df, "v1") and not table.write(df, "v1")
    assert table.versions() == ["v1"] and table.latest_before("v2") == "v1" and table.latest_before("v1") is None
