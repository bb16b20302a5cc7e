"""Jobs repeated on one store, offers from a model trained in the run, and CSV sheets."""

import datetime as dt
import tempfile
from conftest import data_dir
from giftrank.plans import offers
from giftrank.sources.dimensions import CATALOG_SHEET, read_sheet_csv
from giftrank.sources.tables import SCHEMAS, Tables, read_table

AS_OF = "2024-03-31 12:00:00"


def test_another_audience_gets_its_own_offers(spark, store):
    base = data_dir("sf0.001")
    known = [r.account_id for r in read_table(spark, base, "account_factors").orderBy("account_id").limit(40).collect()]
    halves = [Tables(base, {"audience_list": spark.createDataFrame([(a,) for a in half], SCHEMAS["audience_list"])})
              for half in (known[:20], known[20:])]
    first, second = (offers.recommend_offers(spark, half, AS_OF, store=store) for half in halves)
    ids = [{int(r.account_id) for r in rows.collect()} for rows in (first, second)]
    assert ids[0] and ids[1] and ids[0] <= set(known[:20]) and ids[1] <= set(known[20:])
    again = offers.record_offers(spark, halves[0], AS_OF, store=store)
    pending = {r.account_id for r in again.where("claimed_on is null").collect()}
    assert ids[0] | ids[1] <= pending
    assert again.count() == again.select("account_id").distinct().count()


def test_sheet_values_stay_as_written(spark, store):
    path = f"{store}/catalog.csv"
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write('item,category\n0007," a "\n"",\n,"say ""x"", then\ny"\n#k, b\n"one\r\ntwo",\\n\n')
    rows = [tuple(r) for r in read_sheet_csv(spark, path, CATALOG_SHEET).orderBy("line_no").collect()]
    assert rows == [(1, "0007", " a "), (2, "", None), (3, None, 'say "x", then\ny'), (4, "#k", " b"), (5, "one\r\ntwo", "\\n")]
