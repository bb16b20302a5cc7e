"""Offers redirected to the test recipients of the sample tables."""

from conftest import data_dir
from giftrank.plans import offers


def test_first_offers_go_to_the_testers(spark):
    base = data_dir("sf0.001")
    listed = spark.read.parquet(f"{base}/testers.parquet").orderBy("line_no").collect()
    real = offers.recommend_offers(spark, base).orderBy("account_id").collect()
    sent = {r.account_id: r for r in offers.override_recipients(spark, base).collect()}
    assert len(sent) == min(len(listed), len(real))
    for tester, offer in zip(listed, real):
        assert (sent[tester.tester_id].group, sent[tester.tester_id].gift_ids) == (tester.test_group, offer.gift_ids)
    assert len(offers.override_recipients(spark, base, n=1).collect()) == 1
