"""Shards are even in bytes and number their rows without gaps."""

from giftrank.llm import sharding


def shards(rows):
    found = {}
    for r in rows:
        found.setdefault(r.shard, []).append(r)
    return found


def test_even_shards_with_many_copies(spark):
    texts = ["copy of one text"] * 900 + [None, ""] + [f"text {i} " + "é" * (i % 50) for i in range(2000)]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, Shard string, key int")
    rows = sharding.shard_by_bytes(docs, shards=7).collect()
    assert sorted(r.doc_id for r in rows) == [*range(len(texts))] and rows[0].key == 1
    sizes = [sum(len((r.text or "").encode()) + 8 for r in part) for part in shards(rows).values()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 2 * (108 + sharding.TOLERANCE * sum(sizes) / 7)
    assert all(sorted(r.slot for r in part) == [*range(len(part))] for part in shards(rows).values())


def test_small_and_repeated_tables(spark):
    docs = spark.createDataFrame([(1, "x")] * 5, "doc_id long, text string")
    rows = sharding.shard_by_bytes(docs, shards=3).collect()
    assert len(rows) == 5 and all(sorted(r.slot for r in part) == [*range(len(part))] for part in shards(rows).values())
    assert sharding.shard_by_bytes(docs.limit(0), shards=3).count() == 0
