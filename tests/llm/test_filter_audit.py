"""The filter audit against filtering the documents in every order. Texts are made up for the tests."""

import re
from collections import Counter
from itertools import permutations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from giftrank.llm import filter_audit, matrix

LONG = " ".join(f"w{n}" for n in range(60))


def plain_audit(docs, labels):
    def fails(doc, name):
        words, text = re.findall(r"[^\x20\x09-\x0D]+", doc["text"]), doc["text"]
        return {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(d["text"] == text and d["id"] < doc["id"] for d in docs),
        }[name]

    failed = {d["id"]: {x for x in "ABCDE" if fails(d, x)} for d in docs}
    good, toxic = ({i for i, *marks in labels if marks[n] == 1} for n in (0, 1))
    rows, shares = {}, {}
    for part in {d["part"] for d in docs}:
        own = [d["id"] for d in docs if d["part"] == part]
        for order in map("".join, permutations("ABCDE")):
            left = set(own)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in failed[i]}
                all_ = {i for i in own if name in failed[i]}
                rows[part, order, step] = [len(left - gone), len(gone), len(all_ - gone), sum(failed[i] == {name} for i in own), len(gone & good), len(gone & toxic)]
                shares[part, name] = shares.get((part, name), 0) + len(gone)
                left -= gone
    return {(p, o, s): (*r, shares[p, o[s - 1]]) for (p, o, s), r in rows.items()}


def test_equals_filtering_in_every_order(spark):
    texts = [LONG, LONG, LONG.upper(), LONG + " #", "a b", "a b", "A $", "", None, "x " * 70, "x " * 70 + "%", "é É " * 60, "a\x1cb\vc\x85d", LONG]
    docs = [(n * 37 % 101, t, ("one", "two", None, "")[n % 4], "clash") for n, t in enumerate(texts * 3)]
    labels = [(i, n % 2, n % 3 % 2) for n, (i, *_) in enumerate(docs[:30])] + [(999, 1, 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, failed string").repartition(5)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit(table, known).collect()}
    assert found == plain_audit([{"id": i, "text": t or "", "part": p or ""} for i, t, p, _ in docs], labels)
    assert filter_audit.audit(table.limit(0), known).count() == 0


def test_shards_share_one_dictionary(spark):
    texts = {1: "b a b", 2: "", 3: "c  a\n", 4: None, 5: "d"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(2, "doc_id")
    shards, dictionary = matrix.document_terms(docs, shard_bytes=4)
    words = {r.term: bytes(r.word).decode() for r in dictionary.collect()}
    assert sorted(words.values()) == ["a", "b", "c", "d"]
    found = {}
    for s in shards.collect():
        for n, doc in enumerate(s.doc_id):
            cells = range(s.starts[n], s.starts[n + 1])
            found[doc] = sorted((words[s.terms[i]], s.counts[i]) for i in cells)
    assert len(found) == 5 and found == {n: sorted((w, (t or "").split().count(w)) for w in set((t or "").split())) for n, t in texts.items()}


def test_a_shard_packs_its_cells(spark):
    texts = ["", " b  a\tb ", None, "\x0bé\x0c\x0b", "a\x1cb\xa0c\x85 d\r\nd", "\n", "b" * 99 + " a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    shard, = matrix._shards(docs, "text", 1 << 20).collect()
    codes, counts = (np.cumsum(np.frombuffer(x, np.int32)) for x in (shard.codes, shard.counts))
    found = [{bytes(shard.words[codes[n]]): counts[n] for n in range(*ends)} for ends in zip(shard.starts, shard.starts[1:])]
    assert shard.words == sorted(shard.words) and shard.doc_id == list(range(len(texts)))
    assert found == [Counter((t or "").encode().split()) for t in texts]


def test_no_task_holds_several_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(matrix, "checkpoint_dir", lambda spark: str(tmp_path))
    docs = spark.createDataFrame([(n, f"a b{n}") for n in range(9)], "doc_id long, text string").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)  # shards end between batches
    try:
        matrix.document_terms(docs, shard_bytes=4)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    files = [pq.ParquetFile(path).metadata for path in Path(tmp_path).glob("terms-*/*.parquet")]
    assert sum(f.num_rows for f in files) == 9
    assert all(f.row_group(n).num_rows == 1 for f in files for n in range(f.num_row_groups))
