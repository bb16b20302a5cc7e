"""Packed sequences hold every token once, and no more of them than needed."""

import os
import random
from random import Random
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from giftrank.llm import packing


def test_every_token_has_a_place(spark):
    draw = random.Random(5)
    texts = [None, "", "a"] + ["one two, three " * draw.randrange(1, 90) for _ in range(80)] + ["long text " * 900]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack(docs, path, capacity=256).collect()
    library = Tokenizer.from_file(path)
    total = 0
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in own] == [
            (n, at, len(ids[at : at + 256]), crc32(ids[at : at + 256].tobytes())) for n, at in enumerate(range(0, len(ids), 256))
        ]
        total += len(ids)
    filled = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256 and len(filled) <= -(-total // 256) + 1
    assert packing.pack(docs.limit(0), path).count() == 0


def test_no_cell_grows_with_texts_that_never_share_a_sequence(spark, monkeypatch):
    sizes, evolve_cells = [], packing._evolve_cells

    def watched(cells, capacity, epoch):
        sizes.append(cells.agg(F.max(F.size("lengths"))).first()[0])
        return evolve_cells(cells, capacity, epoch)

    monkeypatch.setattr(packing, "_evolve_cells", watched)
    monkeypatch.setattr(packing, "CELL_PIECES", 256)
    texts = ["word " * 150] * 600 + ["word " * (i % 9 + 1) for i in range(600)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rows = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), capacity=256).collect()
    assert max(sizes) <= 256
    assert sorted(r.doc_id for r in rows) == [*range(1200)]
    filled = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256 and len(filled) == 600


def test_crossover_keeps_each_piece_once():
    draw = Random(6)
    lengths = [draw.randrange(200, 600) for _ in range(60)]
    start = [packing.best_fit(draw.sample(range(60), 60), lengths, 1000, []) for _ in range(2)]
    child = packing.crossover(*start, lengths, 1000, draw)
    assert sorted(i for b in child for i in b) == [*range(60)]
    best = packing.evolve(lengths, start, 1000, draw)
    assert len(best) <= min(map(len, start)) and all(sum(lengths[i] for i in b) <= 1000 for b in best)


def test_sequences_hold_the_documents_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["one two three " * (i % 40) for i in range(90)] + [None, "long " * 150]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    placed = packing.pack(docs, path, capacity=64, keep_ids=True).checkpoint()
    whole = {r.sequence_id: r for r in packing.sequences(placed).collect()}
    found = {}
    for r in placed.orderBy("doc_id", "piece").collect():
        assert r.offset in whole[r.sequence_id].starts
        found.setdefault(r.doc_id, []).extend(whole[r.sequence_id].ids[r.offset : r.offset + r.length])
    library = Tokenizer.from_file(path)
    assert found == {i: [*library.encode(text or "", add_special_tokens=False).ids, packing.END_OF_TEXT] for i, text in enumerate(texts)}
    assert sum(len(r.ids) for r in whole.values()) == sum(map(len, found.values()))
