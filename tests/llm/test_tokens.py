"""Both BPE encoders against the public libraries, on made-up awkward texts."""

import os
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from giftrank.llm import bpe, tokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SIGNS = "abcdeTHsS  \n\t\r\x1c\x85 \xa0'sé日本🎉1234²½…!?.,-<|endoftext|>ÉΣςİß\u0301\u200b\x00"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    return ["".join(draw.choices(SIGNS, k=draw.randrange(60))) for _ in range(3000)] + ["", "a" * 3001, "ab" * 700, " " * 5000 + "x"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_ranks_round_trip(spark, texts):
    ranks = path("byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as f:
        library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(f.read()), special_tokens={})
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    for row in bpe.decode(bpe.encode(docs, ranks), ranks).collect():
        text = "" if row.doc_id < 0 else texts[row.doc_id]
        assert row.ids == library.encode_ordinary(text) and bytes(row.decoded) == text.encode()
    assert bpe.encode(docs.limit(0), ranks).count() == 0


def test_word_tokens(texts):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    library.encode_special_tokens = True
    with open(path("word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = tokens.word_encoder(f.read())
    found = encoder.encode([tokens.normalised(t) for t in texts])
    assert [list(memoryview(ids).cast("i")) for ids in found] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
