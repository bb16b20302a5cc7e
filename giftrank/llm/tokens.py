"""Token ids of a word-level BPE tokenizer file, for whole texts at a time.

Gives the ids that the ``tokenizers`` library gives for a lower-casing BPE file
with word-end marks, without special tokens. The library spends most of its
time on words it has met before; here a worker remembers them.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np

from giftrank.llm.bpe import Merges, PieceEncoder

#: The split of such files: contractions, runs of letters, single digits, runs of signs.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+"


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: the
    byte's own if it is visible in Latin-1, else the next one from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


def word_encoder(tokenizer_json: str) -> PieceEncoder:
    """An encoder for the text of a tokenizer file."""
    model = json.loads(tokenizer_json)["model"]
    ids, end = model["vocab"], model["end_of_word_suffix"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    pairs = {(ids[a], ids[b]): rank for rank, (a, b) in reversed([*enumerate(merges)])}
    joined = np.array([ids[a + b] for a, b in merges], np.int32)
    letters = byte_letters()
    inner, final = (np.array([ids[c + mark] for c in letters], np.int32) for mark in ("", end))
    whole = {bytes([b]): int(final[b]) for b in range(256)}
    return PieceEncoder(Merges(pairs, joined, inner, final), WORDS, whole)


def normalised(text: str) -> str:
    """NFC and lower case, each character by itself (so a last sigma stays a plain one)."""
    text = text if text.isascii() else unicodedata.normalize("NFC", text)
    return text.replace("Σ", "σ").lower()
