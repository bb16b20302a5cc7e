"""Byte-level BPE encoding and decoding with a given table of ranks.

A text is split by a pattern and every piece is merged by itself: of all
neighbouring tokens, the pair with the lowest rank is joined, the leftmost
first, until no pair has a rank. A segment tree over the piece's byte
positions holds the ranks of the pairs that start there, so that each merge
finds its pair at the root and repairs a logarithmic number of nodes. Pieces of
similar length are merged together, one row of a matrix each.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftrank.llm.batches import text_runs
from giftrank.session import ship_package

# Contractions, words, numbers and other signs, each with a blank before it, and white space.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|[\p{White_Space}]+(?![^\p{White_Space}])|[\p{White_Space}]+"
)
NO_PAIR = np.int32(2**31 - 1)
KEPT_PIECES = 400_000  # pieces whose tokens a worker remembers
MATRIX_PLACES = 1 << 18  # byte positions merged together


def narrow_pattern(pattern: str) -> re.Pattern:
    """``pattern`` with its ``\\p{...}`` classes spelled out for characters up to
    U+FFFF, which Python's own matcher handles several times faster. The classes
    must stand in brackets."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))

    def spelled(name: re.Match) -> str:
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in regex.findall(f"{name[0]}+", every) for run in _ranges(run))

    return re.compile(re.sub(r"\\p\{\w+\}", spelled, pattern))


def _ranges(run: str) -> list[str]:
    """The surrogate gap must not fall inside a range."""
    cut = next((i for i, c in enumerate(run) if c >= "\ue000"), len(run))
    return [part for part in (run[:cut], run[cut:]) if part]


class Merges:
    """Joins neighbouring tokens in the order of their pairs' ranks.

    ``pairs`` maps two token ids to the pair's rank, ``joined`` each rank to
    the id of the joined token. ``inner`` and ``final`` are the ids of the 256
    single bytes within a piece and at its end.
    """

    def __init__(self, pairs: dict[tuple[int, int], int], joined: np.ndarray, inner: np.ndarray, final: np.ndarray) -> None:
        self.joined, self.inner, self.final = joined, inner, final
        lefts, rights = np.array([*pairs], np.int64).reshape(-1, 2).T
        self.base = int(max(inner.max(), final.max(), joined.max())) + 2
        keys = lefts * self.base + rights
        order = keys.argsort()
        self.pair_keys = np.append(keys[order], np.int64(2**62))
        self.pair_ranks = np.append(np.fromiter(pairs.values(), np.int32, len(pairs))[order], NO_PAIR)
        # Ranks of two single bytes, the second within the piece or at its end.
        self.byte_pairs = self.rank(np.tile(inner.repeat(256), 2), np.concatenate([np.tile(inner, 256), np.tile(final, 256)]))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens; negative tokens stand for none."""
        key = left.astype(np.int64) * self.base + right
        at = self.pair_keys.searchsorted(key)
        return np.where((self.pair_keys[at] == key) & (left >= 0) & (right >= 0), self.pair_ranks[at], NO_PAIR)

    def merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Tokens of pieces of 2 to ``width`` bytes, ``width`` being a power of two.

        Each piece has a row in ``tokens`` and its neighbour lists, with one
        place more at either end for the neighbour that an end lacks, and a row
        in ``tree``, the root at 1 and the leaf of byte position i at width + i.
        """
        count, wide = len(pieces), width + 2
        lengths = np.fromiter(map(len, pieces), np.int64, count)
        values = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
        inside = np.arange(width) < lengths[:, None]
        tokens = np.full((count, wide), -1, np.int32)
        ends = lengths.cumsum() - 1
        single = self.inner[values]
        single[ends] = self.final[values[ends]]
        tokens[:, 1:-1][inside] = single
        tree = np.full((count, 2 * width), NO_PAIR, np.int32)
        pairs = np.append(values[:-1] * 256 + values[1:], 0)
        pairs[ends - 1] += 1 << 16
        ranks = self.byte_pairs[pairs]
        ranks[ends] = NO_PAIR  # a last byte has no right neighbour
        tree[:, width:][inside] = ranks
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        before, after = (np.tile(np.arange(wide) + step, count) for step in (-1, 1))
        token, node_rank = tokens.reshape(-1), tree.reshape(-1)
        live = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(live):
            row, root = live * wide, live * (2 * width)
            lowest, node = node_rank[root + 1], np.ones(len(live), np.int64)
            while node[0] < width:
                node *= 2
                node += node_rank[root + node] != lowest  # to the right only if the left has no such rank
            here = node - (width - 1)
            gone, last = after[row + here], before[row + here]
            next_ = after[row + gone]
            made = self.joined[lowest]
            token[row + here], token[row + gone] = made, -1
            after[row + here], before[row + next_] = next_, here
            ranks = self.rank(np.concatenate([made, token[row + last]]), np.concatenate([token[row + next_], made]))
            node_rank[root + gone + (width - 1)] = NO_PAIR
            node_rank[root + node] = ranks[: len(live)]
            # Without a left neighbour, the merged place itself is repaired again.
            left = np.where(last > 0, last, here)
            node_rank[root + left + (width - 1)] = np.where(last > 0, ranks[len(live) :], ranks[: len(live)])
            for leaf in (gone, here, left):
                up = (leaf + (width - 1)) // 2
                while up[0]:
                    node_rank[root + up] = np.minimum(node_rank[root + 2 * up], node_rank[root + 2 * up + 1])
                    up //= 2
            live = live[node_rank[root + 1] != NO_PAIR]
        kept = tokens >= 0
        stops, flat = (4 * kept.sum(1).cumsum()).tolist(), tokens[kept].tobytes()
        return [flat[a:b] for a, b in zip([0, *stops], stops)]


class PieceEncoder:
    """Encodes texts piece by piece and remembers the pieces it has seen."""

    def __init__(self, merges: Merges, pattern: str, whole: dict[bytes, int] | None = None) -> None:
        self.merges, self.whole = merges, whole or {}
        self.wide, self.narrow = regex.compile(pattern), narrow_pattern(pattern)
        self.known: dict[str, bytes] = {}  # ids as little-endian 32-bit integers

    def learn(self, pieces: set[str]) -> None:
        by_width: dict[int, list[str]] = {}
        for piece, data in zip(pieces, map(str.encode, pieces)):
            if data in self.whole:
                self.known[piece] = self.whole[data].to_bytes(4, "little")
            else:
                by_width.setdefault((len(data) - 1).bit_length(), []).append(piece)
        for bits, group in by_width.items():
            step = max(1, MATRIX_PLACES >> bits)
            for start in range(0, len(group), step):
                part = group[start : start + step]
                self.known.update(zip(part, self.merges.merge([p.encode() for p in part], 1 << bits)))

    def split(self, text: str) -> list[str]:
        beyond = not text.isascii() and len(text.encode("utf-16-le")) != 2 * len(text)
        return (self.wide if beyond else self.narrow).findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian 32-bit integers."""
        split = [self.split(t) for t in texts]
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
        self.learn(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks from lines of a base64 token, a blank and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def rank_encoder(ranks: dict[bytes, int], pattern: str = SPLIT) -> PieceEncoder:
    """An encoder for a table of ranks, where a token's id is its rank and any
    two tokens whose bytes together are a token may join."""
    pairs = {
        (ranks[t[:i]], ranks[t[i:]]): rank
        for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
    }
    single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
    return PieceEncoder(Merges(pairs, np.arange(max(ranks.values()) + 1, dtype=np.int32), single, single), pattern, ranks)


def encode(docs: DataFrame, rank_file: str, pattern: str = SPLIT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids``, the token ids of each whole text.

    Null and empty texts have no tokens. Strings that look like special tokens
    are ordinary text. ``rank_file`` is read on the driver and travels with the
    job. Repeated rows are encoded one by one; other columns play no part.
    """
    ship_package(docs.sparkSession)
    with open(rank_file, "rb") as f:
        table = docs.sparkSession.sparkContext.broadcast(f.read())
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = rank_encoder(read_ranks(table.value), pattern)
        for batch in text_runs(batches):
            found = bpe.encode([t or "" for t in batch.column(1).to_pylist()])
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "ids"])

    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, rank_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``encoded`` id and ids with ``decoded``, the bytes that the ids stand for.

    Null ids give null bytes; an id outside the table is an error.
    """
    ship_package(encoded.sparkSession)
    with open(rank_file, "rb") as f:
        table = encoded.sparkSession.sparkContext.broadcast(f.read())
    source = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {i: t for t, i in read_ranks(table.value).items()}
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = [None if ids is None else b"".join(map(tokens.__getitem__, ids)) for ids in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["id", "ids", "decoded"])

    schema = f"id {source.schema['id'].dataType.simpleString()}, ids array<int>, decoded binary"
    return source.mapInArrow(run, schema).withColumnsRenamed({"id": id_col, "ids": ids_col})
