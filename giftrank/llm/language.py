"""Language identification of texts that may mix several languages.

Each language is a distribution over character trigrams, learned from labelled
documents. A text is taken as a mixture of them: expectation-maximisation finds
the share of each language, and a likelihood penalised per language decides
how many of them the text really holds.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from giftrank.llm.batches import text_runs
from giftrank.session import ship_package

UNDETERMINED = "und"
BUCKETS = 1 << 12  # trigrams are hashed to so many counters
STEPS = 12  # of expectation-maximisation
PENALTY = 4.0  # log-likelihood, per language and per log of the text's length, that another language must gain
FACTORS = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def trigram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigram counts of each text, and whether it has letters.

    Anything but letters counts as one kind of gap, and gaps in a row make no
    trigrams.
    """
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer("".join(f" {t} " for t in lowered).encode("utf-32-le"), "<u4")
    owner = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in lowered])
    letter = letters()[codes]
    codes = np.where(letter, codes, 0).astype(np.uint32)
    mixed = codes[:-2] * FACTORS[0] + codes[1:-1] * FACTORS[1] + codes[2:] * FACTORS[2]
    mixed ^= mixed >> np.uint32(15)
    mixed *= FACTORS[1]
    used = letter[1:-1] & (owner[:-2] == owner[2:])
    cell = owner[1:-1][used] * BUCKETS + (mixed[used] >> np.uint32(20))
    counts = np.bincount(cell, minlength=len(texts) * BUCKETS).reshape(-1, BUCKETS)
    return counts.astype(np.float32), np.bincount(owner[letter], minlength=len(texts)) > 0


@dataclass(frozen=True)
class LanguageModel:
    """Trigram probabilities, one row for each of the sorted ``names``."""

    names: list[str]
    chances: np.ndarray

    def shares(self, counts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shares of the allowed languages in each text, and its log-likelihood."""
        shares = allowed / allowed.sum(1, keepdims=True)
        total = np.maximum(counts.sum(1, keepdims=True), 1)
        for _ in range(STEPS):
            shares = shares * ((counts / (shares @ self.chances)) @ self.chances.T) / total
            shares /= np.maximum(shares.sum(1, keepdims=True), 1e-30)
        return shares, (counts * np.log(shares @ self.chances)).sum(1)

    def mixtures(self, counts: np.ndarray) -> np.ndarray:
        """Shares of the chosen languages in each text, zero for all others.

        The candidate sets are the most present language, the two most present
        ones, and so on up to all of them.
        """
        count = len(self.names)
        rows = np.arange(len(counts))
        alone = counts @ np.log(self.chances).T
        chosen, best = np.eye(count, dtype=np.float32)[alone.argmax(1)], alone.max(1)
        if count == 1:
            return chosen
        price = PENALTY * np.log(np.maximum(counts.sum(1), 2))
        full, most = self.shares(counts, np.ones((len(counts), count), np.float32))
        order = (-full).argsort(1)
        for size in range(2, count + 1):
            # No set of languages is likelier than all of them together.
            open_ = rows[most - (size - 1) * price > best]
            if not len(open_):
                break
            allowed = np.zeros((len(open_), count), np.float32)
            np.put_along_axis(allowed, order[open_, :size], 1, 1)
            shares, likely = self.shares(counts[open_], allowed)
            gained = likely - (size - 1) * price[open_] > best[open_]
            chosen[open_[gained]] = shares[gained]
            best[open_[gained]] = (likely - (size - 1) * price[open_])[gained]
        return chosen


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all rows with a text and a language.

    Counts are summed within each task first; the driver gets one number per
    language and trigram bucket, whatever the number of documents.
    """
    ship_package(labelled.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in text_runs(batches):
            counts, _ = trigram_counts(batch.column(1).to_pylist())
            langs = np.array(batch.column(0).to_pylist())
            for lang in set(langs.tolist()):
                sums[lang] = sums.get(lang, 0) + counts[langs == lang].sum(0, dtype=np.float64)
        for lang, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "bucket": at, "n": total[at]})

    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    found = rows.mapInArrow(run, "lang string, bucket bigint, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(found["lang"].unique())
    sums = np.full((len(names), BUCKETS), 0.5)
    sums[np.searchsorted(names, found["lang"]) if names else [], found["bucket"].astype(int)] += found["n"]
    return LanguageModel(names, (sums / sums.sum(1, keepdims=True)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``lang_pred`` (the language with the
    largest share), ``score`` (that share) and ``languages`` (all that were found).

    Texts that are null or have no letters get ``und``, score 0 and no
    languages, as do all texts if the model has learned none. Repeated rows
    are judged one by one; other columns play no part.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.names, UNDETERMINED])
        for batch in text_runs(batches, limit=1 << 20):
            first, shares, _ = _judged(batch.column(1), shared.value)
            score = np.clip(np.round(shares.max(1).astype(np.float64), 6), 0, 1)
            found = [names[s > 0].tolist() for s in shares]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[first].tolist()), pa.array(score), pa.array(found, pa.list_(pa.string()))],
                ["id", "lang_pred", "score", "languages"],
            )

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {id_type}, lang_pred string, score double, languages array<string>").withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, model: LanguageModel, least_share: float = 0.0, text_col: str = "text") -> DataFrame:
    """The documents with a recognised language, with all their columns and
    ``lang_pred``, the language with the largest share.

    ``least_share`` also asks for a main language with at least that share, which
    drops texts that are evenly mixed of several languages. Without a learned language nothing speaks against a text that has letters.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred")
    column = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.names, UNDETERMINED])
        for batch in text_runs(batches, column, limit=1 << 20):
            first, shares, lettered = _judged(batch.column(column), shared.value)
            named = pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[first].tolist(), pa.string())], [*batch.schema.names, "lang_pred"])
            yield named.filter(pa.array(lettered & ((shares.max(1) >= least_share) | (not shared.value.names))))

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("lang_pred", StringType())]))


def _judged(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each text: its main language's number (the last stands for none), all shares, and whether it has letters."""
    counts, lettered = trigram_counts([t or "" for t in texts.to_pylist()])
    shares = np.zeros((len(counts), len(model.names) + 1), np.float32)
    known = lettered & bool(model.names)
    if known.any():
        shares[known, :-1] = model.mixtures(counts[known])
    return np.where(known, shares.argmax(1), len(model.names)), shares, lettered
