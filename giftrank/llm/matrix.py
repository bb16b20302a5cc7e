"""Documents as a sparse document-term matrix, in shards of compressed rows.

A shard first numbers its own words. Only each shard's distinct words are
shuffled, to where each word gets one number for all shards, and the numbers
go back to the shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from giftrank.llm.batches import text_runs
from giftrank.session import checkpoint_dir, ship_package

SHARD_BYTES = 12 << 20  # of text, about, after which a shard is closed
RUN_BYTES = 2 << 20  # of text, about, that are split into words at a time


def _list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _packed(numbers: np.ndarray) -> pa.Array:
    """32-bit numbers in one value, as steps from each to the next, which compress well."""
    return pa.array([np.diff(numbers, prepend=np.int32(0)).tobytes()], pa.binary())


def _unpacked(column: pa.ChunkedArray) -> np.ndarray:
    return np.cumsum(np.frombuffer(column[0].as_buffer(), np.int32), dtype=np.int32)


def _with_arrays(made: str, kept: list[StructField]) -> StructType:
    schema = StructType.fromDDL(made)
    for field in kept:
        schema = schema.add(StructField(field.name, ArrayType(field.dataType)))
    return schema


def _in_order(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words in order, and the place there of each word given."""
    order = pc.sort_indices(words)
    words, order = words.take(order), order.to_numpy()
    new = np.ones(len(words), bool)
    new[1:] = pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
    places = np.empty(len(words), np.int32)
    places[order] = np.cumsum(new, dtype=np.int32) - 1
    return words.filter(pa.array(new)), places


def _counted(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of all texts, how many each text has, and which and how often."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    filled = pc.not_equal(split.flatten(), "")  # blanks at an end of a text split off an empty word
    coded = split.flatten().filter(filled).dictionary_encode()
    words, places = _in_order(coded.dictionary)
    cells = pc.list_parent_indices(split).filter(filled).to_numpy() << 32 | places[coded.indices.to_numpy()]
    cells.sort()
    firsts = np.flatnonzero(np.diff(cells, prepend=-1))
    found = cells[firsts]
    return words, np.bincount(found >> 32, minlength=len(texts)), found.astype(np.int32), np.diff(firsts, append=len(cells)).astype(np.int32)


def _shards(docs: DataFrame, text_col: str, shard_bytes: int) -> DataFrame:
    """Shards whose ``codes`` point into their own ``words``. Codes and counts are
    packed, see ``_packed``, as Spark would copy an array number by number."""
    kept = [f for f in docs.schema if f.name != text_col]

    def close(number: int, runs: list[tuple], columns: list[list[pa.Array]]) -> pa.RecordBatch:
        words, lengths, codes, counts = zip(*runs)
        # Words in order, and numbered so, take less room on their way to the other shards.
        ordered, places = _in_order(pa.concat_arrays(words))
        own = np.split(places, np.cumsum([len(w) for w in words])[:-1])
        starts = np.cumsum(np.concatenate([[0], *lengths]), dtype=np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), _packed(np.concatenate([place[code] for place, code in zip(own, codes)])), _packed(np.concatenate(counts)),
             *map(_list, [pa.array(starts), ordered.cast(pa.binary()), *map(pa.concat_arrays, zip(*columns))])],
            ["shard", "codes", "counts", "starts", "words", *(f.name for f in kept)],
        )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, runs, columns, size = count(TaskContext.get().partitionId() << 33), [], [], 0
        for run in text_runs(batches, column=0, limit=RUN_BYTES):
            runs.append(_counted(run.column(0)))
            columns.append(run.columns[1:])
            size += pc.sum(pc.binary_length(run.column(0))).as_py() or 0
            if size >= shard_bytes:
                yield close(next(numbers), runs, columns)
                runs, columns, size = [], [], 0
        if runs:
            yield close(next(numbers), runs, columns)

    made = _with_arrays("shard bigint, codes binary, counts binary, starts array<int>, words array<binary>", kept)
    return docs.select(text_col, *(f.name for f in kept)).mapInArrow(build, made)


def document_terms(docs: DataFrame, text_col: str = "text", shard_bytes: int = SHARD_BYTES) -> tuple[DataFrame, DataFrame]:
    """The matrix and its dictionary: ``word`` in UTF-8 and its number ``term``.

    A row of the matrix is a shard: document ``i`` has the terms
    ``terms[starts[i]:starts[i + 1]]`` as often as ``counts`` says. The other
    columns of ``docs`` become arrays with a value per document. Words are what
    stands between blanks, tabs and line breaks; a null or empty text has none.
    """
    spark = docs.sparkSession
    ship_package(spark)
    written = f"{checkpoint_dir(spark).rstrip('/')}/terms-{uuid4().hex}"
    # Writers and readers hold a row group at a time: of one shard each, or a task would hold all of its shards.
    _shards(docs, text_col, shard_bytes).write.options(**{"compression": "zstd", "parquet.block.row.count.limit": 1}).parquet(written)
    local = spark.read.parquet(written)
    kept = [f for f in docs.schema if f.name != text_col]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, term = None, (TaskContext.get().partitionId() << 33) - 1
        for batch in batches:
            if batch.num_rows:
                word = batch["word"]
                new = np.ones(len(word), bool)
                new[0] = word[0].as_py() != last
                new[1:] = pc.not_equal(word[1:], word[:-1]).to_numpy(zero_copy_only=False)
                terms = term + np.cumsum(new)
                last, term = word[-1].as_py(), int(terms[-1])
                firsts = pc.if_else(pa.array(new), word, None)
                yield pa.RecordBatch.from_arrays([batch["shard"], batch["code"], pa.array(terms), firsts], ["shard", "code", "term", "word"])

    # A fixed number of partitions, for a repeated task must give the same numbers.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = local.select("shard", F.posexplode("words").alias("code", "word")).repartition(parts, "word").sortWithinPartitions("word")
    numbered = words.mapInArrow(number, "shard bigint, code int, term bigint, word binary")

    def encode(shard: pa.Table, numbers: pa.Table) -> pa.Table:
        terms = np.zeros(len(numbers), np.int64)
        terms[numbers["code"].to_numpy()] = numbers["term"].to_numpy()
        cells = [_list(pa.array(x)) for x in (terms[_unpacked(shard["codes"])], _unpacked(shard["counts"]))]
        rest = shard.drop_columns(["shard", "starts", "codes", "counts"])
        return pa.table([shard["shard"], shard["starts"], *cells, *rest.columns], ["shard", "starts", "terms", "counts", *rest.column_names])

    matrix = local.drop("words").groupBy("shard").cogroup(numbered.drop("word").groupBy("shard")).applyInArrow(
        encode, _with_arrays("shard bigint, starts array<int>, terms array<bigint>, counts array<int>", kept)
    )
    return matrix, numbered.where("word is not null").select("word", "term")


def row_sums(matrix: DataFrame) -> DataFrame:
    """One row per document with ``n_words``, the sum of its row, ``n_distinct``,
    the number of its terms, and the columns that the matrix has kept."""
    kept = [f for f in matrix.schema if f.name not in ("shard", "starts", "terms", "counts")]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                starts, counts, *rest = (c[n].values for c in batch.columns)
                starts, total = starts.to_numpy(), np.concatenate([[0], np.cumsum(counts.to_numpy(), dtype=np.int64)])
                yield pa.RecordBatch.from_arrays([pa.array(np.diff(total[starts])), pa.array(np.diff(starts).astype(np.int64)), *rest],
                                                 ["n_words", "n_distinct", *(f.name for f in kept)])

    made = StructType.fromDDL("n_words bigint, n_distinct bigint")
    for field in kept:
        made = made.add(StructField(field.name, field.dataType.elementType))
    return matrix.select("starts", "counts", *(f.name for f in kept)).mapInArrow(sums, made)
