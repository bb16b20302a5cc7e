"""Packing of documents into training sequences by a grouping genetic algorithm.

Documents become token pieces no longer than a sequence. Pieces are dealt into
cells of bounded size, and several islands per cell evolve packings of it: a
crossover injects whole well-filled sequences of one parent into another,
removes the sequences that now hold a piece twice, and puts the displaced
pieces back where they fit best. Between epochs each island hands its elite to
the next. The sequences that a cell leaves poorly filled are opened, dealt into
new cells and packed again together with those of other cells, until one cell
holds them all or mixing them anew hardly saves any.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from math import inf, isqrt
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftrank.llm.batches import text_runs
from giftrank.llm.tokens import normalised, word_encoder
from giftrank.session import checkpoint_dir, ship_package

CAPACITY = 4096
END_OF_TEXT = 1
CELL_PIECES = 4096
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 6
POPULATION = 6
WELL_FILLED = 0.995

Bins = list[list[int]]


def best_fit(items: list[int], lengths: list[int], capacity: int, bins: Bins) -> Bins:
    """Put each item, in turn, where it leaves the least space; open new bins as needed."""
    space = sorted((capacity - sum(lengths[i] for i in b), n) for n, b in enumerate(bins))
    for item in items:
        at = bisect_left(space, (lengths[item], -1))
        if at < len(space):
            left, n = space.pop(at)
            bins[n].append(item)
        else:
            left, n = capacity, len(bins)
            bins.append([item])
        insort(space, (left - lengths[item], n))
    return bins


def fitness(bins: Bins, lengths: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins first, then space gathered in few of them."""
    return -len(bins), sum((sum(lengths[i] for i in b) / capacity) ** 2 for b in bins)


def crossover(one: Bins, other: Bins, lengths: list[int], capacity: int, random: Random) -> Bins:
    ranked = sorted(other, key=lambda b: -sum(lengths[i] for i in b))
    injected = [list(b) for b in ranked[: max(1, len(ranked) // 2)] if random.random() < 0.5]
    taken = {i for b in injected for i in b}
    kept = [list(b) for b in one if taken.isdisjoint(b)]
    if len(kept) > 1:
        kept.remove(min(kept, key=lambda b: sum(lengths[i] for i in b)))  # room for improvement
    placed = taken.union(*kept)
    displaced = sorted((i for b in one for i in b if i not in placed), key=lambda i: -lengths[i])
    return best_fit(displaced, lengths, capacity, kept + injected)


def evolve(lengths: list[int], elites: list[Bins], capacity: int, random: Random) -> Bins:
    """The best packing after some generations; stops when no fewer bins are possible."""
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    population = elites or [best_fit(order, lengths, capacity, [])]
    score = lambda bins: fitness(bins, lengths, capacity)
    fewest = -(-sum(lengths) // capacity)
    best = max(population, key=score)
    if len(best) == fewest:
        return best
    while len(population) < POPULATION:
        shaken = sorted(order, key=lambda i: -lengths[i] * random.uniform(0.8, 1.2))
        population.append(best_fit(shaken, lengths, capacity, []))
    for _ in range(GENERATIONS):
        children = [crossover(*random.sample(population, 2), lengths, capacity, random) for _ in population]
        population = sorted(population + children, key=score, reverse=True)[:POPULATION]
        if len(population[0]) == fewest:
            break
    return population[0]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text",
                 keep_ids: bool = False) -> DataFrame:
    """``id``, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32`` of each
    document's pieces: its token ids and an end mark, cut only if longer than
    ``capacity``. Null and empty texts consist of the end mark. With ``keep_ids``,
    ``ids`` has the tokens themselves."""
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    end = END_OF_TEXT.to_bytes(4, "little")
    names = ["id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer.value)
        for batch in text_runs(batches):
            rows, parts = [], []
            for at, ids in enumerate(encoder.encode([normalised(t or "") for t in batch.column(1).to_pylist()])):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    rows.append((at, piece, start // 4, len(part) // 4, crc32(part)))
                    if keep_ids:
                        parts.append(part)
            at, piece, *rest = map(np.array, zip(*rows))
            columns = [batch.column(0).take(pa.array(at)), pa.array(piece.astype(np.int32)), *(pa.array(c.astype(np.int64)) for c in rest)]
            if keep_ids:
                ends = pa.array(np.cumsum([0, *rest[1]]), pa.int32())
                columns.append(pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(parts), "<i4"))))
            yield pa.RecordBatch.from_arrays(columns, names)

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * keep_ids)


def _evolve_cells(cells: DataFrame, capacity: int, epoch: int) -> DataFrame:
    """One epoch of every island: ``cell, island, lengths, elites`` to ``cell, island, bins, score``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for cell, island, lengths, elites in zip(*(c.to_pylist() for c in batch.columns)):
                bins = evolve(lengths, elites or [], capacity, Random(f"{cell} {island} {epoch}"))
                fewer, even = fitness(bins, lengths, capacity)
                out.append((cell, island, bins, fewer * len(lengths) + even))
            kinds = (pa.int32(), pa.int32(), pa.list_(pa.list_(pa.int32())), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*out)) or [()] * 4, kinds)], ["cell", "island", "bins", "score"])

    return cells.select("cell", "island", "lengths", "elites").mapInArrow(run, "cell int, island int, bins array<array<int>>, score double")


def _cells_for(n_pieces: int) -> int:
    """Over how many cells to deal so many pieces. Several cells get six standard
    deviations fewer than they can hold, as dealing by hash is uneven."""
    return 1 if n_pieces <= CELL_PIECES else -(-n_pieces // (CELL_PIECES - 6 * isqrt(CELL_PIECES)))


def _pack_level(open_: DataFrame, first_cell: int, n_cells: int, capacity: int) -> DataFrame:
    """``row, length, sequence_id, offset, filled`` of every open piece. Cells are
    numbered from ``first_cell``, so that each level deals and names anew."""
    parts = max(1, min(n_cells * ISLANDS, int(open_.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    cells = open_.groupBy(F.pmod(F.xxhash64("row", F.lit(first_cell)), F.lit(n_cells)).cast("int").alias("cell")).agg(
        F.array_sort(F.collect_list(F.struct("row", F.col("length").cast("int").alias("length")))).alias("items")
    ).checkpoint()
    islands = cells.select("cell", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), F.col("items.length").alias("lengths"))
    islands = islands.repartition(parts, "cell", "island")
    found = _evolve_cells(islands.withColumn("elites", F.lit(None).cast("array<array<array<int>>>")), capacity, 0).checkpoint()
    for epoch in range(1, EPOCHS):
        migrants = found.select("cell", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("bins").alias("migrant"))
        meeting = found.select("cell", "island", "bins").join(migrants, ["cell", "island"])
        grown = islands.join(meeting, ["cell", "island"]).withColumn("elites", F.array("bins", "migrant"))
        found = _evolve_cells(grown, capacity, epoch)
    best = found.groupBy("cell").agg(F.max_by("bins", "score").alias("bins"))
    items = cells.join(best, "cell").select("cell", "items", F.posexplode("bins").alias("bin", "members"))
    items = items.select("cell", "bin", F.transform("members", lambda i: F.get("items", i)).alias("members"))
    filled = F.aggregate("members", F.lit(0), lambda n, m: n + m["length"])
    starts = F.aggregate("members", F.array(F.lit(0)), lambda s, m: F.concat(s, F.array(F.element_at(s, -1) + m["length"])))
    number = F.shiftleft(F.col("cell") + F.lit(first_cell).cast("long"), 24) + F.col("bin")
    return items.select(number.alias("sequence_id"), filled.alias("filled"), F.explode(F.arrays_zip("members", F.slice(starts, 1, F.size("members")).alias("offset"))).alias("m")).select(
        F.col("m.members.row").alias("row"), F.col("m.members.length").cast("long").alias("length"), "sequence_id", F.col("m.offset").cast("long").alias("offset"), "filled"
    )


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text",
         keep_ids: bool = False) -> DataFrame:
    """Where each piece of each document goes: ``id_col``, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``, and with
    ``keep_ids`` its tokens, ``ids``, from which ``sequences`` makes whole sequences.

    Every document is packed, null and empty texts as a lone end mark and
    repeated rows each for itself. No sequence is longer than ``capacity``, and
    its pieces follow each other without gaps. An empty table packs into
    nothing; other columns play no part.
    """
    checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer_file, capacity, id_col, text_col, keep_ids).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    full = F.col("length") == capacity
    placed = pieces.where(full).select("row", (-F.col("row") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    well_filled = F.col("filled") >= WELL_FILLED * capacity
    packed, before, first_cell = pieces.where(~full), inf, 0
    left = packed.count()
    while left:
        n_cells = _cells_for(left)
        earlier, packed = packed, _pack_level(packed.select("row", "length"), first_cell, n_cells, capacity).checkpoint()
        first_cell += n_cells
        # Each sequence has one piece at offset 0.
        made, poor, left = packed.agg(
            F.count_if(F.col("offset") == 0), F.count_if((F.col("offset") == 0) & ~well_filled), F.count_if(~well_filled)
        ).first()
        if n_cells == 1 or made > WELL_FILLED * before:
            placed = placed.union((packed if made < before else earlier).select("row", "sequence_id", "offset"))
            break
        placed = placed.union(packed.where(well_filled).select("row", "sequence_id", "offset"))
        packed, before = packed.where(~well_filled), poor
    return pieces.join(placed, "row").select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * keep_ids
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Training sequences of pieces packed with their tokens: ``sequence_id``,
    ``ids``, and ``starts``, where in them each document's piece begins."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(pieces.alias("pieces")).select(
        "sequence_id", F.flatten("pieces.ids").alias("ids"), F.col("pieces.offset").alias("starts"))
