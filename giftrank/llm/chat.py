"""Chat conversations formatted as prefix trees for training.

Conversations that start with the same turns share them: sorted by their turns,
they are merged into trees whose nodes are turns. A packed sequence holds such
trees depth first, each shared turn once. For every turn it states the position
ids (counted along the conversation, not the sequence) and the intervals of the
sequence that the turn may attend to: its own and those of its ancestors.

Positions and intervals count characters of the formatted text; ``tokenise``
encodes the turns and states both in tokens, with the loss mask of each token.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftrank.llm.batches import text_runs
from giftrank.llm.bpe import SPLIT, rank_encoder, read_ranks
from giftrank.session import ship_package

SEQUENCE_CHARS = 1 << 16
BATCH_SEQUENCES = 16

# The template: an assistant's turn is its text and an end mark, which is all
# that a model has to produce; any other turn stands in a frame with its role.
OPEN, MIDDLE, CLOSE, END = "[INST]", "[/ROLE]", "[/INST]", "</s>"
ASSISTANT = "assistant"
CONTROL = r"(/?INST\]|/ROLE\]|/s>)"
PLAIN = re.compile(r"([\[<])(\\*)" + CONTROL)
MASKED = re.compile(r"([\[<])\\(\\*)" + CONTROL)

SEQUENCE_SCHEMA = (
    "sequence string, turns array<struct<start: int, length: int, position: int, parent: int, "
    "loss_start: int, loss_length: int, attends: array<struct<start: int, end: int>>>>, "
    "conversations array<struct<id: {id}, leaf: int>>"
)


TOKEN_SCHEMA = (
    "ids array<int>, positions array<int>, loss array<boolean>, turns array<struct<start: int, length: int, "
    "position: int, parent: int, attends: array<struct<start: int, end: int>>>>"
)


def escape(text: str) -> str:
    """Put one more backslash into every control string, also into escaped ones."""
    return PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return MASKED.sub(r"\1\2\3", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn, and start and length of what the loss covers in it."""
    text = escape(text)
    if role == ASSISTANT:
        return text + END, 0, len(text)
    return f"{OPEN}{escape(role)}{MIDDLE}{text}{CLOSE}", 0, 0


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    if formatted.startswith(OPEN):
        role, _, text = formatted[len(OPEN) : -len(CLOSE)].partition(MIDDLE)
        return unescape(role), unescape(text)
    return ASSISTANT, unescape(formatted[: -len(END)])


def attended(above: dict | None, start: int, end: int) -> list[dict]:
    """Intervals that a turn from ``start`` to ``end`` attends to: those of the
    turn ``above`` and itself. An unbroken line of turns is one interval."""
    spans = [dict(a) for a in above["attends"]] if above else []
    if spans and spans[-1]["end"] == start:
        spans[-1]["end"] = end
    else:
        spans.append({"start": start, "end": end})
    return spans


class Sequence:
    """A sequence under construction: its text, turns and conversations."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.turns: list[dict] = []
        self.leaves: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []  # turns of the last conversation and their numbers

    def add(self, conversation: object, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and turns[shared] == self.path[shared][0]:
            shared += 1
        del self.path[shared:]
        for turn in turns[shared:]:
            parent = self.path[-1][1] if self.path else -1
            text, loss_start, loss_length = format_turn(*turn)
            above = self.turns[parent] if self.path else None
            self.path.append((turn, len(self.turns)))
            self.turns.append({
                "start": self.length, "length": len(text), "position": above["position"] + above["length"] if above else 0,
                "parent": parent, "loss_start": self.length + loss_start, "loss_length": loss_length,
                "attends": attended(above, self.length, self.length + len(text)),
            })
            self.parts.append(text)
            self.length += len(text)
        self.leaves.append({"id": conversation, "leaf": self.path[-1][1] if self.path else -1})


def format_conversations(turns: DataFrame, sequence_chars: int = SEQUENCE_CHARS, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Packed sequences: ``sequence`` (the text), ``turns`` and ``conversations``.

    A turn has its ``start`` and ``length`` in the sequence, its ``position`` in
    the conversation, its ``parent`` turn (-1 for a first turn), the span under
    the loss mask and the intervals it attends to. A conversation is the path
    from its ``leaf`` turn up.

    Turns are ordered by number, null first; equal numbers by role and text.
    Null roles and texts count as empty. Equal conversations share all turns.
    A tree that outgrows a sequence is cut, and the next sequence restates the
    turns it needs, so no group of conversations meets in one place. An empty
    table gives no sequences.
    """
    spark = turns.sparkSession
    ship_package(spark)
    rows = turns.select(
        F.col(id_col).alias("id"),
        F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")).alias("t"),
    )
    whole = rows.groupBy("id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    whole = whole.select("id", "turns.role", "turns.text", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])).alias("path"))
    # Equal beginnings come together; the id deals out what is equal throughout.
    ranged = whole.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "path", "id").sortWithinPartitions("path", "id")
    schema = SEQUENCE_SCHEMA.format(id=rows.schema["id"].dataType.simpleString())
    arrow = spark.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, done = Sequence(), []

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [{"sequence": "".join(s.parts), "turns": s.turns, "conversations": s.leaves} for s in done], schema=arrow
            )

        for batch in batches:
            for conversation, roles, texts in zip(*(c.to_pylist() for c in batch.columns)):
                if open_.length >= sequence_chars or len(open_.leaves) >= sequence_chars:
                    done.append(open_)
                    open_ = Sequence()
                open_.add(conversation, [*zip(roles, texts)])
                if len(done) >= BATCH_SEQUENCES:
                    yield flush()
                    done.clear()
        if open_.leaves:
            done.append(open_)
        if done:
            yield flush()

    return ranged.select("id", "role", "text").mapInArrow(run, schema)


def tokenise(sequences: DataFrame, rank_file: str, pattern: str = SPLIT) -> DataFrame:
    """Packed sequences as tokens: ``ids``, their ``positions`` in the
    conversation, ``loss`` (whether a model learns to produce the token),
    ``turns`` and ``conversations``.

    Each turn of a tree is encoded once, by the table of ranks in ``rank_file``.
    ``start``, ``length``, ``position`` and the intervals of a turn count tokens.
    The template's marks are ordinary text, and no token crosses the border of
    a turn or of its loss span.
    """
    ship_package(sequences.sparkSession)
    with open(rank_file, "rb") as f:
        table = sequences.sparkSession.sparkContext.broadcast(f.read())
    turn_type = sequences.sparkSession.createDataFrame([], TOKEN_SCHEMA).toArrow().schema.field("turns").type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = rank_encoder(read_ranks(table.value), pattern)
        for batch in text_runs(batches, column=0):
            ids, positions, loss, trees, ends = [], [], [], [], [0]
            for sequence, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                cuts = [(t["start"], t["start"] + t["loss_length"], t["start"] + t["length"]) for t in turns]
                found = iter(bpe.encode([part for a, b, c in cuts for part in (sequence[a:b], sequence[b:c])]))
                tree: list[dict] = []
                length = 0
                for turn, learned, given in zip(turns, found, found):
                    above = tree[turn["parent"]] if turn["parent"] >= 0 else None
                    own, position = (len(learned) + len(given)) // 4, above["position"] + above["length"] if above else 0
                    tree.append({"start": length, "length": own, "position": position, "parent": turn["parent"],
                                 "attends": attended(above, length, length + own)})
                    ids += learned, given
                    positions.append(np.arange(position, position + own, dtype=np.int32))
                    loss.append(np.arange(own) < len(learned) // 4)
                    length += own
                trees.append(tree)
                ends.append(ends[-1] + length)
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)) for values in (
                np.frombuffer(b"".join(ids), "<i4"), np.concatenate([np.zeros(0, np.int32), *positions]), np.concatenate([np.zeros(0, bool), *loss]))]
            yield pa.RecordBatch.from_arrays([*lists, pa.array(trees, turn_type), batch.column(2)], ["ids", "positions", "loss", "turns", "conversations"])

    kept = sequences.schema["conversations"].dataType.simpleString()
    return sequences.select("sequence", "turns", "conversations").mapInArrow(run, f"{TOKEN_SCHEMA}, conversations {kept}")


def read_conversations(sequences: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What packed sequences hold, one row per conversation: ``id_col``,
    ``n_turns``, ``turns_sha256`` (of role, newline, text, newline per turn),
    ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss
    mask, and ``formatted_chars``.

    Digests are carried down the tree, so shared turns are read once.
    """
    ship_package(sequences.sparkSession)
    id_type = sequences.schema["conversations"].dataType.elementType["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sequence, turns, leaves in zip(*(c.to_pylist() for c in batch.columns)):
                read = {-1: (0, sha256(), 0, sha256(), 0)}
                for number, turn in enumerate(turns):
                    count, digest, loss_chars, loss_digest, chars = read[turn["parent"]]
                    role, text = parse_turn(sequence[turn["start"] : turn["start"] + turn["length"]])
                    loss = unescape(sequence[turn["loss_start"] : turn["loss_start"] + turn["loss_length"]])
                    digest, loss_digest = digest.copy(), loss_digest.copy()
                    digest.update(f"{role}\n{text}\n".encode())
                    loss_digest.update(loss.encode())
                    read[number] = (count + 1, digest, loss_chars + len(loss), loss_digest, chars + turn["length"])
                found = [(leaf["id"], *read[leaf["leaf"]]) for leaf in leaves]
                ids, counts, digests, losses, loss_digests, chars = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, batch.schema.field(2).type.value_type.field("id").type), pa.array(counts, pa.int64()),
                     pa.array([d.hexdigest() for d in digests]), pa.array(losses, pa.int64()),
                     pa.array([d.hexdigest() for d in loss_digests]), pa.array(chars, pa.int64())],
                    ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
                )

    schema = f"id {id_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return sequences.select("sequence", "turns", "conversations").mapInArrow(run, schema).withColumnRenamed("id", id_col)
