"""License notices found by an exact set-similarity join with templates.

A template fits a run of words, somewhat longer than itself and over line
breaks, that holds a given share of the template's words and every phrase that
tells its license from others. To find all such pairs without comparing every
run with every template, words are ordered from the rarest in the corpus to the
most frequent: a fitting run must share one of the template's first few words
in that order (prefix filter), be long enough (length filter), and have enough
template words left behind the shared one (positional filter). What passes is
verified word by word.

Besides, a few short phrases are counted wherever their words stand in a row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftrank.llm.batches import as_bytes, text_runs
from giftrank.session import checkpoint_dir, ship_package

#: Phrases and the label each stands for.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# The parts of Creative Commons licenses beside attribution, short and long, and what may follow them in a notice.
CC_PARTS = ((), ("nc noncommercial",), ("sa sharealike",), ("nd noderivatives",), ("nc noncommercial", "sa sharealike"), ("nc noncommercial", "nd noderivatives"))
CC_ENDS = ("license", "2", "3", "4")


def cc_templates() -> list[tuple[str, str]]:
    found = []
    for parts in CC_PARTS:
        short, long = (" ".join(["", *(p.split()[n] for p in parts)]) for n in (0, 1))
        for end in CC_ENDS:
            found += [(f"cc-by{short.replace(' ', '-')}", text) for text in
                      (f"licensed under *cc by{short} {end}*", f"licensed under a creative commons *attribution{long} {end}*")]
    return found


#: Wordings of common notices, by label. Phrases between asterisks tell the license from others and must stand as they are.
TEMPLATES = (
    ("mit", "released under the *mit license*"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "released under the *isc license*"),
    ("isc", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted"),
    ("apache-2.0", "released under the *apache license*"),
    ("apache-2.0", "licensed under the *apache license version 2*"),
    ("gpl", "released under the *gpl*"),
    ("gpl", "released under the *gpl license*"),
    ("gpl", "licensed under the *gnu public license*"),
    ("gpl", "licensed under the *gnu general public license*"),
    ("lgpl", "licensed under the *gnu lesser general public license*"),
    ("agpl", "licensed under the *gnu affero general public license*"),
    ("mpl", "licensed under the *mozilla public license*"),
    ("bsd", "released under the *bsd license*"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    *cc_templates(),
)
CONTAINMENT = 0.8

# Keeps 0-9, a-z and bytes from 128 up, lowers A-Z and blanks the rest.
WORD_BYTES = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def telling_phrases(template: str) -> set[bytes]:
    """What stands between asterisks, as single words or words joined by blanks."""
    return {b" ".join(words_of(phrase.encode())) for phrase in template.split("*")[1::2]}


def run_length(template: str, containment: float) -> int:
    """Words of a template, with as much room for others as it may lack."""
    return ceil(len(words_of(template.encode())) / containment - 1e-9)


def known_words(words: list[bytes], order: dict[bytes, int], phrases: dict[bytes, list[list[bytes]]]) -> list[tuple[int, int]]:
    """Place and rank of every template word and, where it starts, of every telling phrase."""
    found = []
    for at, word in enumerate(words):
        if word in order:
            found.append((at, order[word]))
            found += [(at, order[b" ".join(p)]) for p in phrases.get(word, ()) if words[at : at + len(p)] == p]
    return found


def runs_of(known: list[tuple[int, int]], rare: set[int], length: int) -> set[tuple[int, ...]]:
    """The sorted template words of every run of ``length`` words that holds a rare one.

    Runs that start between two template words hold no more than the one that
    starts at the second, and are left out.
    """
    found, end, last_rare = set(), 0, -1
    for start, (at, _) in enumerate(known):
        while end < len(known) and known[end][0] < at + length:
            last_rare = end if known[end][1] in rare else last_rare
            end += 1
        if last_rare >= start:
            found.add(tuple(sorted({rank for _, rank in known[start:end]})))
    return found


def word_counts(docs: DataFrame, vocabulary: set[bytes], text_col: str = "text") -> dict[bytes, int]:
    """In how many lines of the corpus each word of the templates stands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in text_runs(batches, column=0):
            for text in as_bytes(batch.column(0)):
                for line in text.translate(LINE_BYTES).split(b"\n"):
                    seen.update(vocabulary.intersection(line.split()))
        yield pa.RecordBatch.from_pydict({"word": pa.array([*seen], pa.binary()), "n": pa.array(seen.values(), pa.int64())})

    partial = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word binary, n bigint")
    return {bytes(r["word"]): r["n"] for r in partial.groupBy("word").agg(F.sum("n").alias("n")).collect()}


LINE_BYTES = WORD_BYTES[:10] + b"\n" + WORD_BYTES[11:]


def scan(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, phrases: dict[str, str] = PHRASES,
         containment: float = CONTAINMENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_words``, ``n_base`` (places of all
    phrases), ``first_word`` and ``last_word`` (smallest and largest word
    position where a phrase starts, from 0, else null), ``base_labels``,
    ``labels`` (with those of the templates) and ``score``, the best
    containment, 1 if a phrase was found.

    Words are runs of digits, letters and characters beyond ASCII, lower-cased
    in A-Z. Null and empty texts have no words and no labels. Labels are
    distinct, sorted and joined by commas. Documents repeating an id are one
    document for the templates' labels. Templates and phrases are small
    parameters and travel with the job.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    sets = [
        (label, frozenset(words_of(text.encode())) | telling_phrases(text), telling_phrases(text), run_length(text, containment))
        for label, text in templates if words_of(text.encode())
    ]
    vocabulary = frozenset().union(*(w for _, w, *_ in sets))
    counts = word_counts(docs, {w for token in vocabulary for w in token.split()}, text_col)
    # A phrase is no more frequent than its rarest word.
    order = {t: i for i, t in enumerate(sorted(vocabulary, key=lambda t: (min(counts.get(w, 0) for w in t.split()), -len(t.split()), t)))}
    by_first: dict[bytes, list[list[bytes]]] = {}
    for token in vocabulary:
        if len(words := token.split()) > 1:
            by_first.setdefault(words[0], []).append(words)
    # The rarest words of a template, one of which every fitting run holds.
    entries = []
    for n, (label, words, telling, length) in enumerate(sets):
        ranks, least = sorted(order[w] for w in words), ceil(containment * len(words) - 1e-9)
        entries += [(word, length, n, label, ranks, [order[w] for w in telling], least, at) for at, word in enumerate(ranks[: len(ranks) - least + 1])]
    index = F.broadcast(spark.createDataFrame(
        entries, "word int, length int, template int, label string, ranks array<int>, telling array<int>, least int, at int"
    ))
    rare_by_length = {length: {e[0] for e in entries if e[1] == length} for length in {e[1] for e in entries}}
    ranked = sorted(order, key=order.__getitem__)
    rare_words = frozenset(w for e in entries for w in ranked[e[0]].split())
    runs = [b" " + b" ".join(words_of(p.encode())) + b" " for p in phrases]
    names = [*phrases.values()]
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def places(text: bytes, run: bytes) -> list[int]:
        found, at, last, word = [], text.find(run), 0, 0
        while at >= 0:
            word += text.count(b" ", last, at)
            found.append(word)
            last, at = at, text.find(run, at + 1)
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_runs(batches):
            rows = []
            for text in as_bytes(batch.column(1)):
                words = words_of(text)
                joined = b" " + b" ".join(words) + b" "
                starts = [places(joined, p) for p in runs]
                every = [s for found in starts for s in found]
                blocks = []
                if not rare_words.isdisjoint(words):
                    known = known_words(words, order, by_first)
                    blocks = [{"length": n, "words": run} for n, rare in rare_by_length.items() for run in runs_of(known, rare, n)]
                labels = sorted({n for n, found in zip(names, starts) if found})
                rows.append((len(words), len(every), min(every, default=None), max(every, default=None), labels, blocks))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.struct({"length": pa.int32(), "words": pa.list_(pa.int32())})))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_words", "n_base", "first_word", "last_word", "base", "blocks"])

    marked = source.mapInArrow(
        run, f"id {id_type}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base array<string>, blocks array<struct<length int, words array<int>>>"
    ).checkpoint()
    shared = F.size(F.array_intersect("block", "ranks"))
    block_left = F.size("block") - F.col("place")
    template_left = F.size("ranks") - F.col("at")
    # Only runs with a rare template word are listed, so few rows carry any.
    blocks = marked.where(F.size("blocks") > 0).select("id", F.inline("blocks").alias("length", "block")).select(
        "id", "length", "block", F.posexplode("block").alias("place", "word")
    )
    fits = (
        blocks.join(index, ["word", "length"])
        .where((F.size("block") >= F.col("least")) & (F.least(block_left, template_left) + F.least("place", "at") >= F.col("least")))
        .where((shared >= F.col("least")) & (F.size(F.array_except("telling", "block")) == 0))
        .groupBy("id").agg(F.collect_set("label").alias("found"), F.max(shared / F.size("ranks")).alias("share"))
    )
    joined = marked.drop("blocks").join(fits, "id", "left")
    labels = F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>"))))
    return joined.select(
        F.col("id").alias(id_col), "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
