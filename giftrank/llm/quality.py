"""Rule-based quality filter over whole texts, as one column expression.

Every text is measured (words, symbols, stop words, lines, repeated passages)
and the measures are compared with a table of thresholds. All of it is built
from Spark's own functions, so a filter on the verdict is a plain projection
on the scan: nothing is shuffled, whatever the sizes of sources or copies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftrank.llm.expressions import let, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words in a passage that counts as repeated; a power of two

# Frequent function words of English, German, French and Spanish, lower case. The list
# says nothing of texts in other scripts, so words in these count like those on it.
STOP_WORDS = (
    "a and are as at be by for from he in is it of on or that the this to was with "
    "auf das dem den der des die ein eine im in ist mit nicht sich und von zu "
    "au dans des du elle est et la le les ou par pas pour que qui sur un une "
    "con de del el en las lo los mi no o para por se su una y"
).split()
OTHER_SCRIPT = r"[\p{L}&&[^\p{IsLatin}]]"


@dataclass(frozen=True)
class Rule:
    """A measure's accepted range; either end may be open."""

    measure: str
    least: float | None = None
    most: float | None = None


#: A text is kept if it passes the base rules and every line of this table.
RULES = (
    Rule("mean_word_length", 2.5, 12.0),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.02),
    Rule("duplicate_line_ratio", most=0.5),
)

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Words lying in a ``window``-word passage that occurs twice or more in the
    text, its first occurrence included.

    Passages are compared by 64-bit hashes. Only texts in which a hash repeats
    pay for the sort that finds out where.
    """

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

        def twins(sorted_: Column) -> Column:
            twin = F.filter(
                sorted_,
                lambda x, i: F.coalesce(F.get(sorted_, i - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(sorted_, i + 1)["h"] == x["h"], F.lit(False)),
            )
            return F.array_sort(F.transform(twin, lambda x: x["at"]))

        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(
            let(placed, twins),
            start,
            lambda acc, at: F.struct(
                (at + window).alias("end"),
                (acc["n"] + at + window - F.greatest(acc["end"], at)).alias("n"),
            ),
            lambda acc: acc["n"],
        )

    def paired(hashes: Column, step: int) -> Column:
        # Entry i becomes the hash of the passages that start at i and i + step.
        return let(hashes, lambda hs: F.zip_with(hs, F.slice(hs, step + 1, F.size(hs)), lambda a, b: F.xxhash64(a, b)))

    def counted(ws: Column) -> Column:
        hashes, length = F.transform(ws, lambda w: F.xxhash64(w)), 1
        while length < window:
            hashes, length = paired(hashes, length), 2 * length
        hashes = F.slice(hashes, 1, F.size(ws) - (window - 1))
        return F.when(F.size(ws) < window, F.lit(0)).otherwise(
            let(hashes, lambda hs: F.when(F.size(F.array_distinct(hs)) == F.size(hs), F.lit(0)).otherwise(covered(hs)))
        )

    return let(tokens, counted).cast("long")


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def measures(text: Column) -> Column:
    """A struct of counts and ratios of the text. A null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(ws: Column) -> Column:
        return F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            F.size(F.filter(ws, lambda w: w.isin(STOP_WORDS) | w.rlike(OTHER_SCRIPT))).cast("long").alias("n_stop_words"),
            repeated_words(ws).alias("n_repeat_words"),
        )

    def of_lines(ls: Column) -> Column:
        return F.struct(
            F.size(ls).cast("long").alias("n_lines"),
            (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        )

    def joined(w: Column, ln: Column, symbols: Column) -> Column:
        return F.struct(
            w["n_words"].alias("n_words"),
            w["word_chars"].alias("word_chars"),
            symbols.alias("n_symbols"),
            ln["n_dup_lines"].alias("n_dup_lines"),
            w["n_repeat_words"].alias("n_repeat_words"),
            _ratio(w["word_chars"], w["n_words"]).alias("mean_word_length"),
            _ratio(symbols, w["n_words"]).alias("symbol_ratio"),
            _ratio(w["n_stop_words"], w["n_words"]).alias("stop_word_ratio"),
            _ratio(ln["n_dup_lines"], ln["n_lines"]).alias("duplicate_line_ratio"),
        )

    symbols = F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long")
    parts = F.struct(let(words(text), of_words).alias("w"), let(lines, of_lines).alias("l"), symbols.alias("s"))
    return let(parts, lambda p: joined(p["w"], p["l"], p["s"]))


def verdict(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The measures with ``base_failed`` (under 20 words, or over 30 % of them in
    repeated passages) and ``kept`` (base rules and all ``rules`` passed)."""

    def judged(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
        kept = ~failed
        for rule in rules:
            if rule.least is not None:
                kept &= m[rule.measure] >= rule.least
            if rule.most is not None:
                kept &= m[rule.measure] <= rule.most
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                 "mean_word_length", "symbol_ratio", "stop_word_ratio", "duplicate_line_ratio")
        return F.struct(*[m[n].alias(n) for n in names], failed.alias("base_failed"), kept.alias("kept"))

    return let(measures(text), judged)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: its id, measures and verdict.

    Null and empty texts have no words and are not kept. Repeated rows are
    judged one by one, and an empty table gives an empty result. Other columns
    of ``docs`` play no part, whatever their names.
    """
    return docs.select(F.col(id_col), verdict(F.col(text_col), rules).alias("_verdict")).select(id_col, "_verdict.*")


def keep(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass, with all their columns."""
    return docs.where(verdict(F.col(text_col), rules)["kept"])
