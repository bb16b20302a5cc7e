"""Quality measures against a plain count over small made-up texts."""

import re

from giftrank.llm import quality

PASSAGE = "the one two three four five six seven"
TEXTS = [
    None, "", " \n\t ", "short text", "word " * 40, PASSAGE + " and " + PASSAGE, " ".join(f"w{i}" for i in range(30)),
    "a|b #c $d\nsame line\nsame line\n\n  \nsame line", "naïve café é\u00a0x \x0b y\x0cz", ("the " + " ".join(f"n{i}" for i in range(9)) + ".\n") * 3,
    " ".join(f"plain{i} of the" for i in range(3000)),
]


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed)


def test_measures_equal_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(TEXTS)], "doc_id long, text string, kept boolean")
    for row in quality.judge(docs).collect():
        assert tuple(row[1:6]) + (row.base_failed,) == counted(TEXTS[row.doc_id])
        assert not (row.kept and row.base_failed)


def test_clean_text_stays_and_symbols_go(spark):
    clean = "the quick fox and a lazy dog were in the yard when it began to rain so they all went home again soon"
    marked = " ".join(w + "%%%" for w in clean.split())
    docs = spark.createDataFrame([(1, clean), (1, clean), (2, marked), (3, None)], "doc_id long, text string")
    assert [r.doc_id for r in quality.keep(docs).collect()] == [1, 1]
    assert quality.judge(docs.limit(0)).count() == 0


def test_texts_in_other_scripts_stay(spark):
    russian = "Вчера вечером мы долго гуляли по старому городу, смотрели на реку и говорили о том, что осень в этом году пришла рано. В 1990 году было так же."
    greek = "Το πρωί ο ήλιος έλαμπε πάνω από τη θάλασσα και οι ψαράδες γύριζαν στο λιμάνι με τις βάρκες τους γεμάτες ψάρια για την αγορά"
    docs = spark.createDataFrame([(1, russian), (2, greek), (3, "0451 " * 5 + "77 12 " * 9 + "18 19 20 21 22 23 24 25")], "doc_id long, text string")
    assert [r.doc_id for r in quality.keep(docs).orderBy("doc_id").collect()] == [1, 2]
