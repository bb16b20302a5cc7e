"""Language shares of held-out and mixed texts made of invented words."""

import random

from giftrank.llm import language

SYLLABLES = {"xa": ["ka", "ti", "mo", "re", "su"], "xb": ["schtz", "ung", "pfe", "ber", "ach"], "xc": ["eau", "ois", "qué", "lle", "ion"]}


def invented(lang, words, seed):
    draw = random.Random(f"{lang} {seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


def test_held_out_and_mixed_texts(spark):
    train = [(invented(lang, 200, i), lang) for lang in SYLLABLES for i in range(10)] + [(None, "xa"), ("x y", None)]
    model = language.fit(spark.createDataFrame(train, "text string, lang string"))
    assert model.names == ["xa", "xb", "xc"]
    texts = {i: (invented(lang, 60, 1000 + i), lang) for i, lang in enumerate([*SYLLABLES] * 5)}
    mixed = invented("xa", 300, 7) + " " + invented("xb", 80, 7)
    rows = [(i, t, "?") for i, (t, _) in texts.items()] + [(90, mixed, "?"), (91, None, "?"), (92, "12 !", "?"), (93, "", "?")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string")
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(found[i].lang_pred == lang and found[i].languages == [lang] for i, (_, lang) in texts.items())
    assert found[90].lang_pred == "xa" and found[90].languages == ["xa", "xb"] and 0.4 < found[90].score < 0.9
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i in (91, 92, 93))
    assert sorted(r.doc_id for r in language.keep_identified(docs, model, 0.4).collect()) == [*texts, 90]


def test_all_languages_of_a_text_are_found(spark, monkeypatch):
    monkeypatch.setitem(SYLLABLES, "xd", ["wyn", "gło", "dzi", "rzy", "ską"])
    train = [(invented(lang, 200, i), lang) for lang in SYLLABLES for i in range(10)]
    model = language.fit(spark.createDataFrame(train, "text string, lang string"))
    docs = spark.createDataFrame([(1, "\n".join(invented(lang, 150, 8) for lang in SYLLABLES))], "doc_id long, text string")
    found = language.identify(docs, model).first()
    assert found.languages == ["xa", "xb", "xc", "xd"] and found.score < 0.4


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "abc"), (2, None)], "doc_id long, text string")
    model = language.fit(docs.selectExpr("text", "cast(null as string) as lang"))
    assert {r.lang_pred for r in language.identify(docs, model).collect()} == {"und"}
    assert [r.doc_id for r in language.keep_identified(docs, model, 0.5).collect()] == [1]


def test_a_small_share_of_a_long_text_is_found(spark):
    train = [(invented(lang, 200, i), lang) for lang in SYLLABLES for i in range(10)]
    model = language.fit(spark.createDataFrame(train, "text string, lang string"))
    texts = [(1, invented("xa", 30_000, 3) + " " + invented("xb", 300, 3)), (2, invented("xa", 30_000, 4))]
    found = language.identify(spark.createDataFrame(texts, "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r.languages for r in found] == [["xa", "xb"], ["xa"]]
