"""License notices against a comparison of every run of words with every template."""

import re
import string

from giftrank.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TEXTS = [None, "", "Released under the MIT License.", "released under\nthe MIT License", "CC-BY cc by CC_BY ccby", "all rights reserved. All Rights Reserved",
         "General Public  License\nall rights", "GNU license, this work is under the Public General gnu", "é licensed the Apache, License version 2.0!",
         "of free charge to granted any person is hereby obtaining copy this software permission", "x " * 500 + "cc by"]


def plain(text):
    text = (text or "").translate(LOWER)
    words = WORD.findall(text)
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts, base = [i for i, _ in places], {label for _, label in places}
    best, found = 0.0, set()
    for label, template in licenses.TEMPLATES:
        wanted = WORD.findall(template)
        telling = {tuple(WORD.findall(phrase)) for phrase in re.findall(r"\*(.*?)\*", template)}
        length, wanted = -int(-len(wanted) / licenses.CONTAINMENT // 1), {(w,) for w in wanted} | telling
        for i in range(len(words)):
            block = {x for x in wanted if any(tuple(words[j : j + len(x)]) == x for j in range(i, min(i + length, len(words))))}
            if telling <= block and len(block) / len(wanted) >= licenses.CONTAINMENT - 1e-9:
                best, found = max(best, len(block) / len(wanted)), found | {label}
    labels = [",".join(sorted(x)) for x in (base, base | found)]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), *labels, 1.0 if places else best


def test_equals_a_full_comparison(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, labels int")
    found = {r.doc_id: tuple(r)[1:] for r in licenses.scan(docs).collect()}
    assert found == {i: plain(t) for i, t in enumerate(TEXTS)}
    assert licenses.scan(docs.limit(0)).count() == 0


def test_wrapped_notices_and_telling_words(spark):
    expected = {
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that": "bsd",
        " * Licensed under the Apache\n * License, Version 2.0 (the": "apache-2.0",
        "Permission is hereby granted, free of\ncharge, to any person obtaining\na copy of this software and": "mit",
        "This work is licensed\nunder the GNU\nPublic License.": "gpl",
        "Released under the Apache License.": "apache-2.0",
        "Released under the BSD License.": "bsd",
        "Released under the\nMIT License.": "mit",
        "This work is licensed under the Mozilla Public License.": "mpl",
        "The Apache pilot was released under guard.": "",
        "The textbook was released under license by the MIT Press.": "",
        "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 license": "cc-by-nc-nd",
        "Licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "Licensed under CC BY-NC 4": "cc-by,cc-by-nc",
        "licensed under the GNU Lesser General Public License": "gpl,lgpl",
        "released under the ISC license": "isc",
        "This work is licensed under the GNU Free Documentation License.": "",
        "Redistribution and use in source\n" + "other words " * 20 + "\nand binary forms, with or without modification, are permitted": "",
    }
    docs = spark.createDataFrame([*enumerate(expected)], "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.scan(docs).collect()}
    assert [found[i] for i in range(len(expected))] == [*expected.values()]
