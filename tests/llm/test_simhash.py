"""Fingerprints and near-duplicate components against a brute-force version."""

import random

import xxhash

from giftrank.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_equal_brute_force(spark):
    random.seed(1)
    base = [[f"w{random.randrange(500)}" for _ in range(400)] for _ in range(8)]
    texts = [None, "", "  ", "one", "ONE", "one two", "É a b c"]
    for words in base:
        for _ in range(12):
            changed = list(words)
            for _ in range(random.randrange(6)):
                changed[random.randrange(400)] = "x"
            texts += [" ".join(changed)] * random.choice((1, 1, 3))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    marks = [plain_fingerprint(t) for t in texts]
    roots = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(marks):
            low = min(roots[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 3)
            if low < roots[i]:
                roots[i], changed = low, True
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{m:016x}", roots[i]) for i, m in enumerate(marks)}
    assert len(set(roots)) < len(set(marks)) < len(texts)
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == sorted(set(roots))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_every_close_pair_is_linked(spark):
    random.seed(2)
    center = random.getrandbits(64)
    marks = {center, 0, 1, 2**64 - 1}
    for _ in range(150):
        m = center
        for bit in random.sample(range(64), random.randrange(1, 5)):
            m ^= 1 << bit
        marks.add(m)
    signed = lambda m: m - 2**64 if m >> 63 else m
    found = simhash.near_links(spark.createDataFrame([(signed(m),) for m in marks], "bits long"), 3).collect()
    expected = {frozenset((signed(a), signed(b))) for a in marks for b in marks if a != b and (a ^ b).bit_count() <= 3}
    assert {frozenset(r) for r in found} == expected
