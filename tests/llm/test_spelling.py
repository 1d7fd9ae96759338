"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from kerbside.llm.spelling import spelling_variants

from .rows import ODD, SCHEMA, documents


def expected(texts):
    counts = Counter()
    for doc_id, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    n = {word: count for word, count in counts.items() if len(word) >= 7 and count >= 2}

    def near(a, b):
        if a == b or abs(len(a) - len(b)) > 1:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    neighbours = {word: [other for other in n if near(word, other)] for word in n}
    best = {word: min(own, key=lambda other: (-n[other], other)) for word, own in neighbours.items() if own}
    form = {word: other for word, other in best.items() if n[other] >= 10 * n[word]}
    rows = {}
    for word in n:
        root = word
        while root in form:
            root = form[root]
        rows[word] = (form.get(word), root, n[word], len(neighbours[word]), n.get(form.get(word)))
    return rows


def found(docs):
    return {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}


def test_variants_match_all_pairs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("aböÿ", k=rng.randint(6, 11))) for _ in range(60)]
    words += ["Zusammen", "zusammeN", "zusamme", "zusammmen", "usammen", "ZÜSAMMEN", "züsammen", "×÷×÷×÷×"]
    texts = [*ODD, "a" * 300_000] + [" ".join(rng.choices(words, [1 / (i + 1) ** 2 for i in range(len(words))], k=400)) for _ in range(20)]
    texts += [f"{'ha' * size} {'ha' * size + 'h'} {'ha' * size}1{'ha' * size + 'h'} " for size in (4, 15, 16, 17, 31, 33, 64, 90)]
    texts += ["x" * 70 + " " + "x" * 35 + "y" + "x" * 34 + " " + "x" * 34 + "z" + "x" * 34] * 2
    assert found(documents(spark, texts)) == expected(texts)


def test_forms_lead_to_the_root(spark):
    texts = ["kitchens " * 2, "kitchenz " * 20, "kitchezz " * 200, "kitchzzz " * 2000]
    rows = found(documents(spark, texts))
    assert {word: row[1] for word, row in rows.items()} == dict.fromkeys(rows, "kitchzzz")
    assert rows == expected(texts)


def test_tables_without_words(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == {} and found(documents(spark, [None, "", "one two"])) == {}
