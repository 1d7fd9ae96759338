"""Secret and personal data scans, quality rules: against plain pattern searches.

All credentials, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re

from kerbside.llm import personal_data, secret_scan
from kerbside.llm.quality_rules import POLICIES, ablation, ledger, measure, passes
from kerbside.llm.secret_scan import checksum, find_secrets, scan_secrets

from .rows import ODD, SCHEMA, documents, prose

SECRETS = {
    "assign": (r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
PARTS = ["password", "Token", "SECRET", "api_key", "apikey", "passwd", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGH12345678",
         "0123456789abcdef", "deadbeef", "é", "İ", "\n", "x", "==", "-", "ſecret", "toKen"]


def test_secrets_match_plain_patterns():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(PARTS, k=rng.randint(1, 14)))
        plain = sorted((m.start(), rank, m.end()) for rank, (pattern, valid) in enumerate(SECRETS.values())
                       for m in re.finditer(pattern, text) if valid(m))
        assert [span for span in find_secrets(text) if span[1] < 3] == plain, text


def test_checksums_and_odd_rows(spark):
    body = "a1B2" * 7 + "xy"
    right, wrong = f"ghp_{body}{checksum(body)}", f"ghp_{body}000000"
    rows = scan_secrets(documents(spark, [f"x {right} y", wrong, *ODD])).orderBy("doc_id").collect()
    assert [r.spans for r in rows] == ["checked:2:42", "", *("hex:0:300000" if text and "aaaa" in text else "" for text in ODD)]
    assert scan_secrets(spark.createDataFrame([], SCHEMA)).collect() == []


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(re.sub(r"\D", "", t)) <= 19
             and sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(re.sub(r"\D", "", t)[::-1])) % 10 == 0),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(re.sub(r"\D", "", t)) <= 15),
}


def test_personal_patterns_match_plain_ones():
    rng = random.Random(2)
    parts = ["a", "b.c", "@", "_", "+", "%", ".", "-", " ", "12", "255", "256", "4111", "1111", "1", "(", ")", "ex.com", "é", "0"]
    for _ in range(6000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 16)))
        plain = sorted((m.start(), rank, m.end()) for rank, (pattern, valid) in enumerate(PERSONAL.values())
                       for m in re.finditer(pattern, text) if valid(m[0]))
        assert personal_data.pattern_spans(text) == plain, text


def test_tagger_adds_forms_without_patterns(spark):
    texts = ["Please ring (303) 555-0190 tomorrow", "mail x.y9@mail.example.com", "In 2017 we sold 1300 units", *ODD]
    rows = personal_data.scan_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert rows[0].spans == "likely_phone:12:26" and rows[1].spans == "email:5:26" and rows[2].spans == ""
    assert all(r.spans == "" for r in rows[3:])


def test_tagger_keeps_neighbours_of_known_spans():
    """The numbers are made up."""
    tagger = personal_data.trained_tagger()
    for gap in (", ", ","):
        text = f"(020) 7946 0958{gap}+44 20 7946 0321"
        spans = [(personal_data.ALL_KINDS[kind], text[start:end])
                 for start, kind, end in personal_data.find_personal_data([text], tagger)[0]]
        assert spans == [("likely_phone", "(020) 7946 0958"), ("phone", "+44 20 7946 0321")]


def test_tagger_labels_examples_it_has_not_seen():
    chains, tags = personal_data.labelled_examples()
    held = range(0, len(chains), 5)
    learn = [i for i in range(len(chains)) if i not in held]
    tagger = personal_data.WordCrf(("none", *personal_data.KINDS)).fit([chains[i] for i in learn], [tags[i] for i in learn])
    right = [a == b for i, labels in zip(held, tagger.decode([chains[i] for i in held])) for a, b in zip(labels, tags[i])]
    assert sum(right) / len(right) > 0.85


def test_quality_measures_match_a_direct_count():
    rng = random.Random(4)
    for _ in range(300):
        text = "".join(rng.choices(["a", "b", "é", " ", "\n", "#", "|", "\x0b", "\x1c", "C"], k=rng.randint(0, 60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert measure(text)[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                     sum(line in lines[:i] for i, line in enumerate(lines)), len(again))


def test_ledger_policies_and_ablation(spark):
    texts = [prose(1, 80), prose(2, 80).upper(), " | ".join(prose(3, 80).split()), "short", *ODD]
    rows = ledger(documents(spark, texts))
    kept = [r.doc_id for r in rows.where(passes(POLICIES["v2"])).orderBy("doc_id").collect()]
    assert kept == [0]
    effect = {r.rule: (r.failed, r.only_this) for r in ablation(rows, POLICIES["v2"]).collect()}
    assert effect["capitals"] == (1, 1) and effect["symbols"] == (1, 1) and effect["too_short"][0] == 9
    assert ledger(spark.createDataFrame([], SCHEMA)).collect() == []
