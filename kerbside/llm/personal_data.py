"""Personal data: exact patterns, and a trained tagger for the forms they miss.

Patterns find e-mail addresses, IP addresses, payment cards and international
phone numbers.  A conditional random field over word shapes, trained on the
small labelled table beside this module, then reads every stretch of words with
digits or an at sign and adds spans such as phone numbers without a country code.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache
from importlib import resources

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import read
from .word_crf import WordCrf

KINDS = ("email", "ip", "card", "phone")

#: Spans that the tagger adds have kinds of their own, after the others.
ALL_KINDS = (*KINDS, *(f"likely_{kind}" for kind in KINDS))

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
MARKED = b"0123456789@"
EXAMPLE = re.compile(r"\{(\w+):([^}]*)\}|([^\s{}]+)")

FOUND = T.StructType([*(T.StructField(f"n_{kind}", T.LongType()) for kind in KINDS),
                      T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType()),
                      T.StructField("n_likely", T.LongType())])

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: from each at sign back over the name and on over the domain."""
    free = 0
    while (at := text.find("@", free)) >= 0:
        name = text[free:at]
        start = free + len(name.rstrip(LOCAL))
        match = DOMAIN.match(text, at) if start < at else None
        free = match.end() if match else at + 1
        if match:
            yield start, free


def pattern_spans(text: str) -> list[Span]:
    """Spans (start, rank of the kind, end) that the patterns find."""
    found = [(start, 0, end) for start, end in emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split(".")))]
    for match in CARD.finditer(text):
        if 12 <= match.end() - match.start() <= 37:
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((match.start(), 2, match.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def labelled_examples() -> tuple[list[list[str]], list[list[int]]]:
    """Words and labels of the labelled table; its spans are written ``{kind:text}``."""
    chains, tags = [], []
    for line in (resources.files(__package__) / "personal_data_examples.txt").read_text("utf-8").splitlines():
        chain, own = [], []
        for kind, span, word in EXAMPLE.findall(line):
            words = span.split() if kind else [word]
            chain += words
            own += [KINDS.index(kind) + 1 if kind else 0] * len(words)
        chains.append(chain)
        tags.append(own)
    return chains, tags


@cache
def trained_tagger() -> WordCrf:
    return WordCrf(("none", *KINDS)).fit(*labelled_examples())


def stretches(text: str) -> Iterator[list[re.Match]]:
    """Neighbouring words with a digit or at sign, with one plain word on either side."""
    chain: list[re.Match] = []
    before, plain = None, 0
    for word in WORD.finditer(text):
        own = word[0]
        if any(map(own.__contains__, "0123456789@")):
            if not chain and before:
                chain.append(before)
            chain.append(word)
            plain = 0
        elif chain:
            chain.append(word)
            plain = 1
        if plain:
            yield chain
            chain, plain = [], 0
        before = word
    if chain:
        yield chain


def likely_spans(chain: list[re.Match], labels: list[int], known: bytearray) -> Iterator[Span]:
    """Runs of equally labelled words, cut at known characters, without punctuation around them.

    Of a word that holds known characters, only digits before them still belong to the run.
    """
    at = 0
    while at < len(chain):
        end, cut = at, -1
        while end < len(chain) and labels[end] == labels[at] and cut < 0:
            cut = known.find(1, chain[end].start(), chain[end].end())
            end += 1
        whole = end - (cut >= 0)
        if labels[at] and whole > at:
            text = chain[at].string
            start, stop = chain[at].start(), chain[whole - 1].end()
            if any(map(str.isdigit, text[chain[end - 1].start():max(cut, 0)])):
                stop = cut
            text = text[start:stop]
            start += len(text) - len(text.lstrip("<\"'.,;:!?#$%&*|"))
            stop = start + len(text.strip("<>\"'.,;:!?#$%&*|"))
            if start < stop:
                yield start, len(KINDS) + labels[at] - 1, stop
        at = end


def written(spans: list[Span]) -> str:
    return ",".join(f"{ALL_KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(texts: list[str | None], tagger: WordCrf) -> list[list[Span]]:
    """All spans of every text, sorted; texts without digits and at signs have none."""
    found, chains, owners = [], [], []
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        found.append([])
        if len(raw.translate(None, MARKED)) < len(raw):
            found[-1] = pattern_spans(text)
            own = list(stretches(text))
            chains += own
            owners += [len(found) - 1] * len(own)
    labels = tagger.decode([[word[0] for word in chain] for chain in chains])
    known: dict[int, bytearray] = {}
    for owner, chain, own in zip(owners, chains, labels):
        if own.any():
            if owner not in known:
                known = {owner: bytearray(len(texts[owner]))}
                for start, _, end in found[owner]:
                    known[owner][start:end] = b"\1" * (end - start)
            found[owner] += likely_spans(chain, own.tolist(), known[owner])
    return [sorted(spans) for spans in found]


def scan_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in every text, one row per input row.

    ``spans`` lists ``kind:start:end`` (code points, end exclusive) by start;
    counts and ``base_sha256`` cover the spans of the patterns.  Null and empty
    texts have empty lists.
    """
    tagger = trained_tagger()

    def scan(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            rows = []
            for spans in find_personal_data(texts.tolist(), tagger):
                base = [span for span in spans if span[1] < len(KINDS)]
                rows.append((*(sum(span[1] == kind for span in base) for kind in range(len(KINDS))),
                             hashlib.sha256(written(base).encode()).hexdigest(), written(spans), len(spans) - len(base)))
            yield pd.DataFrame(rows, columns=FOUND.names)

    found = F.pandas_udf(scan, FOUND)
    return docs.select(F.col(doc_id).alias("doc_id"), found(F.col(text)).alias("s")).select("doc_id", "s.*")


def scan_document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of the folder."""
    return scan_personal_data(read(spark, folder, "documents"))
