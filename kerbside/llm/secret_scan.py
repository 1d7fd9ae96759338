"""Secret scans: keyword automaton, anchored patterns, checksum validation.

One pass of an Aho-Corasick automaton over the text finds the keywords that
every secret of a kind starts with.  The kind's pattern is tried only at those
places.  Tokens that embed a checksum must also carry the right one, so random
look-alikes are not reported.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from functools import cache

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import per_text, read

#: Kinds in the order that breaks ties between spans with the same start.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "checked", "private_key")

#: Lower-case keywords that a secret of each kind starts with.
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
    "private_key": ("-----begin ",),
}

PATTERNS = {
    "assign": re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
                         re.IGNORECASE | re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "checked": re.compile(r"[a-z]{3}_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
    "private_key": re.compile(r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----[A-Za-z0-9+/=\s]+"),
}

HEX = re.compile(r"[0-9a-f]{24,}")
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
TO_LOWER = {code: code + 32 for code in range(65, 91)}


def checksum(body: str) -> str:
    """CRC-32 of a token's body as six base-62 digits, as such tokens embed it."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = DIGITS[digit] + digits
    return digits


#: Whether a pattern's match is a secret.
VALID = {
    "assign": lambda match: len(match[1]) >= 6,
    "access": lambda match: len(match[0]) >= 20,
    "checked": lambda match: checksum(match[0][4:-6]) == match[0][-6:],
    "private_key": lambda match: True,
}


@cache
def automaton() -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for kind, keywords in KEYWORDS.items():
        for keyword in keywords:
            words.add_word(keyword, (kind, len(keyword)))
    words.make_automaton()
    return words


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """Spans (start, rank of the kind, end) in code points, sorted; null texts have none.

    Within a kind, matches are leftmost and do not overlap; a match that fails
    validation still uses up its characters.
    """
    text = text or ""
    lower = text.lower()
    if len(lower) != len(text):
        lower = text.translate(TO_LOWER)
    found = [(match.start(), KINDS.index("hex"), match.end()) for match in HEX.finditer(text)]
    ends = dict.fromkeys(KEYWORDS, 0)
    for last, (kind, length) in automaton().iter(lower):
        start = last + 1 - length
        if start >= ends[kind] and (match := PATTERNS[kind].match(text, start)):
            ends[kind] = match.end()
            if VALID[kind](match):
                found.append((start, KINDS.index(kind), match.end()))
    return sorted(found)


def written(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


@per_text(n_assign=T.LongType(), n_access=T.LongType(), n_hex=T.LongType(), base_sha256=T.StringType(),
          spans=T.StringType(), n_other=T.LongType())
def secret_spans(text: str | None) -> tuple:
    spans = find_secrets(text)
    base = [span for span in spans if span[1] < len(BASE_KINDS)]
    return (*(sum(span[1] == kind for span in base) for kind in range(len(BASE_KINDS))),
            hashlib.sha256(written(base).encode()).hexdigest(), written(spans), len(spans) - len(base))


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets in every text, one row per input row.

    ``spans`` lists ``kind:start:end`` (code points, end exclusive) by start;
    ``base_sha256`` is the digest of the same list without the kinds that need
    a checksum or a key block.  Null and empty texts have empty lists.
    """
    return docs.select(F.col(doc_id).alias("doc_id"), secret_spans(F.col(text)).alias("s")).select("doc_id", "s.*")


def scan_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of the folder."""
    return scan_secrets(read(spark, folder, "documents"))
