"""Find credentials in texts: keyword automaton first, patterns near its hits, then checksums.

One Aho-Corasick pass over the lower-cased bytes of a text finds the few
places where a credential can start. Anchored patterns run only there, and
formats that carry a checksum or structure of their own are validated by it.
Long hexadecimal strings have no keyword: the text is folded to "hexadecimal
digit or not", in which a run of 24 digits is itself a fixed keyword.
"""

from __future__ import annotations

import base64
import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from basketry.llm.batches import by_groups, per_document
from basketry.llm.spans import Span, digest, listed, to_code_points, without

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "github", "jwt", "private_key")

HEX_RUN = 24
_HEX_FOLD = bytes(104 if chr(c) in "0123456789abcdef" else 46 for c in range(256))
_HEX = re.compile(rb"[0-9a-f]+")
_ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_GITHUB = re.compile(rb"gh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_JWT = re.compile(rb"(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
_JWT_PART = re.compile(rb"eyJ[A-Za-z0-9_-]*")
_KEY_BLOCK = re.compile(rb"-----BEGIN ([A-Z ]{0,40}PRIVATE KEY)-----[A-Za-z0-9+/=\s]+-----END \1-----")

_BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _checksum_holds(match: re.Match) -> bool:
    """GitHub tokens end in the CRC-32 of their random part, written in base 62."""
    value = 0
    for digit in match[2]:
        value = value * 62 + _BASE62.index(digit)
    return value == zlib.crc32(match[1])


def _header_holds(match: re.Match) -> bool:
    """A JSON web token starts with a base64 JSON object that names its algorithm."""
    try:
        header = json.loads(base64.urlsafe_b64decode(match[1] + b"=" * (-len(match[1]) % 4)))
    except ValueError:
        return False
    return isinstance(header, dict) and "alg" in header


#: Keyword, kind, pattern that must match from the keyword's first character, and the test that a match must pass.
_RULES = (
    *((word, "assign", _ASSIGN, lambda m: len(m[1]) >= 6) for word in ("password", "passwd", "secret", "token", "apikey", "api_key")),
    ("akia", "access", _ACCESS, lambda m: len(m[0]) >= 20),
    *((f"gh{letter}_", "github", _GITHUB, _checksum_holds) for letter in "pousr"),
    ("eyj", "jwt", _JWT, _header_holds),
    ("-----begin ", "private_key", _KEY_BLOCK, lambda m: True),
)


@lru_cache(maxsize=1)
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for at, (word, *_) in enumerate(_RULES):
        automaton.add_word(word, (at, len(word)))
    automaton.make_automaton()
    return automaton


def _matches(raw: bytes) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end in bytes. Matches of a kind never overlap; one that fails its test is dropped with its extent."""
    reached = dict.fromkeys(KINDS, 0)
    for last, (at, length) in _keywords().iter(raw.lower().decode("latin-1")):
        _, kind, pattern, holds = _RULES[at]
        start = last - length + 1
        if start < reached[kind]:
            continue
        if match := pattern.match(raw, start):
            reached[kind] = match.end()
            if holds(match):
                yield kind, start, match.end()
        elif kind == "jwt" and (part := _JWT_PART.match(raw, start)):
            reached[kind] = part.end()  # what follows this part decides for every later start in it too
    folded, run, start = raw.translate(_HEX_FOLD), b"h" * HEX_RUN, 0
    while (start := folded.find(run, start)) >= 0:
        end = _HEX.match(raw, start).end()
        yield "hex", start, end
        start = end


def find_secrets(text: str) -> list[Span]:
    """Every credential in the text; an empty text has none."""
    raw = text.encode("utf-8", "surrogatepass")
    found = sorted(_matches(raw), key=lambda m: m[1])
    point = to_code_points(raw)
    return [Span(kind, point(start), point(end)) for kind, start, end in found]


def scan_documents(documents: DataFrame) -> DataFrame:
    """Per document: counts of the base kinds, the digest of their spans, and all spans.

    A null text counts as empty; empty texts have no spans. Repeated rows are
    scanned each for itself.
    """

    def measure(texts: list[str]) -> list[list]:
        found = [find_secrets(text) for text in texts]
        base = [[s for s in spans if s.kind in BASE_KINDS] for spans in found]
        counts = [[sum(s.kind == kind for s in spans) for spans in base] for kind in BASE_KINDS]
        return [*counts, [digest(listed(spans, KINDS)) for spans in base], [listed(spans, KINDS) for spans in found]]

    return per_document(documents, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string", measure)


def redact_documents(documents: DataFrame) -> DataFrame:
    """The same rows and columns, with every credential in `text` replaced by `[secret]` and n_chars kept in step.

    Null texts stay null. Rows without a credential are unchanged.
    """

    def redacted(group: pa.RecordBatch) -> pa.RecordBatch:
        texts = [text and without(text, find_secrets(text), lambda _: "[secret]") for text in group.column("text").to_pylist()]
        new = {"text": texts} | ({"n_chars": [None if text is None else len(text) for text in texts]} if "n_chars" in group.schema.names else {})
        columns = [pa.array(new[field.name], field.type) if field.name in new else group.column(field.name) for field in group.schema]
        return pa.RecordBatch.from_arrays(columns, schema=group.schema)

    return documents.mapInArrow(by_groups(redacted), documents.schema)
