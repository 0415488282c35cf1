"""Find personal data in texts: exact patterns, and a trained character tagger for other ways of writing them.

The patterns label email addresses, IP addresses, payment cards and phone
numbers. A tagger learns from such labelled spans, each also rewritten in the
looser forms that people use (a phone number without its country code,
`name (at) host`), and finds those forms in all texts. Every kind of span
holds a digit, an @ or a bracketed "at", so the tagger reads the surroundings
of these characters and no others.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.batches import per_document
from basketry.llm.spans import Span, digest, listed
from basketry.llm.tagger import WINDOW, Tagger, coded, tag_stretches, train

KINDS = ("email", "ip", "card", "phone")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGNS = re.compile(r"[0-9@]|[\[(]at[\])]")
_DIGIT = re.compile(r"[0-9]")
#: A word with a digit; tried at the start of each word only, so that long texts without spaces take linear time.
_NUMBERED = re.compile(r"(?<!\S)[^\s0-9]*[0-9]\S*")


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def luhn_holds(digits: str) -> bool:
    """The check digit of payment card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with the longest run of name characters before it that no earlier match has taken."""
    reached, at = 0, text.find("@")
    while at >= 0:
        before = _LOCAL.match(text[reached:at][::-1]).end()
        match = _HOST.match(text, at) if before else None
        if match:
            yield at - before, match.end()
        reached = match.end() if match else at + 1
        at = text.find("@", reached)


def base_spans(text: str) -> list[Span]:
    """What the patterns find; matches of a kind do not overlap, and one that fails its test is dropped whole."""
    found = [Span("email", *span) for span in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return found
    found += [Span("ip", *m.span()) for m in _IP.finditer(text) if m[1] and all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split("."))]
    found += [Span("card", *m.span()) for m in _CARD.finditer(text) if 12 <= len(digits := _digits(m[0])) <= 19 and luhn_holds(digits)]
    found += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _rewritten(kind: str, value: str, draw: np.random.Generator) -> str:
    """The value as it stands or, as often as not, in a looser form."""
    form = draw.integers(0, 4)
    if kind == "email" and form < 2:
        return value.replace("@", (" (at) ", " [at] ")[form])
    if kind == "card" and form < 2:
        return (".", "/")[form].join(re.findall(".{1,4}", _digits(value)))
    if kind == "phone" and form < 3:
        digits = _digits(value)[-10:]
        return (f"({digits[:3]}) {digits[3:6]}-{digits[6:]}", f"{digits[:3]}-{digits[3:6]}-{digits[6:]}", f"{digits[:3]}.{digits[3:6]}.{digits[6:]}")[form]
    return value


def training_windows(text: str, copies: int = 3) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Letter numbers and tags around each labelled span, rewritten `copies` times, and around digits that are none."""
    spans = sorted(base_spans(text), key=lambda s: (s.start, -s.end))
    draw = np.random.default_rng(len(text))
    reached = 0
    for span in spans:
        if span.start < reached or span.end - span.start > WINDOW // 2:
            continue
        reached = span.end
        for _ in range(copies):
            value = _rewritten(span.kind, text[span.start : span.end], draw)[:WINDOW]
            before = int(draw.integers(0, WINDOW - len(value) + 1))
            left = text[max(0, span.start - before) : span.start].rjust(before)
            right = text[span.end : span.end + WINDOW - before - len(value)].ljust(WINDOW - before - len(value))
            # Neighbours that hold spans of their own are blanked, as their tags would be unknown here.
            left, right = (re.sub(r"\S*[0-9@]\S*", lambda m: " " * len(m[0]), side) for side in (left, right))
            tags = np.zeros(WINDOW, dtype=np.int64)
            tags[before : before + len(value)] = 1 + KINDS.index(span.kind)
            yield coded(left + value + right), tags
    for match in list(_NUMBERED.finditer(text))[:8]:
        if not any(s.start < match.end() + WINDOW and match.start() - WINDOW < s.end for s in spans):
            yield coded(text[max(0, match.start() - 20) :][:WINDOW].ljust(WINDOW)), np.zeros(WINDOW, dtype=np.int64)


#: Documents whose labelled spans the tagger is trained on, at most about so many.
MOST_DOCUMENTS = 4_000
#: Windows without any span, for texts made of digits, that training always sees.
_PLAIN = ("order 20481 of 12/05/2021 in room 1204", "version 3.14.159 build 20230110", "pages 113-129, vol. 27", "id 0000000000000000000000000000")


def fit_tagger(documents: DataFrame, most: int = MOST_DOCUMENTS) -> Tagger | None:
    """Train on the labelled spans of a bounded sample of documents, drawn by id; None if it holds no span."""
    share = most / max(documents.count(), 1)
    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share)
    found = per_document(sample, "windows array<struct<codes: array<long>, tags: array<long>>>", lambda texts: [[[{"codes": c, "tags": t} for c, t in training_windows(text)][:60] for text in texts]])
    windows = [window for row in found.where(F.size("windows") > 0).orderBy("doc_id").collect() for window in row["windows"]]
    if not any(any(window["tags"]) for window in windows):
        return None
    plain = [(coded(text.ljust(WINDOW)[:WINDOW]), np.zeros(WINDOW, dtype=np.int64)) for text in _PLAIN]
    codes = np.array([w["codes"] for w in windows] + [c for c, _ in plain])
    tags = np.array([w["tags"] for w in windows] + [t for _, t in plain])
    return train(codes, tags, 1 + len(KINDS))


_PLAUSIBLE: dict[str, Callable[[str], bool]] = {
    "email": lambda value: bool(re.search(r"@|[\[(]at[\])]", value)) and "." in value,
    "ip": lambda value: bool(re.fullmatch(r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}", value)),
    "card": lambda value: 12 <= len(digits := _digits(value)) <= 19 and luhn_holds(digits),
    "phone": lambda value: 9 <= len(_digits(value)) <= 15 and not re.search(r"[A-Za-z]|[0-9]{9}", value),
}


def _stretches(text: str) -> list[tuple[int, int]]:
    """The surroundings of all characters that a span must hold, joined where they meet."""
    joined: list[tuple[int, int]] = []
    for match in _SIGNS.finditer(text):
        start, end = max(0, match.start() - WINDOW // 2), min(len(text), match.end() + WINDOW // 2)
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], end
        else:
            joined.append((start, end))
    return joined


def _whole_words(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without white space at its ends, widened where an end cuts a word or number."""
    while start < end and text[start].isspace():
        start += 1
    while start < end and text[end - 1].isspace():
        end -= 1
    while 0 < start < end and text[start - 1].isalnum() and text[start].isalnum():
        start -= 1
    while start < end < len(text) and text[end - 1].isalnum() and text[end].isalnum():
        end += 1
    return start, end


def find_personal_data(texts: list[str], model: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """Per text the spans of the patterns, and those that only the tagger finds.

    A tagged span must be plausible for its kind and touch no pattern span.
    """
    based = [base_spans(text) for text in texts]
    added: list[list[Span]] = [[] for _ in texts]
    places = [(i, start, end) for i, text in enumerate(texts) for start, end in _stretches(text)] if model else []
    for (i, start, _), tags in zip(places, tag_stretches(model, [coded(texts[i][start:end]) for i, start, end in places]) if places else [], strict=True):
        edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
        for left, right in zip(edges[:-1], edges[1:], strict=True):
            if tag := tags[left]:
                span = Span(KINDS[tag - 1], *_whole_words(texts[i], int(start + left), int(start + right)))
                free = all(span.end <= known.start or known.end <= span.start for known in based[i])
                if free and _PLAUSIBLE[span.kind](texts[i][span.start : span.end]):
                    added[i].append(span)
    return list(zip(based, added, strict=True))


def scan_documents(documents: DataFrame, most: int = MOST_DOCUMENTS) -> DataFrame:
    """Per document: counts and digest of the pattern spans, and all spans.

    most: the bound on documents to train the tagger on. A null or empty text
    has no spans. Repeated rows are scanned each for itself.
    """
    model = documents.sparkSession.sparkContext.broadcast(fit_tagger(documents, most))

    def measure(texts: list[str]) -> list[list]:
        found = find_personal_data(texts, model.value)
        counts = [[sum(s.kind == kind for s in base) for base, _ in found] for kind in KINDS]
        return [*counts, [digest(listed(base, KINDS)) for base, _ in found], [listed(base + more, KINDS) for base, more in found]]

    return per_document(documents, "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string", measure)
