"""Text spans found in documents, and their compact written forms."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from hashlib import sha256
from typing import NamedTuple


class Span(NamedTuple):
    """A stretch of a text in code points; the end is exclusive."""

    kind: str
    start: int
    end: int


def listed(spans: Iterable[Span], kinds: tuple[str, ...]) -> str:
    """`kind:start:end` of every span by start, then by the place of its kind in `kinds`."""
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in sorted(spans, key=lambda s: (s.start, kinds.index(s.kind), s.end)))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def to_code_points(raw: bytes) -> Callable[[int], int]:
    """Turns growing or falling byte offsets of UTF-8 text into code-point offsets, counting only from the last one."""
    if raw.isascii():
        return lambda at: at
    last = [0, 0]

    def convert(at: int) -> int:
        before, points = last
        if at >= before:
            points += len(raw[before:at].decode("utf-8", "ignore"))
        else:
            points -= len(raw[at:before].decode("utf-8", "ignore"))
        last[:] = at, points
        return points

    return convert


def without(text: str, spans: Iterable[Span], mark: Callable[[Span], str]) -> str:
    """The text with every span, or stretch of overlapping spans, replaced by the mark of its first span."""
    kept, reached = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= reached:
            kept += [text[reached : span.start], mark(span)]
        reached = max(reached, span.end)
    return "".join([*kept, text[reached:]])
