"""A plain-Python statement of the export parsing rules, record by record.

Used only to check the Spark parser on small inputs.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

_TS = re.compile(
    r"^\s*(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?"
    r"\s*(Z|[+-]\d{2}:?\d{2})?\s*$"
)


def split_csv(record: str) -> list[tuple[str, bool]]:
    """Fields of one CSV record as (text, was_quoted)."""
    fields, i, n = [], 0, len(record)
    while True:
        if i < n and record[i] == '"':
            i += 1
            text = []
            while i < n:
                if record[i] == '"':
                    if i + 1 < n and record[i + 1] == '"':
                        text.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                text.append(record[i])
                i += 1
            while i < n and record[i] != ",":
                text.append(record[i])
                i += 1
            fields.append(("".join(text), True))
        else:
            j = record.find(",", i)
            j = n if j < 0 else j
            fields.append((record[i:j], False))
            i = j
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append(("", False))
            break
    return fields


def parse_timestamp(text: str):
    m = _TS.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        value = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                            int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        value -= sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
    return value


def parse_decimal(text: str, precision: int, scale: int):
    try:
        value = Decimal(text.strip()).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except (InvalidOperation, ValueError):
        return None
    if not value.is_finite() or len(value.as_tuple().digits) - scale > precision - scale:
        return None
    return value


def parse_whole(text: str):
    try:
        value = Decimal(text.strip())
    except (InvalidOperation, ValueError):
        return None, False
    if not value.is_finite():
        return None, False
    if value != value.to_integral_value() or abs(value) > 2**31 - 1:
        return None, True
    return int(value), True
