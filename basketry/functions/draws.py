"""Reproducible random draws computed from data, not from a generator's state.

A draw is the first 13 hex digits of md5("seed:column:id...") read as a
52-bit integer and scaled to [0, 1). It depends only on its inputs, so it
is the same on any cluster, partitioning or rerun.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, column: str, *ids: Column) -> Column:
    """A uniform draw in [0, 1) from md5(seed:column:id...)."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(column), *[i.cast("string") for i in ids])
    bits = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")
    return bits.cast("double") / float(2**52)
