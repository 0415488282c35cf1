"""Text keys for grouping spellings that differ only in form, case or spacing."""

from __future__ import annotations

import sys

import re
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run on Python workers; ship them by value so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACES = re.compile(r"\s+")


def _fold(value: str | None) -> str | None:
    if value is None:
        return None
    return _SPACES.sub(" ", unicodedata.normalize("NFC", value).strip()).lower()


def _fold_series(values: pd.Series) -> pd.Series:
    return values.map(_fold, na_action="ignore")


def folded_key(col: str | Column) -> Column:
    """Unicode NFC, trimmed, inner white space made one space, lower-cased.

    Spark has no Unicode normalisation function, so this runs as an
    Arrow-batched pandas UDF; use it on dimension rows, not on facts.
    """
    fold = F.pandas_udf(_fold_series, T.StringType())
    return fold(F.col(col) if isinstance(col, str) else col)
