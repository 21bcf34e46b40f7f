"""Folding player names to find spelling variants."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fold(name: str | None) -> str | None:
    if name is None:
        return None
    composed = unicodedata.normalize("NFC", name)
    collapsed = " ".join(composed.split())
    # Unicode default case mapping applied per character, with no context rules.
    return "".join(ch.lower() for ch in collapsed)


@F.pandas_udf(T.StringType())
def _fold_batch(names: pd.Series) -> pd.Series:
    return names.map(_fold, na_action="ignore")


# Ship this module's code with the UDF so Python workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_name(col: Column) -> Column:
    """Canonical spelling: NFC, trimmed, inner white space runs as one space, lower case.

    Spark has no Unicode normalization function, so this is an Arrow-batched
    pandas UDF; it only folds case, blanks and composition (accents stay).
    """
    return _fold_batch(col)
