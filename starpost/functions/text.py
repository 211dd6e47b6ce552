"""Text output helpers."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def _shortest_double_text(values: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(v) else repr(float(v)) for v in values], dtype=object)


def double_text(col: Column) -> Column:
    """Shortest decimal text that reads back to the same double, always with a
    decimal point or exponent (5.0, 4.333333333333333, 1e+16), as Python prints it.

    The JVM's Double.toString is not always shortest on Java 17, so this runs in
    an Arrow batch UDF; it is only applied to already aggregated rows.
    """
    return _shortest_double_text(col)


def letter_words(text: Column) -> Column:
    """The words of ``text``, which are its longest runs of letters, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0)), F.lower)
