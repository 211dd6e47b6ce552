"""Row filters that do not re-evaluate expensive columns.

Catalyst pushes a filter below the projection that computes its condition and
substitutes the projected expressions into it.  For a cheap column that is a
win; for a parsed document (Variant JSON, a CSV record, a Python-literal UDF
result) it means parsing every row twice or more.  ``keep_where`` filters by
generating zero or one row per input row, which evaluates the condition and
the columns once, in the same operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, cond: Column, cols: list | None = None) -> DataFrame:
    """Rows of ``df`` where ``cond`` is true, with ``cols`` (default: all columns)."""
    cols = cols if cols is not None else df.columns
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    return df.select(F.inline(F.when(cond, F.array(F.struct(*exprs)))))
