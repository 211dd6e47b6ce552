"""Exact JSON typing of raw text lines, JVM-side.

Lines are parsed once into Spark's Variant type.  ``schema_of_variant`` on a
sub-value tells a JSON string from a number, a JSON null from an absent key, so
checks such as "asin is a string and overall is a number" need no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# schema_of_variant names for JSON numbers (integers and decimals).
NUMERIC_TYPE_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
INTEGER_TYPE_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def strip_text(col: Column) -> Column:
    """Remove surrounding white space, Unicode spaces included (like Python's str.strip)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def parse_object(text: Column) -> Column:
    """Variant of ``text`` when it is exactly one JSON object, else null."""
    # The parser ignores what follows a value, so the text is parsed as an array's first element: the mark
    # comes second only when the text is a single value.  The lambda's name for it keeps it parsed once.
    v = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))

    def alone(a):
        return F.when((F.try_variant_get(a, "$[1]", "string") == "end")
                      & F.try_variant_get(a, "$[2]", "variant").isNull(), F.try_variant_get(a, "$[0]", "variant"))

    return F.when(text.startswith("{") & text.endswith("}"), F.get(F.transform(F.array(v), alone), 0))


def value_type(v: Column, path: str) -> Column:
    """schema_of_variant of the value at ``path``: 'STRING', 'BIGINT', 'VOID' (JSON null)...;
    SQL null when the key is absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_number(type_col: Column) -> Column:
    return type_col.rlike(NUMERIC_TYPE_PATTERN)


def is_integer(type_col: Column) -> Column:
    return type_col.rlike(INTEGER_TYPE_PATTERN)


def string_at(v: Column, path: str) -> Column:
    """Value at ``path`` when it is a JSON string, else null."""
    return F.when(value_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def double_at(v: Column, path: str) -> Column:
    """Value at ``path`` as double when it is a JSON number, else null."""
    return F.when(is_number(value_type(v, path)), F.try_variant_get(v, path, "double"))


def long_at(v: Column, path: str) -> Column:
    """Value at ``path`` when it is a JSON integer that fits a long, else null."""
    return F.when(is_integer(value_type(v, path)), F.try_variant_get(v, path, "bigint"))
