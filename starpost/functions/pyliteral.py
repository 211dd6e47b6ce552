"""Decode Python dict literals (and JSON objects) inside Spark tasks.

Catalog files and message payloads are written with Python's ``str(dict)``:
single quotes, ``\\xa0`` escapes, ``u''`` prefixes, ``None``/``True``.  No
JVM parser reads that grammar exactly, so rows go in Arrow batches to a small
pandas UDF that runs the standard library's ``ast.literal_eval`` (and
``json.loads`` first where JSON is also allowed).  Only the requested keys
come back, each as (type name, text), so the rest of the plan stays JVM-side.

This module is pickled by value, so executors need not have the package
installed.
"""

from __future__ import annotations

import ast
import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _whole(text):
    """Text with pairs of surrogate escapes joined to one character, and single ones replaced."""
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _type_and_text(value):
    """(type name, text) of one decoded value; text keeps ints exact and floats shortest."""
    if isinstance(value, bool):
        return "bool", "True" if value else "False"
    if isinstance(value, int):
        return "int", str(value)
    if isinstance(value, float):
        return "float", repr(value)
    if isinstance(value, str):
        return "str", _whole(value)
    if value is None:
        return "none", None
    if isinstance(value, (list, tuple, dict)):
        try:
            return type(value).__name__, _whole(json.dumps(value, ensure_ascii=False, allow_nan=False))
        except (TypeError, ValueError):
            return type(value).__name__, None
    return type(value).__name__, None


def _decode_one(text, allow_json):
    """Return (dict or None, error or None) for one line."""
    if text is None:
        return None, "null"
    s = text.strip()
    if allow_json:
        try:
            obj = json.loads(s)
            if isinstance(obj, dict):
                return obj, None
        except (ValueError, RecursionError):
            pass
    try:
        obj = ast.literal_eval(s)
    except (ValueError, TypeError, SyntaxError, MemoryError, RecursionError):
        return None, "not_a_literal"
    if not isinstance(obj, dict):
        return None, "not_a_dict"
    return obj, None


def _result_schema(keys):
    fields = [T.StructField("decoded", T.BooleanType()), T.StructField("error", T.StringType())]
    for k in keys:
        fields.append(T.StructField(f"{k}__type", T.StringType()))
        fields.append(T.StructField(f"{k}__text", T.StringType()))
    return T.StructType(fields)


def dict_fields(col: Column, keys: list[str], allow_json: bool = False) -> Column:
    """Struct column ``decoded, error, <key>__type, <key>__text`` for each key.

    ``decoded`` is true when the trimmed text is a dict literal (or, with
    ``allow_json``, a JSON object).  ``<key>__type`` is 'missing' for an absent
    key, else the Python type name ('str', 'int', 'float', 'bool', 'none',
    'list', 'dict', ...); ``<key>__text`` holds strings as they are, ints as
    exact decimal text, floats as their shortest repr, and lists, tuples and
    dicts as JSON text (null when they hold values JSON cannot express).
    """
    keys = list(keys)
    schema = _result_schema(keys)

    @F.pandas_udf(schema)
    def decode(lines: pd.Series) -> pd.DataFrame:
        out = {name: [] for name in schema.fieldNames()}
        for text in lines:
            obj, err = _decode_one(text, allow_json)
            out["decoded"].append(obj is not None)
            out["error"].append(err)
            for k in keys:
                if obj is None:
                    kind, val = None, None
                elif k in obj:
                    kind, val = _type_and_text(obj[k])
                else:
                    kind, val = "missing", None
                out[f"{k}__type"].append(kind)
                out[f"{k}__text"].append(val)
        return pd.DataFrame(out, columns=schema.fieldNames())

    return decode(col)


def id_and_listed(col: Column, id_key: str, path: list[str]) -> Column:
    """Struct ``id`` (the value of ``id_key`` when it is a string) and ``listed`` (the strings in the list that
    ``path`` leads to; empty when there is no such list) of a dict literal; both null for other text."""
    @F.pandas_udf("id string, listed array<string>")
    def decode(lines: pd.Series) -> pd.DataFrame:
        ids, lists = [], []
        for text in lines:
            obj, _ = _decode_one(text, False)
            name = None if obj is None else obj.get(id_key)
            found = obj
            for key in path:
                found = found.get(key) if isinstance(found, dict) else None
            ids.append(_whole(name) if isinstance(name, str) else None)
            lists.append(None if obj is None else
                         [_whole(x) for x in found if isinstance(x, str)] if isinstance(found, list) else [])
        return pd.DataFrame({"id": ids, "listed": lists})

    return decode(col)


def string_field(decoded: Column, key: str) -> Column:
    """The key's value when it is a string, else null."""
    return F.when(decoded[f"{key}__type"] == "str", decoded[f"{key}__text"])


def id_text_field(decoded: Column, key: str) -> Column:
    """The key's value as id text: an int as exact decimal text, a string as is, else null."""
    kind = decoded[f"{key}__type"]
    return F.when(kind.isin("str", "int"), decoded[f"{key}__text"])


def number_field(decoded: Column, key: str) -> Column:
    """The key's value as double when it is an int or float (not a bool), else null."""
    kind = decoded[f"{key}__type"]
    return F.when(kind.isin("int", "float"), decoded[f"{key}__text"].try_cast("double"))
