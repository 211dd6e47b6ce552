"""Plain-Python models of the rating jobs, used as brute-force models in tests.

They read the same parquet tables with pyarrow and follow the job definitions
line by line with the standard library's json and ast modules.
"""

import ast
import json
import math
import re

import pyarrow.parquet as pq


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def valid_reviews(folder):
    out = []
    for r in table(folder, "review_lines"):
        s = r["line"].strip()
        if not s:
            continue
        try:
            d = json.loads(s)
        except ValueError:
            continue
        if not isinstance(d, dict):
            continue
        a, o = d.get("asin"), d.get("overall")
        if isinstance(a, str) and isinstance(o, (int, float)) and not isinstance(o, bool):
            out.append((r["line_id"], r["file_name"], d))
    return out


def catalog_entries(folder):
    out = []
    for r in table(folder, "catalog_lines"):
        try:
            d = ast.literal_eval(r["line"].strip())
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            continue
        if not isinstance(d, dict):
            continue
        a, t = d.get("asin"), d.get("title")
        out.append((r["line_id"], a if isinstance(a, str) else None, t if isinstance(t, str) else None, d))
    return out


def means(folder):
    acc = {}
    for _, _, d in valid_reviews(folder):
        s, n = acc.get(d["asin"], (0.0, 0))
        acc[d["asin"]] = (s + float(d["overall"]), n + 1)
    return {k: s / n for k, (s, n) in acc.items()}


def rated(folder, keep_untitled):
    m = means(folder)
    out = []
    for _, a, t, _ in catalog_entries(folder):
        if a is None or a not in m:
            continue
        if t is None and not keep_untitled:
            continue
        out.append((a, t if t is not None else "", m[a]))
    return out


def java_regex_to_python(term):
    # The default terms use only syntax both dialects share.
    return re.compile(term.lower())


def close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def same_rows(got, want):
    got = sorted(got, key=repr)
    want = sorted(want, key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(close(x, y) for x, y in zip(g, w)), (g, w)
