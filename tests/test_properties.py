"""Property tests: literal decoding round trips, and the join variants agree."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starpost.functions import pyliteral as L
from starpost.operators import ratings as R
from starpost.plans import ratings as PR

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)
value = st.one_of(st.none(), st.booleans(), st.integers(min_value=-2**70, max_value=2**70),
                  st.floats(allow_nan=False, allow_infinity=False), text, st.lists(text, max_size=3))
record = st.fixed_dictionaries({}, optional={"asin": value, "title": value, "price": value,
                                             "extra": st.dictionaries(text, value, max_size=2)})


def test_infinity_and_nan_are_no_literals(spark):
    """Python prints them as the names ``inf`` and ``nan``, so such lines are set aside."""
    lines = [(repr({"asin": v}),) for v in (float("inf"), float("-inf"), float("nan"))]
    df = spark.createDataFrame(lines, "line string").select(L.dict_fields(F.col("line"), ["asin"]).alias("d"))
    assert [r.decoded for r in df.select("d.decoded").collect()] == [False] * 3


@settings(max_examples=5, deadline=None)
@given(st.lists(record, min_size=1, max_size=40))
def test_repr_of_a_dict_decodes_back(spark, records):
    lines = [(i, repr(d)) for i, d in enumerate(records)]
    df = spark.createDataFrame(lines, "i int, line string")
    got = {r.i: r for r in df.select("i", L.dict_fields(F.col("line"), ["asin", "title", "price"]).alias("d"))
           .select("i", "d.*").collect()}
    for i, d in enumerate(records):
        row = got[i]
        assert row.decoded
        for k in ("asin", "title", "price"):
            kind, txt = row[f"{k}__type"], row[f"{k}__text"]
            if k not in d:
                assert kind == "missing"
            elif isinstance(d[k], str):
                assert (kind, txt) == ("str", d[k])
            elif isinstance(d[k], bool):
                assert kind == "bool"
            elif isinstance(d[k], int):
                assert (kind, txt) == ("int", str(d[k]))
            elif isinstance(d[k], float):
                assert kind == "float" and float(txt) == d[k]


def test_drop_untitled_equals_full_join_without_nulls(spark, data_root):
    base = f"{data_root}/sf0.01"
    entries, means = PR.entries_from(spark, base), PR.means_from(spark, base)
    inner = R.rated_products(entries, means, "drop")
    full = R.catalog_rating_full_join(entries, means).dropna()
    assert sorted(map(tuple, inner.collect())) == sorted(map(tuple, full.collect()))
