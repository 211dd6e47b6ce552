"""Delimited scans and file round trips."""

import csv
import io

from pyspark.sql import functions as F

from starpost.functions.text import double_text
from starpost.sinks import files as K

RATED = ["B1,USB Cable,4.5", "B2,Cable, HDMI,3.0", 'B3,"Cable, HDMI",3.0', "B4,null,2.0", "B5,short",
         "B6,Hub,abc", "", 'B7,"a \\"q\\" b",1']


def export_df(spark, lines, folder="prodname_avg_rating"):
    return spark.createDataFrame([(i + 1, folder, "f", s) for i, s in enumerate(lines)],
                                 "line_id bigint, folder string, file_name string, line string")


def test_csv_round_trip(spark, tmp_path):
    # Made-up titles chosen to break naive CSV handling.
    rows = [("P1", "Cable, HDMI", 4.333333333333333), ("P2", ' quoted "x" \\ back ', 1.0),
            ("P3", "", 5.0), ("P4", "no break Планшет 'single'", 2.5), ("P5", "line\nbreak", 0.1 + 0.2)]
    df = spark.createDataFrame(rows, "prod_id string, name string, rating double")
    out = str(tmp_path / "rated")
    K.write_csv(df, out, single_file=True)
    back = K.read_csv(spark, out).collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)


def test_double_text_is_python_repr(spark):
    vals = [5.0, 13 / 3, 0.1 + 0.2, 2e23, 1e-5, 1e16, 123456789.125]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r.t for r in df.select(double_text(F.col("v")).alias("t")).collect()]
    assert got == [repr(v) for v in vals]
