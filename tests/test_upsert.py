"""Versioned upserts: the winner rule, reruns, and half-written versions."""

import os

from pyspark.sql import functions as F

from starpost.operators.upsert import read_current, upsert


def test_upsert_rerun_and_broken_version(spark, tmp_path):
    table = str(tmp_path / "t")
    first = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z")], "k string, v bigint, s string")
    got = upsert(spark, table, first, ["k"], [F.col("v")])
    assert sorted(map(tuple, got.collect())) == [("a", 3, "y"), ("b", 2, "z")]
    again = upsert(spark, table, first, ["k"], [F.col("v")])
    assert sorted(map(tuple, again.collect())) == [("a", 3, "y"), ("b", 2, "z")]
    os.makedirs(os.path.join(table, "v00002"))  # a version whose write never finished
    newer = spark.createDataFrame([("b", 5, "w")], "k string, v bigint, s string")
    got = upsert(spark, table, newer, ["k"], [F.col("v")])
    assert sorted(map(tuple, got.collect())) == [("a", 3, "y"), ("b", 5, "w")]
    assert sorted(map(tuple, read_current(spark, table).collect())) == [("a", 3, "y"), ("b", 5, "w")]
    assert sorted(os.listdir(table)) == ["v00000", "v00001", "v00002", "v00003"]
