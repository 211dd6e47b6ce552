"""Tables that a stream keeps up to date: merged buckets, live counts that fall to zero, counts read from state."""

import glob
import os
import time

import pytest

from starpost.sinks.buckets import bucket_sink, read_buckets
from starpost.streaming import jobs, live

COUNTS = "name string, count long"


def table(spark, path):
    return {r.name: r["count"] for r in read_buckets(spark, path, COUNTS).collect()}


def files(path):
    return set(glob.glob(f"{path}/rows/*/*/*.parquet"))


def test_one_changed_key_rewrites_one_bucket(spark, tmp_path):
    path = str(tmp_path / "table")
    write = bucket_sink(path, ["name"], buckets=8)
    names = [None, "", *(f"n{i}" for i in range(50))]
    write(spark.createDataFrame([(n, 1) for n in names], COUNTS), 0)
    first = files(path)
    write(spark.createDataFrame([("n7", 2)], COUNTS), 1)
    assert table(spark, path) == {n: 1 for n in names} | {"n7": 2}
    assert len({os.path.dirname(os.path.dirname(f)) for f in files(path) - first}) == 1
    write(spark.createDataFrame([("n7", 3), (None, 9)], COUNTS), 2)
    assert table(spark, path) == {n: 1 for n in names} | {"n7": 3, None: 9}


def test_bucket_table_survives_cut_and_repeated_writes(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    write = bucket_sink(path, ["name"], buckets=2)
    write(spark.createDataFrame([], COUNTS), 0)
    assert table(spark, path) == {}
    write(spark.createDataFrame([("a", 1), ("b", 1)], COUNTS), 1)
    # The rows of the next batch are written, but it stops before it says so.
    monkeypatch.setattr(type(spark), "createDataFrame", _failing(type(spark).createDataFrame, rows_from_call=2))
    with pytest.raises(InterruptedError):
        write(spark.range(1).selectExpr("'a' as name", "2L as count"), 2)
    monkeypatch.undo()
    assert table(spark, path) == {"a": 1, "b": 1}
    write(spark.createDataFrame([("a", 2)], COUNTS), 2)
    write(spark.createDataFrame([("a", 2)], COUNTS), 2)
    assert table(spark, path) == {"a": 2, "b": 1}
    with pytest.raises(ValueError, match="another checkpoint"):
        write(spark.createDataFrame([("a", 1)], COUNTS), 0)


def _failing(create, rows_from_call):
    calls = []

    def create_or_fail(*args, **kwargs):
        calls.append(1)
        if len(calls) >= rows_from_call:
            raise InterruptedError
        return create(*args, **kwargs)
    return create_or_fail


def test_counts_in_state_equal_the_table_after_stop_and_restart(spark, tmp_path):
    inbox, state, out = (str(tmp_path / n) for n in ("inbox", "state", "out"))
    for names in (["a", "a", None], ["a", "b"]):
        spark.createDataFrame([(n,) for n in names], "name string").write.mode("append").parquet(inbox)
        jobs.running_counts_job(spark.readStream.schema("name string").parquet(inbox), ["name"], state, out)
        held = {r.name: r["count"] for r in jobs.counts_in_state(spark, state, ["name"]).collect()}
        assert held == table(spark, out)
    assert held == {"a": 3, None: 1, "b": 1}


def test_live_counts_fall_to_zero_without_new_rows(spark, tmp_path):
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    spark.createDataFrame([("a",), ("a",), ("b",)], "name string").write.parquet(inbox)
    seen = []
    query = live.recent_counts_job(
        spark.readStream.schema("name string").parquet(inbox), ["name"], 6, 2, str(tmp_path / "state"), out,
        also=lambda changes, _: seen.extend((r.name, r["count"]) for r in changes.collect()), trigger_interval="1 second")
    until = time.time() + 60
    while query.isActive and time.time() < until and not {("a", 0), ("b", 0)} <= set(seen):
        time.sleep(0.5)
    assert query.exception() is None
    query.stop()  # a merge that this cuts short leaves the table as it was
    assert seen[:2] in ([("a", 2), ("b", 1)], [("b", 1), ("a", 2)]) and set(seen[2:]) == {("a", 0), ("b", 0)}
    live_table = read_buckets(spark, out, "name string, window_end timestamp, count long")
    assert {(r.name, r["count"]) for r in live_table.collect()} == {("a", 0), ("b", 0)}
