"""Stored tables replaced by key, and the rating threshold rule."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from cinemetric.operators import catalogue as ops
from cinemetric.plans.catalogue import genre_distribution_job
from cinemetric.plans.store import BatchLog, KeyedTable, OnceTable, result_lines
from cinemetric.sources.catalogue import movie_records


def test_upsert_replaces_by_key_and_is_idempotent(spark, tmp_dir):
    store = KeyedTable(spark, os.path.join(tmp_dir, "t"), ["name"])
    store.upsert(spark.createDataFrame([("a", 1), ("b", 2)], "name string, count long"))
    update = spark.createDataFrame([("b", 3), ("c", 4)], "name string, count long")
    store.upsert(update)
    store.upsert(update)
    assert sorted(tuple(r) for r in store.read().collect()) == [("a", 1), ("b", 3), ("c", 4)]


def test_upsert_on_a_compound_key(spark, tmp_dir):
    store = KeyedTable(spark, os.path.join(tmp_dir, "t"), ["_id", "name"])
    store.upsert(spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "_id int, name string, count long"))
    store.upsert(spark.createDataFrame([(1, "z", 1), (1, "a", 3)], "_id int, name string, count long"))
    got = {(r._id, r.name): r["count"] for r in store.read().collect()}
    assert got == {(1, "a"): 3, (2, "b"): 1, (1, "z"): 1}


def test_batch_log_appends_each_batch_once(spark, tmp_dir):
    log = BatchLog(spark, os.path.join(tmp_dir, "log"))
    rows = spark.createDataFrame([(1,)], "x int")
    assert log.append(rows, 0)
    assert not log.append(rows, 0)
    assert log.append(rows, 1)
    assert log.read("x int").count() == 2


def test_min_count_threshold_keeps_every_name(spark):
    # Made-up catalogue lines: genre A rated once, B five times, C four times.
    def line(genre, rating):
        return (f'False,,0,"[{{\'id\': 1, \'name\': \'{genre}\'}}]",,1,t,en,x,o,1.0,p,[],[],'
                f'2000-01-01,0,90,[],R,,x,False,{rating},1')
    lines = ([line("A", "9.0")] + [line("B", "6.0")] * 5 + [line("C", "2.0")] * 4)
    df = spark.createDataFrame([(i, "f", text) for i, text in enumerate(lines)],
                               "line_no long, source_file string, line string")
    got = {r.name: (r.avg_rating, r.n)
           for r in ops.average_rating_by(movie_records(df), "genre_names").collect()}
    assert got == {"A": (None, 1), "B": (6.0, 5), "C": (None, 4)}
    dropped = ops.average_rating_by(movie_records(df), "genre_names", drop_small=True)
    assert [r.name for r in dropped.collect()] == ["B"]


def test_result_lines_write_null_as_empty_field(spark):
    df = spark.createDataFrame([("x", None), ("y", 1.5)], "name string, v double")
    lines = [r.value for r in result_lines(df, F.col("name"), F.col("v")).collect()]
    assert lines == ["x\t", "y\t1.5"]


def test_many_upserts_leave_the_last_row_of_each_key(spark, tmp_dir):
    rnd = random.Random(7)
    truth, store = {}, KeyedTable(spark, os.path.join(tmp_dir, "t"), ["name"])
    for _ in range(7):
        rows = {f"k{rnd.randrange(12)}": rnd.randrange(100) for _ in range(5)}
        truth.update(rows)
        for _ in range(2):
            store.upsert(spark.createDataFrame(sorted(rows.items()), "name string, count long"))
    copy = store.copy_to(os.path.join(tmp_dir, "copy"))
    for table in (store, copy):
        assert {r.name: r["count"] for r in table.read().collect()} == truth
        assert table.read().columns == ["name", "count"]
    assert spark.read.parquet(copy.root).count() == len(truth)
    copy.upsert(spark.createDataFrame([("k0", -1)], "name string, count long"))
    assert {r.name: r["count"] for r in copy.read().collect()} == truth | {"k0": -1}


def test_the_newest_row_stays_in_whatever_order_rows_arrive(spark, tmp_dir):
    rows = [("a", 3, "new"), ("a", 1, "old"), ("b", 1, None), ("b", None, "undated")]
    for i, order in enumerate((rows, rows[::-1])):
        store = KeyedTable(spark, os.path.join(tmp_dir, f"t{i}"), ["name"], newest=("at",))
        for row in order:
            store.upsert(spark.createDataFrame([row], "name string, at int, value string"))
        assert sorted(map(tuple, store.read().collect())) == [("a", 3, "new"), ("b", 1, None)]


def test_an_attempt_that_crashed_is_neither_read_nor_in_the_way(spark, tmp_dir):
    log = BatchLog(spark, os.path.join(tmp_dir, "log"), writer="w")
    rows = spark.createDataFrame([(1,)], "x int")
    log.append(rows, 0)
    # What a crash leaves: part of the batch, not yet renamed.
    rows.write.parquet(f"{log.root}/writer={log.writer}/.batch=1-0123")
    assert log.read("x int").count() == 1
    assert log.append(rows, 1) and log.read("x int").count() == 2


def test_once_table_keeps_each_key_once(spark, tmp_dir):
    store = OnceTable(spark, os.path.join(tmp_dir, "t"), ["k"], "part")
    first = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "k int, part string")
    assert sorted(store.append(first)) == ["x", "y"]
    store.append(first)
    store.append(spark.createDataFrame([(3, "x")], "k int, part string"))
    assert sorted(r.k for r in spark.read.parquet(store.root).collect()) == [1, 2, 3]


def test_a_run_repeated_under_its_id_changes_nothing(spark, data_root, tmp_dir):
    out = [sorted(map(tuple, genre_distribution_job(
        spark, os.path.join(data_root, "odd"), out_root=tmp_dir, run_id="run").collect()))
        for _ in range(2)]
    assert out[0] == out[1] and out[0]
    lines = spark.read.text(os.path.join(tmp_dir, "results", "run", "dist_by_genre")).count()
    assert lines == len(out[0])
