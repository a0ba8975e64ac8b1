"""Streams give the full result however records arrive, and after a crash."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from cinemetric.operators import revenue as rev
from cinemetric.plans.revenue import movie_feature_table
from cinemetric.plans.store import BatchLog, KeyedTable
from cinemetric.streaming import jobs, runner
from tests import brute
from tests.helpers import landed_rows
from tests.test_revenue import standin_rows


def test_dedup_keeps_every_record_in_any_order_and_over_a_restart(spark, arrivals, tmp_dir):
    data_dir, halves = arrivals
    store, ckpt = os.path.join(tmp_dir, "clean"), os.path.join(tmp_dir, "ckpt")
    for landing in halves():
        runner.run_to_completion(jobs.start_dedup(spark, landing, store, ckpt, max_files_per_trigger=1))
    rows = pq.read_table(os.path.join(data_dir, "movie_messages.parquet")).to_pylist()
    got = sorted((r.kafka_partition, r.msg_offset) for r in spark.read.parquet(store).collect())
    assert got == sorted({(r["kafka_partition"], r["msg_offset"]) for r in rows})


def test_activity_counts_late_records_in_any_order_and_over_a_restart(spark, arrivals, tmp_dir):
    data_dir, halves = arrivals
    for landing in halves():
        query, counts = jobs.start_activity(spark, landing, os.path.join(tmp_dir, "activity"),
                                            os.path.join(tmp_dir, "ckpt"), max_files_per_trigger=1)
        runner.run_to_completion(query)
    expected = jobs.movie_activity_hourly(spark, data_dir)
    assert sorted(map(tuple, counts.read().collect())) == sorted(map(tuple, expected.collect()))


def test_distinct_movies_stay_within_bounds_however_late_records_are(spark, arrivals, tmp_dir):
    # One file of a broker partition per batch: each batch after the first is days late.
    data_dir, halves = arrivals
    for landing in halves():
        query, estimates = jobs.start_distinct_movies(spark, landing, os.path.join(tmp_dir, "distinct"),
                                                      os.path.join(tmp_dir, "ckpt"), max_files_per_trigger=1)
        runner.run_to_completion(query)
    true = defaultdict(set)
    for ts, value in landed_rows(data_dir, "movie_messages", ["ts", "value"]):
        movie = brute.as_int((brute.movie_object(value) or {}).get("id"))
        if movie is not None:
            true[ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)].add(movie)
    got = {r.window_start: r.est_movies for r in estimates.read().collect()}
    assert got.keys() == true.keys()
    assert all(abs(got[h] - len(ids)) <= max(1, 0.02 * len(ids)) for h, ids in true.items())


def newest_states(data_dir: str) -> dict[int, tuple]:
    """Per film its newest record, by plain loops."""
    best = {}
    for part, offset, ts, value in landed_rows(data_dir, "movie_messages",
                                               ["kafka_partition", "msg_offset", "ts", "value"]):
        movie = brute.movie_object(value) or {}
        key = brute.as_int(movie.get("id"))
        if key is not None and (key not in best or (ts, part, offset) >= best[key][0]):
            best[key] = (ts, part, offset), movie
    return {key: (order[0].replace(tzinfo=None), brute.as_str(m.get("original_title")), brute.as_str(m.get("release_date")),
                  brute.as_float(m.get("popularity")), brute.as_int(m.get("vote_count")),
                  brute.as_float(m.get("vote_average"))) for key, (order, m) in best.items()}


def test_live_table_of_all_records(spark, data_dir):
    got = {r.id: tuple(r)[1:] for r in jobs.live_movie_table_job(spark, data_dir).collect()}
    assert got == newest_states(data_dir)


def test_live_table_is_the_same_in_any_order_and_over_restarts_and_replays(spark, arrivals, tmp_dir, capfd):
    data_dir, halves = arrivals
    store = os.path.join(tmp_dir, "live")
    for landing in halves():
        query, films = jobs.start_live_table(spark, landing, store, os.path.join(tmp_dir, "ckpt"),
                                             max_files_per_trigger=1, preview=True)
        runner.run_to_completion(query)
    # All records once more, in one batch and from a new checkpoint.
    query, _ = jobs.start_live_table(spark, landing, store, os.path.join(tmp_dir, "again"))
    runner.run_to_completion(query)
    got = {r.id: (r.updated_at, *(r[c] for c in jobs.LIVE_FIELDS)) for r in films.read().collect()}
    assert got == newest_states(data_dir)
    assert "updated_at" in capfd.readouterr().out


def test_predictions_hold_each_record_once_over_a_restart_and_a_crash(spark, arrivals, forget_last_commit, tmp_dir):
    data_dir, halves = arrivals
    model = rev.train_revenue_model(standin_rows(spark))
    lookup, sink, ckpt = jobs.genre_lookup(spark, data_dir), os.path.join(tmp_dir, "sink"), os.path.join(tmp_dir, "ckpt")
    for landing in halves():
        runner.run_to_completion(jobs.start_revenue_prediction(spark, landing, lookup, model, sink, ckpt,
                                                               max_files_per_trigger=3))
        forget_last_commit(ckpt)
    runner.run_to_completion(jobs.start_revenue_prediction(spark, landing, lookup, model, sink, ckpt))
    expected = rev.score_revenue(rev.filter_garbled_titles(movie_feature_table(spark, data_dir)), model)
    got = BatchLog(spark, sink).read(jobs.SCORED)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def _tags(folder: str, i: int, name: str) -> None:
    # Made-up tag record.
    pq.write_table(pa.table({
        "msg_offset": pa.array([i], pa.int64()), "kafka_partition": pa.array([0], pa.int32()),
        "topic": ["GENRES"], "ts": pa.array([i], pa.timestamp("us", tz="UTC")),
        "value": [f'[{{"id": 1, "name": "{name}"}}]']}), os.path.join(folder, f"part-{i}.parquet"))


def test_counts_go_on_after_a_crash_between_table_and_checkpoint(spark, forget_last_commit, tmp_dir):
    landing, store, ckpt = (os.path.join(tmp_dir, d) for d in ("in", "store", "ckpt"))
    os.makedirs(landing)
    _tags(landing, 0, "a")
    runner.run_to_completion(jobs.start_trending(spark, landing, "GENRES", store, ckpt))
    forget_last_commit(ckpt)
    _tags(landing, 1, "a")
    runner.run_to_completion(jobs.start_trending(spark, landing, "GENRES", store, ckpt))
    assert [tuple(r) for r in KeyedTable(spark, store, ["_id", "name"]).read().collect()] == [(1, "a", 2)]


def test_a_new_checkpoint_on_an_existing_table_stores_its_counts(spark, tmp_dir):
    landing, store = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "store")
    os.makedirs(landing)
    for i, name in enumerate(["a", "b"]):
        _tags(landing, i, name)
        runner.run_to_completion(jobs.start_trending(spark, landing, "GENRES", store,
                                                     os.path.join(tmp_dir, f"ckpt-{i}")))
    rows = KeyedTable(spark, store, ["_id", "name"]).read().collect()
    assert sorted(map(tuple, rows)) == [(1, "a", 1), (1, "b", 1)]
