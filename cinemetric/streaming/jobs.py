"""Streaming jobs over broker records.

Every job reads records as a stream (landed Parquet by default, Kafka when
configured), keeps one checkpoint per query and writes either an append-only
file sink (exactly-once through the checkpoint's commit log) or a
:class:`~cinemetric.plans.store.KeyedTable` replaced by key in each batch.

Running counts have no window or expiry, so their state grows with the key
space (unbounded for keywords); on a cluster set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider so
that state lives on local disk rather than on the JVM heap. Windowed jobs use
a 3-hour watermark, the largest lateness seen on the brokers, so closed
windows are dropped from state.

The ``(spark, base_dir)`` functions run a job to completion with
``availableNow`` over ``<base_dir>/<topic table>.parquet`` and return the
stored result as a batch DataFrame.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.functions.genres import genre_map
from cinemetric.functions.pylists import with_computed
from cinemetric.operators.history import state_history
from cinemetric.operators.newest import newest_rows
from cinemetric.operators.revenue import filter_garbled_titles, score_revenue
from cinemetric.operators.sessions import merged_sessions, record_pieces
from cinemetric.plans.messages import TAG_ELEMENTS_CTE
from cinemetric.plans.store import BatchLog, KeyedTable, OnceTable
from cinemetric.session import scratch_dir, table
from cinemetric.sources.messages import (
    MOVIE_MESSAGE_FIELDS, explode_tags, movie_object, parse_movie_messages, read_topic_stream)
from cinemetric.streaming import runner

LATENESS = "3 hours"


def _source(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def genre_lookup(spark: SparkSession, base_dir: str) -> Column:
    """The genre names of a folder of tables, as a constant for :func:`parse_movie_messages`."""
    return genre_map(table(spark, base_dir, "genre_names"))


# ---------------------------------------------------------------- running counts

def running_tag_counts(records: DataFrame, topic: str) -> DataFrame:
    """Streaming (_id, name, count) since the start for one tag topic."""
    tags = explode_tags(records.filter(F.col("topic") == topic))
    return (tags.groupBy(F.col("id").alias("_id"), "name")
            .agg(F.count(F.lit(1)).alias("count")))


def start_trending(spark: SparkSession, source: str, topic: str, store_root: str,
                   checkpoint: str, trigger: str = runner.AVAILABLE_NOW, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None, options: dict[str, str] | None = None,
                   preview: bool = False):
    """Start the running count of ``topic`` upserted into ``store_root`` by (_id, name).

    ``options`` go to the source, such as a Kafka group id, offsets or security settings.
    ``preview`` prints the first rows of each batch.
    """
    records = read_topic_stream(spark, source, [topic], fmt=fmt, options=options,
                                max_files_per_trigger=max_files_per_trigger)
    store = KeyedTable(spark, store_root, ["_id", "name"])
    return runner.start(running_tag_counts(records, topic), checkpoint, output_mode="update",
                        foreach_batch=runner.upsert_each_batch(store, preview), trigger=trigger)


def _trending(spark: SparkSession, base_dir: str, topic: str, name: str) -> DataFrame:
    root = scratch_dir(spark, name)
    q = start_trending(spark, _source(base_dir, "tag_messages"), topic, f"{root}/{name}",
                       f"{root}/checkpoint")
    runner.run_to_completion(q)
    return KeyedTable(spark, f"{root}/{name}", ["_id", "name"]).read(
        "_id int, name string, count bigint")


def trending_genres_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count per (genre id, name) over GENRES records, stored by key."""
    return _trending(spark, base_dir, "GENRES", "trending_genres")


def trending_keywords_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count per (keyword id, name) over KEYWORDS records, stored by key."""
    return _trending(spark, base_dir, "KEYWORDS", "trending_keywords")


# ---------------------------------------------------------------- windowed counts

def hourly_tag_counts(records: DataFrame, topic: str) -> DataFrame:
    """Streaming counts per (UTC hour, id, name) of one tag topic, with a 3-hour watermark."""
    tags = explode_tags(records.filter(F.col("topic") == topic)).withWatermark("ts", LATENESS)
    return (tags.groupBy(F.window("ts", "1 hour").alias("w"), "id", "name")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), "id", "name", "count"))


def trending_genres_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC hour of record time, count per (genre id, name); late records
    (up to 3 hours) still land in their own hour."""
    root = scratch_dir(spark, "trending_genres_hourly")
    records = read_topic_stream(spark, _source(base_dir, "tag_messages"), ["GENRES"])
    store = KeyedTable(spark, f"{root}/table", ["window_start", "id", "name"])
    q = runner.start(hourly_tag_counts(records, "GENRES"), f"{root}/checkpoint",
                     output_mode="update", foreach_batch=runner.upsert_each_batch(store))
    runner.run_to_completion(q)
    return store.read("window_start timestamp, id int, name string, count bigint")


def sliding_keyword_counts(records: DataFrame, length: str = "1 hour",
                           slide: str = "15 minutes") -> DataFrame:
    """Streaming keyword-name counts per sliding window, with a 3-hour watermark."""
    tags = explode_tags(records.filter(F.col("topic") == "KEYWORDS")).withWatermark("ts", LATENESS)
    return (tags.groupBy(F.window("ts", length, slide).alias("w"), "name")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), "name", "count"))


def top_names_per_window(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k names with the highest count in each window (count desc, name asc)."""
    w = Window.partitionBy("window_start").orderBy(F.desc("count"), F.asc("name"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("window_start", F.col("rank").cast("int"), "name", "count"))


def top_keywords_sliding(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` keyword names per 1-hour window sliding by 15 minutes.

    The stream keeps exact counts per (window, name) in a keyed table; the
    ranking is a window function over that table (streams cannot rank).
    """
    root = scratch_dir(spark, "top_keywords_sliding")
    records = read_topic_stream(spark, _source(base_dir, "tag_messages"), ["KEYWORDS"])
    store = KeyedTable(spark, f"{root}/table", ["window_start", "name"])
    q = runner.start(sliding_keyword_counts(records), f"{root}/checkpoint",
                     output_mode="update", foreach_batch=runner.upsert_each_batch(store))
    runner.run_to_completion(q)
    return top_names_per_window(store.read("window_start timestamp, name string, count bigint"), k)


# ---------------------------------------------------------------- MOVIE records

def _movie_records(spark: SparkSession, source: str, fmt: str, options: dict[str, str] | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The MOVIE topic; a landed folder holds nothing else."""
    return read_topic_stream(spark, source, ["MOVIE"] if fmt == "kafka" else None, fmt=fmt, options=options,
                             max_files_per_trigger=max_files_per_trigger)


def movie_message_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed movie events from the MOVIE stream, appended to a table."""
    root = scratch_dir(spark, "movie_events")
    records = read_topic_stream(spark, _source(base_dir, "movie_messages"))
    events = parse_movie_messages(records, genre_lookup(spark, base_dir))
    q = runner.start(events, f"{root}/checkpoint", sink_path=f"{root}/table")
    runner.run_to_completion(q)
    return spark.read.parquet(f"{root}/table")


#: Offsets of a broker partition that share a folder of the clean table.
OFFSETS_PER_FOLDER = 1_000_000


def start_dedup(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                trigger: str = runner.AVAILABLE_NOW, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, options: dict[str, str] | None = None):
    """Append each MOVIE record that ``store_root`` doesn't hold yet, however late it comes."""
    records = _movie_records(spark, source, fmt, options, max_files_per_trigger)
    folder = F.concat_ws("-", "kafka_partition", F.floor(F.col("msg_offset") / OFFSETS_PER_FOLDER))
    rows = records.select("kafka_partition", "msg_offset", "ts", "value", folder.alias("offsets"))
    store = OnceTable(spark, store_root, ["kafka_partition", "msg_offset"], "offsets")
    return runner.start(rows, checkpoint, trigger=trigger,
                        foreach_batch=lambda batch, _: store.append(batch))


def movie_message_dedup_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy MOVIE records to a clean table holding each broker record once."""
    root = scratch_dir(spark, "movie_records_clean")
    runner.run_to_completion(start_dedup(spark, _source(base_dir, "movie_messages"), f"{root}/table",
                                         f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table").drop("offsets")


def start_activity(spark: SparkSession, source: str, root: str, checkpoint: str,
                   trigger: str = runner.AVAILABLE_NOW, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None, options: dict[str, str] | None = None) -> tuple:
    """Keep the counts of :func:`movie_activity_hourly` under ``root``.

    Records are stored once, by hour; a batch counts anew only the hours that
    it touches, late ones included. Returns the query and the table of counts.
    """
    records = _movie_records(spark, source, fmt, options, max_files_per_trigger)
    rows = records.select("kafka_partition", "msg_offset", movie_object(F.col("value"))["id"].alias("movie_id"),
                          F.floor(F.unix_seconds("ts") / 3600).cast("string").alias("hour"))
    seen = OnceTable(spark, f"{root}/records", ["kafka_partition", "msg_offset"], "hour")
    counts = KeyedTable(spark, f"{root}/counts", ["window_start"])

    def count(batch: DataFrame, _: int) -> None:
        hours = seen.append(batch)
        if hours:
            per_movie = seen.read_parts(hours, batch.schema).groupBy("hour", "movie_id").agg(
                F.count(F.lit(1)).alias("n"))
            counts.upsert(per_movie.groupBy(F.timestamp_seconds(F.col("hour").cast("long") * 3600)
                                            .alias("window_start"))
                          .agg(F.sum("n").cast("bigint").alias("records"), F.count("movie_id").alias("movies")))

    return runner.start(rows, checkpoint, foreach_batch=count, trigger=trigger), counts


def movie_activity_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC hour: distinct MOVIE records and distinct movie ids named."""
    root = scratch_dir(spark, "movie_activity_hourly")
    query, counts = start_activity(spark, _source(base_dir, "movie_messages"), root, f"{root}/checkpoint")
    runner.run_to_completion(query)
    return counts.read("window_start timestamp, records bigint, movies bigint")


def start_distinct_movies(spark: SparkSession, source: str, root: str, checkpoint: str,
                          trigger: str = runner.AVAILABLE_NOW, fmt: str = "parquet",
                          max_files_per_trigger: int | None = None, options: dict[str, str] | None = None,
                          lg_config_k: int = 16) -> tuple:
    """Keep the estimates of :func:`approx_distinct_movies_hourly_stream` under ``root``.

    Every batch stores one HLL sketch for each hour it touches, however late its records
    are, and merges only these hours' sketches into new estimates. Merging a sketch twice
    changes nothing, so replayed records and batches don't count again. Returns the query
    and the table of estimates.
    """
    movies = _movie_records(spark, source, fmt, options, max_files_per_trigger).select(
        F.floor(F.unix_seconds("ts") / 3600).alias("hour"), movie_object(F.col("value"))["id"].alias("id"))
    estimates = KeyedTable(spark, f"{root}/estimates", ["window_start"])

    def merge(batch: DataFrame, _: int) -> None:
        sketches = (batch.filter("id is not null").groupBy("hour")
                    .agg(F.hll_sketch_agg("id", lg_config_k).alias("sketch"))).persist()
        try:
            hours = [r["hour"] for r in sketches.select("hour").collect()]
            if hours:
                sketches.write.mode("append").partitionBy("hour").parquet(f"{root}/sketches")
                stored = (spark.read.schema(sketches.schema).option("basePath", f"{root}/sketches")
                          .parquet(*[f"{root}/sketches/hour={h}" for h in hours]))
                estimates.upsert(stored.groupBy(F.timestamp_seconds(F.col("hour") * 3600).alias("window_start"))
                                 .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_movies")))
        finally:
            sketches.unpersist()

    return runner.start(movies, checkpoint, foreach_batch=merge, trigger=trigger), estimates


def approx_distinct_movies_hourly_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct movie ids per UTC hour of record time, late records included.

    An hour's sketch is exact while it names few films, and about 0.4% off otherwise.
    """
    root = scratch_dir(spark, "distinct_movies_hourly")
    query, estimates = start_distinct_movies(spark, _source(base_dir, "movie_messages"), root, f"{root}/checkpoint")
    runner.run_to_completion(query)
    return estimates.read("window_start timestamp, est_movies bigint")


# ---------------------------------------------------------------- newest state of each film

#: Fields of a MOVIE record that the live table keeps.
LIVE_FIELDS = ["original_title", "release_date", "popularity", "vote_count", "vote_average"]
#: What makes a record newer than another; a replayed record is equal in all three.
RECORD_ORDER = ("updated_at", "kafka_partition", "msg_offset")


def movie_states(records: DataFrame) -> DataFrame:
    """The film states that MOVIE records carry, each with its id and place in time."""
    parsed = with_computed(records, {"_m": movie_object(F.col("value"))}).filter("_m.id is not null")
    return parsed.select("_m.id", F.col("ts").alias("updated_at"), "kafka_partition", "msg_offset",
                         *[f"_m.{c}" for c in LIVE_FIELDS])


def start_live_table(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                     trigger: str = runner.AVAILABLE_NOW, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None, options: dict[str, str] | None = None,
                     preview: bool = False) -> tuple:
    """Keep the newest state of each film in a table at ``store_root``.

    Each batch is first reduced to one row per film, then stored. Whether a row is newer is
    decided by its record, not by its arrival, so batches may hold old records, repeat or
    come in any order. Returns the query and the table.
    """
    records = _movie_records(spark, source, fmt, options, max_files_per_trigger)
    films = KeyedTable(spark, store_root, ["id"], newest=RECORD_ORDER)

    def store(batch: DataFrame, batch_id: int) -> None:
        runner.upsert_each_batch(films, preview)(newest_rows(batch, ["id"], list(RECORD_ORDER)), batch_id)

    return runner.start(movie_states(records), checkpoint, foreach_batch=store, trigger=trigger), films


def live_movie_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest known state of every film named in MOVIE records, for pages that show current figures."""
    root = scratch_dir(spark, "live_movies")
    query, films = start_live_table(spark, _source(base_dir, "movie_messages"), f"{root}/table", f"{root}/checkpoint")
    runner.run_to_completion(query)
    return films.read("id bigint, updated_at timestamp, original_title string, release_date string, "
                      "popularity double, vote_count bigint, vote_average double").select(
        "id", "updated_at", *LIVE_FIELDS)


def start_film_history(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                       trigger: str = runner.AVAILABLE_NOW, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None, options: dict[str, str] | None = None,
                       preview: bool = False) -> tuple:
    """Keep every film state at ``store_root``, by the record that carried it.

    Returns the query and the table; :func:`film_history` turns it into versions. A late record
    may split an earlier version in two, so versions are only told apart when read.
    """
    records = _movie_records(spark, source, fmt, options, max_files_per_trigger)
    states = KeyedTable(spark, store_root, ["kafka_partition", "msg_offset"])
    return runner.start(movie_states(records), checkpoint, trigger=trigger,
                        foreach_batch=runner.upsert_each_batch(states, preview)), states


def film_history(states: KeyedTable) -> DataFrame:
    """(id, version, valid_from, valid_to and the live fields): all versions of each film."""
    kinds = ", ".join(f"{c} {MOVIE_MESSAGE_FIELDS[c][0]}" for c in LIVE_FIELDS)
    return state_history(states.read(f"id bigint, updated_at timestamp, kafka_partition int, msg_offset bigint, {kinds}"),
                         "id", list(RECORD_ORDER), LIVE_FIELDS)


def film_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state that films went through on the MOVIE topic, and when it was valid."""
    root = scratch_dir(spark, "film_history")
    query, states = start_film_history(spark, _source(base_dir, "movie_messages"), f"{root}/table", f"{root}/checkpoint")
    runner.run_to_completion(query)
    return film_history(states)


# ---------------------------------------------------------------- bursts of records

def start_record_sessions(spark: SparkSession, source: str, root: str, checkpoint: str, gap_seconds: int = 3600,
                          trigger: str = runner.AVAILABLE_NOW, fmt: str = "parquet",
                          max_files_per_trigger: int | None = None, options: dict[str, str] | None = None,
                          preview: bool = False):
    """Keep the sessions of :func:`movie_record_sessions` under ``root``; read them with :func:`stored_sessions`.

    Each batch adds the pieces that its new records form. They are published under the batch's
    number before the records are marked as seen: wherever a crash falls, the repeated batch
    neither loses nor repeats a record. ``preview`` prints the first pieces of each batch.
    """
    folder = F.concat_ws("-", "kafka_partition", F.floor(F.col("msg_offset") / OFFSETS_PER_FOLDER))
    records = _movie_records(spark, source, fmt, options, max_files_per_trigger).select(
        "kafka_partition", "msg_offset", "ts", movie_object(F.col("value"))["id"].alias("id"), folder.alias("offsets"))
    seen = OnceTable(spark, f"{root}/seen", ["kafka_partition", "msg_offset"], "offsets")
    append = runner.append_each_batch(BatchLog(spark, f"{root}/pieces", writer=checkpoint), preview)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.filter("id is not null").persist()
        try:
            append(record_pieces(seen.unseen(batch)[0], ["id"], gap_seconds), batch_id)
            seen.append(batch.select("kafka_partition", "msg_offset", "offsets"))
        finally:
            batch.unpersist()

    return runner.start(records, checkpoint, foreach_batch=store, trigger=trigger)


def stored_sessions(spark: SparkSession, root: str, gap_seconds: int = 3600) -> DataFrame:
    """The sessions stored under ``root``, as (id, session_start, session_end, records)."""
    pieces = BatchLog(spark, f"{root}/pieces").read(
        "id bigint, session_start timestamp, session_end timestamp, records bigint")
    return merged_sessions(pieces, ["id"], gap_seconds)


def movie_record_sessions(spark: SparkSession, base_dir: str, gap_seconds: int = 3600) -> DataFrame:
    """The MOVIE records about each film in bursts, for spotting when a film is in the news.

    A record less than ``gap_seconds`` after the one before it belongs to the same burst.
    """
    root = scratch_dir(spark, "record_sessions")
    runner.run_to_completion(start_record_sessions(spark, _source(base_dir, "movie_messages"), root,
                                                   f"{root}/checkpoint", gap_seconds))
    return stored_sessions(spark, root, gap_seconds)


# ---------------------------------------------------------------- scoring

def movie_features(records: DataFrame, lookup) -> DataFrame:
    """Feature rows of MOVIE records (garbled or missing titles dropped)."""
    events = parse_movie_messages(records, lookup)
    return filter_garbled_titles(events.select(
        "original_title", "primary_genre", "popularity", "vote_count", "vote_average",
        "release_year"))


#: The scored rows that the prediction streams store.
SCORED = ("original_title string, primary_genre string, popularity double, vote_count bigint, "
          "vote_average double, release_year int, revenue double")


def start_revenue_prediction(spark: SparkSession, source: str, lookup, model: PipelineModel,
                             sink_path: str, checkpoint: str,
                             trigger: str = runner.AVAILABLE_NOW, fmt: str = "parquet",
                             options: dict[str, str] | None = None, preview: bool = False,
                             max_files_per_trigger: int | None = None):
    """Score each arriving movie and append the rows to the :class:`BatchLog` at ``sink_path``.

    A restart neither skips nor repeats a batch. ``preview`` prints the first rows of each.
    """
    records = _movie_records(spark, source, fmt, options, max_files_per_trigger)
    scored = score_revenue(movie_features(records, lookup), model)
    log = BatchLog(spark, sink_path, writer=checkpoint)
    return runner.start(scored, checkpoint, foreach_batch=runner.append_each_batch(log, preview), trigger=trigger)


def start_refit_each_batch(spark: SparkSession, source: str, lookup, definition,
                           out_root: str, checkpoint: str,
                           trigger: str = runner.AVAILABLE_NOW, fmt: str = "parquet",
                           fallback: PipelineModel | None = None, options: dict[str, str] | None = None,
                           preview: bool = False):
    """Refit ``definition`` (a ``Pipeline``) on every non-empty micro-batch
    before scoring it; each batch's rows are appended to a :class:`BatchLog`.

    A batch in which a feature is missing on every row has no median to fill it
    with; it is scored with ``fallback`` when given. Any other error stops the
    stream.
    """
    records = _movie_records(spark, source, fmt, options)
    events = parse_movie_messages(records, lookup).select(
        "original_title", "primary_genre", "popularity", "vote_count", "vote_average",
        "release_year")
    append = runner.append_each_batch(BatchLog(spark, out_root, writer=checkpoint), preview)
    numbers = ["popularity", "vote_count", "vote_average", "release_year"]

    def score(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = batch.persist()
        try:
            known = batch.agg(*[F.count(c) for c in numbers]).first()
            model = definition.fit(batch) if fallback is None or all(known) else fallback
            append(score_revenue(filter_garbled_titles(batch), model), batch_id)
        finally:
            batch.unpersist()

    return runner.start(events, checkpoint, foreach_batch=score, trigger=trigger)


# ---------------------------------------------------------------- expected results as SQL
# DuckDB statements over the landed tables (as views named after them) that
# state the final tables of the streaming jobs above; the tests compare them.

def _running_counts_sql(topic: str) -> str:
    return f"""
WITH {TAG_ELEMENTS_CTE}
SELECT CAST(json_extract_string(e, '$.id') AS INTEGER) AS _id,
       json_extract_string(e, '$.name') AS name, count(*) AS count
FROM checked WHERE usable AND topic = '{topic}' GROUP BY 1, 2
"""


TRENDING_GENRES_SQL = _running_counts_sql("GENRES")
TRENDING_KEYWORDS_SQL = _running_counts_sql("KEYWORDS")

TRENDING_GENRES_HOURLY_SQL = f"""
WITH {TAG_ELEMENTS_CTE}
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS window_start,
       CAST(json_extract_string(e, '$.id') AS INTEGER) AS id,
       json_extract_string(e, '$.name') AS name, count(*) AS count
FROM checked WHERE usable AND topic = 'GENRES' GROUP BY 1, 2, 3
"""

MOVIE_MESSAGE_DEDUP_SQL = """
SELECT DISTINCT kafka_partition, msg_offset, ts, value FROM movie_messages
"""

MOVIE_ACTIVITY_HOURLY_SQL = """
WITH recs AS (SELECT DISTINCT kafka_partition, msg_offset, ts, value FROM movie_messages),
  ids AS (
    SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS window_start,
           CASE WHEN json_valid(value) THEN
             CASE WHEN json_type(value) = 'OBJECT'
                       AND json_type(value, '$.id') IN ('BIGINT', 'UBIGINT')
                  THEN CAST(json_extract(value, '$.id') AS BIGINT) END END AS movie_id
    FROM recs)
SELECT window_start, count(*) AS records, count(DISTINCT movie_id) AS movies
FROM ids GROUP BY window_start
"""
