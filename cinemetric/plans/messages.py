"""Batch jobs over landed broker records and earlier result folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.operators import catalogue as ops
from cinemetric.plans.catalogue import GENRES, catalogue_records
from cinemetric.operators.keywords import keyword_count
from cinemetric.operators.shares import compare_shares
from cinemetric.plans.store import KeyedTable
from cinemetric.session import scratch_dir, table
from cinemetric.sources.catalogue import keyword_lists, spread_lines
from cinemetric.sources.messages import explode_tags, movie_quarantine, tag_quarantine
from cinemetric.sources.results import by_year_rows, genre_run_audit, result_rows

#: Offsets per block of the parallel running maximum in the lateness profile.
LATENESS_BLOCK = 1 << 20


def tag_message_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per usable element of GENRES and KEYWORDS records."""
    return (explode_tags(table(spark, base_dir, "tag_messages"))
            .select("topic", "kafka_partition", "msg_offset", "id", "name"))


def tag_message_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag records that are not arrays or hold an unusable element."""
    return tag_quarantine(table(spark, base_dir, "tag_messages"))


def movie_message_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """MOVIE records that are not objects or lack a whole-number id."""
    return movie_quarantine(table(spark, base_dir, "movie_messages"))


def trending_genre_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each genre's share of streamed GENRES tags against its share of the
    catalogue genre totals."""
    stream = (explode_tags(table(spark, base_dir, "tag_messages")
                           .filter(F.col("topic") == "GENRES"))
              .select("name", F.lit(1).cast("long").alias("count")))
    catalogue = ops.genre_distribution(ops.genre_year_distribution(
        catalogue_records(spark, base_dir, GENRES)))
    return compare_shares(stream, catalogue, "stream", "catalogue")


def keyword_trend_vs_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each keyword's share of streamed KEYWORDS tags against its share of the
    keyword occurrences in the keyword files (names exact, ids ignored)."""
    stream = (explode_tags(table(spark, base_dir, "tag_messages")
                           .filter(F.col("topic") == "KEYWORDS"))
              .select("name", F.lit(1).cast("long").alias("count")))
    files = keyword_count(keyword_lists(spread_lines(table(spark, base_dir, "keyword_lines"))))
    return compare_shares(stream, files, "stream", "catalogue")


def lateness_profile(records: DataFrame, late_after_seconds: float = 60.0,
                     block: int = LATENESS_BLOCK) -> DataFrame:
    """(topic, records, late, max_late_seconds) per topic.

    A record's lateness is the newest ts among lower offsets of its partition
    minus its own ts. The running maximum is a two-level parallel scan: each
    block of ``block`` offsets is scanned in its own task, and the maxima of
    earlier blocks come from a small per-block table, so one busy partition is
    never processed by a single task.
    """
    recs = (records.select("topic", "kafka_partition", "msg_offset", "ts")
            .dropDuplicates(["topic", "kafka_partition", "msg_offset"])
            .withColumn("block", F.floor(F.col("msg_offset") / block)))
    part = ["topic", "kafka_partition"]
    block_max = recs.groupBy(*part, "block").agg(F.max("ts").alias("bmax"))
    earlier = Window.partitionBy(*part).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prior = block_max.select(*part, "block", F.max("bmax").over(earlier).alias("prior_max"))
    inside = (Window.partitionBy(*part, "block").orderBy("msg_offset")
              .rowsBetween(Window.unboundedPreceding, -1))
    scanned = recs.withColumn("inner_max", F.max("ts").over(inside))
    ref = F.greatest("inner_max", "prior_max")
    lateness = (F.unix_micros(ref) - F.unix_micros(F.col("ts"))) / 1e6
    with_late = (scanned.join(prior, [*part, "block"], "left")
                 .withColumn("late_s", F.when(lateness > 0, lateness).otherwise(F.lit(0.0))))
    return (with_late.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("late_s") > late_after_seconds, 1)).alias("late"),
                 F.coalesce(F.max("late_s"), F.lit(0.0)).alias("max_late_seconds")))


def late_record_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: distinct records, records over a minute late, largest lateness."""
    cols = ["topic", "kafka_partition", "msg_offset", "ts"]
    records = (table(spark, base_dir, "movie_messages").select(*cols)
               .unionByName(table(spark, base_dir, "tag_messages").select(*cols)))
    return lateness_profile(records)


# ---------------------------------------------------------------- result folders

def result_folder_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Result-folder lines read back as (line_no, run, kind, name, value)."""
    return result_rows(table(spark, base_dir, "result_files"))


def result_run_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genre result folder and name: do the per-year counts add up to the total, and did the run finish?"""
    return genre_run_audit(table(spark, base_dir, "result_files"))


def latest_results(lines: DataFrame) -> DataFrame:
    """(kind, name, year, value, run): the newest run's row for every key.

    Replaying runs in ascending order and replacing rows by key leaves, for
    each key, the row of the last run that held it; ``max_by`` computes that
    state in one aggregation instead of one pass per run.
    """
    plain = result_rows(lines).select("kind", "name", F.lit(None).cast("int").alias("year"),
                                      "value", "run")
    rows = plain.unionByName(by_year_rows(lines))
    last = F.max_by(F.struct("value", "run"), F.col("run"))
    return (rows.groupBy("kind", "name", "year").agg(last.alias("_l"))
            .select("kind", "name", "year", "_l.value", "_l.run"))


def publish_result_folders(spark: SparkSession, base_dir: str,
                           store_root: str | None = None) -> DataFrame:
    """Replay all result folders into one stored table per kind, by key."""
    store_root = store_root or scratch_dir(spark, "published_results")
    final = latest_results(table(spark, base_dir, "result_files")).persist()
    def keys(kind: str) -> list[str]:
        return ["name", "year"] if kind.endswith("_by_year") else ["name"]

    try:
        kinds = sorted(r.kind for r in final.select("kind").distinct().collect())
        for kind in kinds:
            KeyedTable(spark, f"{store_root}/{kind}", keys(kind)).upsert(
                final.filter(F.col("kind") == kind))
    finally:
        final.unpersist()
    stored = [KeyedTable(spark, f"{store_root}/{k}", keys(k)).read() for k in kinds]
    out = None
    for df in stored:
        out = df if out is None else out.unionByName(df)
    return out if out is not None else spark.createDataFrame(
        [], "kind string, name string, year int, value double, run string")


# ---------------------------------------------------------------- expected results as SQL
# DuckDB statements over the landed tables (as views named after them) that
# state what two of the jobs above return; the tests compare them.

LATE_RECORD_PROFILE_SQL = """
WITH recs AS (
  SELECT DISTINCT topic, kafka_partition, msg_offset, ts FROM (
    SELECT topic, kafka_partition, msg_offset, ts FROM movie_messages
    UNION ALL
    SELECT topic, kafka_partition, msg_offset, ts FROM tag_messages)),
lateness AS (
  SELECT topic,
         greatest((epoch_us(max(ts) OVER (
                     PARTITION BY topic, kafka_partition ORDER BY msg_offset
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
                   - epoch_us(ts)) / 1e6, 0.0) AS late_s
  FROM recs)
SELECT topic, count(*) AS records,
       count(*) FILTER (WHERE late_s > 60) AS late,
       coalesce(max(late_s), 0.0) AS max_late_seconds
FROM lateness GROUP BY topic
"""

RESULT_FOLDER_SCAN_SQL = """
SELECT line_no,
       regexp_extract(path, '(^|/)results/([^/]+)/([^/]+)/(part-r-[^/]*)$', 2) AS run,
       regexp_extract(path, '(^|/)results/([^/]+)/([^/]+)/(part-r-[^/]*)$', 3) AS kind,
       split_part(line, chr(9), 1) AS name,
       TRY_CAST(substr(line, strpos(line, chr(9)) + 1) AS DOUBLE) AS value
FROM result_files
WHERE regexp_matches(path, '(^|/)results/([^/]+)/([^/]+)/(part-r-[^/]*)$')
  AND strpos(line, chr(9)) > 0
"""

# A tag element is usable when it is an object with a string name and an
# integer id (a JSON integer, or a string of digits), within the int range.
_USABLE_ELEMENT = """(json_type(e) = 'OBJECT'
               AND json_type(e, '$.name') = 'VARCHAR'
               AND TRY_CAST(json_extract_string(e, '$.id') AS INTEGER) IS NOT NULL
               AND (json_type(e, '$.id') IN ('BIGINT', 'UBIGINT')
                    OR (json_type(e, '$.id') = 'VARCHAR'
                        AND regexp_matches(json_extract_string(e, '$.id'), '^[0-9]+$'))))"""

TAG_ELEMENTS_CTE = f"""
  records AS (
    SELECT row_number() OVER () AS rid, * FROM tag_messages),
  arrays AS (
    SELECT * FROM records
    WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'ARRAY' ELSE false END),
  elements AS (
    SELECT *, unnest(json_extract(value, '$[*]')) AS e FROM arrays),
  checked AS (
    SELECT *, {_USABLE_ELEMENT} AS usable FROM elements)
"""

TAG_MESSAGE_EXPLODE_SQL = f"""
WITH {TAG_ELEMENTS_CTE}
SELECT topic, kafka_partition, msg_offset,
       CAST(json_extract_string(e, '$.id') AS INTEGER) AS id,
       json_extract_string(e, '$.name') AS name
FROM checked WHERE usable
"""

TAG_MESSAGE_QUARANTINE_SQL = f"""
WITH {TAG_ELEMENTS_CTE}
SELECT topic, kafka_partition, msg_offset, value FROM records
WHERE rid NOT IN (SELECT rid FROM arrays)
   OR rid IN (SELECT rid FROM checked WHERE NOT usable)
"""


MOVIE_MESSAGE_QUARANTINE_SQL = """
SELECT kafka_partition, msg_offset, ts, value FROM movie_messages
WHERE NOT coalesce(CASE WHEN json_valid(value)
                        THEN json_type(value) = 'OBJECT'
                             AND json_type(value, '$.id') IN ('BIGINT', 'UBIGINT') END, false)
"""
