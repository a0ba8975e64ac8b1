"""Read result folders (``results/<run>/<kind>/part-r-NNNNN``) back as rows.

Lines are ``name<TAB>value``; the per-year side output under
``dist_by_genre/by_year/`` holds ``genre,year<TAB>count``. Markers such as
``_SUCCESS`` and empty part files carry no tab and add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: results/<run>/<kind>/<part file directly in the kind folder>
PART_FILE = r"(?:^|/)results/([^/]+)/([^/]+)/(part-r-[^/]*)$"
#: The same for folders written by Spark (part-00000-<id>.txt files).
SPARK_PART_FILE = r"(?:^|/)results/([^/]+)/([^/]+)/(part-[^/]*)$"
#: results/<run>/dist_by_genre/by_year/<file>
BY_YEAR_FILE = r"(?:^|/)results/([^/]+)/dist_by_genre/by_year/([^/]+)$"


def _value_text(line: F.Column) -> F.Column:
    """Everything after the first tab."""
    return F.substring(line, F.instr(line, "\t") + 1, F.length(line))


def result_rows(lines: DataFrame, part_file: str = PART_FILE) -> DataFrame:
    """(line_no, run, kind, name, value) from part files of kind folders."""
    usable = lines.filter(F.col("path").rlike(part_file) & F.col("line").contains("\t"))
    return usable.select(
        "line_no",
        F.regexp_extract("path", part_file, 1).alias("run"),
        F.regexp_extract("path", part_file, 2).alias("kind"),
        F.substring_index("line", "\t", 1).alias("name"),
        _value_text(F.col("line")).try_cast("double").alias("value"))


def by_year_rows(lines: DataFrame) -> DataFrame:
    """(kind, name, year, value, run) from ``dist_by_genre/by_year`` files."""
    usable = lines.filter(F.col("path").rlike(BY_YEAR_FILE) & F.col("line").contains("\t")
                          & ~F.col("path").endswith("_SUCCESS"))
    key = F.substring_index("line", "\t", 1)
    return usable.select(
        F.lit("dist_by_genre_by_year").alias("kind"),
        F.regexp_extract(key, r"^(.*),([^,]*)$", 1).alias("name"),
        F.regexp_extract(key, r"^(.*),([^,]*)$", 2).try_cast("int").alias("year"),
        _value_text(F.col("line")).try_cast("double").alias("value"),
        F.regexp_extract("path", BY_YEAR_FILE, 1).alias("run"))


def genre_year_counts(lines: DataFrame) -> DataFrame:
    """(run, genre, year, count) from ``dist_by_genre/by_year`` files; lines of another form are left out."""
    line = r"^(.*),([+-]?[0-9]+)\t([+-]?[0-9]+)$"
    return (lines.filter(F.col("path").rlike(BY_YEAR_FILE) & F.col("line").rlike(line))
            .select(F.regexp_extract("path", BY_YEAR_FILE, 1).alias("run"),
                    F.trim(F.regexp_extract("line", line, 1)).alias("genre"),
                    F.regexp_extract("line", line, 2).try_cast("int").alias("year"),
                    F.regexp_extract("line", line, 3).try_cast("bigint").alias("count")))


def genre_run_audit(lines: DataFrame) -> DataFrame:
    """(run, name, total, by_year_total, matches, complete) of all ``dist_by_genre`` folders.

    A total without per-year counts, or the reverse, doesn't match. A run is complete if
    its folder has the marker that is written last.
    """
    folder = r"(?:^|/)results/([^/]+)/dist_by_genre/"
    line = r"^([^\t]*)\t([+-]?[0-9]+)$"
    totals = (lines.filter(F.col("path").rlike(folder + r"part-r-[^/]*$") & F.col("line").rlike(line))
              .select(F.regexp_extract("path", folder, 1).alias("run"),
                      F.trim(F.regexp_extract("line", line, 1)).alias("name"),
                      F.regexp_extract("line", line, 2).try_cast("bigint").alias("total"),
                      F.lit(None).cast("bigint").alias("by_year")))
    years = genre_year_counts(lines).select("run", F.col("genre").alias("name"), F.lit(None).cast("bigint").alias("total"),
                                            F.col("count").alias("by_year"))
    finished = (lines.filter(F.col("path").rlike(folder + "_SUCCESS$"))
                .select(F.regexp_extract("path", folder, 1).alias("run"), F.lit(True).alias("_done")).distinct())
    return (totals.unionByName(years).groupBy("run", "name")
            .agg(F.sum("total").alias("total"), F.sum("by_year").alias("by_year_total"))
            .join(finished, "run", "left")
            .select("run", "name", "total", "by_year_total",
                    F.coalesce(F.col("total") == F.col("by_year_total"), F.lit(False)).alias("matches"),
                    F.coalesce("_done", F.lit(False)).alias("complete")))


def read_result_lines(spark: SparkSession, results_root: str) -> DataFrame:
    """Text lines of every file below a ``results`` folder, as (line_no, path, line).

    ``line_no`` is null: files on disk carry no global line numbering.
    """
    return (spark.read.option("recursiveFileLookup", "true").text(results_root)
            .select(F.lit(None).cast("long").alias("line_no"),
                    F.input_file_name().alias("path"), F.col("value").alias("line")))


def read_result_folders(spark: SparkSession, results_root: str) -> DataFrame:
    """Result folders written by Spark, read back as (run, kind, name, value)."""
    return result_rows(read_result_lines(spark, results_root), SPARK_PART_FILE).drop("line_no")
