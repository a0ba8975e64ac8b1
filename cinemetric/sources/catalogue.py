"""Catalogue and keyword CSV sources.

Catalogue files are headerless 24-field CSV (RFC 4180 quoting, ``""`` inside a
quoted field is one quote). They arrive either as files or landed line by line
in a table ``(line_no, source_file, line)``. Both paths declare the full schema,
read every field as text, and convert afterwards, so a dirty field nulls only
itself and no line disappears silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetric.functions.pylists import (
    element_names, parse_list_text, valid_list, with_computed, with_object_list)
from cinemetric.functions.values import decimal_number, whole_number

#: The 24 positional fields of a catalogue line, in file order.
MOVIE_COLUMNS = (
    "adult", "belongs_to_collection", "budget", "genres", "homepage", "id",
    "imdb_id", "original_language", "original_title", "overview", "popularity",
    "poster_path", "production_companies", "production_countries", "release_date",
    "revenue", "runtime", "spoken_languages", "status", "tagline", "title", "video",
    "vote_average", "vote_count",
)
MOVIE_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in MOVIE_COLUMNS])

KEYWORD_COLUMNS = ("movie_id", "keywords")
KEYWORD_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in KEYWORD_COLUMNS])

#: Reader options: double quote escapes itself, empty fields are null, and a
#: malformed line keeps what it has instead of failing or being dropped.
CSV_OPTIONS = {"escape": '"', "quote": '"', "mode": "PERMISSIVE", "nullValue": ""}

GENRE_ELEMENT = "id string, name string"
COUNTRY_ELEMENT = "iso_3166_1 string, name string"


def spread_lines(lines: DataFrame) -> DataFrame:
    """Spread a line table over all cores when it arrives in fewer partitions.

    Parsing a line (CSV split, list parsing) costs far more than moving it, so
    a small input held in one unsplittable file is shuffled round-robin before
    parsing. A large input already has more partitions than cores and is left
    alone, so the scan stays a narrow, shuffle-free stage.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def csv_field_count(line: Column) -> Column:
    """Number of CSV fields on a line: commas outside quotes plus one, 0 if blank."""
    # Unrolled, possessive form: no backtracking stack on long quoted fields.
    unquoted = F.regexp_replace(line, r'"[^"]*+(?:""[^"]*+)*+("|$)', "")
    commas = F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", ""))
    return F.when(F.trim(line) == "", F.lit(0)).otherwise(commas + 1).cast("int")


def _split(lines: DataFrame, schema: T.StructType, line_col: str) -> DataFrame:
    rec = F.from_csv(F.col(line_col), schema.simpleString(), CSV_OPTIONS)
    line = F.col(line_col)
    parsed = with_computed(lines, {"fields": csv_field_count(line),
                                   "_rec": F.when(F.trim(line) != "", rec)})
    return parsed.select(*lines.columns, "fields",
                         *[F.col("_rec")[c].alias(c) for c in schema.fieldNames()])


def split_movie_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``fields`` and the 24 catalogue fields (as text) to a line table."""
    return _split(lines, MOVIE_CSV_SCHEMA, line_col)


def split_keyword_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``fields``, ``movie_id`` and ``keywords`` (as text) to a line table."""
    return _split(lines, KEYWORD_CSV_SCHEMA, line_col)


def read_movie_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read catalogue CSV files directly, all fields as text."""
    return spark.read.schema(MOVIE_CSV_SCHEMA).options(**CSV_OPTIONS).csv(path)


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of CSV files, sub-folders included, as a table like the landed lines.

    ``line_no`` is unique, but not consecutive.
    """
    return spark.read.text(path, recursiveFileLookup=True).select(
        F.monotonically_increasing_id().alias("line_no"), F.input_file_name().alias("source_file"),
        F.col("value").alias("line"))


def is_header() -> Column:
    """A header line names its fields; field 5 then reads ``id``."""
    return F.coalesce(F.col("id") == "id", F.lit(False))


#: List fields that :func:`movie_records` can parse, by output column.
LIST_FIELDS = {"genre_names": "genres", "company_names": "production_companies"}
ALL_LISTS = tuple(LIST_FIELDS)


def movie_records(lines: DataFrame, line_col: str = "line",
                  lists: tuple[str, ...] = ALL_LISTS) -> DataFrame:
    """Typed catalogue records: one per non-blank, non-header line.

    Adds ``movie_id`` (whole-number field 5), ``rating`` (decimal field 22) and,
    for each name in ``lists``, ``genre_names`` / ``company_names``: element
    names of that list field, null when the list is invalid. Lists not asked
    for are null columns, so a job parses only the lists it reads. Every raw
    text field stays available.
    """
    split = split_movie_lines(lines, line_col)
    data = split.filter((F.col("fields") > 0) & ~is_header())
    wanted = [out for out in LIST_FIELDS if out in lists]
    if wanted:
        data = with_computed(data, {f"_{out}": parse_list_text(F.col(LIST_FIELDS[out]),
                                                              GENRE_ELEMENT)
                                    for out in wanted})
    names = {out: (element_names(valid_list(F.col(f"_{out}"))) if out in wanted
                   else F.lit(None).cast("array<string>")) for out in LIST_FIELDS}
    return data.select(*split.columns, *[c.alias(out) for out, c in names.items()],
                       whole_number(F.col("id")).alias("movie_id"),
                       decimal_number(F.col("vote_average")).alias("rating"))


def movie_catalogue(lines: DataFrame) -> DataFrame:
    """The typed catalogue scan with its published column names."""
    return movie_records(lines).select(
        "line_no",
        F.col("movie_id").alias("id"),
        "original_title",
        "release_date",
        F.col("rating").alias("vote_average"),
        F.col("genre_names").alias("genres"),
        F.col("company_names").alias("companies"),
    )


def keyword_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every keyword line with its parse: ``movie_id`` (long), ``kw`` (parsed list)
    and ``reason`` (null for a valid line, otherwise why it is invalid)."""
    split = with_object_list(split_keyword_lines(lines, line_col), "keywords", "_kw",
                             GENRE_ELEMENT)
    kw = F.col("_kw")
    mid = whole_number(F.col("movie_id"))
    text = F.col("keywords")
    reason = (F.when(F.col("fields") == 0, "blank line")
              .when(F.col("movie_id") == "id", "header line")
              .when(F.col("fields") < 2, "fewer than two fields")
              .when(mid.isNull(), "movie id is not a whole number")
              .when(text.isNull(), "keyword list is missing")
              .when(F.trim(text).startswith("{"), "a single object instead of a list")
              .when(~text.startswith("["), "keyword field is not a list")
              .when(kw.isNull() & F.rtrim(text).endswith("]")
                    & text.rlike(r"^\[\s*\{"), "list element without a name or unparseable")
              .when(kw.isNull(), "list is cut off or not parseable"))
    return (split.withColumn("reason", reason)
            .withColumn("kw", F.when(mid.isNotNull(), kw))
            .withColumn("movie_id", mid)
            .drop("_kw"))


def keyword_lists(lines: DataFrame) -> DataFrame:
    """Valid keyword lines as ``line_no, movie_id, ids, names``."""
    recs = keyword_records(lines).filter(F.col("reason").isNull())
    return recs.select(
        "line_no", "movie_id",
        F.transform("kw", lambda e: whole_number(e["id"], "int")).alias("ids"),
        element_names(F.col("kw")).alias("names"),
    )


def keyword_quarantine(lines: DataFrame) -> DataFrame:
    """Invalid keyword lines with the reason they were rejected."""
    return (keyword_records(lines).filter(F.col("reason").isNotNull())
            .select("line_no", "source_file", "line", "reason"))


def assert_no_invalid_keywords(lines: DataFrame) -> None:
    """Strict mode: stop with an error when any keyword line is invalid."""
    bad = keyword_quarantine(lines).select("line_no", "reason").limit(5).collect()
    if bad:
        sample = ", ".join(f"line {r.line_no}: {r.reason}" for r in bad)
        raise ValueError(f"invalid keyword lines (strict mode): {sample}")
