"""Broker topic sources: MOVIE objects and GENRES/KEYWORDS tag arrays.

Records are ``(topic, kafka_partition, msg_offset, ts, value)``, whether read
from Kafka (``read_topic_stream(..., fmt="kafka")``) or from records landed as
Parquet (the default, usable offline and in tests). Values are parsed with a
declared schema and strict JSON; nothing here can raise on a bad record, and
records that cannot be used go to a quarantine output instead of vanishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetric.functions.genres import primary_with_map
from cinemetric.functions.pylists import with_computed
from cinemetric.functions.values import strict_year

RECORD_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

#: Strict JSON: single quotes and other leniencies are parse errors.
STRICT_JSON = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}



def read_topic_stream(spark: SparkSession, source: str, topics: list[str] | None = None,
                      fmt: str = "parquet", options: dict[str, str] | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of broker records.

    ``fmt="kafka"``: ``source`` is the bootstrap servers, ``topics`` are
    subscribed from the latest offsets (the connector jar must be on the
    classpath). Otherwise ``source`` is a folder of landed records in ``fmt``.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source)
                  .option("subscribe", ",".join(topics or []))
                  .option("startingOffsets", "latest"))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(
            F.col("offset").alias("msg_offset"), F.col("partition").alias("kafka_partition"),
            "topic", F.col("timestamp").alias("ts"), F.col("value").cast("string").alias("value"))
    reader = spark.readStream.schema(RECORD_SCHEMA).format(fmt)
    if not _is_directory(spark, source):
        # A single landed file: stream its folder, filtered to that file name.
        source, name = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    stream = reader.load(source)
    if topics:
        stream = stream.filter(F.col("topic").isin(topics))
    return stream


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


# ---------------------------------------------------------------- MOVIE

#: Fields of a MOVIE message that jobs read, with the JSON types each accepts.
#: A value of another type is null: ``"vote_count": "12"`` doesn't become 12,
#: while ``"popularity": 7`` is a valid double.
_WHOLE, _NUMBER = r"^BIGINT$", r"^(BIGINT|DOUBLE|FLOAT|DECIMAL\(.*)$"
MOVIE_MESSAGE_FIELDS = {
    "id": ("bigint", _WHOLE), "original_title": ("string", "^STRING$"),
    "genre_ids": ("array<int>", "^ARRAY<(BIGINT|VOID)>$"), "release_date": ("string", "^STRING$"),
    "popularity": ("double", _NUMBER), "vote_count": ("bigint", _WHOLE),
    "vote_average": ("double", _NUMBER)}


def json_value(text: Column) -> Column:
    """The JSON value that makes up the whole text, as a variant; else null.

    Of a key that an object repeats, the last value counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<variant>", STRICT_JSON)
    return F.when(F.size(wrapped) == 1, wrapped[0])


def _field(value: Column, name: str, kind: str, json_types: str) -> Column:
    """A field of a JSON object if it has one of the JSON types, else null."""
    found = F.try_variant_get(value, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(found).rlike(json_types), F.try_variant_get(value, f"$.{name}", kind))


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def movie_object(value: Column) -> Column:
    """The MOVIE object with typed fields, or null when value is not a JSON object."""
    return _once(json_value(value), lambda v: F.when(
        F.schema_of_variant(v).startswith("OBJECT"),
        F.struct(*[_field(v, name, *types).alias(name) for name, types in MOVIE_MESSAGE_FIELDS.items()])))


def movie_numbers(records: DataFrame, names: list[str]) -> DataFrame:
    """Fields of MOVIE objects as doubles, null unless they are JSON numbers, and ``release_year``."""
    values = _once(json_value(F.col("value")), lambda v: F.when(F.schema_of_variant(v).startswith("OBJECT"), F.struct(
        *[_field(v, name, "double", _NUMBER).alias(name) for name in names],
        _field(v, "release_date", "string", "^STRING$").alias("release_date"))))
    return (with_computed(records, {"_m": values}).filter("_m is not null")
            .select(*[f"_m.{name}" for name in names], strict_year(F.col("_m.release_date")).alias("release_year")))


def parse_movie_messages(records: DataFrame, genre_lookup: Column) -> DataFrame:
    """Typed movie events from MOVIE records whose value is a JSON object.

    Columns: kafka_partition, msg_offset, id, original_title, genre_ids,
    release_date, release_year, primary_genre, popularity, vote_count,
    vote_average. A field that is missing, null or of another JSON type is null.
    """
    parsed = with_computed(records, {"_m": movie_object(F.col("value"))})
    return (parsed.filter(F.col("_m").isNotNull())
            .select("kafka_partition", "msg_offset",
                    F.col("_m.id").alias("id"),
                    F.col("_m.original_title").alias("original_title"),
                    F.col("_m.genre_ids").alias("genre_ids"),
                    F.col("_m.release_date").alias("release_date"),
                    strict_year(F.col("_m.release_date")).alias("release_year"),
                    primary_with_map(F.col("_m.genre_ids"), genre_lookup).alias("primary_genre"),
                    F.col("_m.popularity").alias("popularity"),
                    F.col("_m.vote_count").alias("vote_count"),
                    F.col("_m.vote_average").alias("vote_average")))


def movie_quarantine(records: DataFrame) -> DataFrame:
    """MOVIE records that are not JSON objects or lack a whole-number id."""
    m = movie_object(F.col("value"))
    return (records.filter(m.isNull() | m["id"].isNull())
            .select("kafka_partition", "msg_offset", "ts", "value"))


# ---------------------------------------------------------------- GENRES / KEYWORDS

def tag_elements(value: Column) -> Column:
    """Elements of a JSON tag array as ``struct<id:int, name:string>``.

    Null when the value is not a JSON array. An element that is not an object,
    or lacks an integer id (a number or a string of digits) or a string name,
    becomes null; the others are not affected.
    """
    def element(e: Column) -> Column:
        number = F.coalesce(_field(e, "id", "bigint", _WHOLE), F.when(
            _field(e, "id", "string", "^STRING$").rlike("^[0-9]+$"),
            F.try_variant_get(e, "$.id", "string").try_cast("bigint"))).try_cast("int")
        name = _field(e, "name", "string", "^STRING$")
        return F.when(number.isNotNull() & name.isNotNull(),
                      F.struct(number.alias("id"), name.alias("name")))

    return _once(json_value(value), lambda v: F.when(
        F.schema_of_variant(v).startswith("ARRAY"),
        F.transform(F.try_variant_get(v, "$", "array<variant>"), element)))


def explode_tags(records: DataFrame) -> DataFrame:
    """(topic, kafka_partition, msg_offset, ts, id, name): one row per usable element."""
    elements = tag_elements(F.col("value"))
    return (records.select("topic", "kafka_partition", "msg_offset", "ts",
                           F.explode(elements).alias("e"))
            .filter(F.col("e").isNotNull())
            .select("topic", "kafka_partition", "msg_offset", "ts",
                    F.col("e.id").alias("id"), F.col("e.name").alias("name")))


def tag_quarantine(records: DataFrame) -> DataFrame:
    """Tag records that are not arrays or hold an unusable element."""
    parsed = tag_elements(F.col("value"))
    bad = parsed.isNull() | F.exists(parsed, lambda e: e.isNull())
    return records.filter(bad).select("topic", "kafka_partition", "msg_offset", "value")
