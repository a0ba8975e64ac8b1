"""Aggregations over typed catalogue records (see ``sources.catalogue.movie_records``).

Every aggregate is a plain ``groupBy`` so Spark runs a partial aggregation in the
scan stage and shuffles one row per key and partition. Per-record lists are
exploded inside the scan stage; lists are short (a film's genres or studios), so
pairs formed *within one record* stay bounded by the square of that length and
never by the size of a group.

Means of ratings are computed from exact decimal sums and converted to double
once, so results do not depend on partitioning or summation order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.pylists import parse_object, with_object_list
from cinemetric.functions.values import (
    DECIMAL_NUMBER, decimal_number, lenient_year, whole_number)
from cinemetric.sources.catalogue import COUNTRY_ELEMENT, GENRE_ELEMENT

RATING_DECIMAL = "decimal(28,10)"
DEFAULT_MIN_COUNT = 5


def exact_mean(values: Column) -> Column:
    """Mean of decimal text values computed exactly, returned as double."""
    return F.avg(values.try_cast(RATING_DECIMAL)).cast("double")


def trimmed_distinct(names: Column) -> Column:
    """Distinct names with outer spaces removed, first occurrence order."""
    return F.array_distinct(F.transform(names, lambda n: F.trim(n)))


def rating_records(records: DataFrame, list_col: str) -> DataFrame:
    """Records usable by the rating jobs: at least 23 fields, a decimal
    ``vote_average`` and a valid list in ``list_col``."""
    return records.filter((F.col("fields") >= 23)
                          & F.col("vote_average").rlike(DECIMAL_NUMBER)
                          & F.col(list_col).isNotNull())


# ---------------------------------------------------------------- distributions

def genre_year_distribution(records: DataFrame) -> DataFrame:
    """(genre, year, count): genre occurrences per lenient release year.

    Names are kept exactly as written; a date that does not parse counts under
    year -1. Each element of a valid genre list counts once per record.
    """
    return (records.filter(F.col("genre_names").isNotNull())
            .select(F.explode("genre_names").alias("genre"),
                    lenient_year(F.col("release_date")).alias("year"))
            .groupBy("genre", "year")
            .agg(F.count(F.lit(1)).alias("count")))


def genre_rollup(by_year: DataFrame) -> DataFrame:
    """(genre, year, count): the per-year counts, and totals with a null year.

    Totals are rolled up from the per-year rows, so the records are shuffled
    once. Their genres have no outer spaces; per-year genres are as written.
    """
    both = F.array(F.struct("genre", "year"),
                   F.struct(F.trim("genre").alias("genre"), F.lit(None).cast("int").alias("year")))
    return (by_year.select(F.explode(both).alias("g"), "count").groupBy("g.genre", "g.year")
            .agg(F.sum("count").alias("count")))


def genre_distribution(by_year: DataFrame) -> DataFrame:
    """(name, count): per-year counts rolled up over years, names trimmed."""
    return (by_year.groupBy(F.trim("genre").alias("name"))
            .agg(F.sum("count").cast("bigint").alias("count")))


def movies_per_year(records: DataFrame) -> DataFrame:
    """(year, records): data records (whole-number id) per lenient year."""
    return (records.filter(F.col("movie_id").isNotNull())
            .groupBy(lenient_year(F.col("release_date")).alias("year"))
            .agg(F.count(F.lit(1)).alias("records")))


# ---------------------------------------------------------------- ratings

def average_rating_by(records: DataFrame, list_col: str, name_col: str = "name",
                      min_count: int = DEFAULT_MIN_COUNT, drop_small: bool = False) -> DataFrame:
    """(name, avg_rating, n): unweighted mean rating per list element name.

    ``list_col`` is ``genre_names`` or ``company_names``. Every element gets the
    record's full rating. ``avg_rating`` is null below ``min_count`` ratings;
    with ``drop_small`` such names are left out instead.
    """
    out = (rating_records(records, list_col)
           .select(F.explode(list_col).alias(name_col), "vote_average")
           .groupBy(name_col)
           .agg(exact_mean(F.col("vote_average")).alias("avg_rating"),
                F.count(F.lit(1)).alias("n"))
           .withColumn("avg_rating", F.when(F.col("n") >= min_count, F.col("avg_rating"))))
    return out.filter(F.col("n") >= min_count) if drop_small else out


def average_rating_by_genre_year(records: DataFrame,
                                 min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """(genre, year, avg_rating, n) with the lenient year rule."""
    return (rating_records(records, "genre_names")
            .select(F.explode("genre_names").alias("genre"),
                    lenient_year(F.col("release_date")).alias("year"), "vote_average")
            .groupBy("genre", "year")
            .agg(exact_mean(F.col("vote_average")).alias("avg_rating"),
                 F.count(F.lit(1)).alias("n"))
            .withColumn("avg_rating", F.when(F.col("n") >= min_count, F.col("avg_rating"))))


def vote_weighted_rating_by_genre(records: DataFrame) -> DataFrame:
    """(genre, films, votes, weighted_rating) with vote-count weights."""
    votes = whole_number(F.col("vote_count"))
    usable = records.filter(F.col("genre_names").isNotNull()
                            & F.col("vote_average").rlike(DECIMAL_NUMBER)
                            & votes.isNotNull())
    weighted = F.col("vote_average").try_cast(RATING_DECIMAL) * F.col("votes")
    return (usable.select(F.explode(trimmed_distinct(F.col("genre_names"))).alias("genre"),
                          "vote_average", votes.alias("votes"))
            .groupBy("genre")
            .agg(F.count(F.lit(1)).alias("films"),
                 F.sum("votes").cast("bigint").alias("votes"),
                 F.sum(weighted).alias("_w"))
            .select("genre", "films", "votes",
                    F.when(F.col("votes") != 0, F.col("_w").cast("double") / F.col("votes"))
                    .alias("weighted_rating")))


def rating_histogram_by_genre(records: DataFrame) -> DataFrame:
    """(genre, bucket, films): whole-point rating buckets from 0 to 10."""
    rating = decimal_number(F.col("vote_average"))
    return (records.filter(F.col("genre_names").isNotNull() & rating.between(0, 10))
            .select(F.explode(trimmed_distinct(F.col("genre_names"))).alias("genre"),
                    F.floor(rating).cast("int").alias("bucket"))
            .groupBy("genre", "bucket")
            .agg(F.count(F.lit(1)).alias("films")))


def rating_quantiles_by_genre(records: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """(genre, n, median, p90) with ``percentile_approx``.

    The sketch returns observed ratings whose rank error is at most n/accuracy,
    far inside one percent of n; ``n`` is exact.
    """
    usable = records.filter(F.col("genre_names").isNotNull()
                            & F.col("vote_average").rlike(DECIMAL_NUMBER))
    q = F.percentile_approx("rating", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (usable.select(F.explode(F.transform("genre_names", lambda n: F.trim(n))).alias("genre"),
                          "rating")
            .groupBy("genre")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("genre", "n", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90")))


# ---------------------------------------------------------------- money and time

def known_amount(col: str, allow_negative: bool = True) -> Column:
    """A whole-number money field when known: non-zero, or positive when
    ``allow_negative`` is false."""
    value = whole_number(F.col(col))
    return F.when(value != 0, value) if allow_negative else F.when(value > 0, value)


def revenue_by_genre(records: DataFrame) -> DataFrame:
    """(genre, films, total_revenue, mean_revenue) over films with known revenue."""
    revenue = known_amount("revenue")
    return (records.filter(F.col("genre_names").isNotNull() & revenue.isNotNull())
            .select(F.explode(trimmed_distinct(F.col("genre_names"))).alias("genre"),
                    revenue.alias("revenue"))
            .groupBy("genre")
            .agg(F.count(F.lit(1)).alias("films"),
                 F.sum("revenue").cast("bigint").alias("total_revenue"))
            .withColumn("mean_revenue", F.col("total_revenue") / F.col("films")))


def runtime_by_genre(records: DataFrame) -> DataFrame:
    """(genre, films, min_runtime, max_runtime, mean_runtime) for runtimes above 0."""
    runtime = decimal_number(F.col("runtime"))
    return (records.filter(F.col("genre_names").isNotNull() & (runtime > 0))
            .select(F.explode(trimmed_distinct(F.col("genre_names"))).alias("genre"),
                    F.col("runtime").alias("runtime_text"), runtime.alias("runtime"))
            .groupBy("genre")
            .agg(F.count(F.lit(1)).alias("films"),
                 F.min("runtime").alias("min_runtime"),
                 F.max("runtime").alias("max_runtime"),
                 exact_mean(F.col("runtime_text")).alias("mean_runtime")))


def language_summary(records: DataFrame) -> DataFrame:
    """(language, films, mean_rating, mean_popularity) per original language."""
    data = records.filter(F.col("movie_id").isNotNull())
    return (data.groupBy(F.col("original_language").alias("language"))
            .agg(F.count(F.lit(1)).alias("films"),
                 exact_mean(F.when(F.col("vote_average").rlike(DECIMAL_NUMBER),
                                   F.col("vote_average"))).alias("mean_rating"),
                 exact_mean(F.when(F.col("popularity").rlike(DECIMAL_NUMBER),
                                   F.col("popularity"))).alias("mean_popularity")))


def collection_summary(records: DataFrame) -> DataFrame:
    """(collection_id, name, films, total_revenue) per film collection."""
    coll = parse_object(F.col("belongs_to_collection"), "id string, name string")
    revenue = whole_number(F.col("revenue"))
    return (records.withColumn("_c", coll)
            .withColumn("collection_id", whole_number(F.col("_c.id")))
            .filter(F.col("collection_id").isNotNull())
            .groupBy("collection_id")
            .agg(F.min_by(F.col("_c.name"), F.col("line_no")).alias("name"),
                 F.count(F.lit(1)).alias("films"),
                 F.coalesce(F.sum(F.when(revenue > 0, revenue)), F.lit(0)).cast("bigint")
                 .alias("total_revenue")))


# ---------------------------------------------------------------- pairs within a record

def _pairs_within(names: Column) -> Column:
    """Unordered pairs (a < b) of a distinct-name array, formed inside the row."""
    s = F.array_sort(names)
    return F.flatten(F.transform(
        s, lambda a, i: F.transform(F.slice(s, i + 2, F.greatest(F.size(s) - i - 1, F.lit(0))),
                                    lambda b: F.struct(a.alias("a"), b.alias("b")))))


def genre_cooccurrence(records: DataFrame) -> DataFrame:
    """(genre_a, genre_b, count): records listing both genres (a < b, trimmed)."""
    return (records.filter(F.col("genre_names").isNotNull())
            .select(F.explode(_pairs_within(trimmed_distinct(F.col("genre_names")))).alias("p"))
            .groupBy(F.col("p.a").alias("genre_a"), F.col("p.b").alias("genre_b"))
            .agg(F.count(F.lit(1)).alias("count")))


def company_genre_counts(records: DataFrame) -> DataFrame:
    """(company, genre, films): records per distinct company and genre pair."""
    both = records.filter(F.col("genre_names").isNotNull() & F.col("company_names").isNotNull())
    return (both
            .select(F.explode(F.array_distinct("company_names")).alias("company"),
                    trimmed_distinct(F.col("genre_names")).alias("_g"))
            .select("company", F.explode("_g").alias("genre"))
            .groupBy("company", "genre")
            .agg(F.count(F.lit(1)).alias("films")))


def top_companies_per_genre(company_genre: DataFrame, k: int = 5) -> DataFrame:
    """(genre, rank, company, films): the ``k`` companies with most films per genre.

    The rank filter lets Spark insert a per-partition group limit before the
    shuffle, so only ``k`` rows per genre and partition cross the network.
    """
    w = Window.partitionBy("genre").orderBy(F.desc("films"), F.asc("company"))
    return (company_genre.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("genre", F.col("rank").cast("int"), "company", "films"))


def country_genre_counts(records: DataFrame) -> DataFrame:
    """(country, genre, films): distinct country code and genre pairs per record."""
    both = (with_object_list(records, "production_countries", "_c", COUNTRY_ELEMENT)
            .filter(F.col("genre_names").isNotNull() & F.col("_c").isNotNull()))
    return (both.select(F.explode(F.array_distinct(F.transform("_c", lambda e: e["iso_3166_1"])))
                        .alias("country"),
                        trimmed_distinct(F.col("genre_names")).alias("_g"))
            .select("country", F.explode("_g").alias("genre"))
            .groupBy("country", "genre")
            .agg(F.count(F.lit(1)).alias("films")))


def company_return_on_budget(records: DataFrame) -> DataFrame:
    """(company, films, total_budget, total_revenue, ratio) over films with both known."""
    budget = whole_number(F.col("budget"))
    revenue = whole_number(F.col("revenue"))
    usable = records.filter(F.col("company_names").isNotNull() & (budget > 0) & (revenue > 0))
    return (usable.select(F.explode(F.array_distinct("company_names")).alias("company"),
                          budget.alias("b"), revenue.alias("r"))
            .groupBy("company")
            .agg(F.count(F.lit(1)).alias("films"),
                 F.sum("b").cast("bigint").alias("total_budget"),
                 F.sum("r").cast("bigint").alias("total_revenue"))
            .withColumn("ratio", F.col("total_revenue") / F.col("total_budget")))


# ---------------------------------------------------------------- identity checks

def title_collisions(records: DataFrame) -> DataFrame:
    """(title, ids, records): original titles carried by two or more ids."""
    data = records.filter(F.col("movie_id").isNotNull() & F.col("original_title").isNotNull())
    per_id = (data.groupBy(F.col("original_title").alias("title"), "movie_id")
              .agg(F.count(F.lit(1)).alias("n")))
    return (per_id.groupBy("title")
            .agg(F.count(F.lit(1)).alias("ids"), F.sum("n").cast("bigint").alias("records"))
            .filter(F.col("ids") >= 2))


def duplicate_movie_ids(records: DataFrame) -> DataFrame:
    """(id, lines, distinct_dates, identical) for ids on two or more lines.

    Two aggregation levels: (id, date) first, then id, so a heavily repeated
    id never gathers its lines in one buffer. Lines are compared by a 128-bit
    hash, so their text isn't shuffled.
    """
    data = records.filter(F.col("movie_id").isNotNull())
    hashes = {"a": F.xxhash64("line"), "b": F.xxhash64(F.lit(1), "line")}
    per_date = (data.select("movie_id", "release_date", *[h.alias(c) for c, h in hashes.items()])
                .groupBy("movie_id", "release_date")
                .agg(F.count(F.lit(1)).alias("n"),
                     *[f(c).alias(f"{c}_{f.__name__}") for c in hashes for f in (F.min, F.max)]))
    return (per_date.groupBy(F.col("movie_id").alias("id"))
            .agg(F.sum("n").cast("bigint").alias("lines"),
                 F.count("release_date").alias("distinct_dates"),
                 ((F.min("a_min") == F.max("a_max"))
                  & (F.min("b_min") == F.max("b_max"))).alias("identical"))
            .filter(F.col("lines") >= 2))


def latest_by_id(records: DataFrame) -> DataFrame:
    """(id, line_no, original_title, release_date, vote_average): last line per id."""
    data = records.filter(F.col("movie_id").isNotNull())
    last = F.max_by(F.struct("line_no", "original_title", "release_date", "rating"),
                    F.col("line_no"))
    return (data.groupBy(F.col("movie_id").alias("id")).agg(last.alias("_l"))
            .select("id", "_l.line_no", "_l.original_title", "_l.release_date",
                    F.col("_l.rating").alias("vote_average")))


def line_validation(split_lines: DataFrame) -> DataFrame:
    """(line_no, source_file, fields, genre_ok, rating_ok, line) for every line."""
    checked = with_object_list(split_lines, "genres", "_g", GENRE_ELEMENT)
    checked = with_object_list(checked, "production_companies", "_c", GENRE_ELEMENT)
    genre_ok = F.coalesce(F.col("_g").isNotNull(), F.lit(False))
    rating_ok = F.coalesce((F.col("fields") >= 23)
                           & F.col("vote_average").rlike(DECIMAL_NUMBER)
                           & F.col("_g").isNotNull() & F.col("_c").isNotNull(), F.lit(False))
    return checked.select("line_no", "source_file", "fields",
                          genre_ok.alias("genre_ok"), rating_ok.alias("rating_ok"), "line")

