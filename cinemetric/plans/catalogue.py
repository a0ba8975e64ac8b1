"""Catalogue jobs over a folder of landed tables.

Each function takes ``(spark, base_dir)``, reads ``movie_lines`` (and other
tables it needs) from ``base_dir`` and returns the result DataFrame. The three
batch jobs that also write result folders and publish stored tables take an
optional ``out_root``; without one they use a fresh folder under the session's
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions.pylists import with_object_list
from cinemetric.functions.values import decimal_number, strict_date, whole_number
from cinemetric.operators import catalogue as ops
from cinemetric.operators.charts import film_charts
from cinemetric.operators.companies import track_records
from cinemetric.operators.graph import connected_components, star_edges
from cinemetric.operators.listing import latest_keyword_lists
from cinemetric.operators.newest import newest_rows
from cinemetric.operators.suggestions import film_terms, suggest_genres
from cinemetric.plans.store import (
    KeyedTable, new_run_id, replace_table, replaced_table, result_folder, result_lines, write_result_folder)
from cinemetric.session import scratch_dir, table, written
from cinemetric.sources.catalogue import (
    GENRE_ELEMENT, keyword_lists, movie_catalogue, movie_records, split_movie_lines, spread_lines)

GENRES = ("genre_names",)
COMPANIES = ("company_names",)
NO_LISTS: tuple[str, ...] = ()


def catalogue_records(spark: SparkSession, base_dir: str,
                      lists: tuple[str, ...] = GENRES + COMPANIES) -> DataFrame:
    """Typed catalogue records of ``movie_lines``, parsing only ``lists``."""
    return movie_records(spread_lines(table(spark, base_dir, "movie_lines")), lists=lists)


# ---------------------------------------------------------------- scans

def movie_catalogue_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed movie records, one per non-blank, non-header catalogue line."""
    return movie_catalogue(spread_lines(table(spark, base_dir, "movie_lines")))


def catalogue_line_validation(spark: SparkSession, base_dir: str,
                              quarantine_path: str | None = None) -> DataFrame:
    """Per line: field count and whether it feeds the genre and rating jobs.

    Lines failing both checks are written with their text to
    ``quarantine_path`` (a new folder under the checkpoint root by default).
    """
    checked = ops.line_validation(split_movie_lines(
        spread_lines(table(spark, base_dir, "movie_lines"))))
    (checked.filter(~F.col("genre_ok") & ~F.col("rating_ok"))
     .write.mode("errorifexists")
     .parquet(quarantine_path or scratch_dir(spark, "catalogue_quarantine")))
    return checked.drop("line")


def catalogue_upsert_by_id(spark: SparkSession, base_dir: str,
                           store_root: str | None = None) -> DataFrame:
    """Merge catalogue lines into a table keyed by movie id; later lines win."""
    latest = ops.latest_by_id(catalogue_records(spark, base_dir, NO_LISTS))
    store = KeyedTable(spark, store_root or scratch_dir(spark, "catalogue"), ["id"])
    store.upsert(latest)
    return store.read()


def latest_films(spark: SparkSession, base_dir: str, lists: tuple[str, ...] = GENRES + COMPANIES) -> DataFrame:
    """The typed record of each film's last catalogue line, with ``released``, a valid date or null."""
    records = catalogue_records(spark, base_dir, lists).filter("movie_id is not null")
    kept = ["movie_id", "line_no", "original_title", "title", "overview", "release_date", "revenue", "popularity", "vote_count",
            "vote_average", "genre_names", "company_names"]
    return newest_rows(records.select(*kept), ["movie_id"], ["line_no"]).withColumn(
        "released", strict_date(F.col("release_date")))


def film_charts_job(spark: SparkSession, base_dir: str, out_root: str | None = None, run_id: str | None = None,
                    min_votes: int = 100) -> DataFrame:
    """Charts of the 100 best-rated and highest-earning films, overall and per genre, in a stored table.

    A rerun replaces the whole table, so films that dropped out of a chart disappear.
    """
    revenue = whole_number(F.col("revenue"))
    films = written(latest_films(spark, base_dir, GENRES).select(
        F.col("movie_id").alias("id"), "title", ops.trimmed_distinct(F.col("genre_names")).alias("genres"),
        decimal_number(F.col("vote_average")).alias("rating"), whole_number(F.col("vote_count")).alias("votes"),
        F.when(revenue > 0, revenue).alias("revenue")), "chart-films")
    root = f"{out_root or scratch_dir(spark, 'film_charts')}/tables/film_charts"
    replace_table(film_charts(films, min_votes), root, run_id or new_run_id())
    return replaced_table(spark, root)


def genre_suggestions(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` likeliest genres of each catalogue film that lists none, for editors to confirm.

    They are learned from the overviews and keywords of the films that list genres.
    """
    keywords = latest_keyword_lists(keyword_lists(spread_lines(table(spark, base_dir, "keyword_lines"))))
    films = latest_films(spark, base_dir, GENRES).join(keywords.select("movie_id", "names"), "movie_id", "left")
    return suggest_genres(written(films.select(
        F.col("movie_id").alias("id"), film_terms(F.col("overview"), F.col("names")).alias("terms"),
        F.coalesce(ops.trimmed_distinct(F.col("genre_names")), F.array().cast("array<string>")).alias("genres")),
        "film-terms"), k)


def company_track_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each film and production company, how the company's earlier films did.

    Only films released on earlier days count, so a row never uses what wasn't known yet
    and can serve as a feature for predictions.
    """
    revenue = whole_number(F.col("revenue"))
    films = latest_films(spark, base_dir, COMPANIES).filter("released is not null and company_names is not null")
    return track_records(films.select(
        F.col("movie_id").alias("id"), F.col("released").alias("release_date"),
        F.col("company_names").alias("companies"), F.when(revenue > 0, revenue).alias("revenue")))


# ---------------------------------------------------------------- distributions

def genre_year_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genre occurrences per lenient release year; bad dates under -1."""
    return ops.genre_year_distribution(catalogue_records(spark, base_dir, GENRES))


def genre_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genre totals (null year) and per-year genre counts in one result."""
    return ops.genre_rollup(genre_year_distribution(spark, base_dir))


def movies_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue records per lenient release year; bad dates under -1."""
    return ops.movies_per_year(catalogue_records(spark, base_dir, NO_LISTS))


def genre_distribution_job(spark: SparkSession, base_dir: str, out_root: str | None = None,
                           run_id: str | None = None) -> DataFrame:
    """Genre totals and per-year counts: result folders plus stored tables.

    One pass computes the per-year counts; the totals are rolled up from that
    (small) result, which is persisted because both outputs and both stores
    read it. Writes ``<out>/results/<run>/dist_by_genre/`` (``name<TAB>count``)
    and its ``by_year/`` sub-folder (``genre,year<TAB>count``, names as
    written), then replaces stored rows by ``name`` and by ``(genre, year)``.
    Returns the stored totals.
    """
    return store_genre_counts(catalogue_records(spark, base_dir, GENRES),
                              out_root or scratch_dir(spark, "genre_distribution_job"),
                              run_id or new_run_id())


def store_genre_counts(records: DataFrame, out_root: str, run_id: str) -> DataFrame:
    """Write and store the genre counts of typed catalogue records; returns the stored totals."""
    spark = records.sparkSession
    by_year = ops.genre_year_distribution(records).persist()
    try:
        totals = ops.genre_distribution(by_year)
        folder = result_folder(f"{out_root}/results", run_id, "dist_by_genre")
        write_result_folder(result_lines(totals, F.col("name"), F.col("count")), folder)
        write_result_folder(
            result_lines(by_year, F.concat_ws(",", "genre", F.col("year").cast("string")),
                         F.col("count")), f"{folder}/by_year")
        KeyedTable(spark, f"{out_root}/tables/dist_by_genre", ["name"]).upsert(totals)
        KeyedTable(spark, f"{out_root}/tables/dist_by_genre_by_year",
                   ["genre", "year"]).upsert(by_year)
    finally:
        by_year.unpersist()
    return KeyedTable(spark, f"{out_root}/tables/dist_by_genre", ["name"]).read()


def _rating_job(spark: SparkSession, base_dir: str, list_col: str, kind: str,
                out_root: str | None, run_id: str | None, min_count: int) -> DataFrame:
    return store_mean_ratings(catalogue_records(spark, base_dir, (list_col,)), list_col, kind,
                              out_root or scratch_dir(spark, kind), run_id or new_run_id(), min_count)


def store_mean_ratings(records: DataFrame, list_col: str, kind: str, out_root: str, run_id: str,
                       min_count: int) -> DataFrame:
    """Write and store the mean rating per name in ``list_col``; returns the stored means."""
    spark = records.sparkSession
    means = ops.average_rating_by(records, list_col, min_count=min_count).persist()
    try:
        write_result_folder(result_lines(means, F.col("name"), F.col("avg_rating")),
                            result_folder(f"{out_root}/results", run_id, kind))
        KeyedTable(spark, f"{out_root}/tables/{kind}", ["name"]).upsert(means)
    finally:
        means.unpersist()
    return KeyedTable(spark, f"{out_root}/tables/{kind}", ["name"]).read()


def avg_rating_by_genre_job(spark: SparkSession, base_dir: str, out_root: str | None = None,
                            run_id: str | None = None,
                            min_count: int = ops.DEFAULT_MIN_COUNT) -> DataFrame:
    """Mean rating per genre (null below ``min_count``): result folder + stored table."""
    return _rating_job(spark, base_dir, "genre_names", "avg_rate_by_genre", out_root, run_id,
                       min_count)


def avg_rating_by_company_job(spark: SparkSession, base_dir: str, out_root: str | None = None,
                              run_id: str | None = None,
                              min_count: int = ops.DEFAULT_MIN_COUNT) -> DataFrame:
    """Mean rating per production company name: result folder + stored table."""
    return _rating_job(spark, base_dir, "company_names", "avg_rate_by_company", out_root,
                       run_id, min_count)


def avg_rating_by_genre_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean vote rating per (genre, year), null below five ratings."""
    return ops.average_rating_by_genre_year(catalogue_records(spark, base_dir, GENRES))


def vote_weighted_rating_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vote-count-weighted mean rating per genre."""
    return ops.vote_weighted_rating_by_genre(catalogue_records(spark, base_dir, GENRES))


def rating_histogram_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films per genre and whole-point rating bucket."""
    return ops.rating_histogram_by_genre(catalogue_records(spark, base_dir, GENRES))


def approx_rating_quantiles_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile rating per genre, exact counts."""
    return ops.rating_quantiles_by_genre(catalogue_records(spark, base_dir, GENRES))


# ---------------------------------------------------------------- other aggregates

def genre_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records listing each pair of genres together."""
    return ops.genre_cooccurrence(catalogue_records(spark, base_dir, GENRES))


def company_genre_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per (production company, genre) pair."""
    return ops.company_genre_counts(catalogue_records(spark, base_dir))


def top_companies_per_genre(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k companies with most records in each genre."""
    return ops.top_companies_per_genre(
        ops.company_genre_counts(catalogue_records(spark, base_dir)), k)


def revenue_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and mean known revenue per genre."""
    return ops.revenue_by_genre(catalogue_records(spark, base_dir, GENRES))


def company_return_on_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company: films, total budget, total revenue and their ratio."""
    return ops.company_return_on_budget(catalogue_records(spark, base_dir, COMPANIES))


def language_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per original language: films, mean rating, mean popularity."""
    return ops.language_summary(catalogue_records(spark, base_dir, NO_LISTS))


def runtime_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shortest, longest and mean runtime per genre."""
    return ops.runtime_by_genre(catalogue_records(spark, base_dir, GENRES))


def collection_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per film collection: name, films and total known revenue."""
    return ops.collection_summary(catalogue_records(spark, base_dir, NO_LISTS))


def country_genre_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films per (production country code, genre) pair."""
    return ops.country_genre_counts(catalogue_records(spark, base_dir, GENRES))


def title_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Original titles carried by two or more movie ids."""
    return ops.title_collisions(catalogue_records(spark, base_dir, NO_LISTS))


def duplicate_movie_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movie ids on several catalogue lines and how the copies differ."""
    return ops.duplicate_movie_ids(catalogue_records(spark, base_dir, NO_LISTS))


def company_collaboration_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected components of companies that co-produce a catalogue record."""
    records = with_object_list(catalogue_records(spark, base_dir, NO_LISTS), "production_companies",
                               "_companies", GENRE_ELEMENT)
    members = (records.select("line_no", F.explode("_companies").alias("c"))
               .select(F.col("line_no").alias("grp"),
                       whole_number(F.col("c.id")).alias("node"))
               .filter(F.col("node").isNotNull())
               .distinct())
    members = written(members, "company-films")
    comps = connected_components(members.select("node"), star_edges(members, "grp", "node"))
    return comps.select(F.col("node").alias("company_id"), "component", "size")
