"""Listing, review and feed jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions.genres import with_primary_genre
from cinemetric.operators import feeds, listing as lops, recommendations, reviews as rops
from cinemetric.plans.catalogue import NO_LISTS, catalogue_records
from cinemetric.session import scratch_dir, table, written
from cinemetric.sources.catalogue import keyword_lists

#: Draws taken by the feed jobs when no sample size is given.
DEFAULT_DRAWS = 1000


def _listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "discover_movies")


def _reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "movie_reviews")


def _genres(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "genre_names")


# ---------------------------------------------------------------- listing

def listing_genre_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listing row's genre names (unknown ids dropped) and primary genre."""
    return lops.listing_genre_resolution(_listing(spark, base_dir), _genres(spark, base_dir))


def primary_genre_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing rows per primary genre, Unknown included."""
    return lops.primary_genre_distribution(_listing(spark, base_dir), _genres(spark, base_dir))


def listing_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films listed on more than one row, with their pages."""
    return lops.listing_duplicates(_listing(spark, base_dir))


def listing_rank_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films whose listing rank differs between fetches."""
    return lops.listing_rank_drift(_listing(spark, base_dir))


def catalogue_listing_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids present in only one of the catalogue and the listing."""
    ids = (catalogue_records(spark, base_dir, NO_LISTS).filter(F.col("movie_id").isNotNull())
           .select(F.col("movie_id").alias("id")))
    return lops.catalogue_listing_reconcile(ids, _listing(spark, base_dir))


def enriched_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per listed film with genre names, keyword names and review counts."""
    return lops.enriched_listing(_listing(spark, base_dir), _genres(spark, base_dir),
                                 keyword_lists(table(spark, base_dir, "keyword_lines")),
                                 _reviews(spark, base_dir))


# ---------------------------------------------------------------- reviews

def movies_with_rated_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed films with a rated review, with review counts and mean rating."""
    return lops.movies_with_rated_review(_listing(spark, base_dir), _reviews(spark, base_dir))


def review_rating_by_primary_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review counts and mean review rating per primary genre of listed films."""
    return lops.review_rating_by_primary_genre(_listing(spark, base_dir),
                                               _reviews(spark, base_dir),
                                               _genres(spark, base_dir))


def review_summary_by_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per film: reviews, rated reviews, mean rating, first and last review time."""
    return rops.review_summary_by_movie(_reviews(spark, base_dir))


def reviewer_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per review author: reviews, films, rated reviews, mean rating, active period."""
    return rops.reviewer_activity(_reviews(spark, base_dir))


def review_vs_vote_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """For films with three or more rated reviews, mean review rating minus vote average."""
    return lops.review_vs_vote_gap(_listing(spark, base_dir), _reviews(spark, base_dir))


def monthly_review_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews, rated reviews and mean rating per UTC calendar month."""
    return rops.monthly_review_volume(_reviews(spark, base_dir))


def film_recommendations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each author of a rated review, ``k`` films not yet reviewed that similar tastes liked."""
    return recommendations.film_recommendations(
        rops.distinct_reviews(_reviews(spark, base_dir), "author", "movie_id"), k)


def top_reviewed_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty films with the most distinct reviews."""
    return rops.top_reviewed_movies(_reviews(spark, base_dir))


def approx_distinct_reviewers_per_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    """HLL estimate of distinct review authors per film."""
    return rops.distinct_authors_per_movie(_reviews(spark, base_dir))


def review_length_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review lengths in words per primary genre of the listed films."""
    genres = with_primary_genre(
        lops.first_listing_rows(_listing(spark, base_dir), ["genre_ids"]), "genre_ids",
        "primary_genre", _genres(spark, base_dir)).select("movie_id", "primary_genre")
    return rops.review_length_by_genre(_reviews(spark, base_dir), genres)


def review_dedup(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the review table with one row per review id, then read it back."""
    out_path = out_path or scratch_dir(spark, "reviews_clean")
    rops.dedup_reviews(_reviews(spark, base_dir)).write.mode("errorifexists").parquet(out_path)
    clean = spark.read.parquet(out_path)
    return clean.select("review_id", "movie_id", "author",
                        F.col("author_details.rating").alias("rating"), "content",
                        "created_at", "updated_at")


# ---------------------------------------------------------------- feeds

def sample_movies(spark: SparkSession, base_dir: str, n: int = DEFAULT_DRAWS,
                  seed: int = feeds.DEFAULT_SEED, pages: int = feeds.DEFAULT_PAGES) -> DataFrame:
    """Reproducible draws of listing rows: (draw_id, page, position, movie_id)."""
    drawn = feeds.sample_movies(spark, _listing(spark, base_dir), n, seed, pages)
    return drawn.select("draw_id", "page", "position", "movie_id")


def publish_messages(messages: DataFrame, topic: str, target: str,
                     fmt: str = "text", options: dict[str, str] | None = None) -> None:
    """Publish keyless messages (column ``value``) to ``topic``.

    ``fmt="kafka"`` writes to the brokers named by ``target``; otherwise one
    message per line goes to the folder ``<target>/<topic>``.
    """
    if fmt == "kafka":
        (messages.select("value").write.format("kafka")
         .option("kafka.bootstrap.servers", target).option("topic", topic)
         .options(**(options or {})).save())
        return
    messages.select("value").write.mode("errorifexists").text(f"{target}/{topic}")


def _feed(spark: SparkSession, base_dir: str, n: int, seed: int, pages: int) -> DataFrame:
    return feeds.sample_movies(spark, _listing(spark, base_dir), n, seed, pages)


def _publish(spark: SparkSession, messages: DataFrame, topic: str,
             target: str | None) -> DataFrame:
    messages = written(messages, f"{topic.lower()}-messages")
    publish_messages(messages, topic, target or scratch_dir(spark, "topics"))
    return messages


def movie_feed_publish(spark: SparkSession, base_dir: str, n: int = DEFAULT_DRAWS,
                       seed: int = feeds.DEFAULT_SEED, pages: int = feeds.DEFAULT_PAGES,
                       target: str | None = None) -> DataFrame:
    """Publish sampled listing films as MOVIE messages; returns (draw_id, value)."""
    msgs = feeds.movie_feed(_feed(spark, base_dir, n, seed, pages))
    return _publish(spark, msgs, "MOVIE", target)


def genre_feed_publish(spark: SparkSession, base_dir: str, n: int = DEFAULT_DRAWS,
                       seed: int = feeds.DEFAULT_SEED, pages: int = feeds.DEFAULT_PAGES,
                       target: str | None = None) -> DataFrame:
    """Publish the resolved genre lists of sampled films as GENRES messages."""
    msgs = feeds.genre_feed(_feed(spark, base_dir, n, seed, pages), _genres(spark, base_dir))
    return _publish(spark, msgs, "GENRES", target)


def keyword_feed_publish(spark: SparkSession, base_dir: str, n: int = DEFAULT_DRAWS,
                         seed: int = feeds.DEFAULT_SEED, pages: int = feeds.DEFAULT_PAGES,
                         target: str | None = None) -> DataFrame:
    """Publish the keyword lists of sampled films as KEYWORDS messages."""
    drawn = _feed(spark, base_dir, n, seed, pages)
    lists = feeds.of_drawn_films(keyword_lists(table(spark, base_dir, "keyword_lines")), drawn)
    msgs = feeds.keyword_feed(drawn, lops.latest_keyword_lists(lists))
    return _publish(spark, msgs, "KEYWORDS", target)


def review_feed_publish(spark: SparkSession, base_dir: str, n: int = DEFAULT_DRAWS,
                        seed: int = feeds.DEFAULT_SEED, pages: int = feeds.DEFAULT_PAGES,
                        target: str | None = None) -> DataFrame:
    """Publish one review per sampled film with a rated review as REVIEW messages."""
    msgs = feeds.review_feed(_feed(spark, base_dir, n, seed, pages), _reviews(spark, base_dir),
                             seed)
    return _publish(spark, msgs, "REVIEW", target)


# ---------------------------------------------------------------- expected results as SQL
# DuckDB statements over the landed tables (as views named after them) that
# state what the review and listing jobs above return; the tests compare them.

_REVIEWS_DEDUP_CTE = """
  reviews AS (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY review_id) AS rn_
      FROM movie_reviews) WHERE rn_ = 1)
"""

_LISTING_FIRST_CTE = """
  first_rows AS (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY page, position) AS rn_
      FROM discover_movies) WHERE rn_ = 1)
"""

_PRIMARY_GENRE_SQL = (
    "coalesce((SELECT name FROM genre_names g WHERE g.genre_id = genre_ids[1]), 'Unknown')")

REVIEW_SUMMARY_BY_MOVIE_SQL = f"""
WITH {_REVIEWS_DEDUP_CTE}
SELECT movie_id, count(*) AS reviews, count(author_details.rating) AS rated,
       avg(author_details.rating) AS mean_rating,
       min(created_at) AS first_review, max(created_at) AS last_review
FROM reviews GROUP BY movie_id
"""

REVIEWER_ACTIVITY_SQL = f"""
WITH {_REVIEWS_DEDUP_CTE}
SELECT author, count(*) AS reviews, count(DISTINCT movie_id) AS movies,
       count(author_details.rating) AS rated, avg(author_details.rating) AS mean_rating,
       min(created_at) AS first_review, max(created_at) AS last_review
FROM reviews GROUP BY author
"""

MONTHLY_REVIEW_VOLUME_SQL = f"""
WITH {_REVIEWS_DEDUP_CTE}
SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS reviews, count(author_details.rating) AS rated,
       avg(author_details.rating) AS mean_rating
FROM reviews GROUP BY 1
"""

TOP_REVIEWED_MOVIES_SQL = f"""
WITH {_REVIEWS_DEDUP_CTE},
  counts AS (SELECT movie_id, count(*) AS reviews FROM reviews GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, movie_id) AS INTEGER) AS rank,
       movie_id, reviews
FROM counts ORDER BY reviews DESC, movie_id LIMIT 20
"""

REVIEW_DEDUP_SQL = f"""
WITH {_REVIEWS_DEDUP_CTE}
SELECT review_id, movie_id, author, author_details.rating AS rating, content,
       created_at, updated_at
FROM reviews
"""

MOVIES_WITH_RATED_REVIEW_SQL = f"""
WITH {_REVIEWS_DEDUP_CTE},
  stats AS (SELECT movie_id, count(*) AS reviews, count(author_details.rating) AS rated,
                   avg(author_details.rating) AS mean_rating FROM reviews GROUP BY movie_id)
SELECT * FROM stats
WHERE rated > 0 AND movie_id IN (SELECT movie_id FROM discover_movies)
"""

REVIEW_VS_VOTE_GAP_SQL = f"""
WITH {_REVIEWS_DEDUP_CTE}, {_LISTING_FIRST_CTE},
  stats AS (SELECT movie_id, count(author_details.rating) AS rated,
                   avg(author_details.rating) AS mean_rating FROM reviews GROUP BY movie_id)
SELECT s.movie_id, s.rated, s.mean_rating, f.vote_average,
       s.mean_rating - f.vote_average AS gap
FROM stats s JOIN first_rows f USING (movie_id) WHERE s.rated >= 3
"""

REVIEW_RATING_BY_PRIMARY_GENRE_SQL = f"""
WITH {_REVIEWS_DEDUP_CTE}, {_LISTING_FIRST_CTE},
  firsts AS (SELECT movie_id, {_PRIMARY_GENRE_SQL} AS primary_genre FROM first_rows)
SELECT f.primary_genre, count(*) AS reviews, count(r.author_details.rating) AS rated,
       avg(r.author_details.rating) AS mean_rating
FROM reviews r JOIN firsts f USING (movie_id) GROUP BY f.primary_genre
"""

LISTING_DUPLICATES_SQL = """
SELECT movie_id, count(*) AS rows, list_sort(list_distinct(list(page))) AS pages
FROM discover_movies GROUP BY movie_id HAVING count(*) >= 2
"""

LISTING_RANK_DRIFT_SQL = """
WITH ranked AS (
  SELECT movie_id, CAST((page - 1) * 20 + position + 1 AS INTEGER) AS rank,
         fetched_at, page, position FROM discover_movies)
SELECT movie_id, count(*) AS fetches,
       arg_min(rank, (fetched_at, page, position)) AS first_rank,
       arg_max(rank, (fetched_at, page, position)) AS last_rank,
       min(rank) AS best_rank, max(rank) AS worst_rank
FROM ranked GROUP BY movie_id HAVING min(rank) <> max(rank)
"""

PRIMARY_GENRE_DISTRIBUTION_SQL = f"""
SELECT {_PRIMARY_GENRE_SQL} AS primary_genre, count(*) AS rows
FROM discover_movies GROUP BY 1
"""
