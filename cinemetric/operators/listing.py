"""Operators over the landed "discover" listing and its joins to reviews,
keywords and the catalogue.

The listing can hold a film on two pages; "the film's row" is the one with the
smallest (page, position), picked with ``min_by`` in a partial aggregation.
Per-film review and keyword facts are aggregated to one row per film before
any join, so a hot film never multiplies rows in a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.genres import with_primary_genre, with_resolved_genres
from cinemetric.operators.reviews import distinct_reviews, review_stats_per_movie


def first_listing_rows(listing: DataFrame, cols: list[str]) -> DataFrame:
    """One row per movie_id: ``cols`` from its smallest (page, position) row."""
    pick = F.min_by(F.struct(*cols), F.struct("page", "position"))
    return (listing.groupBy("movie_id").agg(pick.alias("_r"))
            .select("movie_id", *[F.col(f"_r.{c}").alias(c) for c in cols]))


def listing_genre_resolution(listing: DataFrame, genre_names: DataFrame) -> DataFrame:
    """(page, position, movie_id, genres, primary_genre) for every listing row."""
    out = with_resolved_genres(listing, "genre_ids", "genres", genre_names)
    out = with_primary_genre(out, "genre_ids", "primary_genre", genre_names)
    return out.select("page", "position", "movie_id", "genres", "primary_genre")


def primary_genre_distribution(listing: DataFrame, genre_names: DataFrame) -> DataFrame:
    """(primary_genre, rows): listing rows per primary genre, Unknown included."""
    return (with_primary_genre(listing.select("genre_ids"), "genre_ids", "primary_genre",
                               genre_names)
            .groupBy("primary_genre").agg(F.count(F.lit(1)).alias("rows")))


def listing_duplicates(listing: DataFrame) -> DataFrame:
    """(movie_id, rows, pages) for films on two or more listing rows."""
    return (listing.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sort_array(F.collect_set("page")).alias("pages"))
            .filter(F.col("rows") >= 2))


def movies_with_rated_review(listing: DataFrame, reviews: DataFrame) -> DataFrame:
    """(movie_id, reviews, rated, mean_rating) for listed films with a rated review."""
    stats = review_stats_per_movie(reviews).filter(F.col("rated") > 0)
    listed = listing.select("movie_id")
    return stats.join(listed, "movie_id", "left_semi")


def review_vs_vote_gap(listing: DataFrame, reviews: DataFrame, min_rated: int = 3) -> DataFrame:
    """(movie_id, rated, mean_rating, vote_average, gap) for films with enough
    rated reviews."""
    stats = review_stats_per_movie(reviews).filter(F.col("rated") >= min_rated)
    first = first_listing_rows(listing, ["vote_average"])
    return (stats.join(first, "movie_id")
            .select("movie_id", "rated", "mean_rating", "vote_average",
                    (F.col("mean_rating") - F.col("vote_average")).alias("gap")))


def review_rating_by_primary_genre(listing: DataFrame, reviews: DataFrame,
                                   genre_names: DataFrame) -> DataFrame:
    """(primary_genre, reviews, rated, mean_rating) of listed films' reviews."""
    first = with_primary_genre(first_listing_rows(listing, ["genre_ids"]), "genre_ids",
                               "primary_genre", genre_names)
    rating = F.col("rating")
    per_film = (distinct_reviews(reviews, "movie_id").groupBy("movie_id")
                .agg(F.count(F.lit(1)).alias("n"), F.count(rating).alias("nr"),
                     F.sum(rating).alias("sr")))
    return (per_film.join(first.select("movie_id", "primary_genre"), "movie_id")
            .groupBy("primary_genre")
            .agg(F.sum("n").cast("bigint").alias("reviews"),
                 F.sum("nr").cast("bigint").alias("rated"),
                 F.try_divide(F.sum("sr"), F.sum("nr")).alias("mean_rating")))


def latest_keyword_lists(lists: DataFrame) -> DataFrame:
    """(movie_id, ids, names) from each film's valid keyword line with the
    highest line_no."""
    last = F.max_by(F.struct("ids", "names"), F.col("line_no"))
    return (lists.groupBy("movie_id").agg(last.alias("_k"))
            .select("movie_id", "_k.ids", "_k.names"))


def enriched_listing(listing: DataFrame, genre_names: DataFrame, lists: DataFrame,
                     reviews: DataFrame) -> DataFrame:
    """(movie_id, title, genres, keywords, reviews, rated): one row per listed film."""
    first = with_resolved_genres(first_listing_rows(listing, ["title", "genre_ids"]),
                                 "genre_ids", "genres", genre_names)
    keywords = latest_keyword_lists(lists).select("movie_id", F.col("names").alias("keywords"))
    stats = review_stats_per_movie(reviews).select("movie_id", "reviews", "rated")
    return (first.join(keywords, "movie_id", "left").join(stats, "movie_id", "left")
            .select("movie_id", "title", "genres", "keywords",
                    F.coalesce("reviews", F.lit(0)).alias("reviews"),
                    F.coalesce("rated", F.lit(0)).alias("rated")))


def catalogue_listing_reconcile(catalogue_ids: DataFrame, listing: DataFrame) -> DataFrame:
    """(id, side): ids in exactly one of the catalogue and the listing.

    One aggregation over the tagged union instead of two distincts and an
    outer join: a single shuffle on the id.
    """
    tagged = (catalogue_ids.select(F.col("id"), F.lit(1).alias("c"), F.lit(0).alias("l"))
              .unionByName(listing.select(F.col("movie_id").alias("id"),
                                          F.lit(0).alias("c"), F.lit(1).alias("l"))))
    return (tagged.groupBy("id").agg(F.max("c").alias("c"), F.max("l").alias("l"))
            .filter(F.col("c") != F.col("l"))
            .select("id", F.when(F.col("c") == 1, "catalogue_only")
                    .otherwise("listing_only").alias("side")))


def listing_rank_drift(listing: DataFrame, page_size: int = 20) -> DataFrame:
    """(movie_id, fetches, first_rank, last_rank, best_rank, worst_rank) for films
    listed at more than one rank.

    The rank of a listing row is ``(page - 1) * page_size + position + 1``; the
    first and last ranks follow ``fetched_at`` (then page and position).
    """
    rank = ((F.col("page") - 1) * page_size + F.col("position") + 1).cast("int")
    order = F.struct("fetched_at", "page", "position")
    rows = listing.select("movie_id", rank.alias("rank"), order.alias("_o"))
    return (rows.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.min_by("rank", "_o").alias("first_rank"),
                 F.max_by("rank", "_o").alias("last_rank"),
                 F.min("rank").alias("best_rank"),
                 F.max("rank").alias("worst_rank"))
            .filter(F.col("best_rank") != F.col("worst_rank")))
