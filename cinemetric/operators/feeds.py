"""Feed jobs: reproducible samples of the landed listing, rendered as the
keyless JSON messages of the MOVIE, GENRES, KEYWORDS and REVIEW topics.

Draw ``d`` picks page ``h('p') mod pages + 1`` and then rank
``h('i') mod rows_on_page`` among that page's rows ordered by position, with
``h`` an md5 of ``'<seed>:<label>:<d>'``. Draws are generated by ``spark.range``
and joined to per-page sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.functions.genres import genre_map
from cinemetric.functions.hashing import draw_value

DEFAULT_SEED = 42
DEFAULT_PAGES = 499

#: Fields of a MOVIE message, as the movie web service names them.
MOVIE_MESSAGE_FIELDS = (
    "adult", "backdrop_path", "genre_ids", "id", "original_language", "original_title",
    "overview", "popularity", "poster_path", "release_date", "title", "video",
    "vote_average", "vote_count",
)
JSON_OPTIONS = {"ignoreNullFields": "false"}


def sample_movies(spark: SparkSession, listing: DataFrame, n: int, seed: int = DEFAULT_SEED,
                  pages: int = DEFAULT_PAGES) -> DataFrame:
    """(draw_id, page, position, movie_id, ...listing columns) per successful draw."""
    in_range = listing.filter(F.col("page").between(1, pages))
    sizes = in_range.groupBy("page").agg(F.count(F.lit(1)).alias("page_rows"))
    draw_id = F.col("draw_id")
    draws = (spark.range(n).withColumnRenamed("id", "draw_id")
             .withColumn("page", (draw_value(seed, "p", draw_id) % pages + 1).cast("int"))
             .withColumn("h_i", draw_value(seed, "i", draw_id)))
    picked = (draws.join(sizes, "page")
              .select("draw_id", "page", (F.col("h_i") % F.col("page_rows")).alias("rank")))
    ranked = in_range.withColumn(
        "rank", F.row_number().over(Window.partitionBy("page").orderBy("position")) - 1)
    return picked.join(ranked, ["page", "rank"]).drop("rank")


def of_drawn_films(rows: DataFrame, drawn: DataFrame) -> DataFrame:
    """The rows whose ``movie_id`` was drawn, columns unchanged."""
    films = drawn.select("movie_id").distinct()
    return rows.join(films, "movie_id", "left_semi").select(*rows.columns)


def movie_message() -> F.Column:
    """JSON text of a listing row in the MOVIE topic shape (id = movie_id)."""
    fields = [F.col("movie_id").alias("id") if f == "id" else F.col(f)
              for f in MOVIE_MESSAGE_FIELDS]
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def movie_feed(drawn: DataFrame) -> DataFrame:
    """(draw_id, value): MOVIE messages of drawn listing rows."""
    return drawn.select("draw_id", movie_message().alias("value"))


def genre_feed(drawn: DataFrame, genre_names: DataFrame) -> DataFrame:
    """(draw_id, value): GENRES messages, ids resolved in order, unknown dropped."""
    lookup = genre_map(genre_names)
    ids = F.coalesce(F.col("genre_ids"), F.array().cast("array<int>"))
    pairs = F.transform(ids, lambda i: F.struct(i.alias("id"),
                                                F.try_element_at(lookup, i).alias("name")))
    known = F.filter(pairs, lambda p: p["name"].isNotNull())
    return drawn.select("draw_id", F.to_json(known).alias("value"))


def keyword_feed(drawn: DataFrame, latest_lists: DataFrame) -> DataFrame:
    """(draw_id, value): KEYWORDS messages for drawn films that have a list."""
    elements = F.arrays_zip(F.col("ids").alias("id"), F.col("names").alias("name"))
    return (drawn.select("draw_id", "movie_id")
            .join(latest_lists, "movie_id")
            .select("draw_id", F.to_json(elements, JSON_OPTIONS).alias("value")))


def review_feed(drawn: DataFrame, reviews: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """(draw_id, movie_id, review_id, value): REVIEW messages.

    A drawn film qualifies when one of its reviews is rated; the published
    review is the one (rated or not) with the smallest md5 of
    ``'<seed>:<review_id>:<draw_id>'``, the film nested as ``movie: [<film>]``.
    The pick runs on review ids alone (a ``min_by`` aggregated right after the
    join, so candidate pairs never cross the network); only the picked reviews
    are then fetched whole, so review texts never travel through the join.
    """
    reviews = of_drawn_films(reviews, drawn)
    ids = reviews.select("review_id", "movie_id",
                         F.col("author_details.rating").alias("rating")).distinct()
    rated_films = ids.filter(F.col("rating").isNotNull()).select("movie_id").distinct()
    qualifying = drawn.join(rated_films, "movie_id", "left_semi")
    key = F.struct(F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("review_id"),
                                     F.col("draw_id").cast("string"))),
                   F.col("review_id"))
    chosen = (qualifying.select("draw_id", "movie_id")
              .join(ids.select("review_id", "movie_id"), "movie_id")
              .groupBy("draw_id").agg(F.min_by("review_id", key).alias("review_id")))
    picked = (reviews.join(chosen.select("review_id").distinct(), "review_id", "left_semi")
              .dropDuplicates(["review_id"]))
    review_cols = list(reviews.columns)
    movie = F.struct(*[F.col("movie_id").alias("id") if f == "id" else F.col(f)
                       for f in MOVIE_MESSAGE_FIELDS])
    body = F.struct(*[F.col(f"rv.{c}").alias(c) for c in review_cols],
                    F.array(movie).alias("movie"))
    return (chosen.join(picked.select("review_id", F.struct(*review_cols).alias("rv")),
                        "review_id")
            .join(qualifying, "draw_id")
            .select("draw_id", "movie_id", "review_id",
                    F.to_json(body, JSON_OPTIONS).alias("value")))
