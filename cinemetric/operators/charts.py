"""Charts of films: the best-rated and the highest-earning, overall and per genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def film_charts(films: DataFrame, min_votes: int = 100, k: int = 100) -> DataFrame:
    """(chart, genre, rank, id, title, score); a null genre stands for all films.

    ``films`` has one row per film: id, title, genres (null or empty if unknown), rating, votes
    and revenue, null where unknown. A rating counts together with ``min_votes`` average
    ones, so that a few enthusiasts don't lift a film to the top. Tasks keep only the best
    ``k`` of each chart before anything is exchanged.
    """
    mean = films.filter("votes is not null").agg(F.avg("rating")).first()[0]
    votes, rating = F.col("votes"), F.col("rating")
    rated = F.when(votes >= min_votes, (votes * rating + min_votes * F.lit(mean)) / (votes + min_votes))
    scores = F.array(F.struct(F.lit("rated").alias("chart"), rated.alias("score")),
                     F.struct(F.lit("revenue").alias("chart"), F.col("revenue").cast("double").alias("score")))
    genres = F.concat(F.array(F.lit(None).cast("string")), F.coalesce("genres", F.array().cast("array<string>")))
    order = Window.partitionBy("chart", "genre").orderBy(F.desc("score"), "id")
    return (films.select("id", "title", genres.alias("genres"), F.inline(scores)).filter("score is not null")
            .select("chart", F.explode("genres").alias("genre"), "id", "title", "score")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("chart", "genre", "rank", "id", "title", "score"))
