"""What was known of production companies at the time of each of their films."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def track_records(films: DataFrame) -> DataFrame:
    """(id, company, release_date, prior_films, prior_known, prior_mean_revenue) per film and company.

    ``films`` has one row per film: id, companies, release_date and revenue (null if unknown).
    A company's films are first added up by day. The running totals then go over days, not
    films, and hold those strictly before; a company with very many films has no more days
    than others.
    """
    credits = films.select("id", "release_date", "revenue", F.explode(F.array_distinct("companies")).alias("company"))
    days = credits.groupBy("company", "release_date").agg(
        F.count(F.lit(1)).alias("films"), F.count("revenue").alias("known"),
        F.sum(F.col("revenue").cast("decimal(38,0)")).alias("revenue"))
    before = Window.partitionBy("company").orderBy("release_date").rowsBetween(Window.unboundedPreceding, -1)
    totals = days.select(
        "company", "release_date", F.coalesce(F.sum("films").over(before), F.lit(0)).alias("prior_films"),
        F.coalesce(F.sum("known").over(before), F.lit(0)).alias("prior_known"),
        F.sum("revenue").over(before).cast("double").alias("prior_revenue"))
    return (credits.select("id", "company", "release_date").join(totals, ["company", "release_date"])
            .select("id", "company", "release_date", "prior_films", "prior_known",
                    F.try_divide("prior_revenue", "prior_known").alias("prior_mean_revenue")))
