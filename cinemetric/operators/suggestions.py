"""Genres for films that list none, from the words that films of each genre use."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def film_terms(overview: Column, keywords: Column) -> Column:
    """Words of three letters or more in the overview, and whole keywords."""
    words = F.filter(F.split(F.lower(F.coalesce(overview, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 2)
    whole = F.transform(F.coalesce(keywords, F.array().cast("array<string>")), lambda k: F.concat(F.lit("#"), F.lower(k)))
    return F.array_distinct(F.concat(words, whole))


def suggest_genres(films: DataFrame, k: int = 3, features: int = 1 << 18) -> DataFrame:
    """(id, rank, genre, probability): the ``k`` likeliest genres of films without any.

    ``films`` has id, ``terms`` and ``genres``. A film with several genres is an example of
    each. Films without terms get the genres that are most frequent overall.
    """
    known = films.filter(F.size("genres") > 0).select("terms", F.explode(F.array_distinct("genres")).alias("genre"))
    if known.isEmpty():
        return films.sparkSession.createDataFrame([], "id bigint, rank int, genre string, probability double")
    model = Pipeline(stages=[
        StringIndexer(inputCol="genre", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="skip"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=features, binary=True),
        NaiveBayes()]).fit(known)
    names = F.array(*map(F.lit, model.stages[0].labels))
    unknown = films.filter(F.coalesce(F.size("genres"), F.lit(0)) <= 0).select("id", "terms")
    scored = model.stages[2].transform(model.stages[1].transform(unknown))
    pairs = F.arrays_zip(vector_to_array("probability").alias("probability"), names.alias("genre"))
    best = F.slice(F.reverse(F.array_sort(pairs)), 1, k)
    return (scored.select("id", F.posexplode(best).alias("place", "best"))
            .select("id", (F.col("place") + 1).alias("rank"), "best.genre", "best.probability"))
