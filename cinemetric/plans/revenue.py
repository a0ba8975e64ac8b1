"""Revenue model jobs: train on the catalogue, fit a saved definition, score
the listing, and the two streaming scorers.

When no model is supplied, the jobs train the house model on the catalogue
films of the same folder that have a known revenue.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions.genres import with_primary_genre
from cinemetric.functions.values import decimal_number, strict_year, whole_number
from cinemetric.operators import revenue as rev
from cinemetric.operators.drift import population_stability
from cinemetric.plans.catalogue import GENRES, NO_LISTS, catalogue_records, latest_films
from cinemetric.plans.store import BatchLog
from cinemetric.session import scratch_dir, table, written
from cinemetric.sources.messages import movie_numbers, parse_movie_messages
from cinemetric.streaming import jobs, runner

TRAIN_FRACTION = 0.8
SPLIT_SEED = 42


def _split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    # Split on a hash of the line number: independent of partitioning.
    bucket = F.abs(F.xxhash64(F.col("line_no"), F.lit(SPLIT_SEED))) % 100
    return (rows.filter(bucket < int(TRAIN_FRACTION * 100)),
            rows.filter(bucket >= int(TRAIN_FRACTION * 100)))


def house_model(spark: SparkSession, base_dir: str) -> PipelineModel:
    """The revenue model trained on all catalogue films with known revenue.

    The training rows are cached while the pipeline fits: the imputer, the
    indexer and the regressor each take a pass over them.
    """
    rows = rev.catalogue_training_rows(catalogue_records(spark, base_dir, GENRES)).persist()
    try:
        return rev.train_revenue_model(rows)
    finally:
        rows.unpersist()


def train_revenue_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on 80% of the catalogue films with known revenue and return the
    held-out 20% with their predictions (line_no, movie_id, revenue, prediction)."""
    rows = rev.catalogue_training_rows(catalogue_records(spark, base_dir, GENRES))
    train, test = _split(rows)
    train = train.persist()
    try:
        model = rev.train_revenue_model(train)
    finally:
        train.unpersist()
    return model.transform(test).select("line_no", "movie_id", "revenue", "prediction")


def save_definition(model: PipelineModel, path: str) -> str:
    """Save a fitted model as a pipeline definition that re-fits to itself."""
    rev.as_definition(model).write().save(path)
    return path


def movie_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows of the landed MOVIE records (batch)."""
    lookup = jobs.genre_lookup(spark, base_dir)
    events = parse_movie_messages(table(spark, base_dir, "movie_messages"), lookup)
    return events.select(*rev.FEATURE_COLUMNS)


def fit_saved_revenue_model(spark: SparkSession, base_dir: str,
                            definition_path: str | None = None) -> DataFrame:
    """Load a saved model definition, fit it on the MOVIE feature table and
    return that table scored with the fitted model.

    Without ``definition_path`` the house model is saved first and used.
    """
    if definition_path is None:
        definition_path = save_definition(house_model(spark, base_dir),
                                          scratch_dir(spark, "revenue_definition"))
    features = movie_feature_table(spark, base_dir)
    model = rev.fit_saved_pipeline(definition_path, features)
    return rev.score_revenue(features, model)


def listing_features(listing: DataFrame, genre_names: DataFrame) -> DataFrame:
    """Feature rows of listing films: primary genre and strict release year added."""
    out = with_primary_genre(listing, "genre_ids", "primary_genre", genre_names)
    return out.select("movie_id", "original_title", "primary_genre", "popularity",
                      "vote_count", "vote_average",
                      strict_year(F.col("release_date")).alias("release_year"))


def revenue_scoring_listing(spark: SparkSession, base_dir: str,
                            model: PipelineModel | None = None) -> DataFrame:
    """Score every listing row (copies across pages included) with ``model``."""
    model = model or house_model(spark, base_dir)
    features = listing_features(table(spark, base_dir, "discover_movies"),
                                table(spark, base_dir, "genre_names"))
    return (model.transform(features)
            .select("movie_id", "original_title", "primary_genre", "popularity",
                    "vote_count", "vote_average", "release_year",
                    F.col("prediction").alias("revenue")))


def revenue_prediction_job(spark: SparkSession, base_dir: str,
                           model: PipelineModel | None = None) -> DataFrame:
    """Stream MOVIE records, score them and append to ``movie_revenue_prediction``."""
    model = model or house_model(spark, base_dir)
    root = scratch_dir(spark, "revenue_prediction")
    q = jobs.start_revenue_prediction(
        spark, jobs._source(base_dir, "movie_messages"), jobs.genre_lookup(spark, base_dir), model,
        f"{root}/movie_revenue_prediction", f"{root}/checkpoint")
    runner.run_to_completion(q)
    return BatchLog(spark, f"{root}/movie_revenue_prediction").read(jobs.SCORED)


def revenue_refit_each_batch(spark: SparkSession, base_dir: str,
                             definition: Pipeline | None = None) -> DataFrame:
    """Streaming scorer that refits ``definition`` on every micro-batch."""
    fallback = None
    if definition is None:
        fallback = house_model(spark, base_dir)
        definition = rev.as_definition(fallback)
    root = scratch_dir(spark, "revenue_refit")
    q = jobs.start_refit_each_batch(
        spark, jobs._source(base_dir, "movie_messages"), jobs.genre_lookup(spark, base_dir),
        definition, f"{root}/scored", f"{root}/checkpoint", fallback=fallback)
    runner.run_to_completion(q)
    return BatchLog(spark, f"{root}/scored").read(jobs.SCORED)


def revenue_backtest_job(spark: SparkSession, base_dir: str, split_year: int = 2015,
                         model_path: str | None = None) -> DataFrame:
    """Predict films from ``split_year`` on with a model that knows only earlier ones.

    The model is fitted, saved to ``model_path`` (a new folder by default), loaded from there
    and then only applied, as a scoring job would do long after the training. Returns each
    later film's true and predicted revenue.
    """
    films = latest_films(spark, base_dir, GENRES).filter("released is not null")
    rows = written(rev.catalogue_training_rows(films).withColumn("log_revenue", F.log("revenue")), "backtest-films")
    path = model_path or scratch_dir(spark, "backtest_model")
    rev.film_value_pipeline().fit(rows.filter(F.col("release_year") < split_year)).write().save(path)
    later = rows.filter(F.col("release_year") >= split_year)
    return PipelineModel.load(path).transform(later).select(
        F.col("movie_id").alias("id"), "release_year", F.col("revenue").cast("bigint"), "predicted_revenue")


def revenue_feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether films on the MOVIE stream still resemble the training films, by numeric feature.

    A large ``psi`` says that the revenue model should be trained anew.
    """
    numbers = ["popularity", "vote_count", "vote_average"]
    films = latest_films(spark, base_dir, NO_LISTS).filter(whole_number(F.col("revenue")) > 0)
    trained = films.select(*[decimal_number(F.col(c)).alias(c) for c in numbers],
                           F.year("released").alias("release_year"))
    records = table(spark, base_dir, "movie_messages").dropDuplicates(["kafka_partition", "msg_offset"])
    return population_stability(trained, movie_numbers(records, numbers), [*numbers, "release_year"])
