"""Revenue scoring with Spark ML pipelines.

Features are the ones the movie feed carries: popularity, vote_count,
vote_average, release_year and primary_genre. The pipeline casts, imputes
missing numbers (a message may lack a date or send a count as text), one-hot
encodes the genre with an extra slot for unseen genres, and fits a linear
regressor. Every stage is a plain Spark ML stage, so the fitted model scores a
table or a stream alike and the saved model reloads anywhere.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import (
    Imputer, ImputerModel, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.values import DECIMAL_NUMBER, decimal_number, strict_year, \
    whole_number

FEATURE_COLUMNS = ["original_title", "primary_genre", "popularity", "vote_count",
                   "vote_average", "release_year"]
NUMERIC = ["popularity", "vote_count", "vote_average", "release_year"]


def revenue_pipeline(label_col: str = "revenue") -> Pipeline:
    """Unfitted pipeline from the feature columns to ``prediction``."""
    cast = SQLTransformer(statement=(
        "SELECT *, " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}_d" for c in NUMERIC)
        + " FROM __THIS__"))
    impute = Imputer(inputCols=[f"{c}_d" for c in NUMERIC],
                     outputCols=[f"{c}_f" for c in NUMERIC], strategy="median")
    index = StringIndexer(inputCol="primary_genre", outputCol="genre_idx", handleInvalid="keep")
    encode = OneHotEncoder(inputCols=["genre_idx"], outputCols=["genre_vec"],
                           handleInvalid="keep", dropLast=False)
    assemble = VectorAssembler(inputCols=[f"{c}_f" for c in NUMERIC] + ["genre_vec"],
                               outputCol="features", handleInvalid="keep")
    regress = LinearRegression(featuresCol="features", labelCol=label_col,
                               predictionCol="prediction", solver="normal", regParam=0.0)
    return Pipeline(stages=[cast, impute, index, encode, assemble, regress])


def catalogue_training_rows(records: DataFrame) -> DataFrame:
    """Catalogue films with known revenue, in feature-column form."""
    revenue = whole_number(F.col("revenue"))
    first_genre = F.trim(F.try_element_at(F.col("genre_names"), F.lit(1)))
    return (records.filter(F.col("movie_id").isNotNull() & (revenue > 0))
            .select("line_no", "movie_id", "original_title",
                    F.coalesce(first_genre, F.lit("Unknown")).alias("primary_genre"),
                    decimal_number(F.col("popularity")).alias("popularity"),
                    whole_number(F.col("vote_count")).alias("vote_count"),
                    F.when(F.col("vote_average").rlike(DECIMAL_NUMBER),
                           F.col("vote_average").try_cast("double")).alias("vote_average"),
                    strict_year(F.col("release_date")).alias("release_year"),
                    revenue.cast("double").alias("revenue")))


def train_revenue_model(training: DataFrame) -> PipelineModel:
    """Fit :func:`revenue_pipeline` on rows with a ``revenue`` label."""
    return revenue_pipeline().fit(training)


def film_value_pipeline(label_col: str = "revenue") -> Pipeline:
    """Unfitted pipeline from the feature columns to ``predicted_revenue``, for films of any size.

    Revenues and vote counts span many orders of magnitude, so it works on their
    logarithms: a few huge films don't set the level for all others.
    """
    def log_of(c: str) -> str:
        value = f"CAST({c} AS DOUBLE)"
        return f"SIGN({value}) * LOG1P(ABS({value}))" if c != "release_year" else value

    numbers = SQLTransformer(statement="SELECT *, " + ", ".join(f"{log_of(c)} AS {c}_d" for c in NUMERIC)
                             + " FROM __THIS__")
    impute = Imputer(inputCols=[f"{c}_d" for c in NUMERIC], outputCols=[f"{c}_f" for c in NUMERIC], strategy="median")
    index = StringIndexer(inputCol="primary_genre", outputCol="genre_idx", handleInvalid="keep")
    encode = OneHotEncoder(inputCols=["genre_idx"], outputCols=["genre_vec"], handleInvalid="keep", dropLast=False)
    assemble = VectorAssembler(inputCols=[f"{c}_f" for c in NUMERIC] + ["genre_vec"], outputCol="features")
    regress = LinearRegression(featuresCol="features", labelCol=f"log_{label_col}", predictionCol="log_prediction",
                               regParam=0.01)
    revenue = SQLTransformer(statement="SELECT *, EXP(log_prediction) AS predicted_revenue FROM __THIS__")
    return Pipeline(stages=[numbers, impute, index, encode, assemble, regress, revenue])


def as_definition(model: PipelineModel, refit_imputer: bool = True) -> Pipeline:
    """A pipeline definition built from a fitted model, fit on unlabelled rows.

    The regressor and the genre encoding stay fitted, so the feature layout the
    coefficients expect never changes. With ``refit_imputer`` the imputer is
    left unfitted: fitting the definition on a feature table (or on each
    micro-batch) re-estimates the fill-in medians from those rows. Without it,
    fitting returns the original model unchanged.
    """
    stages = []
    for stage in model.stages:
        if refit_imputer and isinstance(stage, ImputerModel):
            stages.append(Imputer(inputCols=stage.getInputCols(),
                                  outputCols=stage.getOutputCols(),
                                  strategy=stage.getStrategy()))
        else:
            stages.append(stage)
    return Pipeline(stages=stages)


def fit_saved_pipeline(path: str, features: DataFrame) -> PipelineModel:
    """Load a saved pipeline definition and fit it on ``features``."""
    return Pipeline.load(path).fit(features)


def score_revenue(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Feature columns plus ``revenue`` (the prediction), one row per input row.

    Built as a projection of the model's output, never as a join back on the
    title, so films sharing a title are never paired with each other.
    """
    return (model.transform(features)
            .select(*FEATURE_COLUMNS, F.col("prediction").alias("revenue")))


def filter_garbled_titles(df: DataFrame) -> DataFrame:
    """Drop rows whose original title is null or contains ``??``."""
    return df.filter(F.col("original_title").isNotNull()
                     & ~F.col("original_title").contains("??"))


def evaluate(predictions: DataFrame, label_col: str = "revenue") -> dict[str, float]:
    """RMSE and R^2 of ``prediction`` against ``label_col``."""
    ev = RegressionEvaluator(labelCol=label_col, predictionCol="prediction")
    return {m: ev.setMetricName(m).evaluate(predictions) for m in ("rmse", "r2")}
