"""Revenue model jobs: a recoverable stand-in label, saved definitions and the
streaming scorers agreeing with batch scoring."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cinemetric.operators import revenue as rev
from cinemetric.plans import revenue as plans
from tests.helpers import assert_same


def standin_rows(spark, n=400):
    # Made-up films whose revenue is an exact linear function of the features.
    genres = ["Comedy", "Drama", "Horror", "Unknown"]
    rows = []
    for i in range(n):
        pop, votes, avg, year = (i % 97) / 3.0, (i * 37) % 5000, (i % 11) / 1.5, 1950 + i % 70
        g = genres[i % 4]
        label = 10000 + 1000 * pop + 50 * votes + 300 * avg + 20 * year + 5000 * genres.index(g)
        rows.append((i, f"T{i}", g, pop, votes, avg, year, float(label)))
    return spark.createDataFrame(rows, "line_no long, original_title string, primary_genre string, "
                                       "popularity double, vote_count long, vote_average double, "
                                       "release_year int, revenue double")


def test_pipeline_recovers_a_linear_label(spark):
    rows = standin_rows(spark)
    model = rev.train_revenue_model(rows)
    scored = model.transform(rows).select("revenue", "prediction").collect()
    assert all(abs(r.revenue - r.prediction) < 1e-3 * max(1.0, abs(r.revenue)) for r in scored)


def test_saved_definition_refits_to_the_same_model(spark, tmp_dir):
    rows = standin_rows(spark)
    model = rev.train_revenue_model(rows)
    path = os.path.join(tmp_dir, "definition")
    rev.as_definition(model, refit_imputer=False).write().save(path)
    unlabelled = rows.drop("revenue")
    refit = rev.fit_saved_pipeline(path, unlabelled)
    a = {r.original_title: r.revenue for r in rev.score_revenue(unlabelled, model).collect()}
    b = {r.original_title: r.revenue for r in rev.score_revenue(unlabelled, refit).collect()}
    assert_same(b, a)


def test_saved_definition_refits_only_the_imputer(spark, tmp_dir):
    rows = standin_rows(spark)
    model = rev.train_revenue_model(rows)
    path = plans.save_definition(model, os.path.join(tmp_dir, "definition"))
    # Made-up feature rows with a missing year: the refit median fills it in.
    unlabelled = rows.drop("revenue").limit(40).union(
        spark.createDataFrame([(999, "Gap", "Drama", 3.0, 10, 5.0, None)],
                              rows.drop("revenue").schema))
    refit = rev.fit_saved_pipeline(path, unlabelled)
    full = {r.original_title: r.revenue for r in rev.score_revenue(unlabelled, model).collect()}
    again = {r.original_title: r.revenue for r in rev.score_revenue(unlabelled, refit).collect()}
    complete = [t for t in full if t != "Gap"]
    assert_same({t: again[t] for t in complete}, {t: full[t] for t in complete})
    assert again["Gap"] is not None


def test_scoring_keeps_one_row_per_input_even_with_shared_titles(spark):
    rows = standin_rows(spark, 60).withColumn("original_title", F.lit("Same"))
    model = rev.train_revenue_model(standin_rows(spark))
    assert rev.score_revenue(rows.drop("revenue"), model).count() == 60


def test_garbled_title_filter(spark):
    df = spark.createDataFrame([("a??",), ("ab?",), (None,)], "original_title string")
    assert [r.original_title for r in rev.filter_garbled_titles(df).collect()] == ["ab?"]


def test_train_revenue_model_holds_out_rows(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    held_out = plans.train_revenue_model(spark, data_dir)
    assert held_out.count() > 0
    assert held_out.filter(F.col("prediction").isNull()).count() == 0


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_stream_scoring_equals_batch_scoring(spark, sf_dir):
    model = plans.house_model(spark, sf_dir)
    streamed = plans.revenue_prediction_job(spark, sf_dir, model)
    batch = rev.score_revenue(rev.filter_garbled_titles(plans.movie_feature_table(spark, sf_dir)),
                              model)
    key = ["original_title", "primary_genre", "popularity", "vote_count", "vote_average",
           "release_year", "revenue"]
    from collections import Counter
    assert Counter(map(tuple, streamed.select(*key).collect())) == \
        Counter(map(tuple, batch.select(*key).collect()))
    assert streamed.filter(F.col("original_title").contains("??")).count() == 0


def test_refit_each_batch_scores_every_kept_record(spark, sf_dir):
    out = plans.revenue_refit_each_batch(spark, sf_dir)
    kept = rev.filter_garbled_titles(plans.movie_feature_table(spark, sf_dir)).count()
    assert out.count() == kept


def test_listing_scoring_keeps_every_row(spark, sf_dir):
    scored = plans.revenue_scoring_listing(spark, sf_dir)
    listing = spark.read.parquet(os.path.join(sf_dir, "discover_movies.parquet"))
    assert scored.count() == listing.count()
    assert scored.filter(F.col("revenue").isNull()).count() == 0


def test_held_out_accuracy_on_a_recoverable_label(spark):
    rows = standin_rows(spark, 500)
    train, test = plans._split(rows)
    model = rev.train_revenue_model(train)
    metrics = rev.evaluate(model.transform(test))
    assert test.count() > 50
    assert metrics["r2"] > 0.999999
