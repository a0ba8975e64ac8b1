"""The batch run over CSV files, and streams started from the command line."""

from __future__ import annotations

import os
from collections import Counter

from cinemetric.__main__ import main
from tests.test_revenue import standin_rows


def test_predictions_with_a_saved_model(spark, data_root, tmp_dir):
    from cinemetric.operators import revenue as rev
    from cinemetric.plans.revenue import movie_feature_table
    tables = os.path.join(data_root, "sf0.01")
    model = rev.train_revenue_model(standin_rows(spark))
    model.write().save(f"{tmp_dir}/model")
    main(["predict", f"{tables}/movie_messages.parquet", tables, f"{tmp_dir}/sink", f"{tmp_dir}/ckpt",
          "--model", f"{tmp_dir}/model", "--trigger", "availableNow", "--option", "maxFilesPerTrigger=1"])
    expected = rev.score_revenue(rev.filter_garbled_titles(movie_feature_table(spark, tables)), model)
    got = spark.read.parquet(f"{tmp_dir}/sink").select("original_title", "revenue")
    assert Counter(map(tuple, got.collect())) == Counter(
        map(tuple, expected.select("original_title", "revenue").collect()))
