"""The command line runs the batch jobs and feeds into new folders."""

from __future__ import annotations

import os

from cinemetric.__main__ import main
from cinemetric.plans.store import KeyedTable


def test_batch_and_feed_commands(spark, data_root, tmp_dir):
    tables = os.path.join(data_root, "sf0.01")
    main(["batch", "keyword_count", tables, os.path.join(tmp_dir, "out")])
    stored = KeyedTable(spark, os.path.join(tmp_dir, "out", "tables", "keyword_count"),
                        ["name"]).read()
    assert stored.count() > 0
    main(["feed", "MOVIE", tables, os.path.join(tmp_dir, "topics"), "--draws", "200"])
    assert spark.read.text(os.path.join(tmp_dir, "topics", "MOVIE")).count() > 0
