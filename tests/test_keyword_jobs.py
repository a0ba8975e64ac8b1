"""Keyword jobs against a brute-force Python reading of the same lines."""

from __future__ import annotations

import csv

import pytest
from tests import brute
from tests.helpers import assert_same, landed_rows


@pytest.fixture(scope="module")
def kw_rows(data_dir):
    return landed_rows(data_dir, "keyword_lines", ["line_no", "line"])


@pytest.fixture(scope="module")
def kw_recs(kw_rows):
    return brute.keyword_records(kw_rows)


@pytest.fixture(scope="module")
def movies(data_dir):
    return brute.movies(landed_rows(data_dir, "movie_lines", ["line_no", "line"]))


def test_pagerank_small_graph(spark):
    # Made-up keyword records: a triangle, a pair, and a keyword alone.
    rows = [(1, "a"), (1, "b"), (2, "b"), (2, "c"), (3, "a"), (3, "c"), (4, "d"), (4, "e"),
            (5, "z")]
    from cinemetric.operators.graph import incidence_pagerank
    inc = spark.createDataFrame(rows, "group long, node string")
    got = {r.node: r.rank for r in incidence_pagerank(inc).collect()}
    recs = [(g, 0, [{"name": n} for gg, n in rows if gg == g]) for g in {g for g, _ in rows}]
    exp = brute.pagerank(recs)
    assert_same(got, exp, rel=1e-8, abs_=1e-10)
