"""Catalogue jobs against a brute-force Python reading of the same lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinemetric.plans import catalogue as cat
from tests import brute
from tests.helpers import as_map, assert_same, landed_rows


@pytest.fixture(scope="module")
def movies(data_dir):
    return brute.movies(landed_rows(data_dir, "movie_lines", ["line_no", "line"]))


def test_movie_catalogue_scan(spark, data_dir, movies):
    got = as_map(cat.movie_catalogue_scan(spark, data_dir), ["line_no"],
                 ["id", "original_title", "release_date", "vote_average", "genres", "companies"])
    exp = {m.line_no: (brute.whole(m.f(5)), m.f(8), m.f(14), brute.decimal(m.f(22)),
                       m.names(3), m.names(12)) for m in movies if m.is_data}
    got = {k: tuple(list(x) if isinstance(x, list) else x for x in v) for k, v in got.items()}
    assert_same(got, exp)


def test_catalogue_line_validation(spark, data_dir, movies):
    got = as_map(cat.catalogue_line_validation(spark, data_dir), ["line_no"],
                 ["fields", "genre_ok", "rating_ok"])
    assert_same(got, brute.line_validation(movies))


def test_genre_year_distribution(spark, data_dir, movies):
    got = as_map(cat.genre_year_distribution(spark, data_dir), ["genre", "year"], ["count"])
    assert_same(got, dict(brute.genre_year_distribution(movies)))


def test_genre_rollup(spark, data_dir, movies):
    got = as_map(cat.genre_rollup(spark, data_dir), ["genre", "year"], ["count"])
    exp = dict(brute.genre_year_distribution(movies))
    exp |= {(genre, None): n for genre, n in dict(brute.genre_totals(movies)).items()}
    assert_same(got, exp)


def test_genre_distribution_job_and_rerun(spark, data_dir, movies, tmp_dir):
    first = as_map(cat.genre_distribution_job(spark, data_dir, out_root=tmp_dir),
                   ["name"], ["count"])
    assert_same(first, dict(brute.genre_totals(movies)))
    again = as_map(cat.genre_distribution_job(spark, data_dir, out_root=tmp_dir),
                   ["name"], ["count"])
    assert again == first
    by_year = spark.read.text(f"{tmp_dir}/results/*/dist_by_genre/by_year")
    assert by_year.count() == 2 * len(brute.genre_year_distribution(movies))


def test_rating_jobs(spark, data_dir, movies, tmp_dir):
    got = as_map(cat.avg_rating_by_genre_job(spark, data_dir, out_root=tmp_dir),
                 ["name"], ["avg_rating", "n"])
    assert_same(got, brute.average_rating_by(movies, 3))
    got = as_map(cat.avg_rating_by_company_job(spark, data_dir, out_root=tmp_dir),
                 ["name"], ["avg_rating", "n"])
    assert_same(got, brute.average_rating_by(movies, 12))
    lines = spark.read.text(f"{tmp_dir}/results/*/avg_rate_by_company").collect()
    assert any(r.value.endswith("\t") for r in lines)  # a null mean is an empty field


def test_avg_rating_by_genre_year(spark, data_dir, movies):
    got = as_map(cat.avg_rating_by_genre_year(spark, data_dir), ["genre", "year"],
                 ["avg_rating", "n"])
    assert_same(got, brute.average_rating_by_genre_year(movies))


def test_movies_per_year(spark, data_dir, movies):
    got = as_map(cat.movies_per_year(spark, data_dir), ["year"], ["records"])
    assert_same(got, dict(brute.movies_per_year(movies)))


def test_pair_counts(spark, data_dir, movies):
    got = as_map(cat.genre_cooccurrence(spark, data_dir), ["genre_a", "genre_b"], ["count"])
    assert_same(got, dict(brute.genre_cooccurrence(movies)))
    got = as_map(cat.company_genre_counts(spark, data_dir), ["company", "genre"], ["films"])
    assert_same(got, dict(brute.company_genre_counts(movies)))
    got = as_map(cat.country_genre_counts(spark, data_dir), ["country", "genre"], ["films"])
    assert_same(got, dict(brute.country_genre_counts(movies)))


def test_top_companies_per_genre(spark, data_dir, movies):
    got = as_map(cat.top_companies_per_genre(spark, data_dir), ["genre", "rank"],
                 ["company", "films"])
    assert_same(got, brute.top_companies_per_genre(movies))


def test_money_and_votes(spark, data_dir, movies):
    got = as_map(cat.vote_weighted_rating_by_genre(spark, data_dir), ["genre"],
                 ["films", "votes", "weighted_rating"])
    assert_same(got, brute.vote_weighted(movies))
    got = as_map(cat.revenue_by_genre(spark, data_dir), ["genre"],
                 ["films", "total_revenue", "mean_revenue"])
    assert_same(got, brute.revenue_by_genre(movies))
    got = as_map(cat.company_return_on_budget(spark, data_dir), ["company"],
                 ["films", "total_budget", "total_revenue", "ratio"])
    assert_same(got, brute.company_return_on_budget(movies))


def test_language_runtime_histogram(spark, data_dir, movies):
    got = as_map(cat.language_summary(spark, data_dir), ["language"],
                 ["films", "mean_rating", "mean_popularity"])
    assert_same(got, brute.language_summary(movies))
    got = as_map(cat.runtime_by_genre(spark, data_dir), ["genre"],
                 ["films", "min_runtime", "max_runtime", "mean_runtime"])
    assert_same(got, brute.runtime_by_genre(movies))
    got = as_map(cat.rating_histogram_by_genre(spark, data_dir), ["genre", "bucket"], ["films"])
    assert_same(got, dict(brute.rating_histogram(movies)))


def test_collection_summary(spark, data_dir, movies):
    got = as_map(cat.collection_summary(spark, data_dir), ["collection_id"],
                 ["name", "films", "total_revenue"])
    assert_same(got, brute.collection_summary(movies))


def test_identity_reports(spark, data_dir, movies, tmp_dir):
    got = as_map(cat.title_collisions(spark, data_dir), ["title"], ["ids", "records"])
    assert_same(got, brute.title_collisions(movies))
    got = as_map(cat.duplicate_movie_ids(spark, data_dir), ["id"],
                 ["lines", "distinct_dates", "identical"])
    assert_same(got, brute.duplicate_movie_ids(movies))
    got = as_map(cat.catalogue_upsert_by_id(spark, data_dir, store_root=tmp_dir), ["id"],
                 ["line_no", "original_title", "release_date", "vote_average"])
    assert_same(got, brute.latest_by_id(movies))
    again = as_map(cat.catalogue_upsert_by_id(spark, data_dir, store_root=tmp_dir), ["id"],
                   ["line_no", "original_title", "release_date", "vote_average"])
    assert again == got


def test_rating_quantiles(spark, data_dir, movies):
    got = as_map(cat.approx_rating_quantiles_by_genre(spark, data_dir), ["genre"],
                 ["n", "median", "p90"])
    per_genre = {}
    for m in movies:
        if m.is_data and m.names(3) is not None and brute.decimal(m.f(22)) is not None:
            for g in m.names(3):
                per_genre.setdefault(g.strip(" "), []).append(brute.decimal(m.f(22)))
    assert set(got) == set(per_genre)
    for g, values in per_genre.items():
        values.sort()
        n, median, p90 = got[g]
        assert n == len(values)
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, median), (0.9, p90)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_company_components(spark, data_dir, movies):
    got = as_map(cat.company_collaboration_components(spark, data_dir), ["company_id"],
                 ["component", "size"])
    assert_same(got, brute.components(movies))


def test_plan_has_no_python_and_pushes_columns(spark, data_dir):
    plan = cat.genre_year_distribution(spark, data_dir)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "HashAggregate" in plan


def test_odd_rows_of_the_list_grammar(spark):
    # Made-up catalogue lines covering the list and date corner cases.
    lines = [
        (1, 'False,,0,"[{\'id\': None, \'name\': \'A\'}]",,1,t,en,x,o,1.0,p,'
            '"[{\'name\': \'Sag\\xa0F\', \'id\': 3}]",[],1995-13-01,0,90,[],R,,x,False,5,1'),
        (2, 'False,,0,"[{\'name\': \'a\'}, {\'id\': 2}]",,2,t,en,x,o,1.0,p,[],[],1995-1-5,0,90'),
        (3, 'False,,0,"{\'id\': 1, \'name\': \'solo\'}",,3,t,en,x,o,1.0,p,[],[],95-10-30'),
        (4, 'False,,0,"[{\'id\': 1, \'name\': ""Kes\'s""}]",,4,t,en,x,o,1.0,p,[],[],1995'),
        (5, ''),
        (6, 'adult,belongs_to_collection,budget,genres,homepage,id'),
    ]
    df = spark.createDataFrame(lines, "line_no long, line string") \
        .withColumn("source_file", F.lit("f"))
    from cinemetric.operators import catalogue as ops
    from cinemetric.sources.catalogue import movie_records
    got = {r.line_no: (r.genre_names, r.company_names)
           for r in movie_records(df).collect()}
    assert got[1] == (["A"], ["Sag\xa0F"])
    assert got[2][0] is None
    assert got[3][0] is None
    assert got[4][0] == ["Kes's"]
    assert set(got) == {1, 2, 3, 4}
    years = {(r.genre, r.year) for r in ops.genre_year_distribution(movie_records(df)).collect()}
    assert years == {("A", 1996), ("Kes's", -1)}


def test_line_validation_writes_its_quarantine(spark, data_dir, movies, tmp_dir):
    path = f"{tmp_dir}/quarantine"
    cat.catalogue_line_validation(spark, data_dir, quarantine_path=path)
    got = {(r.line_no, r.line) for r in spark.read.parquet(path).collect()}
    exp = {(n, m.line) for n, (f, g, r) in brute.line_validation(movies).items()
           for m in movies if m.line_no == n and not g and not r}
    assert got == exp


def test_csv_files_read_like_landed_lines(spark, data_dir, tmp_dir):
    from cinemetric.sources.catalogue import MOVIE_COLUMNS, read_movie_csv, split_movie_lines
    lines = spark.read.parquet(f"{data_dir}/movie_lines.parquet")
    nonblank = lines.filter(F.trim("line") != "")
    nonblank.select("line").write.text(f"{tmp_dir}/movies")
    from_files = read_movie_csv(spark, f"{tmp_dir}/movies").select(*MOVIE_COLUMNS)
    from_lines = split_movie_lines(nonblank).select(*MOVIE_COLUMNS)
    assert sorted(map(tuple, from_files.collect()), key=repr) == \
        sorted(map(tuple, from_lines.collect()), key=repr)
