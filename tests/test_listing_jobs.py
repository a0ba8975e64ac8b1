"""Listing, review and feed jobs: DuckDB statements of the results and brute-force checks."""

from __future__ import annotations

import json
import os

import duckdb
import pytest

from cinemetric.plans import listing as lst
from tests import brute
from tests.helpers import assert_same, landed_rows

SQL_CHECKED = {
    "review_summary_by_movie": (lst.review_summary_by_movie, lst.REVIEW_SUMMARY_BY_MOVIE_SQL,
                                ["movie_id"]),
    "reviewer_activity": (lst.reviewer_activity, lst.REVIEWER_ACTIVITY_SQL, ["author"]),
    "monthly_review_volume": (lst.monthly_review_volume, lst.MONTHLY_REVIEW_VOLUME_SQL,
                              ["month"]),
    "top_reviewed_movies": (lst.top_reviewed_movies, lst.TOP_REVIEWED_MOVIES_SQL, ["rank"]),
    "review_dedup": (lst.review_dedup, lst.REVIEW_DEDUP_SQL, ["review_id"]),
    "movies_with_rated_review": (lst.movies_with_rated_review, lst.MOVIES_WITH_RATED_REVIEW_SQL,
                                 ["movie_id"]),
    "review_vs_vote_gap": (lst.review_vs_vote_gap, lst.REVIEW_VS_VOTE_GAP_SQL, ["movie_id"]),
    "review_rating_by_primary_genre": (lst.review_rating_by_primary_genre,
                                       lst.REVIEW_RATING_BY_PRIMARY_GENRE_SQL,
                                       ["primary_genre"]),
    "listing_duplicates": (lst.listing_duplicates, lst.LISTING_DUPLICATES_SQL, ["movie_id"]),
    "listing_rank_drift": (lst.listing_rank_drift, lst.LISTING_RANK_DRIFT_SQL, ["movie_id"]),
    "primary_genre_distribution": (lst.primary_genre_distribution,
                                   lst.PRIMARY_GENRE_DISTRIBUTION_SQL, ["primary_genre"]),
}


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("movie_reviews", "discover_movies", "genre_names"):
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def keyed(rows, cols, keys):
    out = {}
    for r in rows:
        d = dict(zip(cols, r))
        k = tuple(normalise(d[c]) for c in keys)
        out[k] = tuple(normalise(d[c]) for c in cols if c not in keys)
    return out


@pytest.mark.parametrize("name", sorted(SQL_CHECKED))
def test_matches_the_sql_statement(spark, data_dir, name):
    fn, sql, keys = SQL_CHECKED[name]
    df = fn(spark, data_dir)
    cols = df.columns
    got = keyed([tuple(r) for r in df.collect()], cols, keys)
    res = duck(data_dir).execute(sql)
    dcols = [d[0] for d in res.description]
    assert dcols == cols
    exp = keyed(res.fetchall(), dcols, keys)
    assert_same(got, exp, rel=1e-9, abs_=1e-9)


def test_distinct_reviewers_within_two_percent(spark, data_dir):
    got = {r.movie_id: r.est_authors
           for r in lst.approx_distinct_reviewers_per_movie(spark, data_dir).collect()}
    exp = dict(duck(data_dir).execute(
        "SELECT movie_id, count(DISTINCT author) FROM movie_reviews GROUP BY 1").fetchall())
    assert set(got) == set(exp)
    for k, true in exp.items():
        assert abs(got[k] - true) <= max(1, 0.02 * true)


@pytest.fixture(scope="module")
def listing_rows(data_dir):
    return landed_rows(data_dir, "discover_movies", ["page", "position", "movie_id"])


def test_sample_movies_matches_the_hash_rule(spark, data_dir, listing_rows):
    got = {r.draw_id: (r.page, r.position, r.movie_id)
           for r in lst.sample_movies(spark, data_dir, n=500).collect()}
    assert got == brute.sample(listing_rows, 500)


def test_sample_does_not_depend_on_partitioning(spark, data_dir):
    from cinemetric.operators import feeds
    listing = spark.read.parquet(os.path.join(data_dir, "discover_movies.parquet"))
    a = feeds.sample_movies(spark, listing, 300).select("draw_id", "movie_id")
    b = feeds.sample_movies(spark, listing.repartition(7), 300).select("draw_id", "movie_id")
    assert sorted(a.collect()) == sorted(b.collect())


def test_feed_messages(spark, data_dir, listing_rows, tmp_dir):
    n = 300
    draws = brute.sample(listing_rows, n)
    movie = {r.draw_id: json.loads(r.value)
             for r in lst.movie_feed_publish(spark, data_dir, n=n, target=tmp_dir).collect()}
    assert set(movie) == set(draws)
    for d, row in draws.items():
        assert movie[d]["id"] == row[2]
        assert set(movie[d]) == {"adult", "backdrop_path", "genre_ids", "id",
                                 "original_language", "original_title", "overview",
                                 "popularity", "poster_path", "release_date", "title", "video",
                                 "vote_average", "vote_count"}
    published = spark.read.text(f"{tmp_dir}/MOVIE").count()
    assert published == len(draws)

    names = dict(landed_rows(data_dir, "genre_names", ["genre_id", "name"]))
    ids_of = {(p, q): ids for p, q, ids in
              landed_rows(data_dir, "discover_movies", ["page", "position", "genre_ids"])}
    genres = {r.draw_id: json.loads(r.value)
              for r in lst.genre_feed_publish(spark, data_dir, n=n, target=tmp_dir).collect()}
    for d, row in draws.items():
        exp = [{"id": i, "name": names[i]} for i in (ids_of[(row[0], row[1])] or [])
               if i in names]
        assert genres[d] == exp


def test_keyword_feed(spark, data_dir, listing_rows, tmp_dir):
    n = 300
    draws = brute.sample(listing_rows, n)
    recs = brute.keyword_records(landed_rows(data_dir, "keyword_lines", ["line_no", "line"]))
    latest = {}
    for line_no, mid, elements in sorted(recs):
        latest[mid] = elements
    got = {r.draw_id: json.loads(r.value)
           for r in lst.keyword_feed_publish(spark, data_dir, n=n, target=tmp_dir).collect()}
    exp = {d: [{"id": e.get("id"), "name": e["name"]} for e in latest[row[2]]]
           for d, row in draws.items() if row[2] in latest}
    assert got == exp


def test_review_feed(spark, data_dir, listing_rows, tmp_dir):
    n = 300
    draws = brute.sample(listing_rows, n)
    reviews = {}
    for rid, mid, details in landed_rows(data_dir, "movie_reviews",
                                         ["review_id", "movie_id", "author_details"]):
        reviews.setdefault(mid, {})[rid] = (details or {}).get("rating")
    exp = {}
    for d, row in draws.items():
        revs = reviews.get(row[2], {})
        if any(v is not None for v in revs.values()):
            exp[d] = min(revs, key=lambda rid: (
                brute.hashlib.md5(f"42:{rid}:{d}".encode()).hexdigest(), rid))
    got = {}
    for r in lst.review_feed_publish(spark, data_dir, n=n, target=tmp_dir).collect():
        body = json.loads(r.value)
        assert body["review_id"] == r.review_id
        assert len(body["movie"]) == 1 and body["movie"][0]["id"] == r.movie_id
        got[r.draw_id] = r.review_id
    assert got == exp


def test_listing_genre_resolution_examples(spark):
    # Made-up listing rows with unknown (0) and repeated genre ids.
    rows = [(1, 0, 10, [35, 0, 12, 35]), (1, 1, 11, [0, 12]), (1, 2, 12, []), (1, 3, 13, None)]
    listing = spark.createDataFrame(rows, "page int, position int, movie_id long, "
                                          "genre_ids array<int>")
    dims = spark.createDataFrame([(12, "Adventure"), (35, "Comedy")], "genre_id int, name string")
    from cinemetric.operators.listing import listing_genre_resolution
    got = {r.movie_id: (r.genres, r.primary_genre)
           for r in listing_genre_resolution(listing, dims).collect()}
    assert got == {10: (["Comedy", "Adventure", "Comedy"], "Comedy"),
                   11: (["Adventure"], "Unknown"), 12: ([], "Unknown"), 13: ([], "Unknown")}


def test_enriched_listing_and_reconcile(spark, data_dir):
    got = {r.movie_id: r for r in lst.enriched_listing(spark, data_dir).collect()}
    assert len(got) == len({m for _, _, m in landed_rows(
        data_dir, "discover_movies", ["page", "position", "movie_id"])})
    listed = {m for _, _, m in landed_rows(data_dir, "discover_movies",
                                          ["page", "position", "movie_id"])}
    cat_ids = set()
    for m in brute.movies(landed_rows(data_dir, "movie_lines", ["line_no", "line"])):
        if m.is_data and brute.whole(m.f(5)) is not None:
            cat_ids.add(brute.whole(m.f(5)))
    rec = {r.id: r.side for r in lst.catalogue_listing_reconcile(spark, data_dir).collect()}
    exp = {i: "catalogue_only" for i in cat_ids - listed}
    exp.update({i: "listing_only" for i in listed - cat_ids})
    assert rec == exp


def test_review_length_by_genre(spark, data_dir):
    import re
    names = dict(landed_rows(data_dir, "genre_names", ["genre_id", "name"]))
    first = {}
    for page, pos, mid, ids in sorted(landed_rows(data_dir, "discover_movies",
                                                  ["page", "position", "movie_id", "genre_ids"])):
        first.setdefault(mid, names.get(ids[0], "Unknown") if ids else "Unknown")
    words = {}
    for rid, mid, content in landed_rows(data_dir, "movie_reviews",
                                         ["review_id", "movie_id", "content"]):
        words[rid] = (mid, len([w for w in re.split(r"[ \t\n\x0b\f\r]+", content) if w]))
    per_genre = {}
    for mid, w in words.values():
        if mid in first:
            per_genre.setdefault(first[mid], []).append(w)
    got = {r.primary_genre: r for r in lst.review_length_by_genre(spark, data_dir).collect()}
    assert set(got) == set(per_genre)
    for g, ws in per_genre.items():
        r = got[g]
        assert r.reviews == len(ws) and r.max_words == max(ws)
        assert abs(r.mean_words - sum(ws) / len(ws)) < 1e-9
        ws.sort()
        target = -(-len(ws) // 2)
        ranks = [i + 1 for i, x in enumerate(ws) if x == r.median_words]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(ws))


def test_genres_of_any_number_resolve(spark):
    from cinemetric.functions.genres import with_primary_genre, with_resolved_genres
    dims = spark.range(20_000).selectExpr("cast(id as int) as genre_id", "concat('genre ', id) as name")
    rows = spark.createDataFrame([([19_999, -1, 3],), ([-1, 5],), ([],), (None,)], "ids array<int>")
    out = with_primary_genre(with_resolved_genres(rows, "ids", "genres", dims), "ids", "primary", dims)
    assert [(r.genres, r.primary) for r in out.collect()] == [
        (["genre 19999", "genre 3"], "genre 19999"), (["genre 5"], "Unknown"), ([], "Unknown"), ([], "Unknown")]


def test_listing_rank_drift_by_hand(spark, data_dir):
    rows = landed_rows(data_dir, "discover_movies",
                       ["movie_id", "page", "position", "fetched_at"])
    per_film = {}
    for mid, page, pos, at in rows:
        per_film.setdefault(mid, []).append(((at, page, pos), (page - 1) * 20 + pos + 1))
    exp = {}
    for mid, seen in per_film.items():
        ranks = [r for _, r in seen]
        if min(ranks) != max(ranks):
            seen.sort()
            exp[mid] = (len(seen), seen[0][1], seen[-1][1], min(ranks), max(ranks))
    got = {r.movie_id: (r.fetches, r.first_rank, r.last_rank, r.best_rank, r.worst_rank)
           for r in lst.listing_rank_drift(spark, data_dir).collect()}
    assert got == exp
