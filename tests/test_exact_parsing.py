"""Parsers keep text as written and accept a value only if it is all there is.

All inputs here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cinemetric.functions.pylists import parse_object_list
from cinemetric.sources.messages import movie_object, tag_elements


def _each(spark, texts, parse):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r.p for r in df.select("i", parse(F.col("t")).alias("p")).orderBy("i").collect()]


def test_python_words_inside_names_stay(spark):
    long = "[" + ", ".join(f"{{'id': {i}, 'name': 'None {i}'}}" for i in range(2000)) + "]"
    got = _each(spark, ["[{'id': None, 'name': 'Now, None, Never'}, {'name': \"It's True, False]\", 'id': 2}]",
                        "[{'id': 1, 'name': None}]", "[{'id': 1, 'name': 'a'}] junk]", long],
                parse_object_list)
    assert [tuple(e) for e in got[0]] == [(None, "Now, None, Never"), ("2", "It's True, False]")]
    assert got[1] is None and got[2] is None
    assert [e.name for e in got[3]] == [f"None {i}" for i in range(2000)]


def test_tag_elements_need_an_integer_id_and_a_string_name(spark):
    got = _each(spark, ['[{"id": -7, "name": "a"}, {"id": "35", "name": "b"}, {"id": 1, "name": 5}, '
                        '{"id": 1, "name": {"k": 1}}, "{\\"id\\": 1, \\"name\\": \\"q\\"}", {"id": 1.5, "name": "c"}]',
                        "[]", '{"id": 1, "name": "a"}', '[] xx', "bad"], tag_elements)
    assert [e and tuple(e) for e in got[0]] == [(-7, "a"), (35, "b"), None, None, None, None]
    assert got[1:] == [[], None, None, None]


def test_movie_fields_of_another_json_type_are_null(spark):
    got = _each(spark, ['{"id": 3, "original_title": 5, "popularity": "NaN", "vote_count": "12", "vote_average": 7}',
                        '{"id": 1} xx', '[1]', '{"id": 1.5, "genre_ids": [], "popularity": 0.25}'], movie_object)
    assert (got[0].id, got[0].original_title, got[0].popularity, got[0].vote_count, got[0].vote_average) == (
        3, None, None, None, 7.0)
    assert got[1] is None and got[2] is None
    assert (got[3].id, got[3].genre_ids, got[3].popularity) == (None, [], 0.25)


def test_the_last_of_a_repeated_key_counts(spark):
    movies = _each(spark, ['{"id": 1, "id": 2}', '{"id": 3, "more": {"a": 1, "a": 2}}'], movie_object)
    assert [m.id for m in movies] == [2, 3]
    tags = _each(spark, ['[{"id": 1, "name": "a", "name": "b"}, {"id": 2, "name": "c"}]'], tag_elements)
    assert [tuple(e) for e in tags[0]] == [(1, "b"), (2, "c")]


def test_escapes_in_names(spark):
    texts = [repr([{"name": name}]) for name in ("a\\x41", "a\\\\x41", "é\\", "\x07\xa0")] + [r"[{'name': 'a\x41\x42'}]"]
    got = _each(spark, texts, parse_object_list)
    assert [e[0].name for e in got] == ["a\\x41", "a\\\\x41", "é\\", "\x07\xa0", "aAB"]
