"""The corpus pipeline on the small documents table, and its stages on odd rows."""

from __future__ import annotations

import os

import corpus_pipeline
from cinemetric.llm import golay, mixing, suffix_dedup


def test_every_stage_keeps_the_columns_and_the_last_one_packs(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns and docs.count() > 0.5 * before, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 1024


SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, hash string, whole int, threshold int, "
          "kept string, low int, version string, document int, label int")


def _table(spark, rows):
    """Made-up documents with columns that are named like the stages' own."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "h", 1, 2, "k", 3, "v", 4, 5) for i, t, s in rows], SCHEMA)


def _text(name: str, n: int = 60) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


def test_stages_keep_columns_of_any_name(spark, data_root, tmp_dir):
    docs = _table(spark, [(i, _text(f"w{i}x"), "ab"[i % 2]) for i in range(20)])
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tmp_dir)
        assert docs.columns == SCHEMA.replace(",", "").split()[::2], name
        rows = docs.select(*docs.columns[5:]).distinct().collect()
        assert [tuple(r) for r in rows] == [("h", 1, 2, "k", 3, "v", 4, 5)], name
        docs = corpus_pipeline.stored(docs, "stage")


def test_no_documents_pass_every_stage(spark, tmp_dir):
    docs = _table(spark, [])
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, tmp_dir), "stage")
    assert docs.count() == 0


def test_repeated_rows_and_ids_lose_no_text(spark):
    one, two = _text("a"), _text("b")
    # A repeated row, one id with two texts, and a later copy of the repeated row.
    docs = _table(spark, [(1, one, "a"), (1, one, "a"), (2, two, "a"), (2, _text("c"), "a"), (3, one, "a")])
    for options in ({}, {"crowd": 1}):
        got = suffix_dedup.without_repeats(docs, as_text=True, **options).collect()
        assert sorted((r.doc_id, r.text == r["kept"]) for r in got) == [
            (1, True), (1, True), (2, True), (2, True), (3, False)]


def test_texts_of_one_id_belong_to_groups_of_their_own(spark):
    one, two = _text("a"), _text("b")
    docs = _table(spark, [(1, one, "a"), (1, two, "a"), (2, one, "a"), (3, two, "a"), (4, _text("c"), "a"), (None, one, "a")])
    groups = golay.near_copy_groups(docs).collect()
    assert len(groups) == 6 and len({r.component for r in groups}) == 3
    kept = golay.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, one), (1, one), (1, two), (4, _text("c"))])


def test_a_mix_repeats_whole_rows(spark):
    docs = _table(spark, [(i, _text("x", 50), "a") for i in range(9)] + [(i, _text("y", 5), None) for i in range(9, 12)])
    taken = mixing.take_mix(spark, docs, "")
    assert taken.groupBy("doc_id").count().filter("count > 3").count() == 0
    assert taken.filter("source is null").count() == 9
