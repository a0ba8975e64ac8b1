"""Toxicity scores from a classifier that is told to ignore identity terms.

A text is described by the words it holds and by their first letters, so that
inflected or compounded insults are met too. A logistic model over these
features is fitted with an extra term: every training text that names a group
is paired with the same text naming another group, and the squared difference
of the two scores is penalised. A group that is often insulted in the training
texts therefore doesn't make a neutral mention of it look toxic.

Scores depend on the text alone. A null text scores like an empty one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from math import log, sqrt
from sys import intern

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.common import fold, short_batches, stored, text_or_empty
from cinemetric.session import table

#: Terms that may replace each other without changing whether a text is toxic.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("frauen", "männer"), ("muslime", "christen", "juden"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)

_LETTERS = re.compile(r"[^\W\d_]+")
_STEMS = (4, 5, 6, 7)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature: a word, or its first letters followed by ``*``."""

    bias: float
    weights: dict[str, float]


def text_words(text: str | None) -> set[str]:
    return set(_LETTERS.findall(text.lower())) if text else set()


def features(found: Collection[str]) -> set[str]:
    """The words themselves and the stems of those long enough to have one."""
    out = set(found)
    for n in _STEMS:
        out.update(w[:n] + "*" for w in found if len(w) >= n)
    return out


def swapped(found: Collection[str], groups=IDENTITY_TERMS) -> Iterator[set[str]]:
    """The word sets of the same text with one identity term replaced by another."""
    found = set(found)
    for group in groups:
        for term in found.intersection(group):
            for other in group:
                if other != term:
                    yield (found - {term}) | {other}


def fit_model(examples: list[tuple[Collection[str], int]], groups=IDENTITY_TERMS,
              swap_penalty: float = 10.0, ridge: float = 1e-5, steps: int = 400) -> ToxicityModel:
    """Fit the classifier on (distinct words, label) pairs.

    Both labels weigh the same, however rare one is. Features must tell the labels apart
    beyond chance (likelihood ratio, 4 standard errors); identity terms always
    take part, so that the penalty can act on them. ``swap_penalty`` 0 gives
    the plain classifier.
    """
    counts = {0: Counter(), 1: Counter()}
    totals = Counter(label for _, label in examples)
    if not totals[0] or not totals[1]:
        return ToxicityModel(4.0 if totals[1] else -4.0, {})
    for found, label in examples:
        counts[label].update(features(found))
    identity = features({t for g in groups for t in g})

    def evidence(f: str) -> float:
        seen = counts[0][f] + counts[1][f]
        gain = sum(counts[k][f] * log(counts[k][f] * len(examples) / (seen * totals[k]))
                   for k in (0, 1) if counts[k][f])
        return sqrt(max(0.0, 2 * gain))

    chosen = {f for f in counts[1].keys() | counts[0].keys() if evidence(f) >= 4}
    index = {f: i for i, f in enumerate(sorted(chosen | identity))}

    def entries(found: Iterator[set[str]]) -> tuple[np.ndarray, np.ndarray]:
        """(row, feature number) of every chosen feature, as two arrays."""
        columns = [np.fromiter((index[f] for f in fs if f in index), np.int32) for fs in found]
        sizes = [len(c) for c in columns]
        return np.repeat(np.arange(len(columns)), sizes), np.concatenate([*columns, np.empty(0, np.int32)])

    def changes() -> Iterator[tuple[set[str], set[str]]]:
        """The features that each swap removes and adds; all others leave its score as it is."""
        for found, _ in examples:
            for other in swapped(found, groups):
                before, after = features(found), features(other)
                yield before - after, after - before

    y = np.array([label for _, label in examples], float)
    rows, cols = entries(features(found) for found, _ in examples)
    changed = list(changes())
    from_rows, from_cols = entries(gone for gone, _ in changed)
    to_rows, to_cols = entries(new for _, new in changed)
    n, m, k = len(examples), len(changed), len(index)
    w, bias = np.zeros(k), 0.0
    first, second = np.zeros(k + 1), np.zeros(k + 1)
    balance = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    for step in range(1, steps + 1):  # Adam
        p = 1 / (1 + np.exp(-(np.bincount(rows, w[cols], n) + bias)))
        err = balance * (p - y) / n
        grad = np.bincount(cols, err[rows], k) + ridge * w
        if m and swap_penalty:
            gap = (np.bincount(to_rows, w[to_cols], m)
                   - np.bincount(from_rows, w[from_cols], m)) * (2 * swap_penalty / m)
            grad += np.bincount(to_cols, gap[to_rows], k) - np.bincount(from_cols, gap[from_rows], k)
        full = np.append(grad, err.sum())
        first = 0.9 * first + 0.1 * full
        second = 0.999 * second + 0.001 * full ** 2
        move = 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return ToxicityModel(float(bias), {f: float(w[i]) for f, i in index.items() if w[i]})


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", max_per_label: int = 4000,
                 **options) -> ToxicityModel:
    """Fit on the ``text`` of ``docs`` and the ``toxic`` marks (0/1, others don't count) of ``labels``.

    The classifier is fitted on at most ``max_per_label`` texts of either label,
    those with the smallest hashes, each distinct text once. Only keys and
    hashes are joined and grouped; the chosen texts are then read where they
    lie, and their distinct words reach the driver.
    """
    marks = (labels.filter(F.col("toxic").isin(0, 1))
             .select(F.col(key).alias("_key"), F.col("toxic").cast("int").alias("_label")))
    texts = docs.select(F.col(key).alias("_key"), text_or_empty().alias("_text"))
    hashed = texts.select("_key", F.xxhash64("_text").alias("_hash")).join(marks, "_key")
    distinct = stored(hashed.groupBy("_label", "_hash").agg(F.min("_key").alias("_key")), "labelled-texts")
    first, second = (distinct.filter(F.col("_label") == label).orderBy("_hash").limit(max_per_label)
                     for label in (0, 1))
    chosen = texts.join(F.broadcast(first.unionByName(second)), "_key").filter(F.xxhash64("_text") == F.col("_hash"))
    found = F.pandas_udf(_distinct_words, "string")("_text")
    sample = (short_batches(chosen).select("_label", "_hash", found.alias("_words"))
              .dropDuplicates(["_label", "_hash"]).orderBy("_label", "_hash"))
    # A word is kept once, however many texts hold it; a tuple takes a fraction of a set's memory.
    return fit_model([(tuple(map(intern, r["_words"].split())), r["_label"]) for r in sample.toLocalIterator()],
                     **options)


def _distinct_words(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: " ".join(sorted(text_words(t))))


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that its ``text`` is toxic.

    Every other column is kept; one that is already called ``column`` is replaced.
    """
    bias, weights = model.bias, model.weights
    whole = {f: w for f, w in weights.items() if not f.endswith("*")}
    stems = [(n, {f[:-1]: w for f, w in weights.items() if f.endswith("*") and len(f) == n + 1})
             for n in _STEMS]

    def score(text: str | None) -> float:
        found = text_words(text)
        z = bias + sum(whole[w] for w in found & whole.keys())
        for n, known in stems:
            z += sum(known[s] for s in {w[:n] for w in found if len(w) >= n} & known.keys())
        return float(1 / (1 + np.exp(-np.clip(z, -60, 60))))

    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(score, na_action=None).astype("float64")

    return short_batches(docs).withColumn(column, F.pandas_udf(scores, "double")(text_or_empty()))


def corpus_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> ToxicityModel:
    """The classifier learned from ``labels``, four of five folds of the documents."""
    return fit_toxicity(docs.filter(fold("doc_id", 5) != 0), table(spark, tables_dir, "labels"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; ``held_out`` marks those no label was learned from."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, corpus_model(spark, tables_dir, docs), "score")
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the classifier doesn't find toxic, columns unchanged."""
    model = corpus_model(spark, tables_dir, docs)
    columns = docs.columns
    return (with_toxicity(docs, model, "_toxicity").filter(F.col("_toxicity") < 0.5)
            .select(*columns))
