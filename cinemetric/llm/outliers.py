"""Documents whose statistics are unusual for their language and source.

Each text becomes a vector of statistics on scales where ordinary texts lie
close together. For every pair of language and source the centre and spread of
ordinary documents are estimated by the minimum covariance determinant: of all
sets that hold most of the group, the one whose covariance has the smallest
determinant. A document far from the centre by Mahalanobis distance is rejected.

The estimate is found by concentration steps: measure all distances, keep the
nearest share of the group, estimate anew. A step is one aggregation: vectors
are summed up by group and distance bucket, and the buckets are added from
the nearest on until the share is reached. No group is ever brought together,
and only sums of one row per bucket leave a task. The steps only ever shrink the
determinant, but may end in a set that isn't the best one. They therefore set out
from several centres at once, and the smallest determinant wins.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.common import short_batches, stored, text_or_empty
from cinemetric.session import table

STATISTICS = ("length", "word_length", "symbols", "dup_lines", "repeats")
#: Smallest spread taken for real in each statistic. Most texts have no symbols
#: and no repeats at all, and a first one doesn't make a text unusual.
FLOOR = np.array([0.5, 0.08, 0.35, 0.6, 0.6])
#: Share of a group that the estimate is made from.
SHARE = 0.75
#: Quantiles of the statistics that serve as first centres.
STARTS = [0.5, 0.25, 0.75]
_SYMBOLS = b"#*$%&|<>"
_PAIRS = [(i, j) for i in range(len(STATISTICS)) for j in range(i, len(STATISTICS))]


def count_text(text: str) -> tuple[int, int, int, int, int]:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of a text."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    chars = len(b"".join(words).decode("utf-8", "surrogatepass"))
    symbols = len(data) - len(data.translate(None, _SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    seen: dict[tuple, int] = {}
    inside = np.zeros(len(words) + 1, np.int64)
    for i, window in enumerate(zip(words, words[1:], words[2:], strict=False)):
        first = seen.setdefault(window, i)
        if first != i:
            for at in (first, i):
                inside[at:at + 3] = 1
    return len(words), chars, symbols, len(lines) - len(set(lines)), int(inside.sum())


def with_text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the five counts of :func:`count_text`; a null text has none of anything."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_text(t) for t in texts], columns=names)

    kind = ", ".join(f"{n} long" for n in names)
    return (short_batches(docs).drop(*names).withColumn("_counts", F.pandas_udf(count, kind)(text_or_empty()))
            .select("*", "_counts.*").drop("_counts"))


def statistics() -> list:
    """The vector of a document, from its counts: logarithms, with rates per hundred words."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [F.log1p("n_words"), F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
            *[F.log1p(100 * F.col(c) / words) for c in ("n_symbols", "n_dup_lines", "n_repeat_words")]]


def _distance(point: str, centre: str, inverse: str):
    """Squared Mahalanobis distance from arrays of the vector, centre and inverse (upper half)."""
    off = [F.col(point)[i] - F.col(centre)[i] for i in range(len(STATISTICS))]
    terms = [(1 if i == j else 2) * off[i] * off[j] * F.col(inverse)[k]
             for k, (i, j) in enumerate(_PAIRS)]
    return reduce(lambda a, b: a + b, terms)


def _estimate(buckets: pd.DataFrame) -> pd.DataFrame:
    """Centre and inverse covariance of a group's nearest documents, from its bucket sums."""
    buckets = buckets.sort_values("bucket")
    upto = buckets["n"].cumsum().to_numpy()
    used = buckets[np.append(0, upto[:-1]) < SHARE * upto[-1]]
    n = used["n"].sum()
    centre = np.stack(used["sums"]).sum(0) / n
    spread = np.zeros((len(STATISTICS),) * 2)
    for (i, j), s in zip(_PAIRS, np.stack(used["products"]).sum(0), strict=True):
        spread[i, j] = spread[j, i] = s / n - centre[i] * centre[j]
    # The nearest three quarters of a normal sample in five dimensions spread 0.64 times as far.
    covariance = spread / 0.64 + np.diag(FLOOR ** 2)
    inverse = np.linalg.inv(covariance)
    return pd.DataFrame({**{c: [buckets[c].iloc[0]] for c in ("lang", "source", "start")},
                         "centre": [centre], "inverse": [[inverse[i, j] for i, j in _PAIRS]],
                         "determinant": [float(np.linalg.det(covariance))]})


def robust_estimates(vectors: DataFrame, steps: int = 6) -> DataFrame:
    """(lang, source, centre, inverse) from rows of (lang, source, v), v being the vector.

    The steps start from the medians and both quartiles of the statistics, with the floors as spread.
    """
    groups = ["lang", "source"]
    start = F.array(*[1.0 / F.lit(float(FLOOR[i]) ** 2) if i == j else F.lit(0.0) for i, j in _PAIRS])
    quantiles = vectors.groupBy(*groups).agg(*[
        F.percentile_approx(F.col("v")[i], STARTS, 1000).alias(f"q{i}") for i in range(len(STATISTICS))])
    centres = F.array(*[F.array(*[F.col(f"q{i}")[k] for i in range(len(STATISTICS))]) for k in range(len(STARTS))])
    state = stored(quantiles.select(*groups, F.posexplode(centres).alias("start", "centre"))
                   .withColumn("inverse", start).withColumn("determinant", F.lit(0.0)), "group-estimates")
    for _ in range(steps):
        near = (vectors.join(state, groups)
                .withColumn("bucket", F.floor(32 * F.log2(1e-3 + F.greatest(
                    F.lit(0.0), _distance("v", "centre", "inverse"))))))
        sums = near.groupBy(*groups, "start", "bucket").agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*[F.sum(F.col("v")[i]) for i in range(len(STATISTICS))]).alias("sums"),
            F.array(*[F.sum(F.col("v")[i] * F.col("v")[j]) for i, j in _PAIRS]).alias("products"))
        state = stored(sums.groupBy(*groups, "start").applyInPandas(_estimate, state.schema), "group-estimates")
    best = F.min_by(F.struct("centre", "inverse"), F.struct("determinant", "start"))
    return state.groupBy(*groups).agg(best.alias("best")).select(*groups, "best.*")


def judge(docs: DataFrame, key: str = "doc_id", cutoff: float = 40.0) -> DataFrame:
    """(key, five counts, base_failed, distance, kept) for each row of ``docs``.

    ``base_failed``: fewer than 50 words, or over half of them in repeated
    three-word windows. Such documents don't take part in the estimates and
    have no distance. ``cutoff`` is the largest squared distance that is kept;
    one normal document in five million lies beyond 40. A null language or
    source counts as a value of its own.
    """
    rows = with_text_counts(docs.select(key, "text", "lang", "source")).drop("text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # Join keys that are never null: the value with a mark before it.
    named = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(c)
             for c in ("lang", "source")]
    counts = [c for c in rows.columns if c not in (key, "lang", "source")]
    rows = stored(rows.select(key, *named, *counts, failed.alias("base_failed"),
                              F.array(*statistics()).alias("v")), "text-statistics")
    state = robust_estimates(rows.filter(~F.col("base_failed")).select("lang", "source", "v"))
    distance = F.when(~F.col("base_failed"), _distance("v", "centre", "inverse"))
    return (rows.join(state, ["lang", "source"], "left").withColumn("distance", distance)
            .select(key, *counts, "base_failed", "distance",
                    F.coalesce(F.col("distance") <= cutoff, F.lit(False)).alias("kept")))


def document_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge(table(spark, tables_dir, "documents"))
