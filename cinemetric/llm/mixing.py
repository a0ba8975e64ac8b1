"""A mix of sources in given proportions, chosen by hash threshold.

Each source's target is a number of words. A source takes all of its documents
as often as the target holds them whole, and for the rest once more those whose
hash is below a threshold. The threshold is found from histograms: words are
summed by source and hash bucket, the bucket in which the budget runs out is
split into finer buckets, and so on. No documents are sorted, a source's
documents are never brought together, and a larger target keeps every document
that a smaller one had (apart from whole extra copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.llm.common import WORD, stored, text_or_empty
from cinemetric.session import table

#: Hashes have 60 bits, refined 12 bits at a time.
HASH_BITS, STEP = 60, 12


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                   limit: float = 3.0) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources in code point order, null last, have the ``weights`` in turn and
    share the sum of all sizes by them. No target exceeds ``limit`` times its
    source's size; what it would have above that goes to the others by weight.
    The targets are ``min(limit * size, level * weight)``: with sources in the
    order in which a rising level fills them, the first one that is not full
    gives the level. The windows run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy("full_at", "place")
    everything = Window.partitionBy()
    turn = F.array(*map(F.lit, weights))
    return (sources.withColumn("place", F.row_number().over(order))
            .withColumn("weight", F.element_at(turn, (F.col("place") - 1) % len(weights) + 1))
            .withColumn("cap", F.col("source_size") * F.lit(float(limit)))
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("capped", F.sum("cap").over(filled) - F.col("cap"))
            .withColumn("open", F.sum("weight").over(everything) - F.sum("weight").over(filled)
                        + F.col("weight"))
            .withColumn("level", (F.col("total") - F.col("capped")) / F.col("open"))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"),
                                              F.struct("full_at", "place", "level"))).over(everything)["level"])
            .select("source", "source_size", F.least(
                F.col("cap"), F.coalesce("level", F.lit(float("inf"))) * F.col("weight"))
                .alias("target")))


def _by_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join on ``source``, null included."""
    named = sources.withColumnRenamed("source", "_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, threshold): rows with a smaller ``hash`` sum to about the source's ``budget``.

    Each round cuts the last range of hashes of a source into 4,096 buckets and
    keeps the one in which the budget runs out. In the end it holds the rows of
    one hash, which are taken if that comes nearer to the budget.
    """
    state = budgets.select("source", F.lit(0).cast("long").alias("low"), F.col("budget").alias("rest"))
    for shift in range(HASH_BITS - STEP, -1, -STEP):
        inside = (_by_source(rows, state)
                  .filter(F.shiftright("hash", shift + STEP) == F.shiftright("low", shift + STEP)))
        buckets = (inside.groupBy("source", F.shiftleft(F.shiftright("hash", shift), shift).alias("at"))
                   .agg(F.sum("size").alias("words"), F.first("rest").alias("rest")))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("at"))
        crossed = (buckets.withColumn("upto", upto).filter(F.col("upto") > F.col("rest"))
                   .groupBy("source").agg(F.min(F.struct("at", "upto", "words", "rest")).alias("b")))
        state = stored(crossed.select(
            "source", F.col("b.at").alias("low"), F.col("b.words").alias("words"),
            (F.col("b.rest") - F.col("b.upto") + F.col("b.words")).alias("rest")), "mix-buckets")
    return state.select("source", (F.col("low") + F.when(2 * F.col("rest") > F.col("words"), 1)
                                   .otherwise(0)).alias("threshold"))


def _hash(key: str, seed: int = 0):
    return F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << HASH_BITS) - 1))


def _copies():
    """How often the mix takes a row with a ``hash``, by its source's plan."""
    return (F.col("whole") + (F.col("hash") < F.col("threshold")).cast("int")).cast("int")


def mix_plan(rows: DataFrame, weights: tuple[int, ...] = (1, 2, 3), limit: float = 3.0) -> DataFrame:
    """(source, source_size, target, whole, threshold) from rows of (source, size, hash)."""
    targets = stored(
        source_targets(rows, weights, limit)
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(
            F.col("target") / F.col("source_size") + 1e-12)).otherwise(0))
        .withColumn("budget", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))),
        "mix-targets")
    cuts = thresholds(rows, targets).withColumnRenamed("source", "_cut_source")
    return (targets.join(cuts, F.col("source").eqNullSafe(F.col("_cut_source")), "left")
            .select("source", "source_size", "target", "whole", F.coalesce("threshold", F.lit(0)).alias("threshold")))


def mix_sources(docs: DataFrame, size, key: str = "doc_id", weights: tuple[int, ...] = (1, 2, 3),
                limit: float = 3.0, seed: int = 0) -> DataFrame:
    """(key, source, size, source_size, target, copies) for each row of ``docs``.

    ``size`` is a column expression for a document's number of words. ``copies``
    says how often the mix takes the document, 0 to ``limit`` rounded up. Rows
    with equal keys are taken together; a null key is a key like any other.
    Sources without words have target 0.
    """
    rows = stored(docs.select(key, "source", size.cast("long").alias("size"), _hash(key, seed).alias("hash")),
                  "mix-sizes")
    return _by_source(rows, mix_plan(rows, weights, limit)).select(
        key, "source", "size", "source_size", "target", _copies().alias("copies"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    docs = table(spark, tables_dir, "documents")
    return mix_sources(docs, F.regexp_count(text_or_empty(), F.lit(WORD))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def take_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it."""
    size = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")
    rows = stored(docs.select("source", size.alias("size"), _hash("doc_id").alias("hash")), "mix-sizes")
    plan = F.broadcast(mix_plan(rows).select("source", "whole", "threshold"))
    # The documents travel in a column of their own, so that names can't clash.
    placed = docs.select(F.struct(*docs.columns).alias("document"), "source", _hash("doc_id").alias("hash"))
    return (_by_source(placed, plan).filter(_copies() > 0)
            .select("document", F.explode(F.sequence(F.lit(1), _copies()))).select("document.*"))
