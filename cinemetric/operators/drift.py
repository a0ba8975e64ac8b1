"""Whether new values still resemble those that a model was trained on."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.session import written


def exact_cuts(values: DataFrame, parts: int = 10) -> dict[str, list[float]]:
    """By ``feature``, the ``parts`` - 1 values that cut its ``value`` column into equal parts.

    Cut k is the smallest value with at least k / ``parts`` of all values at or below it.
    Distinct values are sorted by ranges; each range adds up its own, and a small table of
    the ranges gives what came before. Only the cuts reach the driver.
    """
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = written(counts.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id()), "values")
    ranges = placed.groupBy("feature", "range").agg(F.sum("n").alias("size"))
    by_range = Window.partitionBy("feature").orderBy("range")
    ranges = ranges.select("feature", "range", (F.sum("size").over(by_range) - F.col("size")).alias("before"),
                           F.sum("size").over(Window.partitionBy("feature")).alias("total"))
    order = Window.partitionBy("feature", "range").orderBy("value")
    reached = placed.join(ranges, ["feature", "range"]).withColumn("reached", F.col("before") + F.sum("n").over(order))
    # The last cut that is reached with a value, and the last reached just before it.
    upto, since = (F.least(F.lit(parts - 1), F.floor(n * parts / F.col("total")))
                   for n in (F.col("reached"), F.col("reached") - F.col("n")))
    cuts = reached.filter(upto > since).select("feature", "value", (upto - since).alias("times"))
    out: dict[str, list[float]] = {}
    for r in cuts.orderBy("feature", "value").collect():
        out.setdefault(r["feature"], []).extend([r["value"]] * r["times"])
    return out


def population_stability(trained: DataFrame, streamed: DataFrame, features: list[str], least: float = 0.0001) -> DataFrame:
    """(feature, trained, streamed, psi): known values in both tables, and how far their spread differs.

    Values fall into ten bins that hold equal parts of the trained ones. ``psi`` is the sum over
    bins of (s - t) * ln(s / t), with the shares s and t raised to ``least``; 0 means no drift, and
    above 0.25 a model should be trained anew. It is null if either table has no value.
    """
    def values(table: DataFrame) -> DataFrame:
        each = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
        return table.select(F.inline(each)).filter("value is not null")

    old, new = written(values(trained), "trained"), values(streamed)
    cuts = exact_cuts(old)

    def bin_of() -> Column:
        below = F.lit(0)
        for feature, found in cuts.items():
            passed = F.size(F.filter(F.array(*map(F.lit, found)), lambda cut: cut < F.col("value")))
            below = F.when(F.col("feature") == feature, passed).otherwise(below)
        return below

    both = old.withColumn("side", F.lit("trained")).unionByName(new.withColumn("side", F.lit("streamed")))
    found = {(r["feature"], r["side"], r["bin"]): r["count"]
             for r in both.groupBy("feature", "side", bin_of().alias("bin")).count().collect()}
    rows = []
    for f in features:
        t, s = ([found.get((f, side, b), 0) for b in range(10)] for side in ("trained", "streamed"))
        shares = [(max(a / sum(s), least), max(b / sum(t), least)) for a, b in zip(s, t)] if sum(s) and sum(t) else None
        rows.append((f, sum(t), sum(s), shares and sum((a - b) * log(a / b) for a, b in shares)))
    return trained.sparkSession.createDataFrame(rows, "feature string, trained bigint, streamed bigint, psi double")
