"""Share comparisons between two counted populations of names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_shares(left: DataFrame, right: DataFrame, left_name: str = "stream",
                   right_name: str = "catalogue") -> DataFrame:
    """(name, <left>_count, <right>_count, <left>_share, <right>_share).

    ``left`` and ``right`` hold ``(name, count)`` rows (several rows per name
    are summed). Every name present on either side gets a row; a missing side
    counts 0, and a share is 0 when its side's total is 0. One union and one
    aggregation; the totals are scalar subqueries over that aggregate.
    """
    lc, rc = f"{left_name}_count", f"{right_name}_count"
    tagged = (left.select("name", F.col("count").alias("l"), F.lit(0).cast("long").alias("r"))
              .unionByName(right.select("name", F.lit(0).cast("long").alias("l"),
                                        F.col("count").alias("r"))))
    counts = (tagged.groupBy("name")
              .agg(F.sum("l").cast("bigint").alias(lc), F.sum("r").cast("bigint").alias(rc)))
    total_l = counts.select(F.sum(lc)).scalar()
    total_r = counts.select(F.sum(rc)).scalar()
    return counts.select(
        "name", lc, rc,
        F.coalesce(F.try_divide(F.col(lc), total_l), F.lit(0.0)).alias(f"{left_name}_share"),
        F.coalesce(F.try_divide(F.col(rc), total_r), F.lit(0.0)).alias(f"{right_name}_share"))
