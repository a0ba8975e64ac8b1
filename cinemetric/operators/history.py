"""All states that things went through, from records of their state at some time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def state_history(records: DataFrame, key: str, order: list[str], fields: list[str]) -> DataFrame:
    """(key, version, valid_from, valid_to, fields): one row for every change of ``fields``.

    ``order`` puts the records of a key in order; its first column is their time. Nulls are
    equal to each other. Something with very many records is worked on day by day: within
    a day every record looks at the one before it, and a small table of days tells each
    day's first record what came before and each version how many there were.
    """
    time = order[0]
    rows = records.select(key, *order, F.struct(*fields).alias("state"), F.to_date(time).alias("day"))
    days = rows.groupBy(key, "day").agg(F.max_by("state", F.struct(*order)).alias("last"))
    by_day = Window.partitionBy(key).orderBy("day")
    days = days.select(key, "day", F.lag("last").over(by_day).alias("before"))
    within = Window.partitionBy(key, "day").orderBy(*order)
    # A state is a struct and never null itself, so null means that there is no earlier record.
    changes = (rows.join(days, [key, "day"]).withColumn("before", F.coalesce(F.lag("state").over(within), "before"))
               .filter(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before"))))
    counts = changes.groupBy(key, "day").agg(F.count(F.lit(1)).alias("changes"), F.min(time).alias("first"))
    earlier = F.sum("changes").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(key, "day", F.coalesce(earlier, F.lit(0)).alias("earlier"),
                           F.lead("first").over(by_day).alias("later"))
    return changes.join(counts, [key, "day"]).select(
        key, (F.col("earlier") + F.row_number().over(within)).cast("int").alias("version"),
        F.col(time).alias("valid_from"), F.coalesce(F.lead(time).over(within), "later").alias("valid_to"),
        *[F.col("state")[f].alias(f) for f in fields])
