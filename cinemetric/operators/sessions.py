"""Bursts of records: rows of one key that follow each other within a gap.

Sessions are kept as pieces, each with its first and last time and its number of
records. Pieces merge into the same sessions in whatever order they are made, so
late records need no special care.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECE = ["session_start", "session_end", "records"]


def record_pieces(records: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Pieces of the sessions that records with a ``ts`` form.

    Records in the same stretch of one gap's length always belong together. They are
    counted there first, so a key with very many records is no burden.
    """
    stretch = F.floor(F.unix_micros("ts") / (gap_seconds * 1_000_000))
    return (records.groupBy(*keys, stretch.alias("_stretch"))
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                 F.count(F.lit(1)).alias("records")).drop("_stretch"))


def merged_sessions(pieces: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Pieces less than a gap apart, joined into whole sessions."""
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - F.unix_micros(reached) >= gap_seconds * 1_000_000
    starts = pieces.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
    return (starts.withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("records").alias("records"))
            .select(*keys, *PIECE))
