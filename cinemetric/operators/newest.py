"""The newest of several rows with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_rows(rows: DataFrame, keys: list[str], newest: list[str]) -> DataFrame:
    """For each combination of ``keys``, the row with the greatest ``newest`` columns."""
    values = [c for c in rows.columns if c not in keys]
    best = F.max_by(F.struct(*values), F.struct(*newest))
    return (rows.groupBy(*keys).agg(best.alias("_row"))
            .select(*[c if c in keys else F.col("_row")[c].alias(c) for c in rows.columns]))
