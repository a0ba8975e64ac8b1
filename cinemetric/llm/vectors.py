"""Vector tables as blocks of numbers for the operators on embeddings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The rows whose vector is complete, and the vectors' length (0 for none).

    Left out are null vectors, those with a null, NaN or infinite entry, and
    those of another length than most (of equally frequent lengths, the longest).
    """
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))
                      & ~F.isnan(c.cast("double")))
    rows = rows.filter(F.col(column).isNotNull() & finite & (F.size(column) > 0))
    most = (rows.groupBy(F.size(column).alias("length")).count()
            .orderBy(F.desc("count"), F.desc("length")).first())
    length = most["length"] if most else 0
    return rows.filter(F.size(column) == length), length


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A batch's vectors as the rows of a matrix of doubles."""
    values = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(batch.num_rows, -1)


def matrices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[np.ndarray]:
    return (matrix(b, column) for b in batches if b.num_rows)


def list_column(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column of lists."""
    n, width = rows.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(0, n * width + 1, width or 1, dtype=np.int32)[:n + 1]),
                                    pa.array(np.ascontiguousarray(rows).reshape(-1)))


def summed(partials: DataFrame, column: str) -> list:
    """Elementwise sums of a column of equally long arrays, added up where they lie."""
    rows = (partials.select(F.posexplode(column).alias("place", "value")).groupBy("place")
            .agg(F.sum("value").alias("value")).orderBy("place").collect())
    return [r["value"] for r in rows]
