"""Short codes for vectors, from codebooks that are exact in whole numbers.

Each vector becomes whole numbers and is cut into equal parts. Each part has a
codebook of a few entries; a vector's code names the nearest entry of each. The
codebooks are refined by rounds of assignment and averaging (k-means).

Distances come from matrix products, which are fast in floating point only.
Large numbers are therefore broken into limbs, so small that the sums of their
products stay below 2^53, where doubles are exact. The products of the limbs
are put together again as 64-bit integers. Results thus don't depend on how rows
are spread over tasks, and of equally near entries the first always wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetric.llm.common import stored
from cinemetric.llm.vectors import matrices, matrix, summed, whole_vectors
from cinemetric.session import table


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Doubles l0, l1, ... with values = l0 + l1 * 2^bits + ...; all but the last within [0, 2^bits)."""
    out = []
    while np.abs(values).max(initial=0) >= 1 << bits:
        out.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*out, values.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of 64-bit whole numbers, exact if the results fit 64 bits."""
    bits = (52 - int(a.shape[1]).bit_length()) // 2
    out = np.zeros((len(a), len(b)), np.int64)
    for i, left in enumerate(_limbs(a, bits)):
        for j, right in enumerate(_limbs(b, bits)):
            out += (left @ right.T).astype(np.int64) << bits * (i + j)
    return out


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the first nearest entry, and its squared distance."""
    # The point's own square is the same for all entries, so it is added last.
    apart = (entries ** 2).sum(1) - 2 * exact_products(points, entries)
    index = apart.argmin(1)
    return index, apart[np.arange(len(points)), index] + (points ** 2).sum(1)


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` for every entry; an error if distances between such vectors may exceed 64 bits."""
    scaled = np.floor(vectors * scale)
    largest = isqrt((1 << 60) // vectors.shape[1])
    if np.abs(scaled).max(initial=0) > largest:
        raise ValueError(f"vector entries must be within {largest // scale} to be coded exactly")
    return scaled.astype(np.int64)


def fit_codebooks(vectors: DataFrame, column: str, key: str, parts: int = 8, entries: int = 16, rounds: int = 6,
                  scale: int = 4096) -> np.ndarray:
    """Codebooks (parts x entries x values of a part), started from the rows with the smallest keys.

    Every round reads all vectors. A task returns its sums by entry, however
    many rows it holds. Entries that no vector is nearest to stay as they are.
    """
    first = vectors.orderBy(F.col(key).asc_nulls_last(), column).limit(entries).select(column).collect()
    start = whole_numbers(np.array([r[0] for r in first], np.float64), scale)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} entries can't be cut into {parts} equal parts")
    books = start.reshape(len(start), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], books=books) -> Iterator[pa.RecordBatch]:
            # For each part and entry: its number of vectors, then their sums.
            total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
            for rows in matrices(batches, column):
                cut = whole_numbers(rows, scale).reshape(len(rows), parts, -1)
                for p in range(parts):
                    index, _ = nearest(cut[:, p], books[p])
                    chosen = (index == np.arange(books.shape[1])[:, None]).astype(np.int64)
                    total[p] += exact_products(chosen, np.insert(cut[:, p], 0, 1, axis=1).T)
            if total.any():
                yield pa.RecordBatch.from_pydict({"sums": [total.reshape(-1).tolist()]})

        total = np.array(summed(vectors.select(column).mapInArrow(sums, "sums array<long>"), "sums"),
                         np.int64).reshape(*books.shape[:2], -1)
        count = total[:, :, :1]
        books = np.where(count > 0, total[:, :, 1:] // np.maximum(count, 1), books)
    return books


def with_codes(vectors: DataFrame, column: str, books: np.ndarray, scale: int = 4096) -> DataFrame:
    """``vectors`` without ``column``, with its ``code`` (array of ints) and squared ``error``.

    Columns already called ``code`` or ``error`` are replaced.
    """
    parts = len(books)
    others = [c for c in vectors.columns if c not in (column, "code", "error")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = whole_numbers(matrix(batch, column), scale).reshape(batch.num_rows, parts, -1)
            found = [nearest(cut[:, p], books[p]) for p in range(parts)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in others],
                 pa.array(list(np.stack([i for i, _ in found], 1).astype(np.int32)), pa.list_(pa.int32())),
                 pa.array(sum(e for _, e in found), pa.int64())], names=[*others, "code", "error"])

    schema = vectors.select(*others).schema.add("code", T.ArrayType(T.IntegerType())).add("error", T.LongType())
    return vectors.select(*others, column).mapInArrow(encode, schema)


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' values in order, as decimal numbers with commas between."""
    return sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, and the error of all embeddings with its label."""
    rows = table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    vectors, length = whole_vectors(rows, "embedding")
    books = fit_codebooks(vectors, "embedding", "vec_id") if length else np.zeros((8, 0, 0), np.int64)
    coded = stored(with_codes(vectors, "embedding", books), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    hexadecimal = F.transform("code", lambda i: F.lower(F.lpad(F.hex(i), 2, "0")))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", F.array_join(hexadecimal, "").alias("code"), "error", "label_error",
                    F.lit(codebook_digest(books)).alias("codebooks_sha256")))
