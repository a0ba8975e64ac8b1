"""Packing of tokenized documents into sequences of a fixed length.

Only documents longer than a sequence are cut. Their pieces and the other
documents are packed by length alone: the histogram of lengths, which has one
entry per possible length however large the corpus is, decides how many
sequences of which make-up there are.

1. Patterns of two or three lengths that fill a sequence exactly are listed.
2. How often to use each is fitted to the histogram by non-negative least squares.
3. The fitted counts are rounded to what the histogram has.
4. What remains goes, longest first, where it leaves the least room.

Then every piece finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.llm.common import short_batches, stored, text_or_empty
from cinemetric.llm.tokens import ByteLevelEncoder
from cinemetric.session import table


@lru_cache(maxsize=1)
def _encoder(definition: str) -> ByteLevelEncoder:
    """One encoder for all tasks of a Python worker."""
    return ByteLevelEncoder(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int,
                 key: str = "doc_id") -> DataFrame:
    """(key, piece, start, length, ids): the documents' token ids, ended by ``end_id``.

    ``ids`` are little-endian unsigned 32-bit numbers. A document longer than
    ``capacity`` is cut so that only its first piece is shorter than that. A
    null text has the end token alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = end_id.to_bytes(4, "little")

    def pieces(texts: pd.Series) -> pd.Series:
        encode = _encoder(definition.value).encode
        return texts.map(lambda t: encode(t) + end)

    ids = short_batches(docs).select(key, F.pandas_udf(pieces, "binary")(text_or_empty()).alias("ids"))
    n = (F.length("ids") / 4).cast("int")
    cut = (ids.withColumn("n", n).withColumn("last", F.floor((F.col("n") - 1) / capacity).cast("int"))
           .select(key, "ids", "n", "last", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("piece")))
    upto = F.col("n") - (F.col("last") - F.col("piece")) * capacity
    start = F.greatest(F.lit(0), upto - capacity)
    return (cut.withColumn("start", start).withColumn("length", upto - start)
            .select(key, "piece", F.col("start").cast("long").alias("start"),
                    F.col("length").cast("long").alias("length"),
                    F.expr("substring(ids, cast(start * 4 + 1 as int), cast(length * 4 as int))").alias("ids")))


# ----------------------------------------------------------- the packing plan

def patterns(present: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of three lengths, descending, that sum to ``capacity``; 0 stands for none."""
    lengths = np.nonzero(present)[0]
    a, b = np.meshgrid(lengths, np.append(0, lengths), indexing="ij")
    c = capacity - a - b
    ok = (a >= b) & (b >= c) & (c >= 0)
    a, b, c = a[ok], b[ok], c[ok]
    ok = (c == 0) | present[c]
    return np.stack([a, b, c], axis=1)[ok]


def fit_counts(rows: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative x that minimises |A x - histogram|, A's columns being the patterns.

    Accelerated projected gradients; A is applied through the patterns' lengths.
    """
    goal = histogram.astype(float)
    goal[0] = 0

    def product(x: np.ndarray) -> np.ndarray:
        out = sum(np.bincount(rows[:, i], x, len(goal)) for i in range(rows.shape[1]))
        out[0] = 0
        return out

    def transposed(r: np.ndarray) -> np.ndarray:
        return r[rows].sum(axis=1)

    probe = np.ones(len(rows))
    for _ in range(20):  # largest eigenvalue of A'A, for the step size
        probe = transposed(product(probe / np.linalg.norm(probe)))
    step = 1 / (1.05 * np.linalg.norm(probe))
    x = y = np.zeros(len(rows))
    t = 1.0
    for _ in range(rounds):
        new = np.maximum(0, y - step * transposed(product(y) - goal))
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        x, y, t = new, new + (t - 1) / t_new * (new - x), t_new
    return x


def plan_packing(histogram: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) of sequences that hold each length as often as ``histogram`` says."""
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    plan = []
    if left[capacity]:
        plan.append(((capacity,), int(left[capacity])))
        left[capacity] = 0
    rows = patterns(left > 0, capacity)
    if len(rows):
        fitted = fit_counts(rows, left)
        for i in np.argsort(-fitted, kind="stable"):
            wanted = round(float(fitted[i]))
            if not wanted:
                break
            lengths, uses = np.unique(rows[i][rows[i] > 0], return_counts=True)
            n = min(wanted, int((left[lengths] // uses).min()))
            if n > 0:
                left[lengths] -= n * uses
                plan.append((tuple(map(int, rows[i][rows[i] > 0])), n))
    return plan + _best_fit(left, capacity)


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest first, each length where the least room remains; equal sequences are handled together."""
    open_ = defaultdict(list)  # room left: [(lengths, repeats)]
    for length in np.nonzero(left)[0][::-1].tolist():
        n = int(left[length])
        while n:
            room = min((r for r, held in open_.items() if held and r >= length), default=None)
            held, repeats = open_[room].pop() if room is not None else ((), n)
            room = capacity if room is None else room
            each = min(room // length, n)
            used = min(repeats, n // each)
            open_[room - each * length].append((held + (length,) * each, used))
            if held and repeats > used:
                open_[room].append((held, repeats - used))
            n -= each * used
    return [group for held in open_.values() for group in held]


def _places(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> dict[int, np.ndarray]:
    """By length, rows of (first rank, first sequence, offset): ranks from there on take
    one sequence after another, at that offset."""
    rows, ranks, sequence = defaultdict(list), defaultdict(int), 0
    for lengths, repeats in plan:
        offset = 0
        for length in lengths:
            rows[length].append((ranks[length], sequence, offset))
            ranks[length] += repeats
            offset += length
        sequence += repeats
    return {length: np.array(r, np.int64) for length, r in rows.items()}


def pack(pieces: DataFrame, capacity: int, order_by: list[str], part_rows: int = 200_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``length`` is 1 to ``capacity``.

    Pieces of one length are ranked in parts of about ``part_rows`` rows, so a
    length that many pieces have is no burden to a single task. All columns are kept.
    """
    spark = pieces.sparkSession
    parts = pieces.count() // part_rows + 1
    pieces = pieces.withColumn("_part", F.pmod(F.xxhash64(*order_by), F.lit(parts)))
    counts = stored(pieces.groupBy("length", "_part").count(), "pack-counts")
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    places = spark.sparkContext.broadcast(_places(plan_packing(histogram, capacity), capacity))

    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.empty((len(lengths), 2), np.int64)
        for length, at in lengths.groupby(lengths.to_numpy()).indices.items():
            rows, rank = places.value[length], ranks.to_numpy()[at]
            row = rows[np.searchsorted(rows[:, 0], rank, side="right") - 1]
            out[at, 0], out[at, 1] = row[:, 1] + rank - row[:, 0], row[:, 2]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    before = F.sum("count").over(Window.partitionBy("length").orderBy("_part")) - F.col("count")
    rank = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*order_by)) - 1
    ranked = (pieces.withColumn("_rank", rank)
              .join(counts.select("length", "_part", before.alias("_before")), ["length", "_part"]))
    placed = F.pandas_udf(place, "sequence_id long, offset long")("length", F.col("_rank") + F.col("_before"))
    return (ranked.drop("sequence_id", "offset").withColumn("_place", placed)
            .select("*", "_place.*").drop("_part", "_rank", "_before", "_place"))


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str, capacity: int = 1024,
                   end_id: int = 2) -> DataFrame:
    """Where each piece of the documents goes, with a CRC-32 of its token ids."""
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                          end_id, capacity)
    narrow = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
                    "pieces")
    return pack(narrow, capacity, ["doc_id", "piece"])


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return pack_documents(spark, table(spark, tables_dir, "documents"), tables_dir)
