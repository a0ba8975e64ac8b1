"""Near copies by SimHash fingerprints, found through Golay-code keys.

A text's 64-bit fingerprint is the bitwise majority of its shingles' hashes.
Two texts are linked if their fingerprints differ in at most two bits.

Finding the links. The binary Golay code of length 23 puts every 23-bit word
within three bits of exactly one code word. The keys of a word are the code
words nearest to it and to its 23 one-bit neighbours (one to six of them), so
two words that differ in at most two bits share a key: the word halfway between
them. A fingerprint is cut into segments of 23, 23 and 18 bits. Two differing
bits leave one segment untouched, so two linked fingerprints agree exactly on
one segment and share a Golay key of another. Only fingerprints that share such
a pair of (segment, key) with another one go on.

Checking them. Two fingerprints at most two bits apart are both within one bit
of a common 64-bit value. Candidates are joined on these values: at most 65
fingerprints can meet at one of them, however many copies or near copies the
corpus holds, and no pairs of a group are listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.common import short_batches, stored, text_or_empty, words
from cinemetric.operators.graph import connected_components
from cinemetric.session import table

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the cyclic Golay code.
GENERATOR = 0b101011100011


def simhash(text: str | None, size: int = 3) -> int:
    """Bits set in over half the XXH64 hashes (seed 42) of the ``size``-word shingles.

    Repeated shingles count again. A text with fewer words is one shingle, a
    text without words has the fingerprint zero.
    """
    found = words(text)
    if not found:
        return 0
    shingles = (map(b" ".join, zip(*(found[i:] for i in range(size)), strict=False))
                if len(found) >= size else iter([b" ".join(found)]))
    total = max(1, len(found) - size + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), ">u8", total)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, total // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def with_simhash(docs: DataFrame, size: int = 3, column: str = "simhash") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a long (null text: zero)."""
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, size) for t in texts], dtype="int64")

    return short_batches(docs).withColumn(column, F.pandas_udf(fingerprints, "long")(text_or_empty()))


def _remainder(word: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials by the generator: the syndromes."""
    rest = word.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


def _corrections() -> np.ndarray:
    """By syndrome, the error of at most three bits that causes it."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4)
                       for bits in combinations(range(23), n)], np.int64)
    out = np.empty(2048, np.int64)
    out[_remainder(errors)] = errors
    return out


_CORRECTIONS = _corrections()


def golay_keys(segment: np.ndarray) -> np.ndarray:
    """For each 23-bit word, the indices of the code words nearest to it and to
    its one-bit neighbours: 24 columns, with repeats."""
    near = segment[:, None] ^ np.concatenate([[0], 1 << np.arange(23, dtype=np.int64)])
    return (near ^ _CORRECTIONS[_remainder(near)]) >> 11


def candidate_keys(fingerprints: np.ndarray) -> np.ndarray:
    """(n, 72) keys; fingerprints within two bits of each other share one at least."""
    bits = fingerprints.astype(np.int64).view(np.uint64)
    a = (bits >> np.uint64(41)).astype(np.int64)
    b = (bits >> np.uint64(18)).astype(np.int64) & 0x7FFFFF
    c = bits.astype(np.int64) & 0x3FFFF
    near_a, near_b = golay_keys(a), golay_keys(b)
    parts = [(1, a, near_b), (2, b, near_a), (3, c, near_a)]
    return np.concatenate([(tag << 40) + (exact[:, None] << 12) + near
                           for tag, exact, near in parts], axis=1)


def _emit_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys = np.sort(candidate_keys(batch["simhash"].to_numpy()), axis=1)
        fresh = np.ones(keys.shape, bool)
        fresh[:, 1:] = keys[:, 1:] != keys[:, :-1]
        row, _ = np.nonzero(fresh)
        yield pd.DataFrame({"key": keys[fresh], "node": batch["node"].to_numpy()[row],
                            "simhash": batch["simhash"].to_numpy()[row]})


def near_links(nodes: DataFrame) -> DataFrame:
    """Links (src, dst) that connect all fingerprints at most two bits apart.

    ``nodes`` has one row per distinct ``simhash`` with its ``node`` id. Each
    set of fingerprints that meet is linked as a star around its smallest node.
    """
    keys = nodes.select("node", "simhash").mapInPandas(_emit_keys, "key long, node long, simhash long")
    shared = keys.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b"))
    candidates = (keys.join(shared.filter("a < b").select("key"), "key", "left_semi")
                  .select("node", "simhash").distinct())
    halfway = F.array(F.col("simhash"), *[F.col("simhash").bitwiseXOR(F.lit(v)) for v in
                                          [1 << i for i in range(63)] + [-(1 << 63)]])
    met = (candidates.select("node", F.explode(halfway).alias("at"))
           .groupBy("at").agg(F.sort_array(F.collect_set("node")).alias("nodes"))
           .filter(F.size("nodes") > 1))
    return (met.select(F.col("nodes")[0].alias("dst"), F.explode("nodes").alias("src"))
            .filter("src > dst").select("src", "dst").distinct())


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", size: int = 3) -> DataFrame:
    """(id, text_hash, simhash, component, component_id): groups of documents linked by their fingerprints.

    ``component`` is the smallest fingerprint of the group and ``component_id`` its
    smallest id, null if no row of it has one.
    Copies with the same fingerprint are one node, so their number doesn't matter.
    Every row of ``docs`` gives one; an id's other texts may be in other groups.
    """
    prints = stored(with_simhash(docs.select(id_col, "text"), size).select(
        F.col(id_col).cast("long").alias(id_col), F.xxhash64(text_or_empty()).alias("text_hash"), "simhash"), "simhash")
    nodes = stored(prints.groupBy(F.col("simhash").alias("node")).agg(F.min(id_col).alias("first"))
                   .withColumn("simhash", F.col("node")), "simhash-nodes")
    groups = stored(connected_components(nodes, near_links(nodes)).select("node", "component"), "simhash-groups")
    first = (nodes.join(groups, "node").groupBy("component").agg(F.min("first").alias("component_id")))
    named = groups.join(first, "component").select(F.col("node").alias("simhash"), "component", "component_id")
    return prints.join(named, "simhash").select(id_col, "text_hash", "simhash", "component", "component_id")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    groups = near_copy_groups(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                         "component_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Of repeated rows with the same id and text one stays. Rows without an id
    belong to no group and all stay.
    """
    first = (near_copy_groups(docs).filter("doc_id = component_id")
             .groupBy("component", F.col("doc_id").alias("_id")).agg(F.min("text_hash").alias("_hash")))
    same = (F.col("doc_id") == F.col("_id")) & (F.xxhash64(text_or_empty()) == F.col("_hash"))
    kept = docs.join(first, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.filter("doc_id is null"))
