"""Fingerprints of texts as threshold-scaled sketches, in SQL functions only.

A sketch holds the hashes of all five-word shingles that are below a fixed
fraction of the hash range. Whether such a shingle is kept depends on its hash
alone, so the share of a small document that a large one contains can be read
off their sketches. The smallest hash is always kept, so that a short text with
none below the threshold has a sketch too.
A text of fewer than five words has itself as its only shingle, always kept.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.llm.common import text_or_empty
from cinemetric.session import table

SHINGLE = 5
#: One hash in 2^KEEP_BITS is kept, and the smallest. The kept ones are told apart by their last 32 bits.
KEEP_BITS = 2
#: At most so many ranges of keys, however many rows there are: their bounds pass through the driver.
MOST_RANGES = 1 << 14


def sketch(text: Column) -> Column:
    """The sorted kept hashes of a text's distinct shingles, as an array of ints."""
    words = F.split(F.regexp_replace(F.lower(text), r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", ""),
                    r"[\x20\x09-\x0D]+")

    def shingles(found: Column) -> Column:
        # With the first bit flipped, signed numbers are in the order of the unsigned hashes.
        hashes = F.transform(F.sequence(F.lit(0), F.size(found) - SHINGLE), lambda i: F.xxhash64(
            *[F.get(found, i + k) for k in range(SHINGLE)]).bitwiseXOR(F.lit(-(1 << 63))))
        kept = F.transform(F.array(hashes), lambda all_: F.concat(
            F.array(F.array_min(all_)),
            F.filter(all_, lambda h: h < F.lit((1 << 64 - KEEP_BITS) - (1 << 63)))))[0]
        return F.when(F.size(found) < SHINGLE, F.array(F.xxhash64(found))).otherwise(kept)

    # One-element arrays bind the words and hashes to variables, so they are made once.
    hashes = F.transform(F.array(words), shingles)[0]
    return F.array_sort(F.array_distinct(F.transform(
        hashes, lambda h: F.shiftright(F.shiftleft(h, 32), 32).cast("int"))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all shingles of two texts (0 if neither kept any)."""
    both = F.size(F.array_intersect(a, b))
    return F.coalesce(both / F.nullif(F.size(a) + F.size(b) - both, F.lit(0)), F.lit(0.0))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has too."""
    return F.coalesce(F.size(F.array_intersect(a, b)) / F.nullif(F.size(a), F.lit(0)), F.lit(0.0))


def as_text(hashes: Column) -> Column:
    """A sketch as hexadecimal digits, eight for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(
        h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))), "")


def _key_range(docs: DataFrame, key: str, rows_each: int) -> Column:
    """The number of a row's range of keys: 0 for the highest keys, the last for null.

    The bounds are quantiles, so gaps between keys don't matter. A row's range
    is found among every so many bounds first, then among those in between.
    """
    value = F.col(key).cast("long")
    parts = min(docs.agg(F.count(key)).first()[0] // rows_each + 2, MOST_RANGES)
    quantiles = docs.agg(F.percentile_approx(value, [i / parts for i in range(1, parts)],
                                             max(10_000, 10 * parts))).first()[0]
    bounds = [-(1 << 63), *sorted(set(quantiles or []))]
    step = isqrt(len(bounds)) + 1

    def reached(some: Column) -> Column:
        return F.size(F.filter(some, lambda bound: bound <= value))

    def constant(numbers: list[int]) -> Column:
        return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<bigint>")

    passed = (reached(constant(bounds[::step])) - 1) * step
    place = passed + reached(F.slice(constant(bounds), passed + 1, step))
    return F.when(value.isNull(), len(bounds)).otherwise(len(bounds) - place)


def with_next(docs: DataFrame, key: str, columns: list[str], rows_each: int = 4096) -> DataFrame:
    """``docs`` with ``next_*`` columns of the row that follows by descending ``key``.

    The first row follows the last. Keys are whole numbers; they are cut into
    ranges of about ``rows_each`` rows (of more beyond ``MOST_RANGES`` ranges;
    Spark orders them on disk then), so no task orders more than a few ranges.
    The first row of each range is copied into the range before it, where it is
    the last row's successor. The table of these rows' keys, one for each
    range, is sent to all tasks. Null keys come last; equal keys follow in any
    order.
    """
    at = _key_range(docs, key, rows_each)
    heads = docs.groupBy(at.alias("_at")).agg(F.max(key).alias("_head"))
    order = Window.orderBy("_at")
    before = F.coalesce(F.lag("_at").over(order), F.max("_at").over(Window.partitionBy()))
    copies = F.broadcast(heads.select("_head", before.alias("_before")).filter("_head is not null"))
    placed = (docs.join(copies, F.col(key) == F.col("_head"), "left")
              .withColumn("_copy", F.explode(F.when(F.col("_before").isNull(), F.array(F.lit(0)))
                                             .otherwise(F.array(F.lit(0), F.lit(1)))))
              .withColumn("_at", F.when(F.col("_copy") == 1, F.col("_before")).otherwise(at)))
    following = Window.partitionBy("_at").orderBy("_copy", F.col(key).desc_nulls_last())
    return (placed.withColumns({f"next_{c}": F.lead(c).over(following) for c in columns})
            .filter("_copy = 0").drop("_head", "_before", "_copy", "_at"))


def document_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint against its edited text's and the next document's.

    The edited text has its second half replaced by the beginning of the next
    document, in descending order of ``doc_id``.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", text_or_empty().alias("text"))
    rows = with_next(docs.withColumn("sketch", sketch(F.col("text"))), "doc_id", ["text", "sketch"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = (rows.select("doc_id", n.cast("long").alias("n_chars"), "sketch", "next_sketch", edited.alias("edited"))
            .withColumn("edited_sketch", sketch(F.col("edited"))))
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       as_text(F.col("sketch")).alias("fingerprint"),
                       as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
                       likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                       likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
