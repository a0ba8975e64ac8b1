"""Removal of byte strings that occurred earlier in the corpus.

Every byte covered by a string of ``size`` bytes that also starts earlier (in a
document with a smaller id, or further up in the same one) goes. Strings are
compared as bytes and never cross documents.

1. *Anchors.* Each window of ``size`` bytes picks the 32-byte string inside it
   with the smallest hash, the leftmost of equals. Equal windows pick the same
   one, so all copies of a window carry the same anchor. A run of windows with
   one anchor is a segment, about one for every 35 bytes of text.
2. An anchor that occurs once has no copies. If all segments of an anchor are
   equal, all but the first are copies. Only anchors whose segments differ, the
   edges of repeated passages, need their text compared.
3. *Common prefixes.* Those segments, each distinct one once, are sorted by
   suffix, a bundle of anchors at a time. From the Burrows-Wheeler transform of
   a bundle, intervals of suffixes with a common prefix are extended backwards
   by one byte, breadth first. That yields the lengths of the common prefixes
   of neighbours by increasing value (Beller, Gog, Ohlebusch, Schnattinger,
   "Computing the longest common prefix array based on the Burrows-Wheeler
   transform", 2013). It stops at ``size``: neighbours still without a value
   share that many bytes.

An anchor with very many different segments (a line that much of the corpus
holds) is not bundled: its windows are grouped by content across the cluster,
which gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.common import WORD, short_batches, stored, text_or_empty
from cinemetric.session import table

ANCHOR = 32
#: What names a text. Rows with equal ids and texts are one document.
_TEXT = ["doc_id", "version"]
#: Texts are hashed in pieces of about this size, which stay in the cache.
_PIECE = 1 << 18
_ODD = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2 ** 63, 256, np.int64).astype(np.uint64)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _segments(data: np.ndarray, size: int, whole: bool = True) -> tuple[np.ndarray, ...]:
    """(anchor, content, first, last): runs of windows of ``data`` with one anchor.

    Unless ``whole``, only the anchors.

    ``first`` and ``last`` are the starts of a run's first and last window,
    ``content`` is a hash of all bytes that the run covers.
    """
    h, step, factor = _BYTE_VALUES[data], 1, _ODD
    while step < ANCHOR:
        h = h[:-step] * np.uint64(factor) + h[step:]
        step, factor = 2 * step, factor * factor % 2 ** 64
    h = _mix(h)
    # Sliding minimum of (hash, position): ties go to the leftmost.
    width, span = size - ANCHOR + 1, 1
    low = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=np.uint64)
    while 2 * span <= width:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    if span < width:
        low = np.minimum(low[:span - width], low[width - span:])
    at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    edge = np.nonzero(np.diff(at))[0]
    if not whole:
        return (h[at[np.append(0, edge + 1)]].view(np.int64),)
    first, last = np.append(0, edge + 1), np.append(edge, len(at) - 1)
    content = (last - first).astype(np.uint64)
    for back in range(0, size, ANCHOR):  # overlapping strings that cover the run
        content = _mix(content * np.uint64(_ODD) + h[np.minimum(first + back, last + size - ANCHOR)])
        content = _mix(content * np.uint64(_ODD) + h[np.maximum(last + size - ANCHOR - back, first)])
    return h[at[first]].view(np.int64), content.view(np.int64), first, last


def text_segments(text: str | None, size: int, whole: bool = True) -> tuple[np.ndarray, ...] | None:
    """All segments of a text, or None if it has no window."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if len(data) < size:
        return None
    parts = []
    for start in range(0, len(data) - size + 1, _PIECE):  # pieces share size - 1 bytes
        anchor, *rest = _segments(data[start:start + _PIECE + size - 1], size, whole)
        parts.append((anchor, rest[0], rest[1] + start, rest[2] + start) if whole else (anchor,))
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def _version() -> Column:
    """Tells apart the texts of an id that has several."""
    return F.hash(text_or_empty()).alias("version")


def anchors(docs: DataFrame, size: int) -> DataFrame:
    """(anchor) of each segment of each text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [s[0] for t in batch["text"] if (s := text_segments(t, size, whole=False))]
            if found:
                yield pd.DataFrame({"anchor": np.concatenate(found)})

    return short_batches(docs).select("text").mapInPandas(run, "anchor long")


def segments(docs: DataFrame, size: int) -> DataFrame:
    """(anchor, content, doc_id, version, first, last) for each segment of each text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(i, v, s) for i, v, t in zip(batch["doc_id"], batch["version"], batch["text"], strict=True)
                     if (s := text_segments(t, size))]
            if found:
                anchor, content, first, last = map(np.concatenate, zip(*(s for *_, s in found), strict=True))
                ids, versions = (np.repeat([row[k] for row in found], [len(row[2][0]) for row in found])
                                 for k in (0, 1))
                yield pd.DataFrame({"anchor": anchor, "content": content, "doc_id": ids, "version": versions,
                                    "first": first, "last": last})

    return docs.select("doc_id", _version(), "text").mapInPandas(
        run, "anchor long, content long, doc_id long, version int, first int, last int")


# ------------------------------------------------- common prefixes in a bundle

def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Rotations of ``text`` (values below 512) sorted by ``depth`` symbols or more."""
    key, span = text.astype(np.int64), 7
    for i in range(1, span):
        key = key << 9 | np.roll(text, -i)
    while True:
        order = np.argsort(key)
        key = key[order]
        fresh = np.append(True, key[1:] != key[:-1])
        if span >= depth or fresh.all():
            return order
        rank = np.empty_like(key)
        rank[order] = np.cumsum(fresh)
        key = rank * (len(text) + 1) + np.roll(rank, -span)
        span *= 2


def long_common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each place in suffix order, whether it shares ``depth`` symbols with the one before.

    An interval [low, high) holds the suffixes that start with some string w,
    at first the empty one. The suffixes that start with c + w, for each symbol
    c found before w, are an interval again. The shortest string whose interval
    ends at a place is one symbol longer than the common prefix there, so a
    place gets its value once, and only such intervals are extended further.
    """
    n = len(text)
    before = text[order - 1]
    back = np.empty(n, np.int64)  # from a suffix to the one that is one symbol longer
    back[np.argsort(before.astype(np.uint16), kind="stable")] = np.arange(n)
    same = np.ones(n + 1, bool)
    same[[0, n]] = False
    low, high = np.array([0]), np.array([n])
    for _ in range(depth):
        alone = back[low[high - low == 1]]  # a single suffix has one extension
        low, high = low[high - low > 1], high[high - low > 1]
        width = high - low
        owner = np.repeat(np.arange(len(low)), width)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(width) - width, width) + low[owner]
        longer = back[inside]
        turn = np.argsort(longer)
        longer, owner, symbol = longer[turn], owner[turn], before[inside[turn]]
        cut = np.nonzero((np.diff(longer) != 1) | (np.diff(owner) != 0) | (np.diff(symbol) != 0))[0]
        starts = np.append(0, cut + 1)[:len(longer)]
        ends = np.append(cut, len(longer) - 1)[:len(longer)]
        low, high = np.append(longer[starts], alone), np.append(longer[ends], alone) + 1
        fresh = same[high]
        same[high] = False
        low, high = low[fresh], high[fresh]
        if not len(low):
            break
    return same[:n]


def _repeats(bundle: pd.DataFrame, size: int) -> pd.DataFrame:
    """Ranges of a bundle's segments that are covered by earlier equal strings."""
    bundle = (bundle.drop_duplicates([*_TEXT, "first"])
              .sort_values([*_TEXT, "first"], ignore_index=True))
    parts = [np.frombuffer(s, np.uint8) for s in bundle["bytes"]]
    lengths = np.array([len(p) for p in parts])
    starts = np.cumsum(lengths + 1) - lengths - 1
    text = np.zeros(int(lengths.sum()) + len(parts), np.int64)  # 0 ends a segment
    for at, p in zip(starts, parts, strict=True):
        text[at:at + len(p)] = p
        text[at:at + len(p)] += 1
    order = suffix_order(text, size + 1)
    group = np.cumsum(~long_common_prefixes(text, order, size))
    # Segments lie in corpus order, so the earliest of a group has the smallest place.
    owner = np.repeat(np.arange(len(parts)), lengths + 1)
    offset = np.arange(len(text)) - starts[owner]
    whole = (offset <= lengths[owner] - size)[order]
    place, group = order[whole], group[whole]
    earliest = np.full(int(group.max()) + 1, len(text))
    np.minimum.at(earliest, group, place)
    again = np.sort(place[place != earliest[group]])
    if not len(again):
        return pd.DataFrame({"doc_id": [], "version": [], "low": [], "high": []})
    cut = np.nonzero(np.diff(again) != 1)[0]
    low, high = again[np.append(0, cut + 1)], again[np.append(cut, len(again) - 1)]
    base = bundle["first"].to_numpy()[owner[low]]
    return pd.DataFrame({**{c: bundle[c].to_numpy()[owner[low]] for c in _TEXT},
                         "low": base + offset[low], "high": base + offset[high] + size})


# ------------------------------------------------------------- over the corpus

def repeated_ranges(docs: DataFrame, size: int = 100, crowd: int = 20_000,
                    bundle_rows: int = 5_000) -> DataFrame:
    """(doc_id, version, low, high): byte ranges covered by strings that occurred earlier.

    Anchors with more than ``crowd`` distinct segments are compared window by
    window across the cluster, the others in bundles of about ``bundle_rows``
    segments.
    """
    found = segments(docs, size)
    # Stored, so that the join below stands between two plain shuffles and Spark can
    # split an anchor that very many documents share.
    repeated = stored(anchors(docs, size).groupBy("anchor").count().filter("count > 1").select("anchor"),
                      "repeated-anchors")
    shared = stored(found.join(repeated, "anchor", "left_semi"), "shared-segments")
    span = [*_TEXT, F.col("first").alias("low"), (F.col("last") + size).alias("high")]
    place = F.struct(*_TEXT, "first")

    firsts = (shared.groupBy("anchor", "content")
              .agg(F.min(F.struct(*_TEXT, "first", "last")).alias("f")))
    kinds = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"))
    firsts = stored(firsts.join(kinds, "anchor").select("anchor", "content", "kinds", "f.*"),
                    "first-segments")
    copies = (shared.join(firsts.select("anchor", "content", place.alias("f")), ["anchor", "content"])
              .filter(place != F.col("f")).select(*span))

    edges = firsts.filter("kinds > 1")
    bundles = edges.count() // bundle_rows + 1
    texts = stored(edges.join(docs.select("doc_id", _version(), "text"), _TEXT).select(
        "anchor", "kinds", *_TEXT, "first",
        F.expr(f"substring(cast(text as binary), first + 1, last - first + {size})").alias("bytes")),
        "segment-texts")
    compared = (texts.filter(F.col("kinds") <= crowd)
                .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(bundles)).alias("bundle"))
                .applyInPandas(lambda b: _repeats(b, size), "doc_id long, version int, low int, high int"))

    windows = (texts.filter(F.col("kinds") > crowd)
               .select(*_TEXT, "first", "bytes",
                       F.explode(F.sequence(F.lit(0), F.length("bytes") - size)).alias("o"))
               .select(*_TEXT, (F.col("first") + F.col("o")).alias("low"),
                       F.sha2(F.expr(f"substring(bytes, o + 1, {size})"), 256).alias("window")))
    earliest = windows.groupBy("window").agg(F.min(F.struct(*_TEXT, "low")).alias("f"))
    crowded = (windows.join(earliest, "window").filter(F.struct(*_TEXT, "low") != F.col("f"))
               .select(*_TEXT, "low", (F.col("low") + size).alias("high")))
    return copies.unionByName(compared).unionByName(crowded)


def _cut(text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, list[int], list[int]]:
    """What is left of a text, and the merged ranges; both inputs are sorted."""
    data = text.encode("utf-8", "surrogatepass")
    gap = starts[1:] > ends[:-1]
    low, high = starts[np.append(True, gap)], ends[np.append(gap, True)]
    return b"".join(data[a:b] for a, b in zip([0, *high], [*low, len(data)], strict=True)), low, high


def without_repeats(docs: DataFrame, size: int = 100, as_text: bool = False, **options) -> DataFrame:
    """``docs`` plus ``kept`` (the remaining bytes), ``removed_from`` and ``removed_to``.

    The two arrays hold the start and end byte of each removed range. A null
    text is empty. Rows without an id stay whole. Rows with equal ids and texts are
    one document and all get its result; other texts of an id are documents of their own.
    ``kept`` is binary, since a cut can fall inside a character; with
    ``as_text`` it is a string without such characters. Other columns stay;
    those of the same names are replaced.
    """
    ranges = (repeated_ranges(docs.filter("doc_id is not null"), size, **options)
              .groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(F.sort_array(F.collect_list("low")).alias("_low"),
                                     F.sort_array(F.collect_list("high")).alias("_high")))

    def cut(texts: pd.Series, lows: pd.Series, highs: pd.Series) -> pd.DataFrame:
        rows = [(t.encode("utf-8", "surrogatepass"), [], []) if a is None else _cut(t, a, b)
                for t, a, b in zip(texts, lows, highs, strict=True)]
        out = pd.DataFrame(rows, columns=["kept", "removed_from", "removed_to"])
        return out.assign(kept=[b.decode("utf-8", "ignore") for b in out["kept"]]) if as_text else out

    kind = f"kept {'string' if as_text else 'binary'}, removed_from array<int>, removed_to array<int>"
    # Not deterministic, so that Spark doesn't run it again for each filter on its result.
    cut = F.pandas_udf(cut, kind).asNondeterministic()
    same = (F.col("doc_id") == F.col("_id")) & (_version() == F.col("_version"))
    return (docs.drop("kept", "removed_from", "removed_to").join(ranges, same, "left")
            .withColumn("_cut", cut(text_or_empty(), "_low", "_high"))
            .select("*", "_cut.*").drop("_id", "_version", "_low", "_high", "_cut"))


def repeated_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated strings of 100 bytes leaves of every document."""
    cut = without_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    n_bytes = F.octet_length(text_or_empty())
    return cut.select("doc_id", n_bytes.cast("long").alias("n_bytes"),
                      (n_bytes - F.length("kept")).cast("long").alias("n_removed"),
                      F.size("removed_from").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without what occurred earlier; those left without a word go.

    Characters that a cut has split are dropped with it.
    """
    used = ["doc_id", "text", "n_chars"]
    # The other columns travel in one of their own, so that their names can't clash.
    others = F.struct(F.lit(0), *[c for c in docs.columns if c not in used]).alias("_others")
    columns = [c if c in used else F.col("_others")[c].alias(c) for c in docs.columns]
    whole = F.size("removed_from") == 0
    return (without_repeats(docs.select(*used, others), as_text=True)
            .withColumn("text", F.when(whole, F.col("text")).otherwise(F.col("kept")))
            .filter(whole | F.col("text").rlike(WORD))
            .withColumn("n_chars", F.when(whole, F.col("n_chars")).otherwise(F.length("text")))
            .select(*columns))
