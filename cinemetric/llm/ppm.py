"""Log probabilities of documents under a language model of bytes.

Prediction by partial matching: every byte of a text is predicted from the six
bytes before it, which may reach into earlier words. If the byte never followed
them in training, the model escapes to the last five, and so on down to none,
each time without the bytes that the longer context would have predicted. An
escape is as likely as the number of different bytes that a context was followed
by (method C).

Texts are words with A-Z in lower case, one space between them and an end after
the last. Before the first word stand as many ends as the model looks back.

Sizes. The model is a table with the count of every string of seven training
bytes; none are dropped. A byte's probability depends on nothing but the string
that it ends, so it is worked out once per string, in parts that hold all strings
whose contexts end in the same three bytes. Probabilities of the most frequent
strings, about 2^21 at most, are sent to the tasks, and all others are joined. The
same goes for the counts of words behind the baseline, where a frequent word is at
least one token in 2^22.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.common import fold, short_batches, stored, text_or_empty
from cinemetric.session import table

ORDER = 6
END = b"\n"  # not part of any word
SHARED = 3   # strings of up to so many bytes are known to every part of the model
_BYTE = np.uint64(8)
_MASK = np.array([(1 << 8 * n) - 1 for n in range(ORDER + 2)], np.uint64)
_MERGED = 1 << 21  # distinct strings that a task holds before it passes the rare ones on


def coded_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(strings, lengths): for each byte of the texts the ORDER + 1 bytes up to it as one
    number, and how many bytes each text has. Texts are words with one space between them."""
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    # Each text is followed by its end and by those that stand before the next one.
    data = b"".join([END * (ORDER + 1), *pc.binary_join_element_wise(texts, END * (ORDER + 1), b"").to_pylist()])
    # Eight bytes are read at every place; the first of them is masked.
    every = np.ndarray((len(data) - ORDER - 1,), ">u8", data, 0, (1,)).astype(np.uint64) & _MASK[ORDER + 1]
    between = np.cumsum(lengths + ORDER)[:, None] - np.arange(1, ORDER + 1)
    return np.delete(every, between.ravel()), lengths


def text_words(texts: pa.Array) -> pa.Array:
    """A list of the words of each text, A-Z in lower case; null where there are none."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), None, texts))


def joined_words(found: pa.Array) -> pa.Array:
    return pc.fill_null(pc.binary_join(found, " "), "").cast(pa.binary())


def short_slices(texts: pa.Array, size: int = 1 << 21) -> Iterator[tuple[int, pa.Array]]:
    """(start, texts): slices of ``texts`` that have about ``size`` bytes each."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = upto[start - 1] if start else 0
        end = int(np.searchsorted(upto, before + size)) + 1
        yield start, texts[start:end]
        start = end


def _added_up(strings: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(strings, kind="stable")  # quick where sorted parts follow each other
    strings = strings[order]
    first = np.flatnonzero(np.append(True, strings[1:] != strings[:-1])[:len(strings)])
    return strings[first], np.add.reduceat(counts[order], first).astype(np.int64) if len(first) else counts


def count_strings(texts: list[bytes], counts: np.ndarray) -> pd.DataFrame:
    """(string, n) of texts that occur ``counts`` times each."""
    strings, lengths = coded_strings(_as_joined(texts))
    distinct, n = _added_up(strings, np.repeat(counts, lengths))
    return pd.DataFrame({"string": distinct.view(np.int64), "n": n})


def _as_joined(texts: list[bytes]) -> pa.Array:
    return pa.array([b" ".join(t.split()) for t in texts], pa.binary())


class _Level:
    """Strings of one length with their counts, and the contexts they start with."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, length: int, shorter: _Level | None):
        self.keys, self.counts = keys, counts
        self.contexts, owner = np.unique(keys >> _BYTE, return_inverse=True)
        self.totals = np.bincount(owner, counts)  # by context: how often it was followed by anything
        self.kinds = np.bincount(owner).astype(float)  # by how many different bytes
        # What the shorter context has left once these bytes are excluded.
        self.room, self.kinds_left = np.zeros(len(self.contexts)), np.zeros(len(self.contexts))
        if shorter:
            excluded = np.bincount(owner, shorter.counts[_find(shorter.keys, keys & _MASK[length - 1])[0]])
            above = _find(shorter.contexts, self.contexts & _MASK[length - 2])[0]
            self.kinds_left = shorter.kinds[above] - self.kinds
            self.room = shorter.totals[above] - excluded + self.kinds_left


def _find(table_: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table_, keys), len(table_) - 1)
    return at, table_[at] == keys


class ByteTrie:
    """The model of ``strings``, rows of (string, n) with the last ``longest`` bytes of each.

    A trie of some strings can build on the ``shorter`` levels of a trie of all.
    """

    def __init__(self, strings: pd.DataFrame, longest: int = ORDER + 1, shorter: ByteTrie | None = None):
        self.levels: list[_Level] = list(shorter.levels) if shorter else []
        keys, counts = strings["string"].to_numpy(np.int64).view(np.uint64), strings["n"].to_numpy(np.int64)
        found = []
        for length in range(longest, len(self.levels), -1) if len(keys) else ():
            keys, counts = _added_up(keys & _MASK[length], counts)
            found.append((keys, counts, length))
        for level in reversed(found):
            self.levels.append(_Level(*level, self.levels[-1] if self.levels else None))

    def log10(self, texts: list[bytes]) -> np.ndarray:
        """The log10 probability of each text with its end."""
        strings, lengths = coded_strings(_as_joined(texts))
        return np.add.reduceat(self.log10_last(strings), np.cumsum(lengths) - lengths)

    def log10_last(self, strings: np.ndarray) -> np.ndarray:
        """The log10 probability of each string's last byte after the ones before it."""
        result, at = np.zeros(len(strings)), np.arange(len(strings))
        room, kinds = np.full(len(strings), -1.0), np.zeros(len(strings))  # set by an exclusion
        for length in range(len(self.levels), 0, -1):
            level = self.levels[length - 1]
            key = strings[at] & _MASK[length]
            context, known = _find(level.contexts, key >> _BYTE)
            here, key, context = at[known], key[known], context[known]
            free = room[here] < 0
            total = np.where(free, level.totals[context] + level.kinds[context], room[here])
            new = np.where(free, level.kinds[context], kinds[here])
            place, seen = _find(level.keys, key)
            result[here[seen]] += np.log10(level.counts[place[seen]] / total[seen])
            # With no byte left to predict, the escape is certain.
            paid = ~seen & (new > 0)
            result[here[paid]] += np.log10(new[paid] / total[paid])
            room[here[~seen]] = level.room[context[~seen]]
            kinds[here[~seen]] = level.kinds_left[context[~seen]]
            left = ~known
            left[known] = ~seen
            at = at[left]
        unseen = 256 - (self.levels[0].kinds[0] if self.levels else 0)
        result[at] -= np.log10(max(1.0, unseen))
        return result


class ScoreTable:
    """Scores of distinct strings, most frequent first, for looking up many at once.

    A string's bits choose its slot. One whose slot is taken goes to a further, smaller
    table, so nearly all look-ups end at the first. Tables are made where they are first
    used; only the strings and scores are sent there.
    """

    _FREE = np.uint64(2 ** 64 - 1)  # longer than any string

    def __init__(self, strings: np.ndarray, scores: np.ndarray):
        self.content = strings, scores

    @cached_property
    def tables(self) -> list[tuple]:
        made: list[tuple] = []
        strings, scores = self.content
        while len(strings):
            bits = len(strings).bit_length() + 1
            factor = np.uint64(pow(0x9E3779B97F4A7C15, len(made) + 1, 2 ** 64))
            shift = np.uint64(64 - bits)
            slots, first = np.unique((strings * factor) >> shift, return_index=True)
            keys, values = np.full(1 << bits, self._FREE), np.zeros(1 << bits)
            keys[slots], values[slots] = strings[first], scores[first]
            made.append((factor, shift, keys, values))
            strings, scores = np.delete(strings, first), np.delete(scores, first)
        return made

    def find(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(scores, found): the score of each string, 0 where it isn't known."""
        result, found = np.zeros(len(strings)), np.zeros(len(strings), bool)
        at, left = slice(None), strings
        for factor, shift, keys, values in self.tables:
            slot = ((left * factor) >> shift).view(np.int64)
            here = keys.take(slot) == left
            result[at], found[at] = values.take(slot) * here, here
            at = np.flatnonzero(~found)
            left = strings[at]
        return result, found


# ------------------------------------------------------------- over the corpus

def token_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, ends included; each task adds up its own words first."""
    def merged(parts: list[pa.Table]) -> pa.Table:
        total = pa.concat_tables(parts).group_by("word", use_threads=False).aggregate([("n", "sum")])
        return pa.table([total["word"], total["n_sum"]], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.Table] = []
        for batch in batches:
            parts.append(pa.table({"word": [END], "n": [batch.num_rows]}))
            for _, texts in short_slices(batch["text"]):
                found = pc.value_counts(text_words(texts).flatten().cast(pa.binary()))
                parts.append(pa.table(found.flatten(), ["word", "n"]))
                if sum(p.num_rows for p in parts) > _MERGED:
                    parts = [merged(parts)]
                if parts[0].num_rows > _MERGED // 2:
                    yield from parts[0].to_batches()
                    parts = []
        if parts:
            yield from merged(parts).to_batches()

    return (short_batches(docs).select("text").mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def byte_strings(docs: DataFrame, times: Column | None = None) -> DataFrame:
    """(string, n): the model of all texts, each occurring ``times`` times (once, if not given)."""
    once = times is None

    def merged(parts: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        return _added_up(*(np.concatenate(p) for p in zip(*parts, strict=True)))

    def rows(strings: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(strings.view(np.int64)), pa.array(n)], ["string", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for batch in batches:
            weights = batch["times"].to_numpy()
            for start, texts in short_slices(batch["text"]):
                strings, lengths = coded_strings(joined_words(text_words(texts)))
                parts.append(np.unique(strings, return_counts=True) if once
                             else _added_up(strings, np.repeat(weights[start:start + len(texts)], lengths)))
                if sum(len(p[0]) for p in parts) > 2 * _MERGED:
                    parts = [merged(parts)]
                strings, n = parts[0]
                if len(strings) > _MERGED:  # frequent strings stay, as they will come again
                    rare = n <= np.median(n)
                    yield rows(strings[rare], n[rare])
                    parts[0] = strings[~rare], n[~rare]
        yield rows(*merged(parts))

    texts = short_batches(docs).select("text", (F.lit(1) if once else times).alias("times"))
    # Tasks have added up what they can, so rows are moved before Spark adds them up.
    return (texts.mapInArrow(count, "string long, n long").repartition("string")
            .groupBy("string").agg(F.sum("n").alias("n")))


def shared_levels(strings: DataFrame) -> Broadcast:
    """The trie of strings of up to SHARED bytes, for every part of the model."""
    last = F.col("string").bitwiseAND(F.lit(int(_MASK[SHARED])))
    short = strings.groupBy(last.alias("string")).agg(F.sum("n").alias("n")).toArrow().to_pandas()
    return strings.sparkSession.sparkContext.broadcast(ByteTrie(short, SHARED))


def _by_context_end(df: DataFrame, parts: int) -> GroupedData:
    end = F.shiftright("string", 8).bitwiseAND(F.lit(int(_MASK[SHARED])))
    return df.groupBy(F.pmod(F.xxhash64(end), F.lit(parts)).alias("part"))


def trained_scores(strings: DataFrame, shared: Broadcast, parts: int) -> DataFrame:
    """(string, n, score): ``strings`` with the log10 probability of each one's last byte."""
    def scores(part: pd.DataFrame) -> pd.DataFrame:
        trie = ByteTrie(part, shorter=shared.value)
        return part.assign(score=trie.log10_last(part["string"].to_numpy(np.int64).view(np.uint64)))

    return (_by_context_end(strings.select("string", "n"), parts)
            .applyInPandas(scores, "string long, n long, score double"))


def string_scores(asked: DataFrame, strings: DataFrame, shared: Broadcast, parts: int) -> DataFrame:
    """(string, score): the log10 probability of the last byte of each distinct ``asked`` string."""
    def scores(asked: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        string = asked["string"].to_numpy(np.int64)
        if not len(string):
            return pd.DataFrame({"string": string, "score": np.zeros(0)})
        trie = ByteTrie(part, shorter=shared.value)
        return pd.DataFrame({"string": string, "score": trie.log10_last(string.view(np.uint64))})

    return (_by_context_end(asked.select("string"), parts)
            .cogroup(_by_context_end(strings.select("string", "n"), parts))
            .applyInPandas(scores, "string long, score double"))


def _lists(lengths: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values)


def score_documents(docs: DataFrame, counts: DataFrame, key: str = "doc_id", resolution: int = 1 << 21,
                    strings: DataFrame | None = None) -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) for each row of ``docs``.

    ``score`` is the log10 probability of the text under the model ``strings``, a table
    from ``byte_strings``. Without one, the model learns from the words in ``counts``, each
    a text of its own. ``base_score`` is the log10 probability under the words' frequencies
    with one added to each. A null text is its end alone. Rows with equal keys are scored
    by themselves.
    """
    spark = docs.sparkSession
    if strings is None:
        strings = stored(byte_strings(counts.select(F.col("word").cast("string").alias("text"), "n"), F.col("n")),
                         "byte-strings")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    is_end = F.col("word") == F.lit(END)
    frequent = counts.filter(~is_end & (F.col("n") >= max(1, total / (2 * resolution)))).toArrow()
    frequent_words = frequent["word"].combine_chunks()
    frequent_base = np.append(np.log10(frequent["n"].to_numpy() + 1.0), 0.0)
    ends = counts.filter(is_end).first()
    end_base = log10(ends.n + 1) if ends else 0.0
    n_strings = strings.count()
    rare_share = 1 - resolution / max(resolution, n_strings)
    most = strings.agg(F.percentile_approx("n", rare_share)).first()[0] if rare_share else 0
    levels, parts = shared_levels(strings), max(256, n_strings >> 18)
    trained = stored(trained_scores(strings, levels, parts), "string-scores")
    sent = trained.filter(F.col("n") > most).toArrow()
    order = np.argsort(-sent["n"].to_numpy())
    known = ScoreTable(sent["string"].to_numpy()[order].view(np.uint64), sent["score"].to_numpy()[order])
    del sent, order
    shared = spark.sparkContext.broadcast((frequent_words, frequent_base, known))

    def score(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([score_slice(part) for _, part in short_slices(texts)])

    def score_slice(texts: pa.Array) -> pa.Array:
        frequent_words, frequent_base, known = shared.value
        found = text_words(texts)
        string, lengths = coded_strings(joined_words(found))
        scores, sent = known.find(string)
        starts = np.cumsum(lengths) - lengths

        n_words = pc.fill_null(pc.list_value_length(found), 0).to_numpy(zero_copy_only=False)
        text, word = np.repeat(np.arange(len(texts)), n_words), found.flatten().cast(pa.binary())
        # -1, the 0 at the end, where a word isn't frequent
        place = pc.fill_null(pc.index_in(word, frequent_words), -1).to_numpy(zero_copy_only=False)
        others = np.flatnonzero(place < 0)
        coded = word.take(pa.array(others)).dictionary_encode()
        rare, times = np.unique(text[others] * len(others) + coded.indices.to_numpy(), return_counts=True)
        of_text, rare = np.divmod(rare, max(1, len(others)))
        n_rare = np.bincount(of_text, minlength=len(texts))
        columns = {
            "n_tokens": n_words.astype(np.int64) + 1,
            "n_frequent": np.bincount(text[place >= 0], minlength=len(texts)) + (end_base > 0),
            "base": np.bincount(text, frequent_base[place], len(texts)) + end_base,
            "word": _lists(n_rare, coded.dictionary.take(pa.array(rare))),
            "times": _lists(n_rare, pa.array(times, pa.int32())),
            "length": np.add.reduceat(scores, starts),
            "strings": _lists(np.add.reduceat(~sent, starts, dtype=np.int64), pa.array(string[~sent].view(np.int64))),
        }
        return pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns))

    kind = ("n_tokens long, n_frequent long, base double, word array<binary>, times array<int>, length double, "
            "strings array<long>")
    scored = stored(short_batches(docs).select(key, F.monotonically_increasing_id().alias("row"),
                                               F.arrow_udf(score, kind)(text_or_empty()).alias("s"))
                    .select(key, "row", "s.*"), "document-scores")
    # Words are sorted by their hashes, as long words with a common beginning compare slowly.
    hashed = F.xxhash64("word").alias("hash")
    rare_words = (scored.select("row", F.inline(F.arrays_zip("word", "times"))).select("*", hashed)
                  .join(counts.select("*", hashed), ["hash", "word"]).groupBy("row")
                  .agg(F.sum("times").alias("n_rare"),
                       F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_base")))
    # One row per text for all strings that training holds, and one for each that it doesn't.
    others = stored(scored.select("row", F.explode("strings").alias("string")).join(trained.drop("n"), "string", "left")
                    .groupBy("row", F.when(F.col("score").isNull(), F.col("string")).alias("string"))
                    .agg(F.sum("score").alias("known"), F.count(F.lit(1)).alias("times")), "rare-strings")
    unseen = string_scores(others.select("string").filter("string is not null").distinct(), strings, levels, parts)
    rare_strings = (others.join(unseen, "string", "left").groupBy("row")
                    .agg(F.sum(F.coalesce("known", F.col("times") * F.col("score"))).alias("rare_length")))
    joined = (scored.drop("word", "times", "strings").join(rare_words, "row", "left")
              .join(rare_strings, "row", "left"))
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * log10(total + distinct + 1)
    return joined.select(key, "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
                         F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
                         (F.col("length") + F.coalesce("rare_length", F.lit(0.0))).alias("score"))


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model learned from six of seven folds."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    training = docs.filter(fold("doc_id", 7) != 2)
    scored = score_documents(docs, stored(token_counts(training), "word-counts"),
                             strings=stored(byte_strings(training), "byte-strings"))
    return scored.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
