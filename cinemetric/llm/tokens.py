"""Byte-pair encoding of whole corpora: each word is encoded once and looked up.

The tokenizers here never join what stands on both sides of a single space, so
the encoding of a text is put together from those of its words. A task
remembers the words it has met. The memory is bounded and starts anew when
full; results don't depend on it.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import cached_property
from struct import pack
from unicodedata import normalize

import numpy as np
import regex

#: Words remembered by a Python worker, and characters of text looked up at once.
MEMORY, AT_ONCE = 150_000, 1 << 20


class ByteLevelEncoder:
    """Ids of a byte-level BPE tokenizer without a normalizer, as little-endian unsigned 32-bit numbers.

    White space next to a space is encoded together with it. Texts that have
    such places, or the tokenizer's added tokens, are encoded whole.
    """

    PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

    def __init__(self, definition: str):
        from tiktoken import Encoding

        tokenizer = json.loads(definition)
        self.definition = definition
        self.added = [t["content"] for t in tokenizer["added_tokens"]]
        value = {c: b for b, c in enumerate(byte_characters())}
        plain = {w: i for w, i in tokenizer["model"]["vocab"].items() if w not in self.added}
        self.quick = Encoding("words", pat_str=self.PATTERN, special_tokens={}, mergeable_ranks={
            bytes(value[c] for c in w): i for w, i in plain.items()})
        self.memory = _EncodedWords(self.quick)

    @cached_property
    def whole(self):
        """The tokenizer itself, for texts that can't be put together from words."""
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.definition)

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        ids = list(map(self.memory.__getitem__, rest))
        if None in ids or first[-1:].isspace() or any(a in text for a in self.added):
            return _packed(self.whole.encode(text, add_special_tokens=False).ids)
        return _packed(self.quick.encode_ordinary(first)) + b"".join(ids)


class _EncodedWords(dict):
    """Ids of words with a space before them; None for those that depend on what is next to them."""

    def __init__(self, encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes | None:
        alone = word and not word[0].isspace() and not word[-1].isspace()
        ids = _packed(self.encoding.encode_ordinary(" " + word)) if alone else None
        if len(self) >= MEMORY:
            self.clear()
        self[word] = ids
        return ids


def _packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


# --------------------------------------------- rank-synchronous array merging

class PairTable:
    """Rank and result of every merge, found by the pair's two ids."""

    def __init__(self, tokenizer: dict):
        vocab = tokenizer["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in tokenizer["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.results = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.none = len(merges)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], self.none)


def merged_lengths(symbols: np.ndarray, lengths: np.ndarray, pairs: PairTable) -> np.ndarray:
    """Number of symbols left of each sequence once no pair can be merged.

    ``symbols`` holds the sequences one after another. In every round, each
    sequence merges all occurrences of its own lowest-ranked pair, from left to
    right; sequences that have no such pair leave.
    """
    out = np.zeros(len(lengths), np.int64)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    while len(symbols):
        rank = np.full(len(symbols), pairs.none)
        inner = np.nonzero(owner[1:] == owner[:-1])[0]
        rank[inner] = pairs.rank(symbols[inner], symbols[inner + 1])
        starts = np.nonzero(np.append(True, owner[1:] != owner[:-1]))[0]
        sizes = np.diff(np.append(starts, len(symbols)))
        lowest = np.minimum.reduceat(rank, starts)
        done = lowest == pairs.none
        out[owner[starts[done]]] = sizes[done]
        hit = (rank == np.repeat(lowest, sizes)) & (rank < pairs.none)
        # In a run such as "aaaa" every other pair is merged, the first one included.
        places = np.nonzero(hit)[0]
        run = np.nonzero(np.append(True, np.diff(places) != 1))[0]
        odd = (np.arange(len(places)) - np.repeat(run, np.diff(np.append(run, len(places))))) % 2 == 1
        places = places[~odd]
        symbols[places] = pairs.results[rank[places]]
        keep = np.repeat(~done, sizes)
        keep[places + 1] = False
        symbols, owner = symbols[keep], owner[keep]
    return out


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters for themselves, the rest from code point 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(256, 512))
    return [chr(b if b in shown else next(rest)) for b in range(256)]


class WordTokenCounter:
    """Token counts of a BPE tokenizer with word ends, lower case and dropped white space."""

    PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+""")

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        vocab, end = tokenizer["model"]["vocab"], tokenizer["model"]["end_of_word_suffix"]
        names = byte_characters()
        self.inner = np.array([vocab[c] for c in names], np.int64)
        self.last = np.array([vocab[c + end] for c in names], np.int64)
        self.pairs = PairTable(tokenizer)
        self.added = [t["content"] for t in tokenizer["added_tokens"]]
        self.any_added = regex.compile("|".join(map(regex.escape, self.added)))
        self.memory: dict[str, int] = {}

    @staticmethod
    def normal(text: str) -> str:
        """Composed and in lower case, each character by itself: a final sigma isn't special."""
        return normalize("NFC", text).replace("Σ", "σ").lower()

    def _count(self, words: list[str]) -> list[int]:
        pieces = [self.PATTERN.findall(self.normal(w)) for w in words]
        data = [p.encode("utf-8", "surrogatepass") for found in pieces for p in found]
        if not data:
            return [0] * len(words)
        lengths = np.array([len(d) for d in data])
        flat = np.frombuffer(b"".join(data), np.uint8)
        symbols, ends = self.inner[flat], np.cumsum(lengths) - 1
        symbols[ends] = self.last[flat[ends]]
        left = np.append(0, np.cumsum(merged_lengths(symbols, lengths, self.pairs)))
        upto = np.append(0, np.cumsum([len(found) for found in pieces]))
        return (left[upto[1:]] - left[upto[:-1]]).tolist()

    def count(self, texts: Iterable[str]) -> np.ndarray:
        """Number of tokens of each text; an added token in a text is one token."""
        totals, new, owner, waiting = [], [], [], 0
        for text in texts:
            added = 0
            if any(a in text for a in self.added):
                text, added = self.any_added.subn(" ", text)
            words = text.split(" ")
            known = list(map(self.memory.get, words))
            unknown = [w for w, n in zip(words, known, strict=True) if n is None]
            new += unknown
            owner += [len(totals)] * len(unknown)
            totals.append(added + sum(filter(None, known)))
            waiting += len(text)
            if waiting > AT_ONCE:
                self._settle(totals, new, owner)
                new, owner, waiting = [], [], 0
        self._settle(totals, new, owner)
        return np.array(totals, np.int64)

    def _settle(self, totals: list[int], new: list[str], owner: list[int]) -> None:
        """Count the new words, remember them and add them to their texts."""
        distinct = list(set(new))
        if len(self.memory) + len(distinct) > MEMORY:
            self.memory.clear()
        fresh = dict(zip(distinct, self._count(distinct), strict=True))
        self.memory.update(fresh)
        for i, word in zip(owner, new, strict=True):
            totals[i] += fresh[word]
