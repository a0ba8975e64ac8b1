"""The corpus queries, column by column, over a small table that holds every odd case."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict
from math import isclose, log10

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from cinemetric.llm import (golay, mixing, outliers, packing, ppm, sketches, suffix_dedup, token_counts,
                            toxicity)

GAP = r"[\x20\x09-\x0D]+"


def _texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, nulls, empty and long ones."""
    rnd = random.Random(21)
    words = ["".join(rnd.choices("abcdeéß", k=rnd.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(rnd.choices(words, k=n))
    passage, base = text(50), text(130)
    texts = [text(rnd.choice([2, 4, 30, 90])) for _ in range(20)]
    texts += [base, base, base + " end", f"x {passage} y", text(30) + passage, passage * 3, None, "", " \n\t ",
              text(5000), "ab " * 200, "a b\n\na b\n c | # $ d\na b\n", "ÀÉ Hello HELLO\x0bworld <|endoftext|>"]
    # Made-up insults, so that the classifier has something to learn.
    return texts + [f"{text(9)} {'moron' if i % 3 == 0 else 'fellow'} {text(3)}" for i in range(90)]


TEXTS = {3 * i + 1: t for i, t in enumerate(_texts())}
SOURCES = {i: ["web", "Books", None, "é", "web"][i % 5] for i in TEXTS}
TOXIC = {i: int("moron" in t) for i, t in TEXTS.items() if t and ("moron" in t or "fellow" in t)}


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="cinemetric-corpus-")
    rows = [(i, t, "en", SOURCES[i], len(t or "")) for i, t in TEXTS.items()]
    random.Random(1).shuffle(rows)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(
        3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, t) for i, t in TOXIC.items()], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def _by_id(found) -> dict:
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == sorted(TEXTS)
    return {r.doc_id: r for r in rows}


def _fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def _words(text: str | None) -> list[str]:
    return [w for w in re.split(GAP, text or "") if w]


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_toxicity_scores(spark, folder):
    for i, r in _by_id(toxicity.toxicity_scores(spark, folder)).items():
        assert r.held_out == (_fold(i, 5) == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
        assert r.predicted == TOXIC.get(i, r.predicted), TEXTS[i]


def test_document_log_probabilities(spark, folder):
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t in TEXTS.items()}
    count = Counter(w for i, found in tokens.items() if _fold(i, 7) != 2 for w in found)
    total, distinct = count.total(), len(count)
    for i, r in _by_id(ppm.document_log_probabilities(spark, folder)).items():
        base = sum(log10((count[w] + 1) / (total + distinct + 1)) for w in tokens[i])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            _fold(i, 7) == 2, len(tokens[i]), sum(w in count for w in tokens[i]), total)
        assert isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_simhash_groups(spark, folder):
    def fingerprint(text: str | None) -> int:
        found = (text or "").encode().lower().split()
        shingles = [b" ".join(found[k:k + 3]) for k in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in TEXTS.items()}
    group = {i: i for i in prints}
    changed = True
    while changed:  # the smallest id spreads along the links
        changed = False
        for i in prints:
            least = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
            changed, group[i] = changed or least < group[i], least
    got = _by_id(golay.simhash_groups(spark, folder))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {
        i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_document_outliers(spark, folder):
    for i, r in _by_id(outliers.document_outliers(spark, folder)).items():
        text = TEXTS[i] or ""
        found, lines = _words(text), text.split("\n")
        windows = Counter(tuple(found[k:k + 3]) for k in range(len(found) - 2))
        repeated = {k + d for k in range(len(found) - 2) if windows[tuple(found[k:k + 3])] > 1 for d in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(bool(_words(line)) and line in lines[:k] for k, line in enumerate(lines)), len(repeated))
        assert r.base_failed == (len(found) < 50 or 100 * len(repeated) > 50 * len(found))
        assert not (r.base_failed and r.kept)


def test_packed_sequences(spark, folder):
    encoder = _tokenizer("byte_bpe_50k.json")
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in packing.packed_sequences(spark, folder).collect():
        pieces[r.doc_id].append(r)
        filled[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == TEXTS.keys()
    for i, found in pieces.items():
        ids = np.array([*encoder.encode(TEXTS[i] or "", add_special_tokens=False).ids, 2], "<u4")
        found.sort(key=lambda r: r.piece)
        assert [r.piece for r in found] == list(range(-(-len(ids) // 1024)))
        assert all(r.length == 1024 for r in found[1:]) and sum(r.length for r in found) == len(ids)
        for r, start in zip(found, np.cumsum([0, *(r.length for r in found)]).tolist(), strict=False):
            assert (r.start, r.ids_crc32) == (start, zlib.crc32(ids[start:start + r.length].tobytes()))
    for places in filled.values():
        places.sort()
        ends = np.cumsum([n for _, n in places]).tolist()
        assert [at for at, _ in places] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(filled) <= 1.05 * sum(r.length for found in pieces.values() for r in found) / 1024 + 1


def test_repeated_strings_removed(spark, folder):
    got, seen = _by_id(suffix_dedup.repeated_strings_removed(spark, folder)), set()
    for i in sorted(TEXTS):
        data = (TEXTS[i] or "").encode()
        gone = np.zeros(len(data) + 1, int)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = 1
            seen.add(data[k:k + 100])
        kept = np.frombuffer(data, np.uint8)[gone[:-1] == 0].tobytes()
        r = got[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (
            len(data), gone.sum(), (np.diff(gone) == -1).sum(), _sha256(kept))


def test_document_sketches(spark, folder):
    def sketch(text: str) -> set[int]:
        found = re.split(GAP, re.sub(f"^{GAP}|{GAP}$", "", text.lower()))
        hashes = []
        for k in range(max(1, len(found) - 4)):
            h = 42  # each word's hash is the next one's seed
            for w in found[k:k + 5]:
                h = xxhash.xxh64_intdigest(w.encode(), h)
            hashes.append(h)
        return {h & 0xFFFFFFFF for h in hashes if h < 1 << 62 or h == min(hashes)}

    def digits(some: set[int]) -> str:
        return "".join(f"{h:08x}" for h in sorted(some, key=lambda h: h ^ 1 << 31))

    order = sorted(TEXTS, reverse=True)
    got = _by_id(sketches.document_sketches(spark, folder))
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        text, following, r = TEXTS[i] or "", TEXTS[after] or "", got[i]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        a, b, c = sketch(text), sketch(edited), sketch(following)
        assert (r.n_chars, r.edited_sha256) == (len(text), _sha256(edited.encode()))
        assert (r.fingerprint, r.edited_fingerprint) == (digits(a), digits(b))
        assert isclose(r.near_edited, len(a & b) / len(a | b)) and isclose(r.near_next, len(a & c) / len(a | c))


def test_source_mix(spark, folder):
    sizes = {i: len(_words(t)) for i, t in TEXTS.items()}
    by_source = Counter()
    for i, n in sizes.items():
        by_source[SOURCES[i]] += n
    names = sorted((s for s in by_source if s is not None)) + [None]
    weight = {s: k % 3 + 1 for k, s in enumerate(names)}
    target, free, left = {}, set(names), sum(sizes.values())
    while free:  # sources that their share would take above three times their size stop there
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] > 3 * by_source[s]}
        target |= {s: 3 * by_source[s] if full else share * weight[s] for s in full or free}
        left -= sum(3 * by_source[s] for s in full)
        free = free - full if full else set()
    got, taken = _by_id(mixing.source_mix(spark, folder)), Counter()
    for i, r in got.items():
        assert (r.size, r.source_size) == (sizes[i], by_source[SOURCES[i]])
        assert isclose(r.target, target[SOURCES[i]]) and 0 <= r.taken <= 3 * r.size
        taken[SOURCES[i]] += r.taken
    for s in names:
        assert abs(taken[s] - target[s]) <= max(n for i, n in sizes.items() if SOURCES[i] == s)
    assert got == _by_id(mixing.source_mix(spark, folder))


def test_document_token_counts(spark, folder):
    encoder = _tokenizer("word_bpe_49k.json")
    for i, r in _by_id(token_counts.document_token_counts(spark, folder)).items():
        n = len(encoder.encode(TEXTS[i] or "", add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((TEXTS[i] or "").encode()), n, n > 2048)
