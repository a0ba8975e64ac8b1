"""Personal data against the plain patterns, worked examples and long texts. All numbers are made up."""

from __future__ import annotations

import random
import re
import time
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cinemetric.llm import personal_data as pd_

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(text: str) -> bool:
    total = 0
    for i, c in enumerate(reversed([c for c in text if c.isdigit()])):
        d = int(c) * (1 + i % 2)
        total += d // 10 + d % 10
    return total % 10 == 0


def expected(text: str) -> list[tuple]:
    """Spans of the plain patterns, tried one after the other."""
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            n = sum(c.isdigit() for c in m.group())
            good = {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m.group().split(".")),
                    "card": 13 <= n <= 19 and luhn(m.group()), "phone": 9 <= n <= 15}[kind]
            if good:
                out.append((kind, *m.span()))
    return out


def test_plain_spans_match_the_patterns():
    rnd = random.Random(5)
    pieces = ["a", "B9", "x.y", "@", "@", ".", ".com", "-", "_", "+", "+1", " ", "(", ")", "é", "🙂", "\n", "0", "12", "255",
              "256", "4111", "1111 1111", "4539578763621486", "1.2.3.4", "0001.2.3.004", "555-0100", "+49 30 1234567"]
    found = 0
    for _ in range(20000):
        text = "".join(rnd.choices(pieces, k=rnd.randint(1, 14)))
        plain = [(s.kind, s.start, s.end) for s in pd_.find_spans(text) if s.plain]
        assert plain == expected(text), text
        found += len(plain)
    assert found > 5000


@pytest.mark.parametrize("text, spans", [
    ("pay to GB82 WEST 1234 5698 7654 32 now", ["iban:7:34"]),
    ("pay to GB82WEST12345698765432.", ["iban:7:29"]),
    ("pay to GB83WEST12345698765432.", []),
    # The plain pattern runs on into the address, and drops what it found.
    ("+1 (826) 555-4081 190.137.223.204", ["ip:18:33", "phone:0:17"]),
    ("card 4111 1111 1111 1111 12 27", ["card:5:24"]),
    ("call 555-010-0199", ["phone:5:17"]),
    ("order 555-010-0199", []),
    ("Telefon 030 1234567", ["phone:8:19"]),
    ("in 030 1234567", []),
    ("", []), (None, []),
])
def test_further_spans_need_checks_and_context(text, spans):
    assert [f"{s.kind}:{s.start}:{s.end}" for s in pd_.find_spans(text)] == spans


@pytest.mark.parametrize("piece", ["a", "1", "a@", "1.", "+1", "+1 (", "A1", "1-", "x@y.", "0 ", "AB12 "])
def test_long_texts_take_proportional_time(piece):
    start = time.monotonic()
    pd_.find_spans(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - start < 10


def test_documents(spark, tmp_dir):
    rows = [(1, "mail joe@example.com or +1 (509) 555-6973", "x"), (2, None, "y"), (3, "", "z"),
            (4, "é🙂 1.2.3.4, 1.2.3.4", None), (4, "é🙂 1.2.3.4, 1.2.3.4", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    got = {r.doc_id: r for r in pd_.document_personal_data(spark, tmp_dir).collect()}
    for i, text, _ in rows:
        spans = expected(text or "")
        assert [got[i][f"n_{k}"] for k in PATTERNS] == [sum(s[0] == k for s in spans) for k in PATTERNS]
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert got[i].base_sha256 == sha256(listed.encode()).hexdigest() and got[i].spans == listed
    hidden = pd_.with_personal_data(docs, column="found").select("doc_id", pd_.masked(F.col("text"), F.col("found")))
    assert dict(map(tuple, hidden.collect())) == {1: "mail <email> or <phone>", 2: None, 3: "", 4: "é🙂 <ip>, <ip>"}
    assert pd_.with_personal_data(docs.limit(0)).count() == 0


def test_overlapping_spans_are_masked_whole(spark):
    row = spark.range(1).select(pd_.masked(F.lit("0123456789"), F.expr(
        "array(named_struct('kind', 'b', 'start', 4, 'end', 8), named_struct('kind', 'a', 'start', 2, 'end', 6))")))
    assert row.first()[0] == "01<a>89"
