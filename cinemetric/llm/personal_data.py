"""Personal data in texts: patterns propose, checks confirm, context words weigh.

A pattern proposes a span. Its check (Luhn's sum for card numbers, the remainder
by 97 for IBANs, plain limits elsewhere) confirms or drops it. The score of a
confirmed span starts at its rule's value and moves with the words nearby:
"call" speaks for a telephone number, "order" against one.

Plain rules find e-mail and IP addresses, card numbers and international
telephone numbers. What they confirm counts whatever the context. Further rules
find what these miss: numbers that run into other digits, national telephone
numbers and IBANs. Their spans need a score of ``min_score`` and never overlap
a plain one.

Positions count code points; ends are exclusive. A null or empty text has no
spans. Every pattern reads a text once, so long texts take proportional time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.common import short_batches, text_or_empty
from cinemetric.session import table

#: Kinds of personal data, in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban")
SPANS = "array<struct<kind string, start int, end int, score double, plain boolean>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    plain: bool


class Rule(NamedTuple):
    kind: str
    pattern: re.Pattern
    check: Callable[[str], bool]
    score: float


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(text: str) -> bool:
    """Luhn's check: every second digit from the right counts double, less 9 above 9."""
    found = [int(c) for c in reversed(digits(text))]
    return sum(found[::2] + [d * 2 - 9 * (d > 4) for d in found[1::2]]) % 10 == 0


def passes_mod97(text: str) -> bool:
    """The IBAN check: with the first four characters last and letters as 10 to 35, it leaves 1 by 97."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _is_card(text: str) -> bool:
    return 13 <= len(digits(text)) <= 19 and passes_luhn(text)


def _is_address(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return all(len(p) < 4 and int(p or 0) < 256 for p in parts)


# A digit that starts its run of digits. The digit comes first, so that the search can skip to it.
_FIRST = r"[0-9](?<![0-9]{2})"

PLAIN_RULES = (
    Rule("ip", re.compile(_FIRST + r"[0-9]*+(?:\.[0-9]++){3}"), _is_address, 0.7),
    Rule("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card, 0.7),
    Rule("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), lambda t: 9 <= len(digits(t)) <= 15, 0.7),
)
FURTHER_RULES = (
    # Four groups of four within a longer chain of digits, such as a card number with its expiry date.
    Rule("card", re.compile(_FIRST + r"[0-9]{3}([ -])(?:[0-9]{4}\1){2}[0-9]{4}(?![0-9])"), passes_luhn, 0.6),
    # Three, three and four digits, with a country code, in brackets, or neither.
    Rule("phone", re.compile(r"\+1[ .-]?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
         lambda t: True, 0.6),
    Rule("phone", re.compile(r"\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])"), lambda t: True, 0.5),
    Rule("phone", re.compile(_FIRST + r"[0-9]{2}([.-])[0-9]{3}\1[0-9]{4}(?![0-9])"), lambda t: True, 0.3),
    # An area code with a leading zero, then the number.
    Rule("phone", re.compile(r"0(?<![0-9.,]0)[0-9]{2,4}[ /-][0-9]{5,8}(?![0-9])"), lambda t: True, 0.3),
    Rule("iban", re.compile(r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}[A-Z0-9]{11,30}(?![A-Za-z0-9])"), passes_mod97, 0.8),
    Rule("iban", re.compile(r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
         passes_mod97, 0.8),
)

#: Words that speak for a kind, in English, German, French and Spanish.
FOR = {
    "email": {"email", "mail", "e-mail", "correo", "courriel", "contact", "write"},
    "ip": {"ip", "address", "host", "adresse", "dirección", "server", "login"},
    "card": {"card", "visa", "mastercard", "credit", "debit", "karte", "kreditkarte", "carte", "tarjeta", "cvv"},
    "phone": {"phone", "tel", "call", "mobile", "cell", "fax", "telefon", "anrufen", "handy", "téléphone",
              "appelez", "portable", "teléfono", "llame", "móvil"},
    "iban": {"iban", "account", "bank", "konto", "compte", "cuenta"},
}
#: Words that speak for a number of another sort.
AGAINST = {"order", "invoice", "version", "isbn", "serial", "part", "bestellung", "rechnung", "commande", "facture",
           "pedido", "factura", "versión"}
BEFORE, AFTER, WEIGHT = 40, 20, 0.3
_WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)*")

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")


def email_addresses(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of e-mail addresses, found from each @ outwards."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def in_context(text: str, kind: str, start: int, end: int, score: float) -> float:
    """``score`` raised or lowered by the words just before and after a span."""
    near = set(_WORD.findall((text[max(0, start - BEFORE):start] + " " + text[end:end + AFTER]).lower()))
    return min(1.0, max(0.0, score + WEIGHT * bool(near & FOR[kind]) - WEIGHT * bool(near & AGAINST)))


def find_spans(text: str | None, min_score: float = 0.5) -> list[Span]:
    """All personal data of a text, by kind, then start."""
    if not text:
        return []
    found = [("email", a, b, 0.9, True) for a, b in email_addresses(text)]
    for rules, plain in ((PLAIN_RULES, True), (FURTHER_RULES, False)):
        for rule in rules:
            found += [(rule.kind, *m.span(), rule.score, plain) for m in rule.pattern.finditer(text)
                      if rule.check(m.group())]
    spans = [Span(k, a, b, in_context(text, k, a, b, s), p) for k, a, b, s, p in found]
    kept = [s for s in spans if s.plain]
    taken = sorted((s.start, s.end) for s in kept)
    further = sorted((s for s in spans if not s.plain and s.score >= min_score),
                     key=lambda s: (-s.score, s.start - s.end, s.start))
    kept += _apart(further, taken)
    return sorted(kept, key=lambda s: (KINDS.index(s.kind), s.start))


def _apart(spans: list[Span], taken: list[tuple[int, int]]) -> list[Span]:
    """The spans, best first, that overlap neither a taken place nor a better span."""
    if not spans:
        return []
    covered = set()
    for start, end in taken:
        covered.update(range(start, end))
    out = []
    for span in spans:
        place = range(span.start, span.end)
        if covered.isdisjoint(place):
            covered.update(place)
            out.append(span)
    return out


def with_personal_data(docs: DataFrame, min_score: float = 0.5, column: str = "personal_data") -> DataFrame:
    """``docs`` with the spans of personal data in its ``text``, an empty array if there are none.

    Every other column is kept; one that is already called ``column`` is replaced.
    """
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [s._asdict() for s in find_spans(text, min_score)])

    return short_batches(docs).withColumn(column, F.pandas_udf(spans, SPANS)(text_or_empty()))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets, such as ``<phone>``.

    Of spans that overlap, the first names the kind; all their characters go.
    """
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(
        (s["start"] + 1).alias("start"), (s["end"] + 1).alias("end"), s["kind"].alias("kind"))))

    def replace(made: Column, s: Column) -> Column:
        added = F.concat(F.substring(text, made["at"], s["start"] - made["at"]), F.lit("<"), s["kind"], F.lit(">"))
        return F.struct(F.greatest(made["at"], s["end"]).alias("at"), F.concat(
            made["done"], F.when(s["start"] < made["at"], F.lit("")).otherwise(added)).alias("done"))

    return F.aggregate(by_place, F.struct(F.lit(1).alias("at"), F.lit("").alias("done")), replace,
                       lambda made: F.concat(made["done"], F.substring(text, made["at"], F.length(text))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the plain spans, and the list of all spans."""
    docs = with_personal_data(table(spark, tables_dir, "documents").select("doc_id", "text"), column="found")
    plain = F.filter("found", lambda s: s["plain"])

    def number(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select(
        "doc_id", number("email"), number("ip"), number("card"), number("phone"),
        F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
