"""Brute-force, single-process restatements of the job semantics.

Independent of Spark: Python's ``csv`` module splits the lines, ``ast`` reads
the Python-style lists and ``json`` the broker messages. Tests compare the Spark
jobs with these on small tables.
"""

from __future__ import annotations

import ast
import csv
import datetime as dt
import hashlib
import json
import math
import re
from collections import Counter, defaultdict

DECIMAL = re.compile(r"^[+-]?[0-9]+(\.[0-9]*)?$")
WHOLE = re.compile(r"^[+-]?[0-9]+$")
LENIENT = re.compile(r"^\s*([0-9]{1,4})-([0-9]{1,4})-([0-9]{1,4})")


def split_csv(line: str) -> list[str]:
    if line.strip() == "":
        return []
    return next(csv.reader([line]))


def field(rec: list[str], i: int) -> str | None:
    if len(rec) > i and rec[i] != "":
        return rec[i]
    return None


def py_list(text: str | None) -> list[dict] | None:
    """Elements of a valid Python-style list of named objects, else None."""
    if text is None or not text.startswith("["):
        return None
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None
    if not isinstance(value, list):
        return None
    for e in value:
        if not isinstance(e, dict) or e.get("name") is None:
            return None
    return value


def py_object(text: str | None) -> dict | None:
    if text is None:
        return None
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def lenient_year(text: str | None) -> int:
    m = LENIENT.match(text or "")
    if not m:
        return -1
    y, mo, d = (int(x) for x in m.groups())
    y += (mo - 1) // 12
    mo = (mo - 1) % 12 + 1
    return (dt.date(y, mo, 1) + dt.timedelta(days=d - 1)).year


def strict_year(text: str | None) -> int | None:
    if text is None or not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", text):
        return None
    try:
        return dt.date.fromisoformat(text).year
    except ValueError:
        return None


def whole(text: str | None) -> int | None:
    return int(text) if text is not None and WHOLE.match(text) else None


def decimal(text: str | None) -> float | None:
    return float(text) if text is not None and DECIMAL.match(text) else None


# ---------------------------------------------------------------- catalogue

class Movie:
    def __init__(self, line_no: int, line: str):
        self.line_no = line_no
        self.line = line
        self.rec = split_csv(line)
        self.fields = len(self.rec)

    def f(self, i: int) -> str | None:
        return field(self.rec, i)

    @property
    def is_data(self) -> bool:
        return self.fields > 0 and self.f(5) != "id"

    def names(self, i: int) -> list[str] | None:
        lst = py_list(self.f(i))
        return None if lst is None else [e["name"] for e in lst]


def movies(rows) -> list[Movie]:
    return [Movie(n, line) for n, line in rows]


def genre_year_distribution(ms):
    c = Counter()
    for m in ms:
        g = m.names(3) if m.is_data else None
        if g is None:
            continue
        for name in g:
            c[(name, lenient_year(m.f(14)))] += 1
    return c


def genre_totals(ms):
    c = Counter()
    for (g, _), n in genre_year_distribution(ms).items():
        c[g.strip(" ")] += n
    return c


def rating_ok(m: Movie, i: int) -> bool:
    return (m.is_data and m.fields >= 23 and m.f(22) is not None
            and DECIMAL.match(m.f(22)) is not None and m.names(i) is not None)


def average_rating_by(ms, i: int, min_count: int = 5):
    acc = defaultdict(list)
    for m in ms:
        if rating_ok(m, i):
            for name in m.names(i):
                acc[name].append(float(m.f(22)))
    return {k: (sum(v) / len(v) if len(v) >= min_count else None, len(v)) for k, v in acc.items()}


def average_rating_by_genre_year(ms, min_count: int = 5):
    acc = defaultdict(list)
    for m in ms:
        if rating_ok(m, 3):
            for name in m.names(3):
                acc[(name, lenient_year(m.f(14)))].append(float(m.f(22)))
    return {k: (sum(v) / len(v) if len(v) >= min_count else None, len(v)) for k, v in acc.items()}


def movies_per_year(ms):
    return Counter(lenient_year(m.f(14)) for m in ms if m.is_data and whole(m.f(5)) is not None)


def trimmed_set(names):
    seen = []
    for n in names:
        t = n.strip(" ")
        if t not in seen:
            seen.append(t)
    return seen


def genre_cooccurrence(ms):
    c = Counter()
    for m in ms:
        g = m.names(3) if m.is_data else None
        if g is None:
            continue
        s = sorted(trimmed_set(g))
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                c[(s[i], s[j])] += 1
    return c


def company_genre_counts(ms):
    c = Counter()
    for m in ms:
        if not m.is_data:
            continue
        g, co = m.names(3), m.names(12)
        if g is None or co is None:
            continue
        for company in set(co):
            for genre in set(trimmed_set(g)):
                c[(company, genre)] += 1
    return c


def top_companies_per_genre(ms, k=5):
    by_genre = defaultdict(list)
    for (company, genre), n in company_genre_counts(ms).items():
        by_genre[genre].append((-n, company.encode("utf-8"), company, n))
    out = {}
    for genre, lst in by_genre.items():
        for rank, (_, _, company, n) in enumerate(sorted(lst)[:k], 1):
            out[(genre, rank)] = (company, n)
    return out


def vote_weighted(ms):
    acc = defaultdict(lambda: [0, 0, 0.0])
    for m in ms:
        if not m.is_data:
            continue
        g, va, vc = m.names(3), decimal(m.f(22)), whole(m.f(23))
        if g is None or va is None or vc is None:
            continue
        for genre in trimmed_set(g):
            a = acc[genre]
            a[0] += 1
            a[1] += vc
            a[2] += va * vc
    return {k: (a[0], a[1], a[2] / a[1] if a[1] else None) for k, a in acc.items()}


def revenue_by_genre(ms):
    acc = defaultdict(lambda: [0, 0])
    for m in ms:
        if not m.is_data:
            continue
        g, r = m.names(3), whole(m.f(15))
        if g is None or not r:
            continue
        for genre in trimmed_set(g):
            acc[genre][0] += 1
            acc[genre][1] += r
    return {k: (a[0], a[1], a[1] / a[0]) for k, a in acc.items()}


def company_return_on_budget(ms):
    acc = defaultdict(lambda: [0, 0, 0])
    for m in ms:
        if not m.is_data:
            continue
        co, b, r = m.names(12), whole(m.f(2)), whole(m.f(15))
        if co is None or not b or not r or b <= 0 or r <= 0:
            continue
        for company in set(co):
            a = acc[company]
            a[0] += 1
            a[1] += b
            a[2] += r
    return {k: (a[0], a[1], a[2], a[2] / a[1]) for k, a in acc.items()}


def language_summary(ms):
    acc = defaultdict(lambda: [0, [], []])
    for m in ms:
        if not m.is_data or whole(m.f(5)) is None:
            continue
        a = acc[m.f(7)]
        a[0] += 1
        if decimal(m.f(22)) is not None:
            a[1].append(decimal(m.f(22)))
        if decimal(m.f(10)) is not None:
            a[2].append(decimal(m.f(10)))
    return {k: (a[0], _mean(a[1]), _mean(a[2])) for k, a in acc.items()}


def _mean(values):
    return sum(values) / len(values) if values else None


def runtime_by_genre(ms):
    acc = defaultdict(list)
    for m in ms:
        if not m.is_data:
            continue
        g, rt = m.names(3), decimal(m.f(16))
        if g is None or rt is None or rt <= 0:
            continue
        for genre in trimmed_set(g):
            acc[genre].append(rt)
    return {k: (len(v), min(v), max(v), sum(v) / len(v)) for k, v in acc.items()}


def rating_histogram(ms):
    c = Counter()
    for m in ms:
        if not m.is_data:
            continue
        g, r = m.names(3), decimal(m.f(22))
        if g is None or r is None or not 0 <= r <= 10:
            continue
        for genre in trimmed_set(g):
            c[(genre, math.floor(r))] += 1
    return c


def collection_summary(ms):
    acc = {}
    for m in ms:
        if not m.is_data:
            continue
        o = py_object(m.f(1))
        if o is None or not isinstance(o.get("id"), int) or isinstance(o.get("id"), bool):
            continue
        cid = o["id"]
        r = whole(m.f(15))
        a = acc.setdefault(cid, [m.line_no, o.get("name"), 0, 0])
        if m.line_no < a[0]:
            a[0], a[1] = m.line_no, o.get("name")
        a[2] += 1
        a[3] += r if r and r > 0 else 0
    return {k: (a[1], a[2], a[3]) for k, a in acc.items()}


def country_genre_counts(ms):
    c = Counter()
    for m in ms:
        if not m.is_data:
            continue
        g, co = m.names(3), py_list(m.f(13))
        if g is None or co is None:
            continue
        for country in {e.get("iso_3166_1") for e in co}:
            for genre in set(trimmed_set(g)):
                c[(country, genre)] += 1
    return c


def title_collisions(ms):
    ids, recs = defaultdict(set), Counter()
    for m in ms:
        if m.is_data and whole(m.f(5)) is not None and m.f(8) is not None:
            ids[m.f(8)].add(whole(m.f(5)))
            recs[m.f(8)] += 1
    return {t: (len(s), recs[t]) for t, s in ids.items() if len(s) >= 2}


def duplicate_movie_ids(ms):
    acc = defaultdict(list)
    for m in ms:
        if m.is_data and whole(m.f(5)) is not None:
            acc[whole(m.f(5))].append(m)
    out = {}
    for i, lst in acc.items():
        if len(lst) >= 2:
            dates = {m.f(14) for m in lst if m.f(14) is not None}
            out[i] = (len(lst), len(dates), len({m.line for m in lst}) == 1)
    return out


def latest_by_id(ms):
    out = {}
    for m in sorted(ms, key=lambda m: m.line_no):
        if m.is_data and whole(m.f(5)) is not None:
            out[whole(m.f(5))] = (m.line_no, m.f(8), m.f(14), decimal(m.f(22)))
    return out


def line_validation(ms):
    out = {}
    for m in ms:
        genre_ok = m.names(3) is not None
        rok = (m.fields >= 23 and m.f(22) is not None and DECIMAL.match(m.f(22)) is not None
               and m.names(3) is not None and m.names(12) is not None)
        out[m.line_no] = (m.fields, genre_ok, rok)
    return out


def components(ms):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m in ms:
        if not m.is_data:
            continue
        lst = py_list(m.f(12))
        if lst is None:
            continue
        ids = [e.get("id") for e in lst if isinstance(e.get("id"), int)
               and not isinstance(e.get("id"), bool)]
        for i in ids:
            parent.setdefault(i, i)
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for x in parent:
        groups[find(x)].append(x)
    out = {}
    for members in groups.values():
        root = min(members)
        for x in members:
            out[x] = (root, len(members))
    return out


# ---------------------------------------------------------------- keywords

def keyword_records(rows):
    """(line_no, movie_id, elements) for valid keyword lines."""
    out = []
    for line_no, line in rows:
        rec = split_csv(line)
        if len(rec) < 2 or not WHOLE.match(rec[0]):
            continue
        lst = py_list(rec[1] if rec[1] != "" else None)
        if lst is None:
            continue
        out.append((line_no, int(rec[0]), lst))
    return out


def keyword_count(recs):
    return Counter(e["name"] for _, _, lst in recs for e in lst)


def keyword_count_by_id(recs):
    return Counter((e["id"], e["name"]) for _, _, lst in recs for e in lst
                   if isinstance(e.get("id"), int) and not isinstance(e.get("id"), bool))


def catalogue_year(ms):
    years = {}
    for m in ms:
        i = whole(m.f(5)) if m.is_data else None
        d = m.f(14)
        if i is None or d is None or not re.match(r"^[0-9]{4}-", d):
            continue
        y = int(d[:4])
        years[i] = min(years.get(i, y), y)
    return years


def catalogue_genres(ms):
    out = defaultdict(set)
    for m in ms:
        i = whole(m.f(5)) if m.is_data else None
        g = m.names(3) if m.is_data else None
        if i is None or g is None:
            continue
        out[i].update(n.strip(" ") for n in g)
    return out


def keyword_count_by_year(recs, ms):
    years = catalogue_year(ms)
    c = Counter()
    for _, mid, lst in recs:
        if mid in years:
            for e in lst:
                c[(e["name"], years[mid])] += 1
    return c


def genre_keyword_counts(recs, ms):
    genres = catalogue_genres(ms)
    c = Counter()
    for _, mid, lst in recs:
        for g in genres.get(mid, ()):
            for name in {e["name"] for e in lst}:
                c[(g, name)] += 1
    return c


def top_keywords_per_genre(recs, ms, k=10):
    by_genre = defaultdict(list)
    for (g, name), n in genre_keyword_counts(recs, ms).items():
        by_genre[g].append((-n, name.encode("utf-8"), name, n))
    out = {}
    for g, lst in by_genre.items():
        for rank, (_, _, name, n) in enumerate(sorted(lst)[:k], 1):
            out[(g, rank)] = (name, n)
    return out


def distinct_keywords_per_genre(recs, ms):
    genres = catalogue_genres(ms)
    acc = defaultdict(set)
    for _, mid, lst in recs:
        for g in genres.get(mid, ()):
            acc[g].update(e["name"] for e in lst)
    return {g: len(s) for g, s in acc.items() if s}


def pagerank(recs, damping=0.85, iters=400):
    import numpy as np
    names = sorted({e["name"] for _, _, lst in recs for e in lst})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for _, _, lst in recs:
        s = sorted({idx[e["name"]] for e in lst})
        for a in s:
            for b in s:
                if a != b:
                    w[a, b] += 1
    deg = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        dangling = r[deg == 0].sum()
        share = np.divide(r, deg, out=np.zeros(n), where=deg > 0)
        r = (1 - damping) / n + damping * (w.T @ share + dangling / n)
    return dict(zip(names, r))


# ---------------------------------------------------------------- broker records

def tag_elements(value: str):
    """Usable (id, name) elements of a tag record, or None when not an array."""
    try:
        v = json.loads(value)
    except ValueError:
        return None
    if not isinstance(v, list):
        return None
    out, bad = [], False
    for e in v:
        ok = False
        if isinstance(e, dict):
            i, name = e.get("id"), e.get("name")
            if isinstance(i, bool):
                i = None
            if isinstance(i, str) and re.match(r"^[0-9]+$", i):
                i = int(i)
            if isinstance(i, int) and isinstance(name, str) and -2**31 <= i < 2**31:
                out.append((i, name))
                ok = True
        bad = bad or not ok
    return out, bad


def movie_object(value: str):
    try:
        v = json.loads(value)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def as_int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def as_float(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def as_str(v):
    return v if isinstance(v, str) else None


def md5_int(text: str) -> int:
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)


def sample(listing_rows, n, seed=42, pages=499):
    """listing_rows: (page, position, movie_id). Returns draw_id -> row."""
    by_page = defaultdict(list)
    for row in listing_rows:
        if 1 <= row[0] <= pages:
            by_page[row[0]].append(row)
    for lst in by_page.values():
        lst.sort(key=lambda r: r[1])
    out = {}
    for d in range(n):
        page = md5_int(f"{seed}:p:{d}") % pages + 1
        rows = by_page.get(page)
        if rows:
            out[d] = rows[md5_int(f"{seed}:i:{d}") % len(rows)]
    return out
