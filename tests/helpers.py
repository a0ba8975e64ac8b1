"""Comparison helpers for the tests."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq


def landed_rows(data_dir: str, name: str, cols: list[str]) -> list[tuple]:
    t = pq.read_table(os.path.join(data_dir, f"{name}.parquet"), columns=cols).to_pylist()
    return [tuple(r[c] for c in cols) for r in t]


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def as_map(df, keys: list[str], values: list[str]) -> dict:
    out = {}
    for r in df.collect():
        k = tuple(r[c] for c in keys)
        assert k not in out, f"duplicate key {k}"
        v = tuple(r[c] for c in values)
        out[k if len(keys) > 1 else k[0]] = v if len(values) > 1 else v[0]
    return out


def assert_same(actual: dict, expected: dict, rel=1e-9, abs_=1e-9) -> None:
    missing = set(expected) - set(actual)
    extra = set(actual) - set(expected)
    assert not missing, f"missing keys: {sorted(map(str, missing))[:10]}"
    assert not extra, f"unexpected keys: {sorted(map(str, extra))[:10]}"
    bad = []
    for k, e in expected.items():
        a = actual[k]
        ea = e if isinstance(e, tuple) else (e,)
        aa = a if isinstance(a, tuple) else (a,)
        if len(ea) != len(aa) or not all(close(x, y, rel, abs_) for x, y in zip(aa, ea)):
            bad.append((k, a, e))
    assert not bad, f"{len(bad)} differing rows, e.g. {bad[:5]}"
