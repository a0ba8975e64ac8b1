"""Reproducible pseudo-random draws from md5 of text keys.

A draw depends only on the seed, a label and the draw id, never on partitioning
or task order, so any executor can recompute it after a failure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_int(*parts: Column | str) -> Column:
    """Integer value of the first 8 hex digits of md5 of ``':'.join(parts)``."""
    text = F.concat_ws(":", *[p if isinstance(p, Column) else F.lit(p) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def draw_value(seed: int, label: str, draw_id: Column) -> Column:
    """h(label) = md5 integer of ``'<seed>:<label>:<draw_id>'``."""
    return md5_int(F.lit(str(seed)), F.lit(label), draw_id.cast("string"))
