"""Reproducible uniform draws.

A draw is a pure function of a seed, a tag and a key, so it does not depend on
how the data is partitioned and is the same on every rerun of a task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = float(2 ** 32)


def uniform(seed: int, tag: str, key: Column) -> Column:
    """A value in [0, 1): the first 8 hex digits of md5("<seed>:<tag>:<key>") over 2^32."""
    text = F.concat(F.lit(f"{seed}:{tag}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(_TWO_POW_32)


def uniform_row(seed: int, *cols: Column) -> Column:
    """A value in [0, 1) hashed from a seed and whole-row columns (xxhash64)."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(float(2 ** 53))
