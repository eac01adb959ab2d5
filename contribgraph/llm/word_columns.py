"""Word and shingle arrays as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), 0)


def shingle_hashes(words: Column, length: int) -> Column:
    """Hashes of every run of ``length`` words, in order.

    Fewer words, but at least one, are one shingle; without words there is none.
    """
    def of(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(w) - length),
                           lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(length)]))
        return (F.when(F.size(w) >= length, runs).when(F.size(w) > 0, F.array(F.xxhash64(w)))
                .otherwise(F.array().cast("array<bigint>")))

    return let(words, of)
