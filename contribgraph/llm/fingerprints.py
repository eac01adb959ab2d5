"""Small document fingerprints whose agreement estimates how much two texts share.

One-permutation hashing: every five-word shingle is hashed once and falls into
one of 256 bins, which keeps its smallest value. A bin that stays empty borrows
from a full one, picked by hashes of the bin's number alone, so that two similar
texts borrow alike. Each value is hashed with its bin's number, and four bits of
that are stored, as one hexadecimal digit. Digits of different values agree once
in sixteen times by chance, which the comparison takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contribgraph.llm.word_columns import let, shingle_hashes

SHINGLE_WORDS = 5
BINS = 256
#: Bins that an empty one tries before it ranks all full ones.
PROBES = 12
_VALUE_BITS = 56
_EMPTY = (1 << _VALUE_BITS) - 1


def _bin_values(hashes: Column) -> Column:
    """The smallest value in each bin; :data:`_EMPTY` in bins without any.

    A hash's first byte is its bin. One empty value is added to each bin, so
    the sorted hashes have all bins in order, each led by its smallest value.
    """
    low = F.lit(_EMPTY)
    empties = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)),
                          lambda b: F.shiftleft(b.cast("long"), _VALUE_BITS).bitwiseOR(low))
    leads = let(F.sort_array(F.concat(hashes, empties)), lambda s: F.filter(
        s, lambda x, i: (i == 0) | (F.shiftright(x, _VALUE_BITS) != F.shiftright(F.get(s, i - 1), _VALUE_BITS))))
    return F.transform(leads, lambda x: x.bitwiseAND(low))


def _borrowed(values: Column, place: Column) -> Column:
    """A full bin's value for the empty bin at ``place``."""
    def full(i: Column) -> Column:
        return let(F.get(values, i), lambda v: F.when(v != _EMPTY, v))

    probes = [full(F.pmod(F.xxhash64(place, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(PROBES)]
    ranked = F.array_min(F.transform(values, lambda v, i: F.when(v != _EMPTY, F.struct(F.xxhash64(place, i).alias("rank"), v.alias("v")))))
    return F.coalesce(*probes, ranked["v"])


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: 256 hexadecimal digits, or an empty string if it has no word.

    Words are parted by white space, and case doesn't count. Fewer than five
    words are one shingle. Null counts as an empty text.
    """
    spaces = " \t\n\v\f\r"
    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(spaces))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))

    def digits(values: Column) -> Column:
        filled = F.transform(values, lambda v, i: F.when(v != _EMPTY, v).otherwise(_borrowed(values, i)))
        # Hashed with its place, a value that fills many bins gives a different digit in each.
        return F.array_join(F.transform(filled, lambda v, i: F.hex(F.xxhash64(v, i).bitwiseAND(F.lit(15)))), "")

    return let(shingle_hashes(words, SHINGLE_WORDS),
               lambda h: F.when(F.size(h) == 0, F.lit("")).otherwise(let(_bin_values(h), digits)))


def likeness(left: Column, right: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the shingles of two fingerprinted texts.

    Two texts without words are alike, one without words is unlike any other.
    """
    equal = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(left, i, F.lit(1)) == F.substring(right, i, F.lit(1))))
    chance = 1 / 16
    return (F.when(left == right, F.lit(1.0)).when((left == "") | (right == ""), F.lit(0.0))
            .otherwise(F.greatest((equal / BINS - chance) / (1 - chance), F.lit(0.0))))


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id, text, fingerprint`` for every document; see :func:`fingerprint` for odd texts."""
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("fingerprint", fingerprint(F.col("text")))
