"""Document fingerprints that tell how much of one text another one holds.

A fingerprint keeps every hash of a text's word 5-grams that lies below a fixed
share of the hash range.  The same n-gram is therefore kept in all texts or in
none, whatever their lengths, so the part of one fingerprint that another one
holds estimates the part of the text that the other text holds, also between a
page and a book.  Fingerprints of parts merge into the fingerprint of the whole.

All functions build Spark expressions; the work stays in the JVM and needs no
shuffle.  NULL and empty texts have an empty fingerprint.  A text shorter than
five words is one n-gram, and a text none of whose hashes lies below the limit
keeps its smallest one, so every text with words has a fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

N_WORDS = 5
KEPT_ONE_IN = 8  # n-gram hashes, on average
SPACE = " \t\n\r\f\x0b"


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _kept(hashes: Column, one_in: int) -> Column:
    last = -(1 << 63) + (1 << 64) // one_in - 1
    below = F.filter(hashes, lambda h: h <= F.lit(last))
    least = F.filter(F.array(F.array_min(hashes)), lambda h: h.isNotNull())
    return F.sort_array(F.array_distinct(_named(below, lambda some: F.when(F.size(some) > 0, some).otherwise(least))))


def fingerprint(text: Column, one_in: int = KEPT_ONE_IN) -> Column:
    """The kept n-gram hashes of ``text`` as a sorted ``array<long>``; equal texts have equal ones."""

    def grams(words: Column) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - (N_WORDS - 1), F.lit(1)))
        # Words beyond the end of a short text are NULL, which the hash leaves out.
        return F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, N_WORDS)]))

    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    hashes = F.when(trimmed == "", F.array().cast("array<long>")).otherwise(_named(F.split(trimmed, r"\s+"), grams))
    return _named(hashes, lambda h: _kept(h, one_in))


def merged(a: Column, b: Column, one_in: int = KEPT_ONE_IN) -> Column:
    """The fingerprint of two texts together, but for n-grams that run from one into the other."""
    return _named(F.array_union(a, b), lambda h: _kept(h, one_in))


def contained(a: Column, b: Column) -> Column:
    """Estimated share of the first text's n-grams that the second text holds, 0 to 1.

    Two texts without words contain each other; other texts hold nothing of a
    text without words.
    """
    share = F.size(F.array_intersect(a, b)) / F.size(a)
    return F.when(F.size(a) > 0, share).otherwise((F.size(b) == 0).cast("double"))


def as_text(hashes: Column) -> Column:
    """A fingerprint as a string: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")
