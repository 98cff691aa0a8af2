"""Document fingerprints by one-permutation MinHash, as Spark column expressions.

Every five-word shingle is hashed once. The top bits of a hash choose one of
256 bins, and each bin keeps its smallest hash. An empty bin takes the value of
another one, found by a probe sequence of its own that is the same for every
document (optimal densification). Of each value only four low-order bits are
stored, so a fingerprint is 16 longs; chance agreements of such short values are
subtracted when two fingerprints are compared. Which four depends on the bin,
so that a value lent to several bins does not agree by chance in all of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 256
BITS = 4
BIN_SHIFT = 63 - 8  # hashes have 63 bits, of which the top 8 name the bin
LOW_GROUPS = 11  # groups of four bits to choose from, all far below the bits that are small in a smallest hash
PER_LONG = 64 // BITS
LOW_BITS = 0x1111111111111111


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _shingle_hashes(words: Column) -> Column:
    """One hash per shingle; fewer than five words make one shingle of all words."""
    last = F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
    shingle = lambda k: F.xxhash64(*[F.get(words, k + j) for j in range(SHINGLE_WORDS)])
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.shiftrightunsigned(shingle(k), 1))


def _bin_values(hashes: Column) -> Column:
    """The smallest hash of each bin, null for an empty bin.

    Each bin also gets its largest possible hash as a marker, so that every bin
    occurs in the sorted list; a bin that starts with its marker is empty.
    """
    markers = F.array(*[F.lit(((k + 1) << BIN_SHIFT) - 1) for k in range(BINS)])
    bin_of = lambda x: F.shiftright(x, BIN_SHIFT)
    smallest = lambda s: F.filter(s, lambda x, k: (k == 0) | (bin_of(x) != bin_of(F.get(s, k - 1))))
    empty = lambda x: x.bitwiseAND((1 << BIN_SHIFT) - 1) == (1 << BIN_SHIFT) - 1
    return F.transform(_with(F.sort_array(F.concat(hashes, markers)), smallest), lambda x: F.when(~empty(x), x))


def _densified(values: Column) -> Column:
    """Each bin's stored bits; an empty bin has those of the first filled one on its probe sequence.

    A sequence visits every bin, so one is always found.
    """

    def probe(k: Column, first: int, last: int) -> Column:
        step = ((k * 59 + 17) % (BINS // 2)) * 2 + 1
        at = lambda t: (k * 113 + 71 + t * step) % BINS
        steps = F.sequence(F.lit(first), F.lit(last))
        return F.aggregate(steps, F.lit(None).cast("long"), lambda found, t: F.coalesce(found, F.get(values, at(t))))

    full = lambda x, k: F.coalesce(x, probe(k, 1, 6), probe(k, 7, 32), probe(k, 33, BINS))
    stored = lambda x, k: F.call_function("shiftright", x, k % LOW_GROUPS * BITS).bitwiseAND((1 << BITS) - 1)
    return F.transform(values, lambda x, k: stored(full(x, k), k))


def _packed(values: Column) -> Column:
    one = lambda j: F.aggregate(
        F.slice(values, j * PER_LONG + 1, PER_LONG), F.lit(0).cast("long"), lambda out, x: F.shiftleft(out, BITS).bitwiseOR(x)
    )
    return F.transform(F.sequence(F.lit(0), F.lit(BINS // PER_LONG - 1)), one)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, an array of 16 longs.

    Words are compared in lower case. Null, empty and blank texts share one
    fingerprint; equal texts always have equal ones.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \t-\r]+"), "")
    return _with(_with(_with(words, _shingle_hashes), _bin_values), lambda v: _with(_densified(v), _packed))


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the shingle sets behind two fingerprints."""

    def differing(a: Column, b: Column) -> Column:
        x = a.bitwiseXOR(b)
        any_bit = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseOR(F.shiftrightunsigned(x, 3))
        return F.bit_count(any_bit.bitwiseAND(F.lit(LOW_BITS)))

    total = F.aggregate(F.zip_with(one, other, differing), F.lit(0), lambda n, x: n + x)
    chance = 1 / (1 << BITS)
    return F.greatest(F.lit(0.0), (1 - total / BINS - chance) / (1 - chance))


def fingerprint_text(value: Column) -> Column:
    """A fingerprint as 256 hexadecimal digits, one per bin."""
    return F.lower(F.array_join(F.transform(value, lambda x: F.lpad(F.hex(x), 16, "0")), ""))
