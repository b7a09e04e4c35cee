"""Document fingerprints that follow edit distance: order MinHash.

A text is a sequence of k-mers of words, each numbered by how often it has occurred
before, so repeats count. A random order of the numbered k-mers picks the smallest ones,
which are put back into text order and hashed as a tuple. Two texts share a tuple only if
they share its k-mers in the same order; moving a passage changes the fingerprint, where
plain MinHash would see the same set.

One sort serves all coordinates: the order's leading bits deal the k-mers into
2**BIN_BITS bins, and each bin gives the tuple of its TUPLE smallest. Only SQL
expressions are used, each linear in the text but for the sorting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words in a k-mer, and k-mers in a tuple.
KMER, TUPLE = 3, 2
#: Bins, as a power of two. With so many, a likeness is off by at most 0.06 in two cases of three.
BIN_BITS = 6
#: Lower bits of a number that hold a k-mer's place in the text; the rest is its hash.
PLACE_BITS = 26

#: Letters of scripts written without spaces (Thai to Burmese, Khmer, Chinese and Japanese), each a word of its own.
_SINGLE = r"[\u0E00-\u109F\u1780-\u17FF\u2E80-\u9FFF]"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _hash_of(x: Column) -> Column:
    return F.shiftright(x, PLACE_BITS)


def _at_place(hashed: Column, place: Column) -> Column:
    return F.shiftleft(F.shiftright(hashed, PLACE_BITS), PLACE_BITS).bitwiseOR(place.cast("long").bitwiseAND((1 << PLACE_BITS) - 1))


def _kmers(words: Column) -> Column:
    """Sorted numbers of a hash and a place, one for each k-mer; fewer words than KMER make one."""
    count = F.greatest(F.least(F.size(words), F.lit(1)), F.size(words) - KMER + 1)
    following = lambda i: [F.get(words, i + n) for n in range(1, KMER)]
    return F.sort_array(F.transform(F.slice(words, F.lit(1), count), lambda w, i: _at_place(F.xxhash64(w, *following(i)), i)))


def _numbered(kmers: Column) -> Column:
    """The random order: first occurrences keep their hash, later ones are hashed anew with their number."""
    repeats = lambda x, i: (i > 0) & (_hash_of(F.get(kmers, i - 1)) == _hash_of(x))

    def renumbered(later: Column) -> Column:
        last = F.size(later) - 1
        leads = lambda i: (i == 0) | (_hash_of(F.get(later, i)) != _hash_of(F.get(later, i - 1)))
        starts = F.filter(F.sequence(F.lit(0), last), leads)
        numbers = _let(starts, lambda s: F.flatten(F.transform(s, lambda a, j: F.sequence(F.lit(1), F.coalesce(F.get(s, j + 1), last + 1) - a))))
        both = _let(numbers, lambda n: F.transform(later, lambda x, i: _at_place(F.xxhash64(_hash_of(x), F.get(n, i).cast("long")), x)))
        return F.when(last < 0, kmers).otherwise(F.sort_array(F.concat(F.filter(kmers, lambda x, i: ~repeats(x, i)), both)))

    return _let(F.filter(kmers, repeats), renumbered)


def _bin(x: Column) -> Column:
    return F.shiftright(x, 64 - BIN_BITS)


def _tuples(ordered: Column) -> Column:
    """One entry for each bin that has a k-mer: two digits of the bin and four of its tuple's hash."""
    smallest = F.filter(ordered, lambda x, i: (i < TUPLE) | (_bin(F.get(ordered, i - TUPLE)) != _bin(x)))

    def entries(kept: Column) -> Column:
        own = lambda x, i: F.filter(F.slice(kept, i + 1, F.lit(TUPLE)), lambda y: _bin(y) == _bin(x))
        by_place = lambda y: F.shiftleft(y, 64 - PLACE_BITS).bitwiseOR(F.shiftrightunsigned(y, PLACE_BITS))
        hashed = lambda x, i: F.xxhash64(F.transform(F.sort_array(F.transform(own(x, i), by_place)), lambda y: F.shiftleft(y, PLACE_BITS)))
        # One more digit in front keeps the leading zeros.
        digits = lambda x, i: F.substring(F.hex((_bin(x) + (1 << 8) + (1 << BIN_BITS - 1)) * (1 << 16) + hashed(x, i).bitwiseAND(0xFFFF)), 2, 6)
        leads = lambda x, i: (i == 0) | (_bin(F.get(kept, i - 1)) != _bin(x))
        return F.array_compact(F.transform(kept, lambda x, i: F.when(leads(x, i), digits(x, i))))

    return _let(smallest, entries)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text: entries of six hexadecimal digits, separated by spaces.

    Equal texts have equal fingerprints. A null or empty text has the empty one.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.split(text, F.when(text.rlike(_SINGLE), f" |(?<={_SINGLE})").otherwise(" "))
    hashes = F.when(text == "", F.array().cast("array<bigint>")).otherwise(F.transform(words, lambda w: F.xxhash64(w)))
    return F.array_join(_let(hashes, lambda w: _let(_kmers(w), lambda k: _let(_numbered(k), _tuples))), " ")


def likeness(a: Column, b: Column) -> Column:
    """The share of bins, among those that either text fills, in which both fingerprints agree (0 to 1).

    Two empty fingerprints are alike (1).
    """
    entries = lambda f: F.filter(F.split(f, " "), lambda e: e != "")
    bins = lambda f: F.transform(entries(f), lambda e: F.substring(e, 1, 2))
    filled = F.size(F.array_union(bins(a), bins(b)))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(entries(a), entries(b))) / filled)
