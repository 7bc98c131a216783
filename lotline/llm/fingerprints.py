"""Fingerprints of texts from the lowest hashes of their word shingles.

A fingerprint keeps the hash of every five-word shingle below a fixed fraction of the
hash range. Its size follows the length of the text, so fingerprints of very
unequal texts still estimate how much of one lies in the other, and the union
of two fingerprints is the fingerprint of both texts. A short text has few or
no hashes that low; it keeps its :data:`LEAST` lowest ones, and a comparison then uses the
range that both fingerprints cover.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: Hashes are spread over 0 to 2**63 - 1; one in four lies below the limit.
ONE_IN = 4
LIMIT = (1 << 63) // ONE_IN
LEAST = 128
_HIGHEST = (1 << 63) - 1


def fingerprint(text: Column) -> Column:
    """The sorted hashes that stand for a text, an array<bigint>.

    Words are runs of characters other than white space, without regard to the case of
    A-Z. A text of one to four words is one shingle; a null text, or one without
    words, has an empty fingerprint. Repeated shingles count once.
    """
    small = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(F.coalesce(small, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.aggregate(
        F.array(words),  # names the array, so that it is computed once
        F.expr("CAST(array() AS array<bigint>)"),
        lambda _, w: F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(w) - SHINGLE_WORDS + 1, F.lit(1))),
            lambda i: F.xxhash64(F.slice(w, i, F.lit(SHINGLE_WORDS))).bitwiseAND(F.lit(_HIGHEST)),
        ),
    )
    kept = F.aggregate(
        F.array(hashes),
        F.expr("CAST(array() AS array<bigint>)"),
        lambda _, h: _lowest(h),
    )
    return F.when(text.rlike(r"[^\x20\x09-\x0D]"), kept).otherwise(F.expr("CAST(array() AS array<bigint>)"))


def _lowest(hashes: Column) -> Column:
    low = F.array_distinct(F.filter(hashes, lambda h: h < LIMIT))
    return F.when(F.size(low) >= LEAST, F.sort_array(low)).otherwise(
        F.slice(F.sort_array(F.array_distinct(hashes)), 1, LEAST)
    )


def _covered(f: Column) -> Column:
    """Up to which hash a fingerprint holds every shingle of its text."""
    return F.when(F.size(f) < LEAST, F.lit(_HIGHEST)).otherwise(
        F.greatest(F.element_at(f, -1), F.lit(LIMIT - 1))
    )


def _once(value: Column, use) -> Column:
    """``use`` applied to a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _compared(a: Column, b: Column, use) -> Column:
    """``use`` applied to the number of hashes in ``both``, ``in_a`` and ``in_b``, as far as both fingerprints reach."""

    def below(f: Column, bound: Column) -> Column:
        return F.size(F.filter(f, lambda h: h <= bound))

    def count(pair: Column) -> Column:
        return _once(
            F.least(_covered(pair["a"]), _covered(pair["b"])),
            lambda bound: F.struct(
                F.size(F.array_intersect(pair["a"], pair["b"])).alias("both"),
                below(pair["a"], bound).alias("in_a"), below(pair["b"], bound).alias("in_b"),
                F.size(pair["a"]).alias("size_a"),
            ),
        )

    return _once(_once(F.struct(a.alias("a"), b.alias("b")), count), use)


def similarity(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts, 0 to 1; two empty ones are alike."""

    def share(n: Column) -> Column:
        either = n["in_a"] + n["in_b"] - n["both"]
        return F.when(either > 0, n["both"] / either).otherwise(F.lit(1.0))

    return _compared(a, b, share)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second holds; an empty text is contained."""
    return _compared(a, b, lambda n: F.when(n["in_a"] > 0, n["both"] / n["in_a"]).otherwise((n["size_a"] == 0).cast("double")))


def merge(a: Column, b: Column) -> Column:
    """The fingerprint of two texts together, from theirs."""
    return _lowest(F.concat(a, b))


def as_text(f: Column) -> Column:
    """A fingerprint as one string: each hash in 16 hex digits."""
    return F.array_join(F.transform(f, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
