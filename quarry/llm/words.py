"""Column expressions over a text's words: shingles and SimHash."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One bit in every byte of a long: eight counters, kept below 128 so that sums stay positive.
_LANES = 0x0101010101010101
_FULL = 127


def bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` worked out once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; none for a null or empty text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


#: Letters of scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def words_or_characters(text: Column) -> Column:
    """``words``, with every character a word in scripts that put no spaces between words."""
    return words(F.when(text.rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text))


def shingle_hashes(word_list: Column, size: int = 5) -> Column:
    """Hash of every run of ``size`` words; of the whole list if it is shorter, none if it is empty."""
    def hashes(w: Column) -> Column:
        last = F.greatest(F.size(w) - size + 1, F.lit(1))
        return F.when(F.size(w) > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(w, i, size)))
                      ).otherwise(F.array().cast("array<bigint>"))

    return bound(word_list, hashes)


def _bit_counts(hashes: Column) -> list[Column]:
    """Eight longs: byte ``j`` of the ``k``-th counts the hashes with bit ``8 * j + k``.

    One plain sum for each is much cheaper than one pass that carries a struct of all eight.
    """
    def count(k: int) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("bigint"),
                           lambda n, h: n + F.shiftrightunsigned(h, k).bitwiseAND(F.lit(_LANES)))

    return [count(k) for k in range(8)]


def _short_simhash(hashes: Column) -> Column:
    """Lifted counts reach 64 exactly when they exceed half the number of hashes."""
    lift = (F.lit(63) - F.floor(F.size(hashes) / 2)) * F.lit(_LANES)
    bits = F.lit(0).cast("bigint")
    for k, ones in enumerate(_bit_counts(hashes)):
        bits = bits.bitwiseOR(F.shiftleft(F.shiftrightunsigned(ones + lift, 6).bitwiseAND(F.lit(_LANES)), k))
    return bits


def _long_simhash(hashes: Column) -> Column:
    """Adds up the counts of stretches of hashes before the majority is taken."""
    stretches = F.transform(F.sequence(F.lit(1), F.size(hashes), F.lit(_FULL)),
                            lambda at: bound(F.slice(hashes, at, _FULL), lambda part: F.array(*_bit_counts(part))))
    places = F.sequence(F.lit(0), F.lit(63))
    totals = F.aggregate(
        stretches, F.array_repeat(F.lit(0).cast("bigint"), 64),
        lambda total, ones: F.transform(places, lambda b: total[b] + F.call_function(
            "shiftrightunsigned", ones[b % 8], F.floor(b / 8).cast("int") * 8).bitwiseAND(F.lit(_FULL))),
    )
    return F.aggregate(
        F.zip_with(totals, places, lambda n, b: F.when(
            2 * n > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("bigint"), b))
        .otherwise(F.lit(0).cast("bigint"))),
        F.lit(0).cast("bigint"), lambda bits, bit: bits.bitwiseOR(bit),
    )


def simhash(hashes: Column) -> Column:
    """64-bit SimHash of an array of hashes: each bit that more than half of them set; 0 for none."""
    return bound(hashes, lambda h: F.when(F.size(h) <= _FULL, _short_simhash(h)).otherwise(_long_simhash(h)))
