"""Fingerprints of documents that can be added and subtracted, a paragraph at a time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A fingerprint is an array of sums modulo 2^60: two of them still fit a signed 64-bit number.
MODULUS_MASK = (1 << 60) - 1

# The first SUMS numbers hold three counters of 20 bits each, one counter for each of 60 bits of a hash.
SUMS = 20
COUNTER_BITS = 20
ONE_OF_EACH = 1 | 1 << COUNTER_BITS | 1 << 2 * COUNTER_BITS

SENTENCE_END = r"(?<=[.!?])\s+"


def _wrapped(number: Column) -> Column:
    return number.bitwiseAND(F.lit(MODULUS_MASK))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: the sum of its paragraphs' vectors, whatever their order.

    A paragraph is a line; empty ones add nothing, so a null or empty text has zeros only.  Its vector counts the
    bits of its sentences' hashes, which shows how much two texts have in common, and their number, and adds
    two hashes of the whole paragraph, which keep different texts apart.
    """
    zero = F.lit(0).cast("long")
    paragraphs = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda p: p != "")
    sentences = F.flatten(F.transform(paragraphs, lambda p: F.split(p, SENTENCE_END, -1)))

    def count_bits(counts: Column, value: Column) -> Column:
        return F.transform(counts, lambda n, i: n + F.call_function(
            "shiftrightunsigned", value, i.cast("int")).bitwiseAND(F.lit(ONE_OF_EACH)))

    def add_hashes(total: Column, value: Column) -> Column:
        return F.zip_with(total, value, lambda a, b: _wrapped(a + _wrapped(b)))

    counts = F.reduce(F.transform(sentences, lambda s: F.xxhash64(F.lit(2), s)), F.array_repeat(zero, SUMS),
                      lambda total, value: F.transform(count_bits(total, value), _wrapped))
    hashes = F.reduce(F.transform(paragraphs, lambda p: F.array(F.xxhash64(p), F.xxhash64(F.lit(1), p))),
                      F.array(zero, zero), add_hashes)
    return F.concat(counts, F.array(F.size(sentences).cast("long")), hashes)


def add(left: Column, right: Column) -> Column:
    """The fingerprint of two texts together."""
    return F.zip_with(left, right, lambda a, b: _wrapped(a + b))


def subtract(left: Column, right: Column) -> Column:
    """What is left of a fingerprint without the paragraphs of another."""
    return F.zip_with(left, right, lambda a, b: _wrapped(a - b))


def likeness(left: Column, right: Column) -> Column:
    """About how much of two texts is the same, from 0 (nothing, or one is empty) to 1 (equal fingerprints).

    With a step of +1 or -1 for each bit of a sentence's hash, different sentences cancel out in the product of
    two fingerprints, so it estimates how many sentences the texts share.  The estimate is off by up to about 0.1,
    and by more beyond a million sentences.
    """
    def counters(sums: Column, sentences: Column) -> list[Column]:
        return [(2 * F.shiftrightunsigned(sums, k * COUNTER_BITS).bitwiseAND(F.lit((1 << COUNTER_BITS) - 1)) - sentences)
                .cast("double") for k in range(3)]

    def products(total: Column, pair: Column) -> Column:
        a, b = (counters(pair[side], pair[f"{side}_sentences"]) for side in ("left", "right"))
        return F.struct((total["both"] + sum(x * y for x, y in zip(a, b))).alias("both"),
                        (total["each"] + sum(x * x + y * y for x, y in zip(a, b))).alias("each"))

    pairs = F.zip_with(F.slice(left, 1, SUMS), F.slice(right, 1, SUMS), lambda a, b: F.struct(
        a.alias("left"), b.alias("right"), left[SUMS].alias("left_sentences"), right[SUMS].alias("right_sentences")))
    none = F.struct(F.lit(0.0).alias("both"), F.lit(0.0).alias("each"))
    return F.reduce(pairs, none, products, lambda total: F.when(total["each"] == 0, F.lit(1.0)).otherwise(
        F.greatest(F.lit(0.0), 2 * total["both"] / total["each"])))


def as_text(value: Column) -> Column:
    """A fingerprint in hexadecimal digits, 15 for each of its numbers."""
    return F.concat_ws("", F.transform(value, lambda n: F.lpad(F.lower(F.hex(n)), 15, "0")))
