"""Deterministic pseudo-random values derived from a row key and a seed.

Unlike ``rand()``, they are stable across task retries and changes in row order.
"""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_position,
    char,
    col,
    concat,
    conv,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from fitloom.functions.expressions import array_literal, quote

HASH_RANGE = 2**32

# CDF of Poisson(1), which models the number of times a row appears in a bootstrap sample.
_BOOTSTRAP_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(9)])
_BOOTSTRAP_COUNTS = np.searchsorted(
    _BOOTSTRAP_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


def md5_prefix(text: Column) -> Column:
    """Return the first 32 bits of the string's MD5 hash as an unsigned integer."""
    return conv(md5(text).substr(1, 8), 16, 10).cast("long")


def _seeded_key(key: str, seed: int) -> Column:
    return concat(lit(f"{seed:d}:"), col(quote(key)).cast("string"))


def shuffle_rank(key: str, seed: int) -> Column:
    """Return a sort key for a seeded shuffle, based on ``MD5('<seed>:<key>')`` so other tools can reproduce it."""
    return md5_prefix(_seeded_key(key, seed))


def shuffle_rank_below(key: str, seed: int, bound: int) -> Column:
    """Evaluate ``shuffle_rank < bound`` directly on the hex digest to avoid a base conversion."""
    return (
        md5(_seeded_key(key, seed)) < f"{bound:08x}"
        if bound < HASH_RANGE
        else lit(True)
    )


def random_bits(key: str, *seeds) -> Column:
    """Hash the seeds and the ``key`` column to 64 pseudo-random bits."""
    return xxhash64(*map(lit, seeds), quote(key))


def uniform(key: str, *seeds) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(random_bits(key, *seeds), 11) / 2.0**53


def random_letters(length: int, key: str, *seeds) -> Column:
    letters = (
        char(ord("a") + pmod(random_bits(key, *seeds, index), lit(26)))
        for index in range(length)
    )
    return concat(*letters)


def bootstrap_count(key: str, seed: int) -> Column:
    """Return the number of times the row appears in a bootstrap sample."""
    draw = uniform(key, "bootstrap", int(seed))
    cdf_with_draw = sort_array(array_append(array_literal(_BOOTSTRAP_CDF), draw))
    return array_position(cdf_with_draw, draw).cast("int") - 1


def splitmix64(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function to an array of unsigned 64-bit integers."""
    bits = bits + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))


def bootstrap_counts(bits: np.ndarray, seed: int) -> np.ndarray:
    """Compute bootstrap counts from per-row random bits. NumPy counterpart of ``bootstrap_count`` for use in tasks."""
    multiplier = splitmix64(np.array([seed % 2**64], np.uint64)) | np.uint64(1)
    return _BOOTSTRAP_COUNTS.take(((bits * multiplier) >> np.uint64(48)).view(np.int64))
