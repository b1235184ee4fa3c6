"""Exact primality for every signed 64-bit integer, as one vectorised UDF.

Spark SQL has no 128-bit integer product, which a Miller-Rabin test on
64-bit numbers needs, and trial division costs sqrt(n) work per row.  The test
therefore runs in an Arrow-batched pandas UDF, vectorised with NumPy:

* n < 2 is not prime;
* n below ``SIEVE_LIMIT`` is looked up in a bitmap sieve built once per
  Python worker (the data is mostly small numbers);
* other n are first trial-divided by the small primes (vectorised), which
  settles most composites;
* survivors below 2^32 get a deterministic Miller-Rabin test with bases
  2, 7 and 61 in uint64 arithmetic (products of 32-bit residues fit);
* survivors at or above 2^32 get Miller-Rabin with seven bases that are
  deterministic for every n < 2^64 (Sinclair, 2011).  Their products have 128
  bits, so they are taken in Montgomery form, where the high and low 64 bits of
  a product are enough, and all numbers of a batch take each step together.

Null stays null.  The result is exact, needs no table broadcast and no
``sqrt(n)``-sized arrays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

SIEVE_LIMIT = 1 << 22

# Miller-Rabin bases: deterministic for n < 4,759,123,141 (covers n < 2^32).
BASES_32 = (2, 7, 61)
# Miller-Rabin bases: deterministic for n < 2^64.
BASES_64 = (2, 325, 9375, 28178, 450775, 9780504, 1795265022)

_sieve_cache: dict[int, np.ndarray] = {}


def sieve(limit: int) -> np.ndarray:
    """Boolean array a with a[i] true exactly when i is prime, for i < limit."""
    cached = _sieve_cache.get(limit)
    if cached is not None:
        return cached
    flags = np.ones(limit, dtype=bool)
    flags[:2] = False
    for p in range(2, int(limit**0.5) + 1):
        if flags[p]:
            flags[p * p :: p] = False
    _sieve_cache[limit] = flags
    return flags


# Trial division by the primes below 64 removes about 87% of composites
# cheaply; a larger set costs more in NumPy passes than it saves.
TRIAL_DIVISORS = np.array([2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37, 41, 43, 47, 53, 59, 61], dtype=np.int64)


def _trial_primes() -> np.ndarray:
    return TRIAL_DIVISORS


def _mulmod32(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
    return (a * b) % n


def _powmod32(base: np.ndarray, exp: np.ndarray, n: np.ndarray) -> np.ndarray:
    result = np.ones_like(n)
    b = base % n
    e = exp.copy()
    while np.any(e):
        odd = (e & np.uint64(1)).astype(bool)
        result = np.where(odd, _mulmod32(result, b, n), result)
        b = _mulmod32(b, b, n)
        e >>= np.uint64(1)
    return result


def _miller_rabin_32(n: np.ndarray) -> np.ndarray:
    """Deterministic Miller-Rabin for odd uint64 n with 64 < n < 2^32."""
    d = n - np.uint64(1)
    s = np.zeros_like(n)
    while True:
        even = (d & np.uint64(1)) == 0
        if not even.any():
            break
        d = np.where(even, d >> np.uint64(1), d)
        s = s + even.astype(np.uint64)
    prime = np.ones(n.shape, dtype=bool)
    one = np.uint64(1)
    for a in BASES_32:
        x = _powmod32(np.full_like(n, a), d, n)
        passed = (x == one) | (x == n - one)
        r = np.zeros_like(n)
        max_s = int(s.max()) if s.size else 0
        for _ in range(max_s):
            r = r + one
            active = ~passed & (r < s)
            if not active.any():
                break
            x = np.where(active, _mulmod32(x, x, n), x)
            passed |= active & (x == n - one)
        prime &= passed
    return prime


_LOW, _32, _0, _1, _2 = np.uint64(0xFFFFFFFF), np.uint64(32), np.uint64(0), np.uint64(1), np.uint64(2)


def _high_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The upper 64 bits of the 128-bit products."""
    a0, a1, b0, b1 = a & _LOW, a >> _32, b & _LOW, b >> _32
    cross, other = a1 * b0, a0 * b1
    middle = (a0 * b0 >> _32) + (cross & _LOW) + (other & _LOW)
    return a1 * b1 + (cross >> _32) + (other >> _32) + (middle >> _32)


class _Montgomery:
    """Products modulo odd n < 2^63, of numbers held as x * 2^64 mod n."""

    def __init__(self, n: np.ndarray):
        self.n, inverse = n, n.copy()  # n is its own inverse modulo 8; each step doubles the bits
        for _ in range(5):
            inverse *= _2 - n * inverse
        self.negative = _0 - inverse
        self.one = (_0 - n) % n
        self.square = self.one  # of 2^64, by doubling
        for _ in range(64):
            self.square = self._reduced(self.square + self.square)

    def _reduced(self, x: np.ndarray) -> np.ndarray:
        return np.where(x >= self.n, x - self.n, x)

    def times(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low = a * b
        carried = _high_product(low * self.negative, self.n) + (low != _0)
        return self._reduced(_high_product(a, b) + carried)

    def held(self, x: int) -> np.ndarray:
        return self.times(np.full_like(self.n, x), self.square)


def _strong_probable_primes(n: np.ndarray, base: int) -> np.ndarray:
    """Whether each odd n with base < n < 2^63 passes the Miller-Rabin test to the base."""
    field = _Montgomery(n)
    twos = np.bitwise_count((n - _1 & (_0 - (n - _1))) - _1).astype(np.uint64)  # how often 2 divides n - 1
    odd, minus_one = n - _1 >> twos, n - field.one
    x, power = field.one, field.held(base)
    while odd.any():
        x = np.where(odd & _1, field.times(x, power), x)
        power, odd = field.times(power, power), odd >> _1
    passed = (x == field.one) | (x == minus_one)
    for r in range(1, int(twos.max())):
        x = field.times(x, x)
        passed |= (x == minus_one) & (r < twos)
    return passed


def _miller_rabin_64(n: np.ndarray) -> np.ndarray:
    """Deterministic Miller-Rabin for odd uint64 n with 2^32 <= n < 2^63; composites drop out at their first failure."""
    left = np.arange(len(n))
    for base in BASES_64:
        if len(left):
            left = left[_strong_probable_primes(n[left], base)]
    prime = np.zeros(len(n), dtype=bool)
    prime[left] = True
    return prime


def is_prime_array(values: np.ndarray) -> np.ndarray:
    """Primality of every element of an int64 array (exact, vectorised)."""
    n = np.asarray(values, dtype=np.int64)
    out = np.zeros(n.shape, dtype=bool)
    small_flags = sieve(SIEVE_LIMIT)
    small = (n >= 0) & (n < SIEVE_LIMIT)
    out[small] = small_flags[n[small]]
    big_idx = np.flatnonzero(n >= SIEVE_LIMIT)
    if big_idx.size == 0:
        return out
    big = n[big_idx]
    survivors = np.ones(big.shape, dtype=bool)
    for p in _trial_primes():
        survivors &= (big % p) != 0
    idx = big_idx[survivors]
    cand = n[idx]
    below32 = cand < (1 << 32)
    if below32.any():
        out[idx[below32]] = _miller_rabin_32(cand[below32].astype(np.uint64))
    out[idx[~below32]] = _miller_rabin_64(cand[~below32].astype(np.uint64))
    return out


@F.pandas_udf(BooleanType())
def _is_prime_udf(n: pd.Series) -> pd.Series:
    # The input never holds nulls, so pandas keeps exact int64 (a column with
    # nulls would arrive as float64 and lose precision above 2^53).
    return pd.Series(is_prime_array(n.to_numpy(dtype=np.int64)))


def is_prime(n: Column) -> Column:
    """True exactly when n is prime (n >= 2 with no divisor but 1 and n); null stays null."""
    n = n.cast("bigint")
    return F.when(n.isNotNull(), _is_prime_udf(F.coalesce(n, F.lit(0).cast("bigint"))))
