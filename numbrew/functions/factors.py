"""Prime factors of signed 64-bit integers.

Small primes are divided out of whole arrays, and what is left is tested for
primality as an array.  The few composites that remain are split one by one by
Pollard's rho in Brent's form, which takes tens of thousands of short steps for the
hardest of them: too many to take in NumPy for a handful of numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from math import gcd

import numpy as np
import pandas as pd

from numbrew.functions.primes import is_prime_array, sieve

#: Primes below this limit are divided out one by one.
TRIAL_LIMIT = 1000
#: Steps whose differences are multiplied before a common divisor is looked for.
BLOCK = 128


def _divisor(n: int) -> int:
    """A divisor of an odd composite other than 1 and itself."""
    for c in count(1):  # each c gives another sequence, in case one shows only n itself
        y, length, divisor = 2, 1, 1
        while divisor == 1:
            x, walked = y, 0
            while walked < length and divisor == 1:
                start, product = y, 1
                for _ in range(min(BLOCK, length - walked)):
                    y = (y * y + c) % n
                    product = product * (x - y) % n
                divisor = gcd(product, n)
                walked += BLOCK
            length *= 2
        if divisor == n:  # several divisors met in one block: walk it again step by step
            y, divisor = start, 1
            while divisor == 1:
                y = (y * y + c) % n
                divisor = gcd(x - y, n)
        if divisor < n:
            return divisor


def prime_factors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The index into ``values``, the prime and its exponent, for every prime factor of values above 1."""
    rest = np.asarray(values, dtype=np.int64).copy()
    at, primes = [], []
    rest[rest < 2] = 1
    for p in np.flatnonzero(sieve(TRIAL_LIMIT)):
        hit = np.flatnonzero(rest % p == 0)
        while len(hit):
            rest[hit] //= p
            at.append(hit)
            primes.append(np.full(len(hit), p, dtype=np.int64))
            hit = hit[rest[hit] % p == 0]
    index = np.flatnonzero(rest > 1)
    rest = rest[index]
    while len(rest):
        prime = is_prime_array(rest)
        at.append(index[prime])
        primes.append(rest[prime])
        index, rest = index[~prime], rest[~prime]
        part = np.array([_divisor(n) for n in rest.tolist()], dtype=np.int64)
        index, rest = np.concatenate([index, index]), np.concatenate([part, rest // part])
    if not at:
        return (np.zeros(0, dtype=np.int64),) * 3
    pairs, exponents = np.unique(np.stack([np.concatenate(at), np.concatenate(primes)]), axis=1, return_counts=True)
    return pairs[0], pairs[1], exponents


def factor_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows ``n``, ``p`` and ``exponent`` for batches with a column ``n`` without nulls."""
    for rows in batches:
        n = rows["n"].to_numpy(dtype=np.int64)
        at, p, exponent = prime_factors(n)
        yield pd.DataFrame({"n": n[at], "p": p, "exponent": exponent})
