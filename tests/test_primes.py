import random

import numpy as np
from pyspark.sql import functions as F

from numbrew.functions.primes import is_prime, is_prime_array, sieve

EDGE = {
    -5: False,
    0: False,
    1: False,
    2: True,
    3: True,
    4: False,
    9: False,
    25: False,
    49: False,
    561: False,
    999966000289: False,
    3215031751: False,
    3825123056546413051: False,
    4294967291: True,
    4294967311: True,
    2305843009213693951: True,
    9223372036854775783: True,
    9223372036854775807: False,
}


def trial(n):
    if n < 2:
        return False
    d = 2
    while d * d <= n:
        if n % d == 0:
            return False
        d += 1
    return True


def test_edge_cases():
    vals = np.array(list(EDGE), dtype=np.int64)
    assert list(is_prime_array(vals)) == list(EDGE.values())


def test_matches_sieve_below_two_million():
    n = 2_000_000
    assert (is_prime_array(np.arange(n, dtype=np.int64)) == sieve(n)).all()


def test_matches_trial_division_on_random_values():
    rng = random.Random(3)
    xs = [rng.randrange(1 << 22, 1 << 32) for _ in range(3000)] + [rng.randrange(1 << 32, 1 << 44) for _ in range(300)]
    got = is_prime_array(np.array(xs, dtype=np.int64))
    assert [bool(g) for g in got] == [trial(x) for x in xs]


def test_udf_in_spark_keeps_nulls(spark):
    rows = [(k,) for k in EDGE] + [(None,)]
    df = spark.createDataFrame(rows, "n bigint").repartition(3)
    got = {r["n"]: r["p"] for r in df.select("n", is_prime(F.col("n")).alias("p")).collect()}
    assert got.pop(None) is None
    assert got == EDGE


def test_large_values_match_exact_powers():
    """Against Python's own integers, with the first twelve primes as bases (proven below 3.3e24)."""

    def plain(n):
        if n % 2 == 0:
            return n == 2
        d, s = n - 1, 0
        while d % 2 == 0:
            d, s = d // 2, s + 1
        bases = (2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37)
        return all(pow(a, d, n) == 1 or any(pow(a, d << r, n) == n - 1 for r in range(s)) for a in bases)

    pick = random.Random(8)
    near = [2**k + d for k in (32, 40, 53, 62) for d in range(-40, 60)] + [2**63 - 1 - d for d in range(300)]
    squares = [p * p for p in (65537, 1000003, 2147483647, 3037000493)]
    spread = [pick.randrange(2**32, 2**63) | 1 for _ in range(4000)]
    # products of two primes that fool single bases
    strong = [3215031751, 3474749660383, 341550071728321, 3825123056546413051, 2**61 - 1, 4611686014132420609]
    values = [*near, *squares, *spread, *strong]
    assert is_prime_array(np.array(values)).tolist() == [plain(n) for n in values]
