"""A Bloom filter made of DataFrame functions, with a bounded size.

The filter's bits are rows of a small table, 64 bits a row, that is broadcast
and looked up by hash joins, so testing rows needs no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter for each row, and hash functions: about 1.5 % false alarms.
BITS_PER_ROW = 16
N_HASHES = 2
#: Largest filter: 2^22 rows of 16 bytes are broadcast at most.
#: A fuller filter raises more false alarms; what is built on it stays exact.
MAX_BITS = 1 << 28


def _slots(key: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(bits)) for i in range(N_HASHES)]


class HashFilter:
    """Tells which keys may be among those of ``keys`` that occur at least ``times`` times.

    ``keys`` is a DataFrame with the one column ``key``; it is read twice, so
    it should be cheap to read.
    """

    def __init__(self, keys: DataFrame, times: int = 1):
        self.bits = 1 << min(MAX_BITS.bit_length() - 1, max(10, (BITS_PER_ROW * keys.count()).bit_length()))
        slots = keys.select(F.explode(F.array_distinct(F.array(*_slots(F.col("key"), self.bits)))).alias("slot"))
        hit = slots.groupBy("slot").count().where(F.col("count") >= times)
        self.words = hit.groupBy(F.expr("shiftright(slot, 6)").alias("word")).agg(
            F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")
        )

    def test(self, rows: DataFrame, key: Column, flag: str) -> DataFrame:
        """``rows`` with a boolean ``flag``: false for keys that are certainly not among those of the filter."""
        names, hit = rows.columns, F.lit(True)
        for i, slot in enumerate(_slots(key, self.bits)):
            word, bits = f"__word_{i}", f"__bits_{i}"
            known = F.broadcast(self.words.select(F.col("word").alias(word), F.col("bits").alias(bits)))
            rows = rows.withColumn(f"__slot_{i}", slot)
            rows = rows.join(known, F.expr(f"shiftright(__slot_{i}, 6)") == F.col(word), "left")
            hit = hit & F.coalesce(F.getbit(bits, F.expr(f"cast(__slot_{i} & 63 as int)")) == 1, F.lit(False))
        return rows.select(*[F.col(f"`{n}`") for n in names], hit.alias(flag))
