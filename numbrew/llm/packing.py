"""Packing of tokenised documents into training sequences by bin completion.

A document longer than a sequence is cut into full pieces and a rest; no other
document is cut.  Only the number of pieces of each length matters for the
packing, so the search runs on a histogram with at most ``capacity`` entries,
however large the corpus is.  A first plan takes the largest length left, fills
the rest of its sequence with the least possible waste, and repeats that filling
while its lengths last.  Where this plan wastes a sequence or more in all, it is
the incumbent of a branch and bound: undominated fillings around the largest
piece are tried in order of waste, and a branch ends when it wastes more than a
plan with fewer sequences may.  Up to ``SEARCHED`` sequences, those with most
waste, are packed anew in this way, so the result is the true minimum for a corpus
of that size, unless ``STEPS`` run out.  Spark then deals the pieces to the
places so planned: each piece takes the place of its rank among the pieces of its
length.

Defined results: a null or empty text is one piece holding the end token only.
Repeated rows are packed as documents of their own.  Extra columns of the
pieces pass through.  An empty table gives no sequences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from numbrew.llm.tables import stored, text_or_empty
from numbrew.llm.word_tokens import word_token_ids

CAPACITY = 4096
#: Sequences that the search packs anew, and its steps; finding the minimum can take exponential time.
SEARCHED = 60
STEPS = 300_000
#: Id that ends every document.
END_ID = 1


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of every document, cut where it is longer than a sequence.

    Columns: ``doc_id``, ``piece``, ``start`` (ids of the document before the
    piece), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    """
    end = F.lit(bytearray(np.array([end_id], dtype="<u4").tobytes()))
    ids = docs.select("doc_id", F.concat(word_token_ids(tokenizer)(text_or_empty("text")), end).alias("ids"))
    last = ((F.length("ids") / 4 - 1) / capacity).cast("int")
    cut = ids.select("doc_id", "ids", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    part = F.expr(f"substring(ids, piece * {4 * capacity} + 1, {4 * capacity})")
    return cut.select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"), part.alias("ids")).select(
        "doc_id", "piece", "start", (F.length("ids") / 4).cast("long").alias("length"), "ids"
    )


def _best_fit(room: int, counts: np.ndarray) -> list[int]:
    """Lengths that fill ``room``, always the largest that still fits and is left."""
    chosen: list[int] = []
    used: Counter = Counter()
    while room > 0:
        fits = np.flatnonzero(counts[1 : room + 1])[::-1] + 1
        item = next((int(x) for x in fits if counts[x] > used[int(x)]), 0)
        if not item:
            break
        take = min(room // item, int(counts[item]) - used[item])
        chosen += [item] * take
        used[item] += take
        room -= item * take
    return chosen


def _fullest(room: int, counts: np.ndarray) -> list[int]:
    """The filling of ``room`` with the largest sum of all, with long pieces rather than short ones."""
    within, sums, steps = (1 << (room + 1)) - 1, 1, []  # bit n is set if some pieces sum to n
    for x in np.flatnonzero(counts[: room + 1]).tolist():
        left, times = min(int(counts[x]), room // x), 1
        while left:
            times = min(times, left)
            steps.append((x, times, sums))
            sums |= sums << (x * times) & within
            left, times = left - times, times * 2
    total, chosen = sums.bit_length() - 1, []
    for x, times, before in reversed(steps):
        if total >= x * times and before >> (total - x * times) & 1:
            chosen += [x] * times
            total -= x * times
    return chosen


def _complete(room: int, counts: np.ndarray) -> list[int]:
    """The least wasteful filling of ``room``.

    Branches on the largest one and then the largest two added documents, each
    completed by best fit.  If none of these fills the room, all sums are tried.
    """
    best = _best_fit(room, counts)
    waste = room - sum(best)
    if waste == 0:
        return best
    # largest length left that fits each room, to complete many branches at once
    fit = np.maximum.accumulate(np.where(counts[: room + 1] > 0, np.arange(room + 1), 0))
    lengths = np.flatnonzero(counts[: room + 1])[::-1]
    for first in [0, *lengths.tolist()]:
        rest = room - first
        tails = lengths[lengths <= (min(first, rest) if first else rest)]
        if not len(tails):
            continue
        left = rest - tails
        for _ in range(3):
            left = left - fit[left]
        for i in np.argsort(left, kind="stable")[:4]:
            if left[i] >= waste:
                break
            filling = [x for x in (first, int(tails[i])) if x]
            used = counts.copy()
            for x in filling:
                used[x] -= 1
            if min(used[x] for x in filling) < 0:
                continue
            filling += _best_fit(room - sum(filling), used)
            if room - sum(filling) < waste:
                best, waste = filling, room - sum(filling)
        if waste == 0:
            return best
    fullest = _fullest(room, counts)
    return fullest if sum(fullest) > sum(best) else best


def _greedy_plan(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Fillings of sequences and how often each is used: the largest piece left, with the least waste beside it."""
    counts, plan = counts.copy(), []
    for largest in range(capacity, 0, -1):
        while counts[largest]:
            counts[largest] -= 1
            filling = [largest, *_complete(capacity - largest, counts)]
            counts[largest] += 1
            used = Counter(filling)
            times = min(int(counts[x]) // n for x, n in used.items())
            for x, n in used.items():
                counts[x] -= n * times
            plan.append((filling, times))
    return plan


class _StepsUsedUp(Exception):
    pass


class _BinCompletion:
    """Branch and bound over the fillings around the largest piece left.

    ``spare`` is the room that all sequences of a solution may waste together; a
    filling that wastes more ends its branch.  Fillings are tried from the least
    waste on.  One is skipped when another dominates it: a piece left over would
    fit beside it, or in place of a smaller piece.
    """

    def __init__(self, pieces: list[int], capacity: int, steps: int):
        self.count = Counter(pieces)
        self.lengths = sorted(self.count, reverse=True)
        self.capacity, self.steps, self.failed = capacity, steps, set()

    def packed(self, sequences: int) -> list[list[int]] | None:
        """All pieces in so many sequences, or None where that is impossible."""
        total = sum(x * n for x, n in self.count.items())
        return self._solve(tuple(self.count[x] for x in self.lengths), sequences * self.capacity - total)

    def _solve(self, left: tuple[int, ...], spare: int) -> list[list[int]] | None:
        largest = next((i for i, n in enumerate(left) if n), None)
        if largest is None:
            return []
        if spare < 0 or (left, spare) in self.failed:
            return None
        rest = tuple(n - (i == largest) for i, n in enumerate(left))
        smaller = np.cumsum([0, *(x * n for x, n in zip(reversed(self.lengths), reversed(rest)))])[::-1].tolist()
        for waste, chosen in sorted(self._fillings(rest, smaller, largest, self.capacity - self.lengths[largest], spare, [0] * largest)):
            if waste and self._dominated(rest, chosen, waste):
                continue
            others = self._solve(tuple(n - c for n, c in zip(rest, chosen)), spare - waste)
            if others is not None:
                return [[self.lengths[largest], *(x for x, n in zip(self.lengths, chosen) for _ in range(n))], *others]
        self.failed.add((left, spare))
        return None

    def _fillings(self, left: tuple, smaller: list[int], i: int, room: int, spare: int, chosen: list[int]) -> Iterator[tuple]:
        self.steps -= 1
        if self.steps < 0:
            raise _StepsUsedUp
        if room - smaller[i] > spare:
            return
        if i == len(left):
            yield room, tuple(chosen)
            return
        for n in range(min(left[i], room // self.lengths[i]), -1, -1):
            yield from self._fillings(left, smaller, i + 1, room - n * self.lengths[i], spare, [*chosen, n])

    def _dominated(self, left: tuple, chosen: tuple, waste: int) -> bool:
        unused = [x for x, n, c in zip(self.lengths, left, chosen) if n > c]
        used = [x for x, c in zip(self.lengths, chosen) if c]
        return any(y <= waste or any(x < y <= x + waste for x in used) for y in unused)


def _fewest(plan: list[tuple[list[int], int]], capacity: int) -> list[tuple[list[int], int]]:
    """``plan``, or one with fewer sequences where it has more than the pieces' total length asks for."""
    sequences, total = sum(n for _, n in plan), sum(sum(filling) * n for filling, n in plan)
    if sequences * capacity - total < capacity:
        return plan
    plan = sorted(plan, key=lambda part: sum(part[0]))  # most waste first
    opened, kept = [], []
    for filling, n in plan:
        take = min(n, SEARCHED - len(opened))
        opened += [filling] * take
        kept += [(filling, n - take)] if n > take else []
    pieces = [x for filling in opened for x in filling]
    search = _BinCompletion(pieces, capacity, STEPS)
    try:
        for fewer in range(-(-sum(pieces) // capacity), len(opened)):
            if found := search.packed(fewer):
                return kept + [(filling, 1) for filling in found]
    except _StepsUsedUp:
        pass
    return plan


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places for all pieces: rows of (length, first rank, first sequence, offset), in order of length and rank.

    Pieces of one length with ranks from ``first rank`` on go to consecutive
    sequences from ``first sequence`` on, at ``offset``.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in histogram.items():
        counts[length] = n
    taken, places, sequence = np.zeros_like(counts), [], 0
    for filling, times in _fewest(_greedy_plan(counts, capacity), capacity):
        offset = 0
        for x in filling:
            places.append((x, taken[x], sequence, offset))
            taken[x] += times
            offset += x
        sequence += times
    return np.array(sorted(places), dtype=np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with ``doc_id``, ``piece``, ``length``) and their ``sequence_id`` and ``offset``."""
    spark = pieces.sparkSession
    pieces = stored(pieces, "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    places = plan_sequences(histogram, capacity)

    # Rank among the pieces of a length, counted in shares so that a common length is no single task's work.
    shares = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = pieces.withColumn("__share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    sizes = dealt.groupBy("length", "__share").count()
    before = Window.partitionBy("length").orderBy("__share").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "__share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__first"))
    within = Window.partitionBy("length", "__share").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("__rank", F.row_number().over(within) - 1).join(first, ["length", "__share"])
    ranked = ranked.select(*pieces.columns, (F.col("__rank") + F.col("__first")).alias("__rank"))

    starts = places[:, 0] << 44 | places[:, 1]

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rank = rows.pop("__rank").to_numpy()
            at = np.searchsorted(starts, rows["length"].to_numpy() << 44 | rank, "right") - 1
            yield rows.assign(sequence_id=places[at, 2] + rank - places[at, 1], offset=places[at, 3])

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return ranked.mapInPandas(placed, schema)
