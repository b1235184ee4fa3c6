"""Stretches of words that repeat with a period, such as loops in generated or scraped text.

A run is a stretch of consecutive words in which words one period apart are
equal, that goes on for three periods and 24 words at least, and that no
neighbouring word continues.  The operator finds every run of a text and
returns the text with each run cut down to its first period.

The search uses a dictionary of basic factors: for each power of two, every
stretch of that many words that occurs again gets a number, made from the
numbers of its two halves.  Where a stretch next occurs within its own length,
the distance is a candidate period; places that follow each other with the same
distance form one progression, which spans the whole run.  Each period belongs
to one length of stretch, so no run is proposed twice.  Only stretches that
occur again take part in the next step, so most texts end after a few.

Defined results: a null text, or one without words, has no runs and an empty
result.  Rows are judged one by one, so repeated rows and ids get equal results
and other columns have no influence.  An empty table gives an empty result.
Memory grows with the longest single text, not with the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Texts handled at a time by a worker.
ROWS = 256

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def periodic_runs(names: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by start, then period.

    ``names`` holds a small non-negative integer for each word, equal for equal
    words.  ``least_periods`` is 3 or more.
    """
    n, size, found = len(names), 1, []
    places = np.arange(n)
    while len(places) > 1 and size // 2 < n // least_periods:
        order = np.argsort(names, kind="stable")
        places, names = places[order], names[order]
        again = names[1:] == names[:-1]
        distance = np.where(again, places[1:] - places[:-1], 0)
        near = np.flatnonzero((distance > size // 2) & (distance <= size))
        if len(near):
            found += _progressions(places[near], distance[near], size, least_words, least_periods)
        # Number the stretches that occur again, then join each to the one that follows it.
        group, repeated = np.zeros(len(places), dtype=np.int64), np.zeros(len(places), dtype=bool)
        np.cumsum(~again, out=group[1:])
        repeated[1:] = again
        repeated[:-1] |= again
        number = np.full(n + size, -1)
        number[places[repeated]] = group[repeated]
        places = np.flatnonzero((number[:n] >= 0) & (number[size:] >= 0))
        names = number[places] * n + number[places + size]
        size *= 2
    return sorted(found)


def _progressions(places: np.ndarray, periods: np.ndarray, size: int, least_words: int, least_periods: int) -> Iterator[tuple]:
    """Runs of places in a row whose stretches of ``size`` words recur at the same distance."""
    order = np.argsort(places)
    places, periods = places[order], periods[order]
    new = np.flatnonzero((np.diff(places) != 1) | (np.diff(periods) != 0)) + 1
    first, last = np.insert(new, 0, 0), np.append(new, len(places)) - 1
    start, period = places[first], periods[first]
    length = places[last] - start + size + period
    kept = length >= np.maximum(least_words, least_periods * period)
    return zip(start[kept].tolist(), length[kept].tolist(), period[kept].tolist())


def collapsed(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text, and its words, joined by single spaces, without what repeats a run's first period."""
    words = (text or "").encode().split()  # of bytes, this cuts at U+0020 and U+0009 to U+000D alone
    number = dict(zip(words, range(len(words))))
    runs = periodic_runs(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
    if runs:
        keep = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return runs, b" ".join(words).decode()


def _collapse_rows(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        for i in range(0, len(texts), ROWS):
            rows = [collapsed(text) for text in texts.iloc[i : i + ROWS]]
            runs = [[{"start": s, "length": n, "period": p} for s, n, p in found] for found, _ in rows]
            yield pd.DataFrame({"runs": runs, "text": [text for _, text in rows]})


def without_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row its ``doc_id``, its ``runs`` and its ``text`` with one period left of each run."""
    collapse = F.pandas_udf(_collapse_rows, f"runs {RUNS}, text string")
    found = docs.select(F.col(id_col).alias("doc_id"), collapse(F.col(text_col)).alias("found"))
    return found.select("doc_id", "found.runs", "found.text")


def run_summary(found: DataFrame) -> DataFrame:
    """Of rows from ``without_periodic_runs``: the number of runs, the one that repeats most often, and digests.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (periods in the run,
    in thousandths) describe the run with the most periods, the first of equals;
    they are null without runs.
    """
    most = f"""aggregate(runs, CAST(NULL AS struct<start:bigint,length:bigint,period:bigint>), (best, run) ->
        IF(best IS NULL OR run.length * best.period > best.length * run.period, run, best))"""
    listed = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    rows = found.select("*", F.expr(most).alias("most"))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.expr(listed), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
