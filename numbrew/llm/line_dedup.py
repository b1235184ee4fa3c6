"""Removal of runs of lines that stand earlier in the corpus, found by winnowing.

A run counts if it has three lines, or 50 words in one or two lines.  Every such
window of lines elects the line with the smallest hash as its fingerprint, so two
places that share a run also share a fingerprint.  Neighbouring windows mostly
elect the same line, and most lines stand nowhere else: only the places of
fingerprints that occur again are joined.  A match is extended from the
fingerprint both ways, to each window that elected it; matched windows that
overlap make up longer runs.  Of every run that occurs several times, all
occurrences but the first, in order of document id and line, are deleted.

So every repeated run is deleted whole, wherever its parts stand first.  A line
is deleted only if an equal one stands earlier, so one copy of everything
remains.  Shorter repeats, such as a heading, stay.

A run that fills a large part of the corpus costs one row for each place, never
pairs of places.

Lines are compared without white space at their ends; blank lines belong to no
run and stay.  Defined results: a null text stays null and has no lines.  Rows
without an id stay as they are.  Rows that repeat an id and its text are treated
alike; rows with one id and different texts are documents of their own.  Other
columns pass through, whatever their names.  An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numbrew.llm.tables import stored

#: Lines that a repeated run has at least, if it has fewer words than the next number.
MIN_RUN = 3
MIN_WORDS = 50
#: Tells apart the texts of rows that share an id.
TEXT_VERSION = "xxhash64(text)"


def _lines(text: str | None) -> list[tuple[int, str]]:
    """The lines that aren't blank, without white space at their ends, and their places."""
    lines = ((i, line.strip()) for i, line in enumerate((text or "").split("\n")))
    return [(i, line) for i, line in lines if line]


def fingerprints(text: str | None, min_run: int = MIN_RUN, min_words: int = MIN_WORDS) -> dict[str, np.ndarray]:
    """The runs of a text, each with the fingerprint it elects, as columns of equal length.

    ``mark`` is the smallest line hash in the run, ``elected`` is 1 for the first run
    that elects a line and 0 for others, ``run`` is the hash of all lines of the run,
    ``place`` its first line and ``n`` its number of lines.
    """
    lines = [line for _, line in _lines(text)]
    hashes = np.array([xxhash.xxh3_64_intdigest(x) >> 1 for x in lines], dtype=np.int64)
    words = np.concatenate([[0], np.cumsum([len(x.split()) for x in lines], dtype=np.int64)])
    none = np.zeros(0, dtype=np.int64)
    found, runs = [(none, none, none, none)], np.zeros(len(lines), dtype=np.int64)
    for n in range(1, min(min_run, len(lines)) + 1):
        runs = (runs[: len(lines) - n + 1] ^ hashes[n - 1 :]) * 0x27D4EB2F165667C5
        runs ^= runs >> 31
        places = np.arange(len(runs)) if n == min_run else np.flatnonzero(words[n:] - words[:-n] >= min_words)
        least = np.lib.stride_tricks.sliding_window_view(hashes, n)[places].argmin(axis=1)
        found.append((places + least, runs[places], places, np.full(len(places), n)))
    at, run, place, n = map(np.concatenate, zip(*found, strict=True))
    elected = np.zeros(len(at), dtype=np.int64)
    elected[np.unique(at, return_index=True)[1]] = 1
    return {"mark": hashes[at], "elected": elected, "run": run, "place": place, "n": n}


def repeated_lines(docs: DataFrame, min_run: int = MIN_RUN, min_words: int = MIN_WORDS) -> DataFrame:
    """The ``places`` (from 0, blank lines not counted) of lines in repeated runs, for documents that have any.

    A document is told by ``doc_id`` and ``version``, the hash of its text.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [fingerprints(text, min_run, min_words) for text in rows.text]
            times = [len(f["mark"]) for f in found]
            ids = {name: np.repeat(rows[name].to_numpy(), times) for name in ("doc_id", "version")}
            yield pd.DataFrame(ids | {name: np.concatenate([f[name] for f in found]) for name in found[0]})

    plain = docs.select("doc_id", F.expr(TEXT_VERSION).alias("version"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    schema = "doc_id long, version long, mark long, elected long, run long, place long, n long"
    runs = stored(plain.mapInPandas(scan, schema), "line-fingerprints")

    shared = runs.groupBy("mark").agg(F.sum("elected").alias("times")).where("times > 1").select("mark")
    matched = stored(runs.join(shared, "mark", "left_semi").select("run", "doc_id", "version", "place", "n"), "line-matches")
    here = F.struct("doc_id", "version", "place")
    first = matched.groupBy("run").agg(F.min(here).alias("first"), F.count("*").alias("times")).where("times > 1")
    later = matched.join(stored(first.select("run", "first"), "first-lines"), "run").where(here != F.col("first"))
    places = later.select("doc_id", "version", F.explode(F.expr("sequence(place, place + n - 1)")).alias("place"))
    return places.groupBy("doc_id", "version").agg(F.array_sort(F.collect_set("place")).alias("places"))


def without_repeated_lines(docs: DataFrame, min_run: int = MIN_RUN, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the repeated runs deleted from ``text``, and ``n_deleted_lines``."""
    runs = repeated_lines(docs, min_run, min_words).toDF("__doc", "__version", "__places")

    def cut(text: str | None, places: object) -> str | None:
        if text is None or places is None:
            return text
        lines, kept = text.split("\n"), [i for i, _ in _lines(text)]
        gone = {kept[i] for i in places}
        return "\n".join(line for i, line in enumerate(lines) if i not in gone)

    @F.pandas_udf("string")
    def delete(texts: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([cut(t, p) for t, p in zip(texts, places, strict=True)], dtype=object)

    rows = docs.select(F.struct("*").alias("__row"), F.col("doc_id").alias("__doc"), F.expr(TEXT_VERSION).alias("__version"))
    joined = rows.join(runs, ["__doc", "__version"], "left")
    columns = [F.col(f"__row.`{c}`") if c != "text" else delete("__row.text", "__places").alias("text") for c in docs.columns]
    return joined.select(*columns, F.coalesce(F.size("__places"), F.lit(0)).alias("n_deleted_lines"))
