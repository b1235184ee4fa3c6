"""Finds licence notices in documents by a positional index of rare words.

The index holds, for each known notice, its rarest words (those in the fewest
documents of the corpus) with their distance from the notice's key phrase.  Each
such word in a document proposes places where the notice's key phrase would
stand.  A place counts when at least half of the notice's rare words stand at
their distances from it and the key phrase itself stands there in full.

Licence names such as "mit license" are notices made of their key phrase alone,
so every place where one stands is found.

Everything is built from DataFrame functions and runs inside the JVM: one pass
counts in how many documents each word of the notices occurs, and one pass scans
each document on its own, without a shuffle.

Defined results: a null or empty text has no words, labels or places and a score
of 0.  Rows that repeat an id are judged one by one.  Other columns are ignored.
An empty table gives an empty result.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numbrew.llm.tables import text_or_empty

#: Words of a notice that the index holds.
RARE_WORDS = 5


class Notice(NamedTuple):
    """A notice with its label, its usual wording and the phrase that must stand in it."""

    label: str
    wording: str
    phrase: str


#: Names of licences; each place where one stands is reported.
NAMES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

#: Usual notices of common licences.
NOTICES = (
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "licensed under the mit license", "mit license"),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation "
        "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
        "to deal in the software without restriction",
    ),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "for any purpose with or without fee",
    ),
    Notice(
        "bsd",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
        "redistributions of source code must retain",
    ),
    Notice(
        "bsd-3-clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
        "may be used to endorse or promote products",
    ),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice(
        "gpl-2.0-or-later",
        "gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
        "either version 2 of the license or",
    ),
    Notice(
        "gpl-3.0-or-later",
        "gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
        "either version 3 of the license or",
    ),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Notice("epl-2.0", "under the terms of the eclipse public license v 2 0", "eclipse public license v 2 0"),
    Notice("bsl-1.0", "distributed under the boost software license version 1 0", "boost software license version 1 0"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Notice(
        "zlib",
        "in no event will the authors be held liable for any damages arising from the use of this software",
        "in no event will the authors be held liable",
    ),
    Notice("cc0-1.0", "dedicated to the public domain under cc0 1 0 universal", "cc0 1 0"),
    *(
        Notice(f"cc-{kind}-4.0", f"licensed under cc {kind.replace('-', ' ')} 4 0", f"cc {kind.replace('-', ' ')} 4 0")
        for kind in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")
    ),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PLACES = "array<struct<notice:int,at:int>>"
_INDEX = (
    "struct<notices:array<struct<label:string,name:boolean,phrase:array<string>,wording:array<struct<word:string,at:int>>,"
    f"rare:array<struct<word:string,at:int>>>>,postings:map<string,{_PLACES}>>"
)


def words(text_col: str) -> Column:
    """The words of a text: runs of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    parts = F.split(F.translate(text_or_empty(text_col), _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def document_frequencies(docs: DataFrame, vocabulary: Sequence[str]) -> dict[str, int]:
    """In how many documents each word of the (small) vocabulary occurs."""
    wanted = F.array(*map(F.lit, vocabulary))
    found = docs.select(F.explode(F.array_intersect(words("text"), wanted)).alias("word"))
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def index_of(docs: DataFrame, notices: Sequence[Notice], names: dict[str, str]) -> Column:
    """The positional index as a constant: the notices, and for each rare word where it stands in them.

    Places are counted from the first word of the key phrase.
    """
    known = [(Notice(label, name, name), True) for label, name in names.items()] + [(n, False) for n in notices]
    counts = document_frequencies(docs, sorted({w for n, _ in known for w in n.wording.split()}))
    rows, postings = [], {}
    for number, (notice, is_name) in enumerate(known):
        before = re.match(rf"(.*?)\b{re.escape(notice.phrase)}\b", notice.wording).group(1)
        placed = [{"word": w, "at": i - len(before.split())} for i, w in enumerate(notice.wording.split())]
        rare = sorted(placed, key=lambda p: counts.get(p["word"], 0))[:RARE_WORDS]
        for p in rare:
            postings.setdefault(p["word"], []).append({"notice": number, "at": p["at"]})
        rows.append({"label": notice.label, "name": is_name, "phrase": notice.phrase.split(), "wording": placed, "rare": rare})
    return F.from_json(F.lit(json.dumps({"notices": rows, "postings": postings})), _INDEX)


def license_scan(docs: DataFrame, notices: Sequence[Notice] = NOTICES, names: dict[str, str] | None = None) -> DataFrame:
    """For every row ``doc_id``, ``n_words``, and its ``matches``, ``labels`` and ``score``.

    ``matches`` holds ``label``, ``at`` (the first word of the key phrase),
    ``name`` (whether it is a licence's name, not a notice) and ``share`` (how
    much of the wording stands in place).  ``labels`` are sorted and distinct;
    ``score`` is the largest share of a notice.
    """
    index = index_of(docs, notices, NAMES if names is None else names)
    rows = docs.select("doc_id", words("text").alias("words")).withColumn("index", index)
    rows = rows.withColumn("hits", F.array_intersect("words", F.map_keys("index.postings")))
    # Where a rare word stands, each of its postings proposes a place: notice and word number in one integer.
    proposed = """flatten(transform(
        filter(sequence(0, size(words) - 1), i -> array_contains(hits, words[i])),
        i -> transform(filter(index.postings[words[i]], p -> i >= p.at), p -> shiftleft(CAST(p.notice AS bigint), 32) + i - p.at)))"""
    rows = rows.withColumn("places", F.expr(f"IF(size(hits) = 0, array(), array_distinct({proposed}))"))

    def in_place(part: str) -> str:
        return f"size(filter(index.notices[m.notice].{part}, w -> get(words, m.at + w.at) = w.word))"

    matches = f"""filter(
        transform(places, p -> struct(CAST(shiftright(p, 32) AS int) AS notice, CAST(p & 4294967295 AS int) AS at)),
        m -> slice(words, m.at + 1, size(index.notices[m.notice].phrase)) = index.notices[m.notice].phrase
            AND 2 * {in_place("rare")} >= size(index.notices[m.notice].rare))"""
    described = f"""transform({matches}, m -> struct(index.notices[m.notice].label AS label, m.at AS at,
        index.notices[m.notice].name AS name, {in_place("wording")} / size(index.notices[m.notice].wording) AS share))"""
    rows = rows.select("doc_id", F.size("words").cast("long").alias("n_words"), F.expr(described).alias("matches"))
    return rows.select(
        "*",
        F.expr("array_sort(array_distinct(matches.label))").alias("labels"),
        F.expr("coalesce(array_max(filter(matches, m -> NOT m.name).share), 0D)").alias("score"),
    )


def name_summary(found: DataFrame) -> DataFrame:
    """Of rows from ``license_scan``: how many licence names stand in each document, the first and last, and all labels."""
    rows = found.withColumn("named", F.expr("filter(matches, m -> m.name)"))
    return rows.select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.at").cast("long").alias("first_word"),
        F.array_max("named.at").cast("long").alias("last_word"),
        F.expr("array_join(array_sort(array_distinct(named.label)), ',')").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
