"""How far the sources of a language differ in the words they use.

Each language keeps the terms that stand in at least ten of its documents.  The
sorted terms become minimal acyclic transducers, every text is streamed through
them to count the kept terms by source, and their ordinals break ties.

* Part ``pair`` compares each source with every other source of its language,
  by a divergence summed over all kept terms.
* Part ``term`` names the ten terms that a source uses more than its language
  does, and how much each adds to the divergence.

Every result is worked out in whole numbers.  With ``count`` occurrences of a
term in a group, ``N`` occurrences of all kept terms there and ``V`` kept terms,
``p = 1 + floor(10^9 * (count + 2) / (N + 2 * V))``; two such shares differ by
``floor((p - q)^2 / (p + q))``.

Scale: terms are counted in the workers before they are shuffled.  A transducer
holds ``SLICE_TERMS`` terms at most; as many as fit ``PASS_BYTES`` go to the
workers together, and what does not fit takes another pass over the texts of
its languages, so a worker's memory never grows with the vocabulary.

Defined results: null texts, languages and sources count as empty.  Rows that
repeat an id are documents of their own.  A language without kept terms still
gets its pairs, each with the value 0.  Other columns are ignored.  An empty
table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from numbrew.llm.tables import stored, text_or_empty
from numbrew.llm.transducer import ARC, build, ordinals

#: A kept term stands in at least so many documents of its language.
LEAST_DOCS = 10
TOP_TERMS = 10

SLICE_TERMS = 100_000
PASS_BYTES = 1 << 27
#: Bytes of rows that a worker counts together.
PORTION_BYTES = 1 << 25
#: Rows that a worker hands on at a time.
BATCH_ROWS = 50_000
#: Shares that a worker compares at a time.
HELD_SHARES = 1 << 20

#: Letters A-Z in lower case; all other ASCII characters but a-z separate terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _terms(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The number of terms in each text, and all terms in order: runs of letters and non-ASCII characters.

    White space at either end of a text leaves an empty term there.
    """
    _, offsets, data = texts.buffers()
    letters = pa.py_buffer(data.to_pybytes().translate(_TERM_BYTES) if data else b"")
    words = pc.ascii_split_whitespace(pa.Array.from_buffers(texts.type, len(texts), [None, offsets, letters], offset=texts.offset))
    return np.diff(words.offsets), words.flatten().dictionary_encode()


def _occurrences(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Each group of texts with the numbers of its terms and how often they occur, by group; then the terms by number."""
    lengths, found = _terms(texts)
    words = found.dictionary
    keys = np.repeat(groups.astype(np.int64) * len(words), lengths)
    keys += found.indices.to_numpy()
    del found
    keys, counts = np.unique(keys, return_counts=True)  # with counts it sorts, which is faster here
    group, number = np.divmod(keys, len(words))
    real = number != pc.index(words, "").as_py()
    return group[real], number[real], counts[real], words


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in larger batches, so that terms of many short texts are counted together."""
    held, size = [], 0
    for rows in batches:
        if held and size + rows.nbytes > PORTION_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
        held.append(rows)
        size += rows.nbytes
    if held:
        yield pa.concat_batches(held)


def _batches(**columns) -> list[pa.RecordBatch]:
    return pa.Table.from_pydict(columns).to_batches(max_chunksize=BATCH_ROWS)


def _documents(docs: DataFrame) -> DataFrame:
    return docs.select(*[text_or_empty(name).alias(name) for name in ("lang", "source", "text")])


def kept_terms(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """``lang`` and ``term`` for the terms that stand in ``least_docs`` documents of the language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _portions(batches):
            langs = rows["lang"].dictionary_encode()
            row, number, _, words = _occurrences(rows["text"], np.arange(len(rows)))
            keys = langs.indices.to_numpy()[row].astype(np.int64) * len(words) + number
            keys, docs = np.unique(keys, return_counts=True)
            lang, number = np.divmod(keys, len(words))
            yield from _batches(lang=langs.dictionary.take(lang), term=words.take(number), docs=docs)

    counts = _documents(docs).select("lang", "text").mapInArrow(count, "lang string, term string, docs long")
    return counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).select("lang", "term")


def transducers(kept: DataFrame, slice_terms: int = SLICE_TERMS) -> DataFrame:
    """Transducers over the sorted terms of each language: ``lang``, ``first`` term, ``n`` terms and ``arcs``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lang, held = None, []

        def made() -> pd.DataFrame:
            arcs = build(term.encode() for term in held).tobytes()
            return pd.DataFrame({"lang": [lang], "first": [held[0]], "n": [len(held)], "arcs": [arcs]})

        for rows in batches:
            for row_lang, term in zip(rows.lang, rows.term):
                if held and (row_lang != lang or len(held) == slice_terms):
                    yield made()
                    held = []
                lang = row_lang
                held.append(term)
        if held:
            yield made()

    in_order = kept.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term")
    return in_order.mapInPandas(cut, "lang string, first string, n long, arcs binary")


def _passes(slices: list, pass_bytes: int) -> Iterator[list[tuple]]:
    """The slices, each with the ordinal of its first term, in groups that fit a worker's memory."""
    group, held, lang, base = [], 0, None, 0
    for s in slices:
        base = base if s.lang == lang else 0
        if group and held + s.bytes > pass_bytes:
            yield group
            group, held = [], 0
        group.append((s.lang, s.first, base))
        held, lang, base = held + s.bytes, s.lang, base + s.n
    if group:
        yield group


def term_counts(docs: DataFrame, vocabulary: DataFrame, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Occurrences of each kept term by source: ``lang``, ``source``, ``ordinal``, ``term`` and ``count``.

    ``vocabulary`` is a stored table of ``transducers``.
    """
    spark = docs.sparkSession
    schema = "lang string, source string, ordinal long, term string, count long"
    sizes = vocabulary.select("lang", "first", "n", F.octet_length("arcs").alias("bytes")).orderBy("lang", "first")
    counts = spark.createDataFrame([], schema)
    for group in _passes(sizes.collect(), pass_bytes):
        (low, first, _), (high, last, _) = group[0], group[-1]
        inside = F.struct("lang", "first").between(F.struct(F.lit(low), F.lit(first)), F.struct(F.lit(high), F.lit(last)))
        arcs = {(r.lang, r.first): bytes(r.arcs) for r in vocabulary.where(inside).collect()}
        known: defaultdict[str, list] = defaultdict(list)
        for lang, start, base in group:
            known[lang].append((base, arcs[lang, start]))
        texts = _documents(docs).where(F.col("lang").isin(list(known)))
        counts = counts.unionByName(texts.mapInArrow(_recount(spark.sparkContext.broadcast(dict(known))), schema))
    return counts.groupBy("lang", "source", "ordinal", "term").agg(F.sum("count").alias("count"))


def _recount(known):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = {lang: [(base, np.frombuffer(arcs, dtype=ARC)) for base, arcs in parts] for lang, parts in known.value.items()}
        for rows in _portions(batches):
            langs, sources = rows["lang"].dictionary_encode(), rows["source"].dictionary_encode()
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            group, number, counts, words = _occurrences(rows["text"], group)
            lang, source = np.divmod(group, len(sources.dictionary))
            places = np.full(len(number), -1)
            for i, name in enumerate(langs.dictionary.to_pylist()):
                own = slice(*np.searchsorted(lang, (i, i + 1)))
                places[own] = _places(automata[name], words, number[own])
            kept = places >= 0
            yield from _batches(
                lang=langs.dictionary.take(lang[kept]), source=sources.dictionary.take(source[kept]),
                ordinal=places[kept], term=words.take(number[kept]), count=counts[kept],
            )

    return count


def _places(automata: list[tuple[int, np.ndarray]], words: pa.Array, numbers: np.ndarray) -> np.ndarray:
    """The ordinals of the words with these numbers, -1 for terms not kept; each different word is looked up once."""
    places = np.full(len(words), -1, dtype=np.int64)
    left = np.flatnonzero(np.bincount(numbers, minlength=len(words)))
    for base, arcs in automata:
        found = ordinals(arcs, words.take(left).cast(pa.binary()).to_pylist())
        places[left[found >= 0]] = base + found[found >= 0]
        left = left[found < 0]
    return places[numbers]


def _share(count: str, total: str) -> str:
    return f"1 + (1000000000BD * ({count} + 2)) div ({total} + 2 * V)"


def _pair_sums(groups: dict[str, list[tuple[str, int]]]):
    """Sums of the differences between all sources of a language; ``groups`` has each source with its share of unused terms."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {lang: np.zeros((len(g), len(g)), dtype=np.int64) for lang, g in groups.items()}
        number = {lang: {source: i for i, (source, _) in enumerate(g)} for lang, g in groups.items()}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                unused, place = np.array([share for _, share in groups[lang]]), number[lang].__getitem__
                step = max(1, HELD_SHARES // len(unused))
                for i in range(0, len(rows), step):
                    part = rows.iloc[i : i + step]
                    shares = np.tile(unused, (len(part), 1))
                    for row, sources, values in zip(shares, part.sources, part.shares):
                        row[list(map(place, sources))] = values
                    for k in range(len(unused)):
                        other = shares[:, k : k + 1]
                        sums[lang][k] += ((shares - other) ** 2 // (shares + other)).sum(axis=0)
        for lang, total in sums.items():
            names = [source for source, _ in groups[lang]]
            for k, source in enumerate(names):
                yield pd.DataFrame({"lang": lang, "source": source, "item": names, "value": total[k]})

    return compare


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """Both parts: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, largest value first)."""
    vocabulary = stored(transducers(kept_terms(docs, least_docs)), "vocabulary")
    counts = stored(term_counts(docs, vocabulary), "term-counts")

    sizes = vocabulary.groupBy("lang").agg(F.sum("n").alias("V"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("N"))
    groups = _documents(docs).select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = stored(groups.select("lang", "source", F.coalesce("N", F.lit(0)).alias("N"), F.coalesce("V", F.lit(0)).alias("V")), "sources")

    used = counts.join(groups, ["lang", "source"]).withColumn("p", F.expr(_share("count", "N")))
    lang_totals = groups.groupBy("lang").agg(F.sum("N").alias("lang_N"), F.first("V").alias("V"))
    by_term = used.groupBy("lang", "ordinal", "term").agg(
        F.sum("count").alias("count"), F.collect_list(F.struct("source", "p")).alias("used")
    )
    by_term = stored(by_term.join(lang_totals, "lang").withColumn("q", F.expr(_share("count", "lang_N"))).drop("V"), "term-shares")

    ranked = Window.partitionBy("lang", "source")
    rows = by_term.select("lang", "ordinal", F.col("term").alias("item"), "q", F.inline("used")).where("p > q")
    rows = rows.withColumn("value", F.expr("((p - q) * (p - q)) div (p + q)"))
    rows = rows.withColumn("rank", F.row_number().over(ranked.orderBy(F.desc("value"), "ordinal"))).where(F.col("rank") <= TOP_TERMS)
    top = rows.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")

    # The result lists every two sources of a language, so their number is small.
    shares = groups.withColumn("unused", F.expr(f"IF(V = 0, 0, {_share('0', 'N')})")).collect()
    by_lang: defaultdict[str, list] = defaultdict(list)
    for r in shares:
        by_lang[r.lang].append((r.source, r.unused))
    vectors = by_term.select("lang", F.col("used.source").alias("sources"), F.col("used.p").alias("shares"))
    sums = vectors.mapInPandas(_pair_sums(dict(by_lang)), "lang string, source string, item string, value long")
    sums = sums.where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
    pairs = pairs.withColumn("rank", F.row_number().over(ranked.orderBy(F.desc("value"), "item")))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank").unionByName(top)
