"""Near-duplicate documents by a forest of sorted MinHash signatures.

A document is the set of its distinct word shingles.  Two documents are linked
when their sets' Jaccard similarity reaches a threshold; linked documents form
components.

* Documents with equal sets are one class, so copies cost nothing further.
* A signature has 128 min-hashes.  Each of 16 orders sorts the classes by the
  signature read from another place on.  Neighbours in an order share the
  longest prefixes: where few classes begin alike, one common value brings them
  together, and where many do, only those that agree to a greater depth are
  neighbours.  Classes next to each other, up to three places apart, become
  candidates if the whole signatures are alike enough.
* In a large group of copies with changes of their own, each may be alike enough
  to the text they were made from, yet to no other copy, and few stand next to
  that text.  So where many classes begin alike, the most frequent values of their
  signatures tell what that text looks like.  The class closest to this is a
  centre, and a candidate for every class that begins like it.
* Candidates are confirmed on the full sets.  First each class is compared with
  its best candidate and with the hub of its surroundings, the class with the
  most and closest candidates.  What this links needs no further look; of the rest
  every candidate is compared, and the hubs of the component it lies in.

Sorting deals rows out by value and id, so a group that holds a third of all
documents spreads over many tasks.  Nothing is compared with all of its group.

Defined results: a null or empty text, and one without words, has no shingles
and is linked with nothing.  Rows that repeat an id are one document when their
texts are equal.  Other columns are ignored.  An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numbrew.llm.components import components
from numbrew.llm.hash_filter import HashFilter
from numbrew.llm.shingles import shingle_hashes, word_hashes
from numbrew.llm.tables import stored

N_HASHES = 128
N_ORDERS = 16
#: Places looked back in each order.
NEIGHBOURS = 3
#: Rows that a partition of the orders has at least, as neighbours in different ones aren't compared.
PARTITION_ROWS = 4096
#: Classes with one first value from which on they may have a centre.
CROWD = 8
#: Centres of the classes that share a first value, and those that a class is compared with, the closest of all orders.
N_CENTRES = 4
#: Hubs of a component, each the best of its share of the classes.
N_HUBS = 4
#: Four standard errors of a similarity of 0.8 estimated from 128 hashes.
SLACK = 0.14

_random = np.random.default_rng(20)
_MASKS = _random.integers(0, 1 << 32, N_HASHES, dtype=np.uint32)
_FACTORS = _random.integers(0, 1 << 32, N_HASHES, dtype=np.uint32) | np.uint32(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the shingles' hashes under each of 128 functions, 32 bits each."""
    lowest = np.full(N_HASHES, 0xFFFFFFFF, dtype=np.uint32)
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(high), 512):
        lowest = np.minimum(lowest, ((high[i : i + 512, None] ^ _MASKS) * _FACTORS).min(axis=0))
    return lowest


def _signatures(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``shingles`` (digest of the set), ``leads`` (first value of each order), ``signature`` (a byte a hash)."""
    step = N_HASHES // N_ORDERS

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import xxhash

        for rows in batches:
            out = []
            for doc_id, text in zip(rows.doc_id, rows.text, strict=True):
                shingles = np.unique(shingle_hashes(word_hashes(text), n))
                values = signature(shingles)
                digest = xxhash.xxh3_128_digest(shingles.tobytes())
                out.append((doc_id, len(shingles), digest, values[::step].astype(np.int64), values.astype(np.uint8).tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "shingles", "leads", "signature"])

    schema = "doc_id long, n_shingles long, shingles binary, leads array<long>, signature binary"
    return docs.select("doc_id", "text").mapInPandas(sign, schema)


def _likeness(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Share of equal hashes, less the bytes that are equal by chance."""
    return ((some == others).mean(axis=1) * 256 - 1) / 255


def centres(signatures: np.ndarray, least: float) -> Iterator[tuple[int, float]]:
    """Rows closest to the most frequent values of rows like them, and how many of these there are, weighted by closeness."""
    rest = np.arange(len(signatures))
    while len(rest) >= CROWD:
        counts = np.bincount((signatures[rest] + 256 * np.arange(N_HASHES)).ravel(), minlength=256 * N_HASHES)
        like = _likeness(signatures[rest], counts.reshape(N_HASHES, 256).argmax(axis=1))
        if like.max() < least:
            return
        yield int(rest[like.argmax()]), float(like.max() * (like >= least).sum())
        rest = rest[like < least]


def _neighbours(classes: DataFrame, least: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of classes near each other in some order, or of a class and a centre, and the ``likeness`` of their signatures."""
    step = N_HASHES // N_ORDERS
    rows = classes.select("doc_id", "signature", F.posexplode("leads").alias("order", "lead"))
    key = F.struct("order", "lead")
    crowded = HashFilter(rows.select(key.alias("key")), times=2).test(rows, key, "crowded").where("crowded")
    turned = F.expr(f"concat(substring(signature, `order` * {step} + 1), substring(signature, 1, `order` * {step}))")
    ordered = crowded.select("order", "lead", turned.alias("signature"), "doc_id")
    parts = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(parts, crowded.count() // PARTITION_ROWS))
    ordered = ordered.repartitionByRange(parts, "order", "lead", "signature", "doc_id")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for rows in batches:
            rows = rows if before is None else pd.concat([before, rows], ignore_index=True)
            new = 0 if before is None else len(before)
            before = rows.tail(NEIGHBOURS)
            ids, place = rows.doc_id.to_numpy(), rows["order"].to_numpy() << 32 | rows.lead.to_numpy()
            bytes_ = np.frombuffer(b"".join(rows.signature), dtype=np.uint8).reshape(-1, N_HASHES)
            for back in range(1, NEIGHBOURS + 1):
                at = np.arange(max(new, back), len(rows))
                at = at[place[at] == place[at - back]]
                for i in range(0, len(at), 1 << 16):
                    here = at[i : i + (1 << 16)]
                    like = _likeness(bytes_[here], bytes_[here - back])
                    here, like = here[like >= least], like[like >= least]
                    one, other = ids[here], ids[here - back]
                    yield pd.DataFrame({"a": np.minimum(one, other), "b": np.maximum(one, other), "likeness": like})
            cuts = np.flatnonzero(np.diff(place[new:], prepend=-1, append=-1)) + new
            found = [(a + i, weight) for a, b in zip(cuts, cuts[1:]) if b - a >= CROWD for i, weight in centres(bytes_[a:b], least)]
            if found:
                at, weight = map(list, zip(*found))
                yield rows.iloc[at][["order", "lead", "signature"]].assign(a=ids[at], likeness=weight)

    schema = "a long, b long, likeness double, order int, lead long, signature binary"

    def all_columns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in compare(batches):
            yield rows.reindex(columns=["a", "b", "likeness", "order", "lead", "signature"]).astype({"b": "Int64", "order": "Int32", "lead": "Int64", "signature": object})

    found = stored(ordered.sortWithinPartitions("order", "lead", "signature", "doc_id").mapInPandas(all_columns, schema), "neighbours")
    centre = F.struct("likeness", F.col("a").alias("centre"), F.col("signature").alias("like"))
    best = found.where("b IS NULL").groupBy("order", "lead").agg(F.slice(F.sort_array(F.collect_list(centre), asc=False), 1, N_CENTRES).alias("best"))
    best = stored(best.select("order", "lead", F.col("best.centre").alias("centres"), F.col("best.like").alias("like")), "centres")

    def compare_centres(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            times = rows.centres.map(len).to_numpy()
            other = np.frombuffer(b"".join(b"".join(like) for like in rows.like), dtype=np.uint8).reshape(-1, N_HASHES)
            one = np.frombuffer(b"".join(rows.signature), dtype=np.uint8).reshape(-1, N_HASHES).repeat(times, axis=0)
            pairs = pd.DataFrame({"doc_id": rows.doc_id.to_numpy().repeat(times), "centre": [c for some in rows.centres for c in some]})
            pairs["likeness"] = _likeness(one, other)
            yield pairs[(pairs.likeness >= least) & (pairs.doc_id != pairs.centre)].drop_duplicates()

    central = crowded.select("order", "lead", turned.alias("signature"), "doc_id").join(best, ["order", "lead"])
    central = central.select("doc_id", "signature", "centres", "like").mapInPandas(compare_centres, "doc_id long, centre long, likeness double")
    closest = F.slice(F.sort_array(F.collect_set(F.struct("likeness", "centre")), asc=False), 1, N_CENTRES)
    central = central.groupBy("doc_id").agg(closest.alias("closest")).select("doc_id", F.inline("closest"))
    central = central.select(*_pairs(F.col("doc_id"), F.col("centre")), "likeness")
    pairs = found.where("b IS NOT NULL").select("a", "b", "likeness").unionByName(central)
    return pairs.groupBy("a", "b").agg(F.first("likeness").alias("likeness"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets are at least ``percent`` % alike."""

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            alike = []
            for one, other in zip(rows.set_a, rows.set_b, strict=True):
                one, other = np.frombuffer(one, dtype=np.uint64), np.frombuffer(other, dtype=np.uint64)
                common = len(np.intersect1d(one, other, assume_unique=True))
                alike.append(100 * common >= percent * (len(one) + len(other) - common))
            yield rows.loc[alike, ["a", "b"]]

    full = pairs.select("a", "b").join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return full.mapInPandas(confirm, "a long, b long")


def _pairs(one, other) -> list:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id among the documents it is linked with,
    directly or through others, itself included.
    """
    signed = stored(_signatures(docs, shingle_words), "signatures")
    firsts = signed.where("n_shingles > 0").groupBy("shingles").agg(F.min("doc_id").alias("class_id"))
    firsts = stored(firsts, "classes")
    classes = signed.join(firsts, "shingles").where("doc_id = class_id").dropDuplicates(["doc_id", "shingles"])
    pairs = stored(_neighbours(stored(classes, "class-signatures"), percent / 100 - SLACK), "candidates")

    # The classes in play, each with its best candidate and the hub that two steps uphill lead to.
    ends = pairs.select(F.col("a").alias("node"), F.col("b").alias("other"), "likeness")
    ends = ends.unionByName(pairs.select(F.col("b").alias("node"), F.col("a").alias("other"), "likeness"))
    score = stored(ends.groupBy("node").agg(F.sum("likeness").alias("score"), F.max_by("other", "likeness").alias("best")), "scores")
    rated = ends.join(score.select(F.col("node").alias("other"), "score"), "other")
    uphill = stored(rated.groupBy("node").agg(F.max_by("other", F.struct("score", "other")).alias("up")), "uphill")
    twice = uphill.join(uphill.toDF("up", "up2"), "up").join(uphill.toDF("up2", "up3"), "up2")

    suspects = score.select(F.col("node").alias("key"))
    docs = HashFilter(suspects).test(docs.select("doc_id", "text"), F.col("doc_id"), "wanted").where("wanted")

    def shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sets = [np.unique(shingle_hashes(word_hashes(text), shingle_words)).tobytes() for text in rows.text]
            yield pd.DataFrame({"doc_id": rows.doc_id, "set": sets})

    wanted = docs.join(suspects, F.col("doc_id") == F.col("key"), "left_semi").select("doc_id", "text").dropDuplicates(["doc_id"])
    sets = stored(wanted.mapInPandas(shingle_sets, "doc_id long, set binary"), "shingle-sets")

    node = F.col("node")
    first = score.select(*_pairs(node, F.col("best")))
    for hub in ("up", "up2", "up3"):
        first = first.union(twice.select(*_pairs(node, F.col(hub))))
    first = stored(first.where("a <> b").distinct(), "first-pairs")
    links = stored(_confirmed(first, sets, percent), "links")
    labels = components(links)

    # Between components: every candidate not compared yet, and the hubs of the component that a candidate lies in.
    def labelled(column: str):
        return labels.select(F.col("node").alias(column), F.col("component").alias(f"of_{column}"))

    known = score.join(labels, "node", "left").select("node", "score", F.coalesce("component", "node").alias("of_other"))
    quarter = F.pmod(F.xxhash64("node"), F.lit(N_HUBS))
    hubs = known.groupBy("of_other", quarter).agg(F.max_by("node", F.struct("score", "node")).alias("hub"))
    across = ends.join(labelled("node"), "node", "left").join(labelled("other"), "other", "left")
    across = across.select("node", "other", F.coalesce("of_node", "node").alias("of_node"), F.coalesce("of_other", "other").alias("of_other"))
    across = stored(across.where("of_node <> of_other"), "across")
    further = across.select(*_pairs(node, F.col("other"))).union(across.join(hubs, "of_other").select(*_pairs(node, F.col("hub"))))
    further = further.distinct().join(first, ["a", "b"], "left_anti")
    links = stored(links.union(_confirmed(further, sets, percent)), "links")

    joined = components(links).select(F.col("node").alias("class_id"), "component")
    member = signed.join(firsts, "shingles", "left").join(joined, "class_id", "left")
    return member.select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))
