"""The source audit against a plain version of its rule; all texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from numbrew.llm import source_audit as audit
from numbrew.llm.transducer import build, ordinals


def test_transducer_gives_each_term_its_place():
    pick = random.Random(1)
    for size in (0, 1, 2, 50, 3000):
        terms = sorted({bytes(pick.choice(b"abc\xc3\xff") for _ in range(pick.randrange(1, 9))) for _ in range(size)})
        arcs = build(terms)
        assert ordinals(arcs, terms).tolist() == list(range(len(terms)))
        others = [t for t in (b"", b"a", b"abcabcabcabc" * 50, *(t + b"a" for t in terms), *(t[:-1] for t in terms)) if t not in terms]
        assert set(ordinals(arcs, others).tolist()) <= {-1}


def test_transducer_shares_endings():
    # one state each for the start, "walk" or "talk" so far, and what may follow: no fewer can tell these terms
    arcs = build(sorted(a + b for a in (b"walk", b"talk") for b in (b"", b"ed", b"er", b"ing", b"s")))
    assert len(np.unique(arcs["key"] >> 8)) == 9


def test_each_term_is_looked_up_once_for_all_sources(monkeypatch):
    looked_up = []
    monkeypatch.setattr(audit, "ordinals", lambda arcs, terms: looked_up.extend(terms) or ordinals(arcs, terms))
    known = SimpleNamespace(value={"en": [(0, build([b"a", b"b"]).tobytes())]})
    batches = [pa.RecordBatch.from_pydict({"lang": ["en"] * 3, "source": list(s), "text": [" B a", "a-c", ""]}) for s in ("123", "134")]
    counts = pa.Table.from_batches(audit._recount(known)(iter(batches))).to_pylist()
    assert sorted(looked_up) == [b"a", b"b", b"c"]
    assert sorted((r["source"], r["term"], r["count"]) for r in counts) == [("1", "a", 2), ("1", "b", 2), ("2", "a", 1), ("3", "a", 1)]
    nothing = pa.RecordBatch.from_pydict({"lang": ["en"], "source": ["1"], "text": [""]})
    assert sum(len(b) for b in audit._recount(known)(iter([nothing, nothing[:0]]))) == 0


def plain(rows, least_docs):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m.group().lower(), w) for w in words]
        docs[lang].update(set(words))
        counts[lang, source].update(words)
        groups.add((lang, source))
    out = set()
    for lang in docs.keys() | {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        sources = sorted(s for other, s in groups if other == lang)

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        each = {s: shares(counts[lang, s]) for s in sources}

        def differ(p, q):
            return (p - q) ** 2 // (p + q)

        for s in sources:
            pairs = [(-sum(differ(each[s][t], each[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            top = [(-differ(each[s][t], whole[t]), t.encode()) for t in kept if counts[lang, s][t] and each[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(top)[:10])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def made_up_rows():
    pick = random.Random(7)
    words = ["Éa", "éa", "ÉA", "漢字", "\U0001F600x", "￮z", *(a + b for a in "ABcdeFgh" for b in "iou")]
    rows = [(i, None, "en", "s1") for i in range(2)] + [(2, "", None, None), (3, "1 2 3", "de", "s1"), (4, "zz", "de", "s2")]
    for i in range(5, 400):
        text = "-".join(pick.choice(words[: pick.randrange(3, len(words))]) for _ in range(pick.randrange(30)))
        rows.append((i // 2, text, pick.choice(["en", "en", "fr", None]), pick.choice(["s1", "s1", "s2", "S3", "ß", None])))
    return rows + [(9, "long " * 50_000 + "x" * 100_000, "en", "s1")]


def test_divergence_matches_a_plain_version(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.selectExpr("*", "'x' AS term", "1 AS count", "2 AS V").repartition(5)
    got = [tuple(r) for r in audit.source_divergence(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, 10)
    assert audit.source_divergence(docs.limit(0)).count() == 0


def test_counts_do_not_depend_on_slices_and_passes(spark):
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string, lang string, source string")
    kept = audit.kept_terms(docs)
    whole = audit.term_counts(docs, audit.stored(audit.transducers(kept), "one"))
    slices = audit.stored(audit.transducers(kept, slice_terms=3), "many")
    assert slices.count() > 10
    cut = audit.term_counts(docs, slices, pass_bytes=300)
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, whole.collect()))
