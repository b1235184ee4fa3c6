"""A quality classifier of two views that teach each other.

One view is a document's text: hashed words and word shapes.  The other is what
is known about the page: source, language, length and layout.  Each view has a
logistic classifier.  In every round each labels the unlabelled documents it is
surest about, and the other learns from them.  Both are then calibrated on
labelled documents kept apart, and their calibrated odds are added.

The fit uses a bounded random sample; every document is scored, by tasks that
hold only the weights.

Defined results: documents without words, null and empty texts among them, get
score 0 and are not kept.  Null metadata is a value of its own.  Labels that are
null or name no document are ignored; when only one class is labelled, every
document with words gets score 1.  Repeated rows are scored alike, and other
columns pass through ``accepted``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled and unlabelled documents that the classifiers are fitted on, at most.
MAX_LABELLED = 5000
MAX_UNLABELLED = 5000
ROUNDS = 3
#: A pseudo-label needs this likelihood, and each round adds at most this many of a class.
CONFIDENT = 0.95
PER_ROUND = 500
LEAST_SCORE = 0.5

WORD_SLOTS = 512
PAGE_SLOTS = 64
_LETTERS = re.compile(r"[^\W\d_]+")


def _slot(value: object, slots: int) -> int:
    return xxhash.xxh3_64_intdigest(str(value)) % slots


def word_slots(word: str) -> tuple[int, int]:
    """Slots of a word's letters and of its shape, such as ``Aa*``."""
    shape = _LETTERS.sub(lambda m: "A" if m[0].isupper() else "Aa" if m[0][0].isupper() else "a", word)[:8]
    return _slot(word.lower().strip(".,;:!?*#$%&|"), WORD_SLOTS // 2), WORD_SLOTS // 2 + _slot(shape, WORD_SLOTS // 2)


def page_features(text: str, lang: str | None, source: str | None) -> np.ndarray:
    """Source and language by slot, then length and layout."""
    x = np.zeros(PAGE_SLOTS + 8)
    x[_slot(f"source {source}", PAGE_SLOTS)] = x[_slot(f"lang {lang}", PAGE_SLOTS)] = 1
    bytes_ = np.bincount(np.frombuffer(text.encode(), dtype=np.uint8), minlength=128)
    size, lines = max(1, len(text)), text.count("\n") + 1
    upper, digits, marks = bytes_[65:91].sum(), bytes_[48:58].sum(), bytes_[33:48].sum() + bytes_[123:127].sum()
    x[PAGE_SLOTS:] = 1, np.log(size) / 10, np.log(lines) / 5, np.log(size / lines) / 10, 5 * upper / size, 5 * digits / size, 5 * marks / size, bytes_[32] / size
    return x


def _odds(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(x @ weights, -30, 30)


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4) -> np.ndarray:
    """Weights of a logistic model with balanced classes, by Newton steps."""
    weights = np.zeros(x.shape[1], dtype=x.dtype)
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())).astype(x.dtype)
    for _ in range(8):
        likely = 1 / (1 + np.exp(-_odds(x, weights)))
        slope = x.T @ ((likely - y).astype(x.dtype) * share) + ridge * weights
        curve = x.T @ (x * (likely * (1 - likely) * share)[:, None]) + ridge * np.eye(len(weights), dtype=x.dtype)
        weights = weights - np.linalg.solve(curve, slope)
    return weights


def cotrain(views: list[np.ndarray], labels: np.ndarray) -> list[tuple[np.ndarray, float, float]] | None:
    """For each view its weights, and slope and offset that calibrate its odds.

    ``labels``: 1, 0, or -1 for unlabelled rows.  None if a class has no label.
    """
    apart = (labels >= 0) & (np.arange(len(labels)) % 4 == 0)
    if min((labels[apart] == 0).sum(), (labels[apart] == 1).sum(), (labels[~apart] == 0).sum(), (labels[~apart] == 1).sum()) == 0:
        apart = np.zeros(len(labels), dtype=bool)
    if not {0, 1} <= set(labels):
        return None
    known = [np.where(apart, -1, labels) for _ in views]
    for _ in range(ROUNDS):
        for view, other in ((0, 1), (1, 0)):
            weights = _fit(views[view][known[view] >= 0], known[view][known[view] >= 0])
            odds = _odds(views[view], weights)
            free = (known[other] < 0) & (labels < 0)
            for label, sure in ((1, odds), (0, -odds)):
                chosen = np.flatnonzero(free & (sure > np.log(CONFIDENT / (1 - CONFIDENT))))
                known[other][chosen[np.argsort(-sure[chosen], kind="stable")][:PER_ROUND]] = label
    models, held = [], apart if apart.any() else labels >= 0
    for x, seen in zip(views, known, strict=True):
        weights = _fit(x[seen >= 0], seen[seen >= 0])
        odds = _odds(x, weights)[held]
        line = _fit(np.stack([odds / 10, np.ones(len(odds))], axis=1), labels[held])
        models.append((weights, line[0] / 10, line[1]))
    return models


def _sample(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` of the rows at most, by a hash of their id, so that a rerun takes the same."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < int(share * (1 << 20)))


def fit(docs: DataFrame, labels: DataFrame) -> list[tuple[np.ndarray, float, float]] | None:
    """The two calibrated classifiers, from ``labels`` (``doc_id``, ``quality`` 1 or 0) and some unlabelled documents."""
    labelled = _sample(labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"]), MAX_LABELLED)
    free = _sample(docs.select("doc_id").where("doc_id IS NOT NULL"), MAX_UNLABELLED).select("doc_id", F.lit(-1).alias("quality"))
    chosen = labelled.unionByName(free).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    some = docs.select("doc_id", "text", "lang", "source").join(F.broadcast(chosen), "doc_id")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for x in rows.itertuples():
                words = (x.text or "").split()
                if words:
                    slots = np.bincount([s for w in words for s in word_slots(w)], minlength=WORD_SLOTS) / len(words)
                    out.append((x.doc_id, x.quality, slots.astype("f4").tobytes(), page_features(x.text, x.lang, x.source).astype("f4").tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "quality", "words", "page"])

    rows = some.mapInPandas(extract, "doc_id long, quality int, words binary, page binary").toPandas().sort_values("doc_id")
    if rows.empty:
        return None
    views = [np.frombuffer(b"".join(rows[c]), dtype="f4").reshape(len(rows), -1) for c in ("words", "page")]
    return cotrain(views, rows.quality.to_numpy())


def quality_scores(docs: DataFrame, labels: DataFrame):
    """A column: the likelihood that a document of ``docs`` is good, by classifiers fitted on ``labels``."""
    models = fit(docs, labels)

    class Weights(dict):
        """What a word adds to the odds of the text view."""

        def __missing__(self, word: str) -> float:
            if len(self) > 500_000:
                self.clear()
            value = self[word] = float(sum(models[0][0][s] for s in word_slots(word)))
            return value

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known = Weights()
        for texts, langs, sources in batches:
            out = []
            for text, lang, source in zip(texts, langs, sources, strict=True):
                words = (text or "").split()
                if not words or models is None:
                    out.append(float(bool(words)))
                    continue
                odds = sum(map(known.__getitem__, words)) / len(words), page_features(text, lang, source) @ models[1][0]
                total = sum(slope * np.clip(x, -30, 30) + offset for x, (_, slope, offset) in zip(odds, models, strict=True))
                out.append(float(1 / (1 + np.exp(-np.clip(total, -30, 30)))))
            yield pd.Series(out, dtype="float64")

    return score("text", "lang", "source")


def accepted(docs: DataFrame, labels: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``, ``lang``, ``source`` and any others) that the classifiers take for good."""
    return docs.where(quality_scores(docs, labels) >= least_score)
