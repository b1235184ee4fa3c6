"""Personal data in texts: fixed patterns, and more spans by weak supervision.

Four kinds have fixed rules and are always reported: e-mail addresses, IP
addresses, payment cards with a valid check digit, and international phone
numbers.  Other long numbers and key-like strings are candidates.  Labelers
that know a pattern, a list of words or prefixes, or the context vote for or
against each candidate or abstain.  Expectation-maximisation over all votes in
the corpus estimates how reliable each labeler is and how likely each candidate
is personal data; a logistic classifier of span features learns from these
likelihoods and decides about every candidate.

Votes and features take few values, so Spark counts their combinations over the
whole corpus and the fit works on the counts, whatever the corpus size.

Defined results: a null text counts as empty and has no spans.  Without
candidates the classifier reports none beyond the fixed kinds.  Repeated rows
are searched each on its own, and other columns pass through ``redacted``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Kinds with fixed rules, in the order used for spans that start together; then the learnt ones.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "number", "secret")

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, so looking behind only saves time.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_KEY = re.compile(r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{20,}")

#: Words that announce an account or a key, and words that announce a harmless number.
PERSONAL_WORDS = re.compile(r"(?i)\b(card|account|iban|passport|ssn|key|token|secret|password|login)\b")
HARMLESS_WORDS = re.compile(r"(?i)\b(isbn|page|version|order|total|sum|commit|revision|figure|table)\b")
#: First digits of payment cards and of common key formats.
CARD_PREFIXES = ("34", "37", "4", "5", "6")
KEY_PREFIXES = ("AKIA", "ghp_", "sk-", "xox", "eyJ")


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [x * 2 - 9 * (x > 4) for x in values[1::2]]) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    floor, at = 0, text.find("@")
    while at >= 0:
        before = text[floor:at]
        start = at - (len(before) - len(before.rstrip(_LOCAL)))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        floor = found.end() if found else at + 1
        at = text.find("@", floor)


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of the kinds with fixed rules, in code points; ends are exclusive."""
    spans = [(a, b, "email") for a, b in _emails(text)]
    if _DIGIT.search(text):
        spans += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                spans.append((*m.span(), "card"))
        spans += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(spans, key=lambda x: (x[0], KINDS.index(x[2])))


def _other_candidates(text: str, base: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, str]]:
    """Long numbers and key-like strings that touch no span of ``base``."""
    if not _DIGIT.search(text):
        return
    found = [(*m.span(), "secret") for m in _KEY.finditer(text) if not m[0].isdigit()]
    found += [(*m.span(), "number") for m in _CARD.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 34]
    end, i = 0, 0
    for span in sorted(found):
        while i < len(base) and base[i][1] <= span[0]:
            i += 1
        if span[0] >= end and not (i < len(base) and base[i][0] < span[1]):
            end = span[1]
            yield span


def votes(text: str, start: int, end: int, kind: str) -> tuple[int, ...]:
    """Each labeler's vote on a span: 1 for personal, -1 against, 0 to abstain."""
    span, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 2]
    digits = len(_DIGIT.findall(span))
    pattern = 1 if kind != "number" or 13 <= digits <= 19 and span.isdigit() else -1
    prefixes = CARD_PREFIXES if kind == "number" else KEY_PREFIXES
    gazetteer = 1 if span.startswith(prefixes) or kind in BASE_KINDS else 0
    announced = 1 if PERSONAL_WORDS.search(before) else -1 if HARMLESS_WORDS.search(before) else 0
    quoted = 1 if before.endswith(('"', "'", "=", ":")) else 0
    embedded = -1 if before[-1:].isalnum() or before[-1:] in tuple("/._") or after[:1] in tuple("/_%") else 0
    spread = 1 if len(set(span)) >= 6 else -1
    return pattern, gazetteer, announced, quoted, embedded, spread


def features(text: str, start: int, end: int, kind: str) -> tuple[int, ...]:
    """Features of a span that the final classifier sees, each a small number."""
    span = text[start:end]
    return (
        KINDS.index(kind), min(5, (end - start) // 8), int(span.isdigit()), min(3, len(set(span)) // 5),
        int(text[start - 1 : start] in tuple("\"'=:")), int(" " in span), int(span.islower() or span.isupper()),
    )


def estimated_likelihoods(patterns: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Likelihood that the candidates with each pattern of votes are personal data.

    Expectation-maximisation with one table of vote probabilities for each
    labeler and class, starting from the majority of votes.
    """
    sure = 1 / (1 + np.exp(-patterns.sum(axis=1).astype(float)))
    for _ in range(steps):
        odds = np.zeros(len(patterns))
        for k, weight in ((1, sure * counts), (-1, (1 - sure) * counts)):
            odds += k * np.log(weight.sum() + 1)
            for column in patterns.T:
                seen = np.array([weight[column == v].sum() + (4 if v == k else 1) for v in (-1, 0, 1)])
                odds += k * np.log(seen / seen.sum())[column + 1]
        sure = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return sure


def _one_hot(rows: np.ndarray) -> np.ndarray:
    return np.concatenate([(rows[:, :, None] == np.arange(6)).reshape(len(rows), -1), np.ones((len(rows), 1))], axis=1)


def fit_classifier(docs: DataFrame) -> np.ndarray:
    """Weights of the span classifier, learnt from the votes on every candidate in ``docs``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            seen: Counter = Counter()
            for text in rows.text.fillna(""):
                base = base_spans(text)
                for span in [*base, *_other_candidates(text, base)]:
                    seen[votes(text, *span), features(text, *span)] += 1
            yield pd.DataFrame([(list(v), list(f), n) for (v, f), n in seen.items()], columns=["votes", "features", "n"])

    counted = docs.select("text").mapInPandas(count, "votes array<int>, features array<int>, n long")
    counted = counted.groupBy("votes", "features").agg(F.sum("n").alias("n")).collect()  # few combinations exist
    if not counted:
        return np.zeros(7 * 6 + 1)
    n = np.array([r.n for r in counted], dtype=float)
    target = estimated_likelihoods(np.array([r.votes for r in counted]), n)
    x, weights = _one_hot(np.array([r.features for r in counted])), np.zeros(7 * 6 + 1)
    share = n / n.sum()
    for _ in range(2000):
        error = 1 / (1 + np.exp(-x @ weights)) - target
        weights -= 2 * (x.T @ (error * share) + 1e-5 * weights)
    return weights


def all_spans(text: str, weights: np.ndarray) -> tuple[list, list]:
    """Spans of the fixed kinds, and all spans with those the classifier accepts."""
    base = base_spans(text)
    others = list(_other_candidates(text, base))
    if others:
        accepted = _one_hot(np.array([features(text, *s) for s in others])) @ weights > 0
        others = [s for s, yes in zip(others, accepted, strict=True) if yes]
    return base, sorted([*base, *others], key=lambda x: (x[0], KINDS.index(x[2])))


_SPANS = "array<struct<start:int,end:int,kind:string>>"


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, and its ``base`` spans and all ``spans``, each with start, end and kind, for every row of ``docs``."""
    weights = fit_classifier(docs)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [all_spans(text, weights) for text in rows.text.fillna("")]
            as_rows = [[[{"start": a, "end": b, "kind": k} for a, b, k in spans] for spans in pair] for pair in found]
            yield pd.DataFrame({"doc_id": rows.doc_id, "base": [x[0] for x in as_rows], "spans": [x[1] for x in as_rows]})

    return docs.select("doc_id", "text").mapInPandas(find, f"doc_id long, base {_SPANS}, spans {_SPANS}")


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as in ``[email]``; a null text stays null."""
    weights = fit_classifier(docs)

    @F.pandas_udf(T.StringType())
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            if text is not None:
                parts, end = [], 0
                for a, b, kind in all_spans(text, weights)[1]:
                    if a >= end:
                        parts += [text[end:a], f"[{kind}]"]
                    end = max(end, b)
                text = "".join([*parts, text[end:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", clean("text"))
