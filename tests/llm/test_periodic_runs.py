"""Periodic runs against a plain search over all periods; all texts are made up for the test."""

import hashlib
import random

import numpy as np

from numbrew.llm.periodic_runs import periodic_runs, run_summary, without_periodic_runs


def plain_runs(words, least_words, least_periods=3):
    """Every maximal stretch with each period, kept where no smaller period holds."""
    found, n = [], len(words)
    for q in range(1, n // least_periods + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(least_words, least_periods * q):
                part = words[i : i + length]
                if not any(part[p:] == part[:-p] for p in range(1, q)):
                    found.append((i, length, q))
            i = max(j, i + 1)
    return sorted(found)


def test_runs_match_a_plain_search():
    pick = random.Random(3)
    for _ in range(3000):
        words = []
        while len(words) < pick.randrange(1, 120):
            part = [pick.randrange(pick.choice([1, 2, 3, 9])) for _ in range(pick.randrange(1, 12))]
            words += part * pick.choice([1, 1, 2, 3, 4, 7]) + part[: pick.randrange(len(part) + 1)]
        for least in (1, 6, 24):
            assert periodic_runs(np.array(words), least) == plain_runs(words, least), (words, least)


def test_texts_are_cut_down_to_one_period(spark):
    loop = " ".join(["we", "sell", "shoes"] * 9)
    texts = [None, "", " \n\t\v", "one", loop, f"Zoë  said:\n{loop} we sell", "a " * 23, "a " * 24, "b " * 200_000, loop]
    rows = [(None if i == 9 else i, t, None, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, found string")
    found = without_periodic_runs(docs.union(docs)).collect()
    assert len(found) == 2 * len(texts)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.text) for r in found}
    assert got == {
        0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([], "one"), 4: ([(0, 27, 3)], "we sell shoes"),
        5: ([(2, 29, 3)], "Zoë said: we sell shoes"), 6: ([], " ".join("a" * 23)), 7: ([(0, 24, 1)], "a"),
        8: ([(0, 200_000, 1)], "b"), None: ([(0, 27, 3)], "we sell shoes"),
    }
    assert without_periodic_runs(docs.limit(0)).count() == 0


def test_summary_names_the_run_with_the_most_periods(spark):
    text = " ".join(["a", "b"] * 12 + ["c"] + ["d"] * 24 + ["e"] + ["f"] * 24)
    rows = run_summary(without_periodic_runs(spark.createDataFrame([(1, text), (2, "a b")], "doc_id long, text string")))
    one, two = sorted(rows.collect())
    digest = hashlib.sha256(b"0,24,2\n25,24,1\n50,24,1\n").hexdigest()
    assert one == (1, 3, 25, 24, 1, 24_000, digest, hashlib.sha256(b"a b c d e f").hexdigest())
    assert two == (2, 0, None, None, None, None, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"a b").hexdigest())
