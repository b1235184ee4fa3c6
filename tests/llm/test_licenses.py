"""Licence scans against a plain search for the names; all texts are made up for the test."""

import random
import re

from numbrew.llm.licenses import NAMES, NOTICES, license_scan, name_summary


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    places = [
        (i, label) for label, name in NAMES.items() for i in range(len(words)) if words[i : i + len(name.split())] == name.split()
    ]
    starts = [i for i, _ in places]
    labels = ",".join(sorted({label for _, label in places}))
    return len(words), len(places), min(starts, default=None), max(starts, default=None), labels


def test_names_match_a_plain_search(spark):
    pick = random.Random(2)
    parts = [*" ".join(NAMES.values()).split(), "MIT License", "GNU  General-Public\nLicense", "CC", "BY", "émit", "licenseK", "2", "x_y", "\x00"]
    texts = [None, "", " .\n", "mit license " * 30_000, "a mit", "license"]
    texts += [pick.choice(" .-").join(pick.choice(parts) for _ in range(pick.randrange(40))) for _ in range(400)]
    rows = [(i, text, "x", "y") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, index string")
    got = {r.doc_id: tuple(r)[1:6] for r in name_summary(license_scan(docs.repartition(3))).collect()}
    assert got == {i: plain(text) for i, text in enumerate(texts)}
    assert len(license_scan(docs.union(docs)).collect()) == 2 * len(texts)
    assert license_scan(docs.limit(0)).count() == 0


def test_every_notice_is_found_and_labelled(spark):
    filler = " ".join(f"w{i}" for i in range(50))
    rows = [(i, f"{filler} {n.wording.capitalize()}. {filler}") for i, n in enumerate(NOTICES)] + [(99, filler)]
    found = {r.doc_id: r for r in license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, notice in enumerate(NOTICES):
        assert notice.label in found[i].labels and found[i].score == 1
        assert (50 + notice.wording.split().index(notice.phrase.split()[0])) <= max(m.at for m in found[i].matches)
    assert (found[99].labels, found[99].score, found[99].matches) == ([], 0, [])


def test_a_notice_needs_its_key_phrase_and_its_surroundings(spark):
    rows = [
        (1, "permission is hereby granted free of charge to any person obtaining a copy of this cake and its recipe"),
        (2, "we may be used to endorse or promote products"),
        (3, "You may, in no event will the authors be held liable for any damages arising from the use of this tool"),
    ]
    found = {r.doc_id: r.labels for r in license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: [], 2: [], 3: ["zlib"]}
