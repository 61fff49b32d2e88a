import random
import re

import pytest

from cadence.llm import license_scan as ls
from tests.llm.odd import ODD_TEXTS, no_documents, odd_documents


def plain_scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in ls.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    best = {}
    for label, notice in ls.TEMPLATES:
        own = notice.split()
        share = max((len(set(words[i : i + 2 * len(own)]) & set(own)) / len(set(own)) for i in range(len(words))), default=0)
        if share >= ls.CONTAINED - 1e-9:
            best[label] = max(share, best.get(label, 0))
    base, starts = {label for _, label in places}, [i for i, _ in places]
    joined = lambda labels: ",".join(sorted(labels))
    score = 1.0 if base else max(best.values(), default=0.0)
    return len(words), len(places), min(starts, default=None), max(starts, default=None), joined(base), joined(base | set(best)), pytest.approx(score)


def test_scan_equals_all_windows(spark):
    rng = random.Random(6)
    words = "under the mit license apache version 2 cc by nc nc by CC İ K MIT. This work is licensed 0 gnu general public 3 é released \x00 , -".split(" ")
    texts = ["".join(rng.choice(words) + rng.choice(" -\n  ") for _ in range(rng.randint(0, 60))) for _ in range(400)]
    texts += ["cc by nc cc by nc", "CC-BY-NC"]
    rows = ls.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == {i: plain_scan(t) for i, t in enumerate(texts)}


def test_notices_with_added_words(spark):
    texts = [
        "This program is licensed to you under the terms of the GNU General Public License version 3",
        "This program is licensed " + "to you " * 9 + "under the terms of the GNU General Public License version 3",
    ]
    rows = ls.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.labels, r.score) for r in rows} == {0: ("gpl-3", pytest.approx(11 / 12)), 1: ("", 0.0)}


def test_odd_rows(spark):
    rows = ls.scan_licenses(odd_documents(spark)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == {i: plain_scan(t) for i, t in enumerate(ODD_TEXTS)}
    assert ls.scan_licenses(no_documents(spark)).count() == 0
