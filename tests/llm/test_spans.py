"""Scanners for secrets and personal data.  All credentials, addresses and numbers here are made up for the tests."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm import pii, secret_scan
from tests.llm.odd import ODD_TEXTS, no_documents, odd_documents

CARD = "4111 1111 1111 1111"


def plain_pii(text):
    """The patterns as they are defined, without any shortcut."""
    only_digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(only_digits(m)) <= 19 and pii.passes_luhn(only_digits(m))]
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(only_digits(m)) <= 15]
    return sorted(found)


def plain_secrets(text):
    assign = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", *m.span()) for m in re.finditer(assign, text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


@pytest.mark.parametrize(
    "fast, plain, pieces, longest",
    [
        (pii.pattern_spans, plain_pii, list("0123456789..@@ab- +()%_é\n"), 60),
        (secret_scan.pattern_spans, plain_secrets, ["token", "Secret", "api_key", ":", "=", '"', " ", "a1b2c3", "AKIA", "ZZZ9", "0", "f", "ſecret"], 25),
    ],
)
def test_patterns_equal_their_definition(fast, plain, pieces, longest):
    rng = random.Random(3)
    for _ in range(10_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, longest)))
        assert sorted(fast(text)) == plain(text), text


@pytest.mark.parametrize("number, right", [("4111111111111111", True), ("4111111111111112", False), ("79927398713", True), ("0", True)])
def test_luhn(number, right):
    assert pii.passes_luhn(number) is right


def test_repeated_number_gets_the_label_of_its_full_form():
    full = "call +1 (555) 010-4477 today"
    field = pii.SkipChainField.fit(pii.Graph.of([full] * 40 + ["room 12 of 30"] * 40, [pii.pattern_spans(full)] * 40 + [[]] * 40))
    text = full + " or 010-4477 again, in room 12"
    by_pattern, more = field.find([text])[0]
    assert [text[a:b] for _, a, b in by_pattern] == ["+1 (555) 010-4477"]
    assert [(kind, text[a:b]) for kind, a, b in more] == [("phone", "010-4477")]


def test_every_repeat_hears_of_the_full_form():
    k = len(pii.LABELS)
    field = pii.SkipChainField(np.zeros((pii.FEATURES, k)), np.zeros((k, k)), -10.0 * (1 - np.eye(k)))
    assert len(field.find(["15550104477 or " * 40 + "+1 (555) 010-4477 or +15550104477" + " or 15550104477" * 39])[0][1]) == 79


def test_constants_are_followed_to_sensitive_names():
    text = 'KEY = "q8Zr1Lx0Pw7T"\ncolour = "q8Zr1Lx0Pw7X"\ndb_passphrase = KEY\n{"clientCredential": "zz91-ABCq-88"}\nauth_key: changeme'
    assert {text[a:b] for _, a, b in secret_scan.assigned_secrets(text)} == {"q8Zr1Lx0Pw7T", "zz91-ABCq-88"}


@pytest.mark.parametrize(
    "declared",
    [
        "db_password: str =", "const apiKey: string =", "private authToken?: string | undefined =", "val dbPassword: String? =", "let apiSecret:String=",
        "const API_KEY: &'static str =", "api_key: Optional[Dict[str, str]] =", "auth_token: typing.Final[str] =", "let secret: std::string::String =",
        "db_password =", "db_password:",
    ],
)
def test_annotated_assignments(declared):
    text = f'{declared} "zz91-ABCq-88"\n'
    assert [text[a:b] for _, a, b in secret_scan.assigned_secrets(text)] == ["zz91-ABCq-88"]


@pytest.mark.parametrize("text, secret", [
    ("auth_key: q8Zr1Lx0Pw7T = x", "q8Zr1Lx0Pw7T"), ("auth_key: abcdefgh=ijkl", "abcdefgh=ijkl"), ("auth_key: q8ZrLxPwTa==", "q8ZrLxPwTa=="),
    ('{a: b, auth_key = "zz91-ABCq-88"}', "zz91-ABCq-88"), ('a: b[c, auth_key: "zz91-ABCq-88"] = 1', "zz91-ABCq-88"),
])
def test_values_are_not_taken_for_types(text, secret):
    assert [text[a:b] for _, a, b in secret_scan.assigned_secrets(text)] == [secret]


def test_redaction(spark):
    text = f"pay {CARD} or write to ann@example.org."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "clean")], "doc_id long, text string")
    out = docs.select(pii.redact(F.col("text"), pii.find_pii(pii.fit_pii(docs), F.col("text")).all)).collect()
    assert [r[0] for r in out] == ["pay [card] or write to [email].", None, "clean"]


def test_redaction_leaves_no_character_of_any_span(spark):
    rng, text, rows = random.Random(5), "abcdefghijklmnopqrstuvwxyz", []
    for _ in range(200):
        spans = sorted((start, rng.choice(pii.KINDS), start + rng.randint(1, 9)) for start in rng.choices(range(20), k=rng.randint(1, 5)))
        rows.append((text, [(kind, start, end) for start, kind, end in spans]))
    found = spark.createDataFrame(rows, f"text string, spans {pii.SPANS}")
    for row in found.select("spans", pii.redact(F.col("text"), F.col("spans")).alias("out")).collect():
        gone = {i for s in row.spans for i in range(s.start, s.end)}
        kept = re.sub(r"\[[a-z]+\]", "", row.out)
        assert kept == "".join(c for i, c in enumerate(text) if i not in gone)


def test_messages_give_the_probabilities_of_all_labellings():
    """On a chain of tokens, passing messages is exact: compare with every labelling, one by one."""
    rng, k = np.random.default_rng(6), len(pii.LABELS)
    field = pii.SkipChainField(rng.normal(size=(pii.FEATURES, k)), rng.normal(size=(k, k)), rng.normal(size=(k, k)))
    graph = pii.Graph.of(["12 555x 77-1 9@"], [[]])
    assert len(graph.places) == 4 and len(graph.neighbours) == 3 and not len(graph.repeats)
    own, expected = graph.features @ field.weights, np.zeros((4, k))
    for labels in itertools.product(range(k), repeat=4):
        weight = np.exp(sum(own[i, label] for i, label in enumerate(labels)) + sum(field.neighbour[a, b] for a, b in zip(labels, labels[1:])))
        expected[range(4), labels] += weight
    assert np.allclose(field.probabilities(graph), expected / expected.sum(axis=1, keepdims=True), atol=0.01)


def test_odd_rows(spark):
    for docs, n in ((odd_documents(spark), len(ODD_TEXTS)), (no_documents(spark), 0)):
        personal = pii.find_pii(pii.fit_pii(docs), F.col("text"))
        rows = docs.select("text", personal.alias("p"), secret_scan.find_secrets(F.col("text")).alias("s")).collect()
        assert len(rows) == n
        for row in rows:
            assert sorted(map(tuple, row.p.by_pattern)) == plain_pii(row.text or "")
            assert set(plain_secrets(row.text or "")) <= set(map(tuple, row.s))
