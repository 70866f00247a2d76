"""Personal data: patterns against plain regular expressions, and learned spans."""

import random
import re

from clickwise.llm import personal_data, span_model


def plain_patterns(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and personal_data.luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_patterns_match_plain_expressions():
    rng = random.Random(9)
    # Made-up strings that hit the patterns' borders.
    for _ in range(3000):
        text = "".join(rng.choices(["a", "@", ".", "-", "_", "+", " ", "1", "25", "4111 1111 1111 1111", "(", "é", "a@b.c", "1.2.3.4", "+1 555 0199 00"], k=rng.randint(1, 14)))
        assert personal_data.pattern_spans(text) == plain_patterns(text), text


def test_luhn():
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")


def made_documents(rng, n):
    """Made-up texts with made-up keys, passwords and addresses."""
    hexes = lambda k: "".join(rng.choices("0123456789abcdef", k=k))
    rows = []
    for i in range(n):
        words = rng.choices(["the", "of", "über", "page", "12", "2031", "chapter"], k=30)
        words[7] = rng.choice([f"password={hexes(18)}", f'token = "{hexes(40)}"', f"u{i}@example.com", f"10.0.{i % 250}.7"])
        rows.append((i, " ".join(words)))
    return rows


def test_model_finds_secrets_in_unseen_texts(documents):
    rng = random.Random(3)
    model = personal_data.learn(documents(made_documents(rng, 150)))
    unseen = dict(made_documents(rng, 120)) | {500: None, 501: "", 502: "1" * 50_000, 503: "a1 " * 3000}
    got = {r.doc_id: r.spans for r in personal_data.find_spans(documents(list(unseen.items())), model).collect()}
    assert set(got) == set(unseen)
    right = wrong = 0
    for doc, text in unseen.items():
        secrets = {(m.start(), m.end()) for m in personal_data.SECRET.finditer(text or "")}
        added = {(s.start, s.end) for s in got[doc] if not s.pattern}
        right, wrong = right + len(secrets & added), wrong + len(secrets ^ added)
        assert [(s.start, span_model.KINDS.index(s.kind), s.end) for s in got[doc] if s.pattern] == plain_patterns(text or "")
    assert right > 50 and wrong <= 3


def test_gradient_vanishes_for_certain_models():
    parts = span_model.sequence(["ring", "555", "0199", "now"])
    model = span_model.train([(["ring", "555", "0199", "now"], [(1, 3, 4)])] * 40)
    assert span_model.decode(model, parts) == [(1, 3, 4)]
    assert max(abs(change).max() for _, change in span_model._gradient(model, parts, [(1, 3, 4)])) < 0.1


def test_no_rows(documents):
    assert personal_data.find_spans(documents([]), personal_data.learn(documents([]))).count() == 0
