"""Token ids against the tokenizers library, and back to the same texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from clickwise.llm import text_encoding


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary(path):
    return text_encoding.load_vocabulary(path)


def made_texts(n):
    """Made-up texts of pieces that meet at the borders of words."""
    rng = random.Random(1)
    pieces = [
        "'s", "'re", "'", "'ll'", "x'd", "a", "B", "é", "ß", "1", "²", "٣", "𝟘", " ", "  ", "\n", "\t", "\x00", "\x1c", "\x85", " ",
        "　", "​", "!", "?", "漢", "字", "😀", "the", " the", "ing", "a" * 40, " " * 30, "<|endoftext|>", "<|endof",
    ]
    return ["".join(rng.choices(pieces, k=rng.randint(0, 15))) for _ in range(n)]


def test_ids_and_round_trip(documents, path, vocabulary, monkeypatch):
    monkeypatch.setattr(text_encoding, "KNOWN_WORDS", 3000)
    texts = dict(enumerate([*made_texts(4000), None, "", "ab" * 40_000, "word " * 50_000]))
    encoded = text_encoding.encode(documents(list(texts.items())), vocabulary)
    rows = {r.doc_id: r for r in text_encoding.decode(encoded, vocabulary).collect()}
    expected = Tokenizer.from_file(path).encode_batch([t or "" for t in texts.values()], add_special_tokens=False)
    assert set(rows) == set(texts)
    for (i, text), tokens in zip(texts.items(), expected):
        assert rows[i].ids == tokens.ids, text
        assert rows[i].text == (text or "")


def test_ids_that_are_no_text(spark, path, vocabulary):
    rng = random.Random(3)
    rows = [(i, [rng.randrange(50_257) for _ in range(6)]) for i in range(300)] + [(300, None), (301, [])]
    decoded = text_encoding.decode(spark.createDataFrame(rows, "n int, ids array<int>"), vocabulary).collect()
    library = Tokenizer.from_file(path)
    assert {r.n: r.text for r in decoded} == {n: None if ids is None else library.decode(ids, skip_special_tokens=False) for n, ids in rows}


def test_no_rows(documents, vocabulary):
    assert text_encoding.encode(documents([]), vocabulary).count() == 0
