"""Personal data in texts: pattern matches, and spans found by a trained span model.

Four kinds have patterns with checks (e-mail and IP addresses, payment cards, phone
numbers). A semi-Markov random field, trained on texts where patterns mark the
entities, adds what the patterns miss, above all secrets such as keys and passwords.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import span_model, words

# Documents with digits or @ from which the model learns at most, by a hash of their text.
FIT_DOCUMENTS = 400
# Tokens of one training sequence at most (longer ones are cut, none is dropped).
FIT_TOKENS = 40

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that starts a match is not preceded by a digit: the leftmost match would
# have begun there. Saying so keeps long runs of digits linear.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Marks secrets in training texts: cloud access keys, and values assigned to telling names.
SECRET = re.compile(r"(?<![A-Z0-9])AKIA[A-Z0-9]{16}(?![A-Z0-9])|(?<=password=)[0-9a-f]{8,}|(?<=token = \")[0-9a-f]{8,}")

# Characters before a marked word that are still looked at with it.
NEAR = 24
_BLANK = re.compile(r"\s")
_TOKEN = re.compile(r"[^\s=\"',;:]+")
_ODD_MARK = np.zeros(256, bool)
_ODD_MARK[list(b"0123456789@")] = True


def luhn(digits: str) -> bool:
    """Whether a card number's check digit holds."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses, found from each @ in turn."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all pattern matches that pass their checks, in order."""
    found = [(a, 0, b) for a, b in emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub(r"[ -]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def islands(text: str, marked: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Token positions around the marked words (those with a digit or @). Elsewhere no
    entity can lie, so that the model need not look there."""
    tokens, last = [], 0
    for start, end in marked:
        first = max(last, start - NEAR)
        if first > last:
            if tokens:
                yield tokens
                tokens = []
            blank = _BLANK.search(text, first, start)  # begin at a word
            first = blank.end() if blank else start
        for m in _TOKEN.finditer(text, first, end):
            stop = m.end() - (len(m[0]) - len(m[0].rstrip(".!?#*$%&)")))
            if stop > m.start():
                tokens.append((m.start(), stop))
        last = end
    if tokens:
        yield tokens


def marked_words(texts: pa.Array) -> Iterator[tuple[int, str, list[tuple[int, int]]]]:
    """Texts with words that hold a digit or @: index, text, character spans of the words."""
    for start, end, found in words.scan_texts(texts):
        marks = np.concatenate([[0], np.cumsum(_ODD_MARK[found.data])])
        hit = np.flatnonzero(marks[found.ends] > marks[found.starts])
        characters = np.concatenate([[0], np.cumsum((found.data & 0xC0) != 0x80)])
        owner = np.searchsorted(found.first, hit, "right") - 1
        for k, group in zip(np.unique(owner), np.split(hit, np.flatnonzero(np.diff(owner)) + 1)):
            base = characters[found.bounds[k]]
            spans = np.stack([characters[found.starts[group]], characters[found.ends[group]]], axis=1) - base
            yield start + int(k), found.data[found.bounds[k] : found.bounds[k + 1]].tobytes().decode(), spans.tolist()


def training_sequences(text: str, marked: list[tuple[int, int]]) -> Iterator[tuple[list[str], list]]:
    """Token lists with the entities that patterns mark in them."""
    gold = [(a, b, kind + 1) for a, kind, b in pattern_spans(text)]
    gold += [(m.start(), m.end(), len(span_model.KINDS)) for m in SECRET.finditer(text)]
    for tokens in islands(text, marked):
        for cut in range(0, len(tokens), FIT_TOKENS):
            part = tokens[cut : cut + FIT_TOKENS]
            entities, free = [], 0
            for a, b, label in sorted(gold):
                inside = [i for i, (s, e) in enumerate(part) if s < b and e > a]
                if inside and inside[0] >= free and len(inside) <= span_model.LONGEST:
                    entities.append((inside[0], inside[-1] + 1, label))
                    free = inside[-1] + 1
            yield [text[s:e] for s, e in part], entities


def learn(docs: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> span_model.SpanModel:
    """Train the span model on at most ``fit_documents`` texts that hold a digit or @."""
    text = F.col("text").cast("string")
    sample = docs.select(text.alias("text")).where(F.col("text").rlike("[0-9@]") & (F.length("text") < 5000))
    rows = sample.orderBy(F.xxhash64("text"), "text").limit(fit_documents).toPandas()
    texts = pa.array(rows["text"].tolist(), pa.string())
    return span_model.train([s for _, t, marked in marked_words(texts) for s in training_sequences(t, marked)])


def find_spans(docs: DataFrame, model: span_model.SpanModel) -> DataFrame:
    """doc_id and ``spans`` of every document: an array of (kind, start, end, pattern),
    by start and then kind, in characters, end exclusive; ``pattern`` tells a pattern's
    match from one that the model added. Added spans never overlap a pattern's match.
    Null and empty texts have no spans."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[] for _ in range(batch.num_rows)]
            for k, text, marked in marked_words(batch.column(1)):
                base = pattern_spans(text)
                spans = [(a, kind, b, True) for a, kind, b in base]
                starts = [a for a, _, _ in base]
                furthest = list(accumulate((b for _, _, b in base), max))
                for tokens in islands(text, marked):
                    parts = span_model.sequence([text[s:e] for s, e in tokens])
                    for i, end, label in span_model.decode(model, parts):
                        a, b = tokens[i][0], tokens[end - 1][1]
                        earlier = bisect_left(starts, b)
                        if not earlier or furthest[earlier - 1] <= a:
                            spans.append((a, label - 1, b, False))
                found[k] = [{"kind": span_model.KINDS[kind], "start": a, "end": b, "pattern": p} for a, kind, b, p in sorted(spans)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    schema = "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint,pattern:boolean>>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, schema)


def documents_with_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Pattern counts, a digest of the pattern matches, and all spans of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = find_spans(docs, learn(docs))
    base = F.filter("spans", lambda s: s["pattern"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, span_model.KINDS[:4]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
