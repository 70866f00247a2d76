"""A semi-Markov conditional random field over short token sequences.

A sequence is cut into segments: single tokens outside any entity, and entities of up
to LONGEST tokens with a type. The score of a cutting is the sum of its segments'
scores, each from features of the whole segment, and of the moves between types. All
cuttings are summed (for training) or compared (for decoding) by dynamic programming,
so boundaries and types are chosen together in time linear in the tokens.
"""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

import numpy as np

KINDS = ("email", "ip", "card", "phone", "secret")
LONGEST = 4
BUCKETS = 4096
EPOCHS = 8
STEP = 0.5
DECAY = 1e-4


class SpanModel(NamedTuple):
    weights: np.ndarray  # feature bucket x label; label 0 is "outside"
    moves: np.ndarray  # label x next label


class Sequence(NamedTuple):
    features: list[list[np.ndarray]]  # [start][tokens - 1]: feature buckets
    allowed: np.ndarray  # start x tokens: may the segment be an entity?


def segment_features(text: str, before: str, tokens: int) -> np.ndarray:
    """Buckets of a segment's features: its make-up, its shape and what precedes it."""
    digits = sum(c.isdigit() for c in text)
    letters = sum(c.isalpha() for c in text)
    shape = re.sub(r"[a-z]+", "a", re.sub(r"[A-Z]+", "A", re.sub(r"[0-9]+", "9", text[:80])))
    hexes = not text.strip("0123456789abcdef")
    names = [
        "any", f"tokens {tokens}", f"digits {min(digits, 20)}", f"letters {min(letters, 40) // 4}",
        f"length {min(len(text), 80) // 4}", f"mixed {digits > 0} {letters > 0} {text.isupper()} {hexes and len(text) > 11}",
        f"marks {'@' in text} {text.count('.')} {'(' in text} {text[:1] == '+'}",
        f"shape {shape if len(shape) < 16 else 'long'}", f"edges {text[:1].isalnum()} {text[-1:].isalnum()}",
        f"before {before[-12:].lower()}",
    ]
    return np.array([zlib.crc32(n.encode()) % BUCKETS for n in names])


def sequence(tokens: list[str]) -> Sequence:
    """Segments of a token list. An entity starts and ends in tokens with a digit or @,
    or in between such."""
    n, marked = len(tokens), [any(c.isdigit() or c == "@" for c in t) for t in tokens]
    allowed, features = np.zeros((n, LONGEST), bool), []
    for i in range(n):
        features.append([])
        for length in range(1, min(LONGEST, n - i) + 1):
            allowed[i, length - 1] = marked[i] and marked[i + length - 1]
            if length == 1 or allowed[i, length - 1]:
                features[i].append(segment_features(" ".join(tokens[i : i + length]), tokens[i - 1] if i else "", length))
            else:
                features[i].append(np.zeros(0, int))
    return Sequence(features, allowed)


def _scores(model: SpanModel, seq: Sequence) -> np.ndarray:
    """start x tokens x label; minus infinity where a segment is not allowed."""
    scores = np.full((len(seq.features), LONGEST, len(KINDS) + 1), -np.inf)
    for i, ends in enumerate(seq.features):
        for k, buckets in enumerate(ends):
            if k == 0 or seq.allowed[i, k]:
                total = model.weights[buckets].sum(axis=0)
                scores[i, k, 1 if k else 0 :] = total[1 if k else 0 :]
                if not seq.allowed[i, k]:
                    scores[i, k, 1:] = -np.inf
    return scores


def _sum(x: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp.reduce(x, axis=axis)


def decode(model: SpanModel, seq: Sequence) -> list[tuple[int, int, int]]:
    """Entities of the best cutting: first token, end token, label."""
    scores, n = _scores(model, seq), len(seq.features)
    best = np.full((n + 1, len(KINDS) + 1), -np.inf)
    best[0, 0] = 0
    back = {}
    for j in range(1, n + 1):
        for k in range(min(LONGEST, j)):
            i = j - k - 1
            via = best[i][:, None] + model.moves
            total = via.max(axis=0) + scores[i, k]
            for label in np.flatnonzero(total > best[j]):
                best[j, label] = total[label]
                back[j, label] = (i, int(via[:, label].argmax()))
    found, at = [], (n, int(best[n].argmax()))
    while at[0]:
        i, label = back[at]
        if at[1]:
            found.append((i, at[0], at[1]))
        at = (i, label)
    return found[::-1]


def _gradient(model: SpanModel, seq: Sequence, gold: list[tuple[int, int, int]]):
    """Observed minus expected segments and moves."""
    scores, n, labels = _scores(model, seq), len(seq.features), len(KINDS) + 1
    ahead, into = np.full((n + 1, labels), -np.inf), np.full((n + 1, labels), -np.inf)
    ahead[0, 0] = 0
    for j in range(n + 1):
        if j:
            ahead[j] = _sum(np.stack([into[j - k - 1] + scores[j - k - 1, k] for k in range(min(LONGEST, j))]), 0)
        into[j] = _sum(ahead[j][:, None] + model.moves, 0)
    after, start = np.zeros((n + 1, labels)), np.full((n + 1, labels), -np.inf)
    for i in range(n - 1, -1, -1):
        start[i] = _sum(np.stack([scores[i, k] + after[i + k + 1] for k in range(min(LONGEST, n - i))]), 0)
        after[i] = _sum(model.moves + start[i], 1)
    total = after[0, 0]
    observed, moves, last, at = {}, np.zeros((labels, labels)), 0, 0
    whole = {i: (end, label) for i, end, label in gold}
    while at < n:
        end, label = whole.get(at, (at + 1, 0))
        observed[at, end - at - 1] = label
        moves[last, label] += 1
        last, at = label, end
    for i in range(n):
        moves -= np.exp(ahead[i][:, None] + model.moves + start[i] - total)
        for k, buckets in enumerate(seq.features[i]):
            if len(buckets):
                change = -np.exp(into[i] + scores[i, k] + after[i + k + 1] - total)
                if (i, k) in observed:
                    change[observed[i, k]] += 1
                yield buckets, change
    yield None, moves


def train(examples: list[tuple[list[str], list[tuple[int, int, int]]]], seed: int = 1) -> SpanModel:
    """Fit by stochastic gradient steps on the log-likelihood of the given cuttings."""
    labels = len(KINDS) + 1
    model = SpanModel(np.zeros((BUCKETS, labels)), np.zeros((labels, labels)))
    squares, move_squares = np.full_like(model.weights, 1e-2), np.full_like(model.moves, 1e-2)
    ready = [(sequence(tokens), gold) for tokens, gold in examples]
    rng = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for k in rng.permutation(len(ready)):
            for buckets, change in list(_gradient(model, *ready[k])):
                if buckets is None:
                    np.add(move_squares, change**2, out=move_squares)
                    np.add(model.moves, STEP * change / np.sqrt(move_squares), out=model.moves)
                else:
                    change = change - DECAY * model.weights[buckets]
                    squares[buckets] += change**2
                    model.weights[buckets] += STEP * change / np.sqrt(squares[buckets])
    return model
