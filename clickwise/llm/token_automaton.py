"""Byte-pair merges as a deterministic automaton whose arcs are tokens.

The automaton accepts exactly the token sequences that the merges produce. At first it
has one state for each byte, and every byte may follow. Each merge of ``u`` and ``v`` into
``w`` then adds a gadget, in order of the merges:

* state ``u`` loses its arc ``v``, since that pair is now always merged;
* every state that has an arc ``u`` gets an arc ``w`` beside it;
* arc ``w`` leads to a copy of the state that arc ``v`` leads to.

A state is named by the arc that leads to it. Its arcs are not spelled out, which would
take a table of tokens times tokens: an arc is looked up through the gadgets that made
it, from the latest to the first (:meth:`TokenAutomaton.has_arc`). Texts are encoded by
following the longest arc that spells the next bytes and turning back where it leads
nowhere; many words take their steps together.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

NEVER = np.iinfo(np.int64).max


class TokenAutomaton:
    """Built from ``labels`` (the bytes of each token) and ``merges`` (pairs of tokens in
    order of priority, each with the token it makes). Every byte needs a token."""

    def __init__(self, labels: Sequence[bytes], merges: Sequence[tuple[int, int, int]]) -> None:
        count = len(labels)
        self.sizes = np.array([len(x) for x in labels], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.letters = np.frombuffer(b"".join(labels), np.uint8)
        self.born, self.beside, self.copied = np.zeros(count, np.int64), np.zeros(count, np.int64), np.zeros(count, np.int64)
        pairs = np.zeros(len(merges), np.int64)
        for step, (u, v, w) in enumerate(merges, 1):
            if self.born[w] or labels[u] + labels[v] != labels[w]:
                raise ValueError(f"token {w} must come from one merge of its two parts")
            self.born[w], self.beside[w], self.copied[w] = step, u, v
            pairs[step - 1] = u * count + v
        order = np.argsort(pairs)
        self._lost, self._lost_at = np.append(pairs[order], NEVER), np.append(order + 1, 0)
        self._spell(labels, [t for t in range(count) if self.born[t] or len(labels[t]) == 1])

    def _spell(self, labels: Sequence[bytes], tokens: list[int]) -> None:
        """A table of steps from byte to byte, and each token's longest shorter beginning."""
        steps: dict[int, int] = {}
        ending = [-1]
        self.shorter = np.full(len(labels), -1, np.int64)
        for token in sorted(tokens, key=lambda t: len(labels[t])):
            node = 0
            for letter in labels[token]:
                if ending[node] >= 0:
                    self.shorter[token] = ending[node]
                key = node << 8 | letter
                if key not in steps:
                    steps[key] = len(ending)
                    ending.append(-1)
                node = steps[key]
            ending[node] = token
        self._ending = np.array(ending, np.int64)
        keys = np.array(sorted(steps), np.int64)
        self._steps, self._next = np.append(keys, NEVER), np.array([steps[k] for k in keys.tolist()] + [0], np.int64)
        self._first = np.array([steps.get(letter, 0) for letter in range(256)], np.int64)
        if not self._first.all():
            raise ValueError("every byte needs a token")

    def has_arc(self, states: np.ndarray, arcs: np.ndarray) -> np.ndarray:
        """Whether each state has the given arc after all gadgets."""
        held = np.ones(len(states), bool)
        left, until = np.arange(len(states)), np.full(len(states), NEVER)
        while len(left):
            pair = states * len(self.sizes) + arcs
            at = np.searchsorted(self._lost, pair)
            lost = (self._lost[at] == pair) & (self._lost_at[at] < until)
            held[left[lost]] = False
            # Before its gadget, a state was the one it copies, and an arc the one beside it.
            born, made = self.born[states], self.born[arcs]
            copy = born > made
            until = np.where(copy, born, made + 1)
            states, arcs = np.where(copy, self.copied[states], states), np.where(copy, arcs, self.beside[arcs])
            on = ~lost & (until > 1)
            left, until, states, arcs = left[on], until[on], states[on], arcs[on]
        return held

    def _longest(self, data: np.ndarray, at: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The longest token that spells the bytes from each position on."""
        node = self._first[data[at]]
        found, left, at = self._ending[node], np.arange(len(at)), at + 1
        while True:
            on = at < ends
            left, at, ends, node = left[on], at[on], ends[on], node[on]
            if not len(left):
                return found
            key = node << 8 | data[at]
            step = np.searchsorted(self._steps, key)
            on = self._steps[step] == key
            left, at, ends, node = left[on], at[on] + 1, ends[on], self._next[step[on]]
            token = self._ending[node]
            found[left] = np.where(token >= 0, token, found[left])

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of non-empty words (byte ranges of ``data``, in order, not overlapping),
        one word after the other, and their number in each word."""
        last = np.full(len(data) + 1, -1, np.int64)  # the arc that was followed to a byte position
        closed = np.zeros(len(data) + 1, bool)  # positions from which no path reaches the word's end
        word, at = np.arange(len(starts)), starts.copy()
        arc = self._longest(data, at, ends)
        while len(word):
            begin, end = starts[word], ends[word]
            stuck = arc < 0
            ahead = np.where(stuck, at, at + self.sizes[arc])
            free = ~stuck & ~closed[ahead]
            later = np.flatnonzero(free & (at > begin))
            free[later] = self.has_arc(last[at[later]], arc[later])
            last[ahead[free]] = arc[free]
            closed[at[stuck]] = True
            back = np.where(stuck, last[at], arc)
            at = np.where(free, ahead, np.where(stuck, at - self.sizes[back], at))
            arc = self.shorter[back]
            on = at < end
            word, at, arc, free, end = word[on], at[on], arc[on], free[on], end[on]
            arc[free] = self._longest(data, at[free], end[free])
        # Walk back from the ends; a token's place is where it starts.
        placed, count = np.full(len(data), -1, np.int64), np.zeros(len(starts), np.int64)
        word, at = np.arange(len(starts)), ends.copy()
        while len(word):
            token = last[at]
            at = at - self.sizes[token]
            placed[at] = token
            count[word] += 1
            on = at > starts[word]
            word, at = word[on], at[on]
        return placed[placed >= 0], count

    def decode(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The labels of the arcs, one after the other, and the end of each."""
        sizes = self.sizes[tokens]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self.letters[np.repeat(self.ends[tokens] - ends, sizes) + np.arange(total)], ends
