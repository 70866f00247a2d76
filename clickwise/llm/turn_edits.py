"""The cheapest edits that make a conversation's turns alternate.

Iterative-deepening A*: a depth-first search tries edits in the order of their letters and
gives up where cost and estimate exceed the bound; the bound then grows to the least cost
that was cut off. The first path that is accepted is therefore the cheapest, and the first
by its letters among those. A table keeps, for every state that failed, the least cost it
still needs. It serves as the estimate from then on, so that no state fails twice for the
same reason.
"""

from __future__ import annotations

from collections.abc import Iterator

DELETE, INSERT, KEEP, RELABEL = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, RELABEL: 1}
# Added where a turn that breaks off is not deleted.
TRUNCATED_COST = 5

# Codes of turns: the first letter of the role (upper case if the text breaks off), OTHER
# for any other role, GONE for turns that have to go.
OTHER, GONE = "x", "-"

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
COMPLETE = (START, AFTER_ASSISTANT)
# The role that must follow each state (a conversation may also start with a system turn).
NEXT_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
# Searches begin every so many turns, last ones first, and end where the one before began.
# Long conversations so take time in proportion to their length.
STRIDE = 32


def _options(code: str | None, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits at a turn (None: past the last), in order: letter, cost, turns taken, next state."""
    if code is not None:
        yield DELETE, COST[DELETE], 1, state
    yield INSERT, COST[INSERT], 0, NEXT_STATE[state]
    if code is None or code == GONE:
        return
    extra = TRUNCATED_COST if code.isupper() else 0
    role = code.lower()
    if role == NEXT_ROLE[state][0]:
        yield KEEP, COST[KEEP] + extra, 1, NEXT_STATE[state]
    elif role == "s" and state == START:
        yield KEEP, COST[KEEP] + extra, 1, AFTER_SYSTEM
    yield RELABEL, COST[RELABEL] + extra, 1, NEXT_STATE[state]


_TABLE = {(code, state): tuple(_options(code, state)) for code in [None, GONE, *"suaxSUAX"] for state in range(4)}


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and letters of the edits for turns given by their codes."""
    turns = [*codes, None]
    last = len(codes)
    least = [0] * (last + 1)
    for i in range(last - 1, -1, -1):
        least[i] = least[i + 1] + (COST[DELETE] if codes[i] == GONE or codes[i].isupper() else 0)
    need = [least.copy() for _ in range(4)]

    def descend(i: int, state: int, bound: int, goal: int) -> tuple[str, int] | None:
        """Depth-first search for a path of at most ``bound`` to a turn from which all costs
        are known; notes what failed states need."""
        path = [(i, state, bound, iter(_TABLE[turns[i], state]), "")]
        while path:
            i, state, left, options, _ = path[-1]
            if i == goal and (goal < last or state in COMPLETE):
                return "".join(step[4] for step in path), state
            for letter, cost, taken, after in options:
                if cost + need[after][i + taken] <= left:
                    path.append((i + taken, after, left - cost, iter(_TABLE[turns[i + taken], after]), letter))
                    break
            else:
                need[state][i] = max(need[state][i], min(c + need[a][i + t] for _, c, t, a in _TABLE[turns[i], state]))
                path.pop()
        return None

    known: dict[tuple[int, int], tuple[str, int]] = {}
    goal = last
    begins = [*range(last - last % STRIDE, 0, -STRIDE), 0]
    for begin in begins:
        if goal < last:
            beyond = min(costs[goal] for costs in need) - least[goal]
            for costs in need:
                costs[begin:goal] = [cost + beyond for cost in least[begin:goal]]
        for state in range(4) if begin else [START]:
            while (found := descend(begin, state, need[state][begin], goal)) is None:
                pass
            known[begin, state] = found
        goal = begin
    parts, state = [], START
    for begin in reversed(begins):
        letters, state = known[begin, state]
        parts.append(letters)
    return need[START][0], "".join(parts)


def edited_turns(edits: str, codes: str) -> Iterator[tuple[int | None, str | None]]:
    """The turns after the edits: number of the old turn (from 0; None if inserted) and
    new role (None if kept)."""
    number, state = 0, START
    for letter in edits:
        if letter == KEEP and codes[number].lower() == "s":
            yield number, None
            state = AFTER_SYSTEM
        elif letter != DELETE:
            yield None if letter == INSERT else number, None if letter == KEEP else NEXT_ROLE[state]
            state = NEXT_STATE[state]
        number += letter != INSERT
