"""A minimal acyclic transducer: a sorted set of terms that knows each term's place.

Terms share their beginnings and, as the automaton is minimal, their endings.
Each arc carries how many terms come before those that take it, so the sum along
a term's path is its ordinal: its place among all terms in byte order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

#: An arc: its state and byte in one number, where it leads, and the terms that come before those that take it.
ARC = np.dtype([("key", "<i8"), ("to", "<i4"), ("before", "<i4")])
#: Ends each term, so that every accepted path leads to the one final state.
END = b"\0"


def build(terms: Iterable[bytes]) -> np.ndarray:
    """The arcs of the smallest automaton for ``terms``, which are distinct, ascending and free of zero bytes.

    States are closed from the end of a term as soon as the next term leaves its
    path; a closed state equal to an earlier one is replaced by it.
    """
    register: dict[tuple, int] = {(): 0}
    open_states: list[list[tuple[int, int]]] = [[]]
    last = b""

    def close(depth: int) -> None:
        while len(open_states) > depth + 1:
            state = register.setdefault(tuple(open_states.pop()), len(register))
            open_states[-1].append((last[len(open_states) - 1], state))

    for term in terms:
        term += END
        shared = 0
        while shared < len(last) and term[shared] == last[shared]:
            shared += 1
        close(shared)
        open_states.extend([] for _ in range(len(term) - shared))
        last = term
    close(0)
    register.setdefault(tuple(open_states[0]), len(register))

    arcs, below = [], [1]  # terms that end below each state; states come after those they lead to
    for state, leaving in enumerate(register):
        before = 0
        for byte, to in leaving:
            arcs.append((state << 8 | byte, to, before))
            before += below[to]
        if state:
            below.append(before)
    return np.array(arcs, dtype=ARC)


def ordinals(arcs: np.ndarray, terms: Sequence[bytes]) -> np.ndarray:
    """The place of each of ``terms`` among those of the automaton, -1 for others.

    All terms take a step at a time together and drop out where no arc leads on.
    """
    found = np.full(len(terms), -1, dtype=np.int64)
    if not len(arcs) or not len(terms):
        return found
    keys, to, before = (np.ascontiguousarray(arcs[name]) for name in ARC.names)
    letters = np.frombuffer(b"".join(term + END for term in terms), dtype=np.uint8)
    ends = np.cumsum(np.fromiter(map(len, terms), np.int64, len(terms)) + 1)
    walking, at = np.arange(len(terms)), np.insert(ends[:-1], 0, 0)
    state, passed = np.full(len(terms), keys[-1] >> 8), np.zeros(len(terms), dtype=np.int64)
    while len(walking):
        step = state << 8 | letters[at]
        arc = np.minimum(np.searchsorted(keys, step), len(keys) - 1)
        known = keys[arc] == step
        walking, at, arc = walking[known], at[known] + 1, arc[known]
        state, passed = to[arc].astype(np.int64), passed[known] + before[arc]
        done = at == ends[walking]
        found[walking[done]] = passed[done]
        walking, at, state, passed = walking[~done], at[~done], state[~done], passed[~done]
    return found
