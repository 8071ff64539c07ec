"""Compile multiple regular expressions into a single minimal byte-level DFA.

Patterns are parsed with Python's regex parser and combined into one Thompson NFA. Subset construction converts it to a
DFA, and Moore's partition refinement merges equivalent states. Patterns may use ASCII literals, ASCII character
classes, groups, alternation, greedy quantifiers and ``(?i)``. These never match a byte above 127, so matches in UTF-8
always start and end on character boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from re import _constants as syntax
from re import _parser

import numpy as np

_LANE_BYTES = 512
_MAX_STATES = 1 << 16


def _build_byte_set(items: Iterable[tuple], ignore_case: bool) -> frozenset[int]:
    members = set()
    for op, value in items:
        first, last = value if op is syntax.RANGE else (value, value)
        if op not in (syntax.LITERAL, syntax.RANGE) or last > 127:
            raise ValueError("a class must list ASCII characters or ranges of them")
        members.update(range(first, last + 1))
    return frozenset(members).union(bytes(members).swapcase() if ignore_case else ())


class _ThompsonNfa:
    """Thompson NFA builder. Each transition is (byte set, target); a byte set of None marks an epsilon transition."""

    def __init__(self, backwards: bool):
        self.moves: list[list[tuple[frozenset[int] | None, int]]] = [[]]
        self._backwards = backwards

    def follow(self, *sources: int, on: frozenset[int] | None = None) -> int:
        """Add and return a new state with a transition from each source state."""
        self.moves.append([])
        for source in sources:
            self.moves[source].append((on, len(self.moves) - 1))
        return len(self.moves) - 1

    def match(self, state: int, nodes: Sequence[tuple], ignore_case: bool) -> int:
        """Add the states for a parsed pattern, starting from ``state``, and return the final state."""
        for op, value in reversed(nodes) if self._backwards else nodes:
            if op in (syntax.LITERAL, syntax.IN):
                state = self.follow(
                    state,
                    on=_build_byte_set(
                        value if op is syntax.IN else [(op, value)], ignore_case
                    ),
                )
            elif op is syntax.SUBPATTERN:
                _, flags_on, flags_off, subpattern = value
                state = self.match(
                    state,
                    subpattern,
                    bool(ignore_case or flags_on & re.I) and not flags_off & re.I,
                )
            elif op is syntax.BRANCH:
                state = self.follow(
                    *(
                        self.match(self.follow(state), branch, ignore_case)
                        for branch in value[1]
                    )
                )
            elif op is syntax.MAX_REPEAT:
                state = self._repeat(state, *value, ignore_case)
            else:
                raise ValueError(f"an automaton cannot express {op}")
        return state

    def _repeat(
        self,
        state: int,
        min_reps: int,
        max_reps: int,
        subpattern: Sequence[tuple],
        ignore_case: bool,
    ) -> int:
        for _ in range(min_reps):
            state = self.match(state, subpattern, ignore_case)
        exits = [self.follow(state)]
        if max_reps is syntax.MAXREPEAT:
            self.moves[self.match(exits[0], subpattern, ignore_case)].append(
                (None, exits[0])
            )
        else:
            for _ in range(max_reps - min_reps):
                exits.append(self.match(exits[-1], subpattern, ignore_case))
        return self.follow(*exits)

    def closure(self, *states: int) -> frozenset[int]:
        visited = set(states)
        stack = list(visited)
        while stack:
            new_states = {
                target for on, target in self.moves[stack.pop()] if on is None
            } - visited
            visited |= new_states
            stack += new_states
        return frozenset(visited)


def _nfa_to_dfa(
    nfa: _ThompsonNfa, final_states: list[int], unanchored: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an NFA to a DFA by subset construction, computing transitions once per byte equivalence class."""
    byte_sets = {on for edges in nfa.moves for on, _ in edges if on}
    membership = np.array(
        [[byte in on for on in (*byte_sets, ())] for byte in range(256)]
    )
    _, class_bytes, byte_to_class = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )
    closure = cache(nfa.closure)
    subsets = [closure(0)]
    state_ids, rows = {subsets[0]: 0}, []
    for subset in subsets:
        edges = [
            (on, target) for state in subset for on, target in nfa.moves[state] if on
        ]
        targets = [
            closure(*(to for on, to in edges if byte in on), *[0] * unanchored)
            for byte in class_bytes.tolist()
        ]
        for successor in targets:
            if state_ids.setdefault(successor, len(subsets)) == len(subsets):
                subsets.append(successor)
        rows.append([state_ids[successor] for successor in targets])
        if len(subsets) > _MAX_STATES:
            raise ValueError(f"the patterns need more than {_MAX_STATES} states")
    accepts = np.array(
        [[final in subset for final in final_states] for subset in subsets], bool
    )
    return np.array(rows)[:, byte_to_class], accepts


def _minimise_dfa(transitions: np.ndarray, accepts: np.ndarray) -> Automaton:
    """Minimise a DFA with Moore's algorithm: group states by accepted patterns, then refine the groups until stable."""
    unique_transitions = np.unique(transitions, axis=1)
    signatures, num_groups = accepts, 0
    while True:
        _, first_idx, group_ids = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(first_idx) == num_groups:
            return Automaton(
                group_ids[transitions[first_idx]].astype(np.int32),
                accepts[first_idx],
                int(group_ids[0]),
            )
        signatures = np.column_stack([group_ids, group_ids[unique_transitions]])
        num_groups = len(first_idx)


@dataclass(frozen=True)
class Automaton:
    """A DFA. ``transitions[state, byte]`` is the next state; ``accepts[state, n]`` is true if pattern ``n`` matched."""

    transitions: np.ndarray
    accepts: np.ndarray
    start: int

    @classmethod
    def compile(
        cls, patterns: Sequence[str], *, anywhere: bool = False, backwards: bool = False
    ) -> Automaton:
        """Compile the patterns. ``anywhere`` lets a match start at any byte; ``backwards`` matches reversed input."""
        nfa = _ThompsonNfa(backwards)
        trees = map(_parser.parse, patterns)
        final_states = [
            nfa.match(nfa.follow(0), tree, bool(tree.state.flags & re.I))
            for tree in trees
        ]
        return _minimise_dfa(*_nfa_to_dfa(nfa, final_states, anywhere))

    def states(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into vectorised lanes, each scanned speculatively from the start state. Each lane is then
        rescanned from the previous lane's final state until it converges with the states already computed.
        """
        lanes = np.frombuffer(data + bytes(-len(data) % _LANE_BYTES), np.uint8).reshape(
            -1, _LANE_BYTES
        )
        flat_transitions = self.transitions.ravel()
        states_by_step = np.empty(lanes.shape[::-1], np.int32)
        current = np.full(len(lanes), self.start, np.int32)
        for step, column in enumerate(np.ascontiguousarray(lanes.T)):
            current = states_by_step[step] = flat_transitions.take(
                current << 8 | column
            )

        states = states_by_step.T.ravel()[: len(data)]
        states_view = memoryview(states)
        table = memoryview(flat_transitions)
        pos = 0
        for lane_start in range(_LANE_BYTES, len(data), _LANE_BYTES):
            pos = max(pos, lane_start)
            while (
                pos < len(data)
                and (state := table[states_view[pos - 1] << 8 | data[pos]])
                != states_view[pos]
            ):
                states_view[pos] = state
                pos += 1
        return states

    def can_still_accept(self) -> np.ndarray:
        """Return, for each state and pattern, whether an accepting state is reachable."""
        unique_transitions = np.unique(self.transitions, axis=1)
        is_live = self.accepts
        while not np.array_equal(
            is_live, updated := is_live | is_live[unique_transitions].any(axis=1)
        ):
            is_live = updated
        return is_live
