"""Compile regular expressions into a single minimal deterministic finite automaton (DFA) over bytes.

Patterns may use ASCII literals and character classes, groups, alternation, greedy quantifiers and the
``(?i:...)`` flag. Glushkov's construction turns each character class into an NFA position, subset
construction turns sets of positions into DFA states, and Moore's algorithm merges equivalent states.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe delimiter between texts.
SEPARATOR = 0xFF

MAX_STATES = 50_000

_LANE_BYTES = 256


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA. State 0 is the start state, and equivalent bytes share a byte class.

    ``accepts`` holds a bitmask per state, with bit ``i`` set if a match of pattern ``i`` ends there.
    """

    byte_classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray

    def run(self, data: bytes) -> np.ndarray:
        """Return the state after each input byte.

        The input is split into lanes that run in lockstep, each speculatively from the start state. A
        lane that began in the wrong state is then recomputed until it converges with the speculative run.
        """
        classes = data.translate(self.byte_classes)
        lanes = np.frombuffer(
            classes + bytes(-len(data) % _LANE_BYTES), np.uint8
        ).reshape(-1, _LANE_BYTES)
        table = self.transitions.ravel()
        n_classes = self.transitions.shape[1]
        states_by_step = np.empty(lanes.T.shape, table.dtype)
        lane_states = np.zeros(len(lanes), table.dtype)
        for step, column in enumerate(np.ascontiguousarray(lanes.T)):
            lane_states = states_by_step[step] = table.take(
                lane_states * n_classes + column
            )
        states = states_by_step.T.ravel()[: len(data)]
        states_view = memoryview(states)
        transition_rows = self._rows
        for lane_start in range(_LANE_BYTES, len(data), _LANE_BYTES):
            for offset in range(lane_start, min(lane_start + _LANE_BYTES, len(data))):
                state = transition_rows[states_view[offset - 1]][classes[offset]]
                if state == states_view[offset]:
                    break
                states_view[offset] = state
        return states

    def match_ends(self, data: bytes, start: int) -> list[int]:
        """Return the end offsets of all matches that begin at ``start``, in ascending order."""
        ends = [start] if self.accepts[0] else []
        state = 0
        for offset in range(start, len(data)):
            state = self._rows[state][self.byte_classes[data[offset]]]
            if state == self._after_separator:
                break
            if self.accepts[state]:
                ends.append(offset + 1)
        return ends

    @cached_property
    def _rows(self) -> list[list[int]]:
        return self.transitions.tolist()

    @cached_property
    def _after_separator(self) -> int:
        """The dead state of an anchored automaton, from which no match is reachable."""
        return self._rows[0][self.byte_classes[SEPARATOR]]


def compile_anchored(pattern: str) -> Automaton:
    """Compile a DFA that matches one pattern anchored at the start of the input."""
    return _minimise(
        _determinise(_PositionNfa([pattern], backwards=False), restart=False)
    )


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans the input in reverse and accepts wherever a match begins."""
    if len(patterns) > 64:
        raise ValueError("one automaton takes at most 64 expressions")
    return _minimise(_determinise(_PositionNfa(patterns, backwards=True), restart=True))


class _NfaFragment(NamedTuple):
    """The first and last position sets of a subexpression, as bitsets."""

    first: int = 0
    last: int = 0
    optional: bool = True


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1


class _PositionNfa:
    """A Glushkov NFA, stored as the byte set and follow set of each position."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        self._backwards = backwards
        self.byte_sets: list[set[int]] = []
        self.follow: list[int] = []
        parsed = [syntax.parse(pattern.encode("ascii")) for pattern in patterns]
        self.expressions = [
            self._sequence(nodes, nodes.state.flags) for nodes in parsed
        ]

    def _sequence(self, nodes: Iterable[tuple], flags: int) -> _NfaFragment:
        fragments = [self._node(opcode, argument, flags) for opcode, argument in nodes]
        return reduce(
            self._chain,
            fragments[::-1] if self._backwards else fragments,
            _NfaFragment(),
        )

    def _node(self, opcode: object, argument, flags: int) -> _NfaFragment:
        if opcode is syntax.SUBPATTERN:
            _, added_flags, removed_flags, nodes = argument
            return self._sequence(nodes, (flags | added_flags) & ~removed_flags)
        if opcode is syntax.BRANCH:
            first_sets, last_sets, nullable = zip(
                *(self._sequence(nodes, flags) for nodes in argument[1]), strict=True
            )
            return _NfaFragment(sum(first_sets), sum(last_sets), any(nullable))
        if opcode is syntax.MAX_REPEAT:
            return self._repeat(*argument, flags)
        if opcode is syntax.NOT_LITERAL:
            return self._position(
                [(syntax.NEGATE, None), (syntax.LITERAL, argument)], flags
            )
        return self._position(
            argument if opcode is syntax.IN else [(opcode, argument)], flags
        )

    def _repeat(
        self, min_count: int, max_count: int, nodes: Iterable[tuple], flags: int
    ) -> _NfaFragment:
        unbounded = max_count is syntax.MAXREPEAT
        fragments = [
            self._sequence(nodes, flags)
            for _ in range(max(min_count, 1) if unbounded else max_count)
        ]
        if unbounded:
            self._chain(fragments[-1], fragments[-1])
        fragments[min_count:] = [
            fragment._replace(optional=True) for fragment in fragments[min_count:]
        ]
        return reduce(self._chain, fragments, _NfaFragment())

    def _position(self, items: Iterable[tuple], flags: int) -> _NfaFragment:
        byte_set, negated = set(), False
        for opcode, argument in items:
            if opcode is syntax.NEGATE:
                negated = True
            elif opcode is syntax.LITERAL:
                byte_set.add(argument)
            elif opcode is syntax.RANGE:
                byte_set.update(range(argument[0], argument[1] + 1))
            else:
                raise ValueError(
                    f"{opcode} is not supported in an automaton's expressions"
                )
        if flags & re.IGNORECASE:
            byte_set.update(bytes(byte_set).swapcase())
        self.byte_sets.append(
            (set(range(256)) - byte_set if negated else byte_set) - {SEPARATOR}
        )
        self.follow.append(0)
        bit = 1 << (len(self.follow) - 1)
        return _NfaFragment(bit, bit, optional=False)

    def _chain(self, left: _NfaFragment, right: _NfaFragment) -> _NfaFragment:
        for position in _iter_set_bits(left.last):
            self.follow[position] |= right.first
        return _NfaFragment(
            left.first | (right.first if left.optional else 0),
            right.last | (left.last if right.optional else 0),
            left.optional and right.optional,
        )


def _determinise(nfa: _PositionNfa, restart: bool) -> Automaton:
    """Convert an NFA to a DFA by subset construction. With ``restart``, a match may begin at any offset."""
    byte_masks = [
        sum(
            1 << position
            for position, byte_set in enumerate(nfa.byte_sets)
            if byte in byte_set
        )
        for byte in range(256)
    ]
    class_masks = list(dict.fromkeys(byte_masks))
    start = 1 << len(nfa.follow)
    follow = [*nfa.follow, sum(expression.first for expression in nfa.expressions)]
    subsets = [start]
    state_ids = {start: 0}
    transitions = []
    for subset in subsets:
        reachable = reduce(
            int.__or__, (follow[position] for position in _iter_set_bits(subset)), 0
        )
        targets = [reachable & mask | (start if restart else 0) for mask in class_masks]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the expressions need more than {MAX_STATES} states; use fewer counted repeats"
            )
        transitions.append([state_ids[target] for target in targets])
    accept_masks = [
        expression.last | (start if expression.optional else 0)
        for expression in nfa.expressions
    ]
    accepts = [
        sum(1 << bit for bit, mask in enumerate(accept_masks) if subset & mask)
        for subset in subsets
    ]
    return Automaton(
        bytes(map(class_masks.index, byte_masks)),
        np.array(transitions, np.int32),
        np.array(accepts, np.uint64),
    )


def _minimise(automaton: Automaton) -> Automaton:
    """Minimise a DFA: partition states by accepted patterns, then refine by transitions until stable."""
    groups = _factorize_rows(automaton.accepts[:, None])
    while True:
        refined_groups = _factorize_rows(
            np.column_stack([groups, groups[automaton.transitions]])
        )
        if refined_groups.max() == groups.max():
            break
        groups = refined_groups
    _, representatives = np.unique(groups, return_index=True)
    return Automaton(
        automaton.byte_classes,
        groups[automaton.transitions[representatives]],
        automaton.accepts[representatives],
    )


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Encode rows as integer codes, assigned to distinct rows in order of first appearance."""
    codes: dict[bytes, int] = {}
    return np.array(
        [codes.setdefault(row.tobytes(), len(codes)) for row in rows], np.int32
    )
