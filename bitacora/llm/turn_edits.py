"""Find the minimum-cost edits that make a conversation's roles alternate, as an integer-weighted shortest path.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. Unrolling this
four-state automaton once per turn gives a DAG. The high bits of an edge weight hold its cost. The low bits have one
fixed-width slot per turn, which holds the edge's edit codes, right-padded with zeros. Summing weights therefore
concatenates the codes into the audit string, and the smallest sum is the minimum-cost path, with ties broken by the
lexicographic order of the audit string.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
OPEN_STATES = (START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT)

# A turn's shape is two characters: its role initial (or a placeholder for other roles) and its defect code.
INITIALS, OTHER_ROLE = "sua", "?"
SOUND = "-"
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"
# Sentinel shape that marks the end of a conversation.
CLOSING = "$$"

# An edit code is encoded as an octal digit, its 1-based index here. Over two consecutive inserts are never optimal.
EDIT_CODES = "DIKR"
CODES_PER_SLOT = 3
SLOT_BITS = 3 * CODES_PER_SLOT


class Edge(NamedTuple):
    """A transition in one step of the graph. ``digits`` fills the step's slot and is unique among a source's edges."""

    source: int
    target: int
    cost: int
    digits: int


class Edit(NamedTuple):
    """An edit code, the index of the affected turn (``None`` for inserts), and the role it assigns, if any."""

    letter: str
    place: int | None
    role: str | None


def shortest_path_weights(
    steps: Sequence[Sequence[Edge]], source: int
) -> dict[int, int]:
    """Return the minimum path weight from ``source`` through all steps to each reachable final state."""
    cost_shift = SLOT_BITS * len(steps)
    weights = {source: 0}
    for remaining_slots, edges in zip(reversed(range(len(steps))), steps):
        prev_weights, weights = weights, {}
        for edge in edges:
            if edge.source in prev_weights:
                weight = prev_weights[edge.source] + (
                    edge.cost << cost_shift | edge.digits << SLOT_BITS * remaining_slots
                )
                weights[edge.target] = min(weight, weights.get(edge.target, weight))
    return weights


def find_shortest_path(
    steps: Sequence[Sequence[Edge]], source: int, target: int
) -> list[Edge]:
    """Return the edges of the shortest path between two states, decoded from the digits of its weight."""
    weight = shortest_path_weights(steps, source)[target]
    path = []
    for remaining_slots, edges in zip(reversed(range(len(steps))), steps):
        digits = (weight >> SLOT_BITS * remaining_slots) % (1 << SLOT_BITS)
        path.append(
            next(
                edge
                for edge in edges
                if edge.source == source and edge.digits == digits
            )
        )
        source = path[-1].target
    return path


def collapse_steps(steps: Sequence[Sequence[Edge]]) -> list[Edge]:
    """Collapse the steps into one, with an edge per shortest path whose ``digits`` is its audit string's rank.

    This allows a conversation of any length to be solved in chunks, with integers of bounded size.
    """
    audit_range = 1 << SLOT_BITS * len(steps)
    edges = []
    for source in OPEN_STATES:
        weights = shortest_path_weights(steps, source)
        ranked_targets = sorted(
            weights, key=lambda target: weights[target] % audit_range
        )
        edges += (
            Edge(source, target, weights[target] // audit_range, rank)
            for rank, target in enumerate(ranked_targets)
        )
    return edges


def _expected_transition(state: int) -> tuple[str, int]:
    """Return the role assigned by an insert or role change in this state, and the next state."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _state_after_keep(state: int, role_initial: str) -> int | None:
    role, next_state = _expected_transition(state)
    if role_initial == role[0]:
        return next_state
    return AFTER_SYSTEM if (state, role_initial) == (START, "s") else None


def _encode_slot(codes: str) -> int:
    return int(
        "".join(str(EDIT_CODES.index(code) + 1) for code in codes).ljust(
            CODES_PER_SLOT, "0"
        ),
        8,
    )


def _decode_slot(slot: int) -> list[str]:
    return [EDIT_CODES[int(digit) - 1] for digit in f"{slot:o}".rstrip("0")]


@dataclass(frozen=True)
class EditCosts:
    """Per-edit costs, plus a penalty for retaining a truncated turn. Keeps are free; inserts must have a cost."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def _endings(self, state: int, shape: str) -> Iterable[tuple[str, int, int]]:
        """Return the allowed edits for a turn of this shape as ``(code, next_state, cost)`` tuples."""
        role_initial, defect = shape
        if shape == CLOSING:
            return [("", END, 0)] if state in (START, AFTER_ASSISTANT) else []
        if defect in (BLANK, DUPLICATE):
            return [("D", state, self.delete)]
        penalty = self.truncated * (defect == TRUNCATED)
        keep_state = _state_after_keep(state, role_initial)
        options = [
            ("D", state, self.delete),
            ("R", _expected_transition(state)[1], self.rerole + penalty),
        ]
        return options if keep_state is None else [*options, ("K", keep_state, penalty)]

    def _edges(self, shape: str) -> list[Edge]:
        """Return the best edge for each pair of states, covering a turn's own edit and any inserts before it."""
        best_edges = {}
        for source in OPEN_STATES:
            state = source
            for num_inserts in range(CODES_PER_SLOT):
                for code, target, cost in self._endings(state, shape):
                    edge = Edge(
                        source,
                        target,
                        num_inserts * self.insert + cost,
                        _encode_slot("I" * num_inserts + code),
                    )
                    best_edges[source, target] = min(
                        edge, best_edges.get((source, target), edge)
                    )
                state = _expected_transition(state)[1]
        return list(best_edges.values())

    @cached_property
    def _steps(self) -> dict[str, list[Edge]]:
        shapes = map(
            "".join,
            product(INITIALS + OTHER_ROLE, (SOUND, BLANK, DUPLICATE, TRUNCATED)),
        )
        return {shape: self._edges(shape) for shape in (*shapes, CLOSING)}

    def steps(self, shapes: str) -> list[list[Edge]]:
        """Build the graph for a string of two-character turn shapes."""
        return [
            self._steps[shapes[start : start + 2]] for start in range(0, len(shapes), 2)
        ]

    def cheapest_edits(
        self, shapes: str, source: int = START, target: int = END
    ) -> tuple[int, list[Edit]]:
        """Return the minimum cost from ``source`` to ``target`` over these turn shapes, and the corresponding edits."""
        path = find_shortest_path(self.steps(shapes), source, target)
        edits = []
        for turn_idx, edge in enumerate(path):
            state = edge.source
            for code in _decode_slot(edge.digits):
                role, state = _expected_transition(state)
                edits.append(
                    Edit(
                        code,
                        None if code == "I" else turn_idx,
                        role if code in "IR" else None,
                    )
                )
        return sum(edge.cost for edge in path), edits
