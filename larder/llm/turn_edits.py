"""Find the minimum-cost edits that normalize a conversation to an optional system turn plus user/assistant pairs.

Each turn is encoded as a *symbol*: ``s``, ``u`` or ``a`` for its role and ``o`` for any other role, in upper case
if the turn is truncated, or ``UNUSABLE``. Consuming a symbol is a min-plus *transition* over four states. Runs of
equal symbols use memoized exponentiation by squaring, and the edits are recovered by backtracking.

An *edit script* (audit string) has one letter per edit: Delete, Insert, Keep or Rerole. A transition lists each
state's reachable end states in edit script order, so ties go to the smallest script without building any scripts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# Symbols for a turn that must be deleted and for the end of a conversation, which transitions back to ``START``.
UNUSABLE, END = "x", "$"

# The expected role and the next state, indexed by current state.
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus a penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "no cost may be negative, and inserting a turn must cost something"
            )


class Path(NamedTuple):
    """The minimum cost to reach a state, with a backpointer: one turn's edits or the intermediate state."""

    cost: int
    choice: str | int | None = None


PathsByState = dict[int, Path]
Transition = Sequence[PathsByState]


class TurnEditor:
    """Finds minimum-cost edits for the given costs, caching the transition powers it computes."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs, self._powers = costs, {}

    def transition(self, symbols: str) -> Transition:
        """Return the combined transition for a sequence of turns."""
        powers = [self._power(*step) for step in _decompose_runs(symbols)]
        return [_run_forward_pass(powers, state)[-1] for state in STATES]

    def cheapest(
        self, symbols: str, start_state: int = START, end_state: int = START
    ) -> tuple[int, str]:
        """Return the minimum cost and its edit script for consuming ``symbols`` from ``start_state`` to ``end_state``."""
        steps = list(_decompose_runs(symbols))
        powers = [self._power(*step) for step in steps]
        states = find_state_path(powers, start_state, end_state)
        cost = sum(
            power[source][target].cost
            for power, source, target in zip(powers, states, states[1:])
        )
        return cost, "".join(
            self._unrolled(*step, *endpoints)
            for step, *endpoints in zip(steps, states, states[1:])
        )

    def _power(self, symbol: str, log2_length: int) -> Transition:
        if (symbol, log2_length) not in self._powers:
            if log2_length:
                half = self._power(symbol, log2_length - 1)
                power = [_min_plus_multiply(row, half) for row in half]
            else:
                power = [
                    _select_min_cost_paths(
                        sorted(
                            self._moves(symbol, state), key=lambda move: move[1].choice
                        )
                    )
                    for state in STATES
                ]
            self._powers[symbol, log2_length] = power
        return self._powers[symbol, log2_length]

    def _moves(self, symbol: str, state: int) -> Iterator[tuple[int, Path]]:
        """Yield every way to consume one symbol. At most two insertions are tried, as a third would form a cycle."""
        for insertions in ("", "I", "II"):
            cost = len(insertions) * self._costs.insert
            if symbol != END:
                yield state, Path(cost + self._costs.delete, insertions + "D")
            elif state in (START, AFTER_ASSISTANT):
                yield START, Path(cost, insertions)
            if symbol not in (END, UNUSABLE):
                cost += self._costs.truncated * symbol.isupper()
                if (state, symbol.lower()) == (START, "s"):
                    yield AFTER_SYSTEM, Path(cost, insertions + "K")
                if symbol.lower() == _EXPECTED_ROLE[state][0]:
                    yield _NEXT_STATE[state], Path(cost, insertions + "K")
                yield _NEXT_STATE[state], Path(
                    cost + self._costs.rerole, insertions + "R"
                )
            state = _NEXT_STATE[state]

    def _unrolled(
        self, symbol: str, log2_length: int, start_state: int, end_state: int
    ) -> str:
        choice = self._power(symbol, log2_length)[start_state][end_state].choice
        if not log2_length:
            return choice
        return "".join(
            self._unrolled(symbol, log2_length - 1, *endpoints)
            for endpoints in ((start_state, choice), (choice, end_state))
        )


def find_state_path(
    transitions: Sequence[Transition], start_state: int, end_state: int
) -> list[int]:
    """Return the states along the minimum-cost path from ``start_state`` to ``end_state``, inclusive."""
    states = [end_state]
    for paths in _run_forward_pass(transitions, start_state)[:0:-1]:
        states.append(paths[states[-1]].choice)
    return states[::-1]


def iter_edited_turns(
    symbols: str, edit_script: str, state: int
) -> Iterator[tuple[int | None, str, str | None]]:
    """Apply an edit script, yielding each output turn's index in ``symbols``, its edit and its new role, if any."""
    turns = enumerate(symbols)
    for edit in edit_script:
        index, symbol = (None, "") if edit == "I" else next(turns)
        if edit != "D":
            yield index, edit, None if edit == "K" else _EXPECTED_ROLE[state]
            state = (
                AFTER_SYSTEM
                if (edit, symbol.lower()) == ("K", "s")
                else _NEXT_STATE[state]
            )


def _decompose_runs(symbols: str) -> Iterator[tuple[str, int]]:
    """Split each run of equal symbols into power-of-two lengths, yielding ``(symbol, log2_length)`` pairs."""
    for symbol, run in groupby(symbols):
        length = sum(1 for _ in run)
        yield from (
            (symbol, bit) for bit in range(length.bit_length()) if length >> bit & 1
        )


def _run_forward_pass(
    transitions: Sequence[Transition], start_state: int
) -> list[PathsByState]:
    return list(
        accumulate(transitions, _min_plus_multiply, initial={start_state: Path(0)})
    )


def _min_plus_multiply(ends: PathsByState, transition: Transition) -> PathsByState:
    """Return the min-plus product of a row vector and a transition matrix."""
    return _select_min_cost_paths(
        (state, Path(path.cost + next_path.cost, mid_state))
        for mid_state, path in ends.items()
        for state, next_path in transition[mid_state].items()
    )


def _select_min_cost_paths(candidates: Iterable[tuple[int, Path]]) -> PathsByState:
    """Select the minimum-cost path to each state, keeping the first on ties and preserving input order."""
    best_paths = {}
    for state, path in candidates:
        if state not in best_paths or path.cost < best_paths[state].cost:
            best_paths.pop(state, None)
            best_paths[state] = path
    return best_paths
