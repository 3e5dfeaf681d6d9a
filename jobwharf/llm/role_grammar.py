"""Minimum-cost repair of conversation role sequences using generalised LR (GLR) parsing (Tomita, 1985).

With s, u and a for system, user and assistant, the grammar is::

    conversation -> empty | E | s E
    E            -> u a | E u a

At each row the parser forks once per possible edit. Branches share a graph-structured stack, and those with the
same top state are merged, keeping the lowest (cost, audit). This preserves optimality because in this grammar the
top state alone determines what may follow.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

START, END, END_MARK = "start", "end", "$"
SPEAKERS = {"u": "user", "a": "assistant"}

# LR transition table. Each state is named after the rule prefix that it has consumed.
_GOTO = {
    START: {"s": "s", "u": "u", "E": "E", END_MARK: END},
    "s": {"u": "u", "E": "sE"},
    "u": {"a": "ua"},
    "E": {"u": "Eu", END_MARK: END},
    "sE": {"u": "Eu", END_MARK: END},
    "Eu": {"a": "Eua"},
}
_REDUCTIONS = {"ua": "E", "Eua": "E"}

# The states that can be on top of a stack between two rows.
STATES = tuple(_GOTO)


class EditCosts(NamedTuple):
    """Cost of each edit. Keeping a row is free, but a retained truncated row adds the ``truncated`` penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def of(self, edit: str, fault: str | None) -> int:
        base_cost = {"K": 0, "R": self.rerole, "D": self.delete, "I": self.insert}[edit]
        return base_cost + (
            self.truncated if fault == "truncated" and edit != "D" else 0
        )


class Stack(NamedTuple):
    top: str
    below: Stack | None = None


class Repair(NamedTuple):
    """A candidate repair: its cost, edit codes (Keep, Rerole, Delete, Insert), resulting roles and parser stack."""

    cost: int
    audit: str
    initials: str
    stack: Stack


def find_cheapest_repairs(
    rows: Sequence[tuple[str, str | None]],
    costs: EditCosts,
    start_state: str = START,
    is_last: bool = True,
) -> dict[str, Repair]:
    """Return the minimum-cost repair for each state reachable from ``start_state``.

    ``rows`` contains (role initial, fault) pairs. If they end the conversation (``is_last``), ``END`` is the only
    resulting state. Blank and duplicate rows can only be deleted.
    """
    frontier = {start_state: Repair(0, "", "", _build_stack_for_state(start_state))}
    for role, fault in rows:
        candidates = _expand_insertions(frontier, costs).values()
        frontier = {}
        for repair in candidates:
            for edit, symbol, stack in _iter_actions(repair.stack, role, fault):
                _merge(
                    frontier,
                    _extend_repair(repair, costs.of(edit, fault), edit, symbol, stack),
                )
    if is_last:
        candidates = _expand_insertions(frontier, costs).values()
        frontier = {}
        for repair in candidates:
            if stack := _shift(repair.stack, END_MARK):
                _merge(frontier, repair._replace(stack=stack))
    return frontier


def _iter_actions(
    stack: Stack, role: str, fault: str | None
) -> Iterator[tuple[str, str, Stack]]:
    yield "D", "-", stack
    if fault not in ("blank", "duplicate"):
        for symbol in ("s", *SPEAKERS) if role == "s" else SPEAKERS:
            if shifted := _shift(stack, symbol):
                yield "K" if symbol == role else "R", symbol, shifted


def _expand_insertions(
    frontier: dict[str, Repair], costs: EditCosts
) -> dict[str, Repair]:
    frontier, pending = dict(frontier), list(frontier.values())
    while pending:
        repair = pending.pop()
        for symbol in SPEAKERS:
            stack = _shift(repair.stack, symbol)
            if stack and _merge(
                frontier, _extend_repair(repair, costs.insert, "I", symbol, stack)
            ):
                pending.append(frontier[stack.top])
    return frontier


def _extend_repair(
    repair: Repair, cost: int, edit: str, symbol: str, stack: Stack
) -> Repair:
    return Repair(
        repair.cost + cost, repair.audit + edit, repair.initials + symbol, stack
    )


def _merge(frontier: dict[str, Repair], repair: Repair) -> bool:
    existing = frontier.get(repair.stack.top)
    is_better = existing is None or (repair.cost, repair.audit) < (
        existing.cost,
        existing.audit,
    )
    if is_better:
        frontier[repair.stack.top] = repair
    return is_better


def _shift(stack: Stack, symbol: str) -> Stack | None:
    """Shift a symbol and apply any resulting reduction. Return the new stack, or None if the symbol is not allowed."""
    state = _GOTO[stack.top].get(symbol)
    if state not in _REDUCTIONS:
        return state and Stack(state, stack)
    for _ in state[:-1]:
        stack = stack.below
    return _shift(stack, _REDUCTIONS[state])


def _build_stack_for_state(state: str) -> Stack:
    stack = Stack(START)
    for symbol in "" if state == START else state:
        stack = _shift(stack, symbol)
    return stack
