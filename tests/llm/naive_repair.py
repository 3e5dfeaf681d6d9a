"""Brute-force reference for conversation repair: aligns the rows with every valid role sequence, without a parser."""

from __future__ import annotations

import hashlib
from functools import cache

ROLES = {"u": "user", "a": "assistant"}


def find_faults(rows: list[tuple]) -> list[str | None]:
    faults = []
    for index, (_, role, text) in enumerate(rows):
        stripped = (text or "").rstrip(" \t\n\v\f\r")
        is_duplicate = any(
            earlier_row[1:] == (role, text) for earlier_row in rows[:index]
        )
        faults.append(
            "blank"
            if not stripped
            else (
                "duplicate"
                if is_duplicate
                else None if stripped[-1] in ".!?" else "truncated"
            )
        )
    return faults


def find_min_cost_alignment(rows: list[tuple], target: str) -> tuple[float, str, tuple]:
    """Return the minimum (cost, audit) that yields the role initials ``target``, and the resulting (role, text) rows."""
    faults = find_faults(rows)

    @cache
    def align_suffix(row_index: int, target_index: int) -> tuple[float, str, tuple]:
        options = []
        if target_index < len(target) and target[target_index] in ROLES:
            options.append(
                (
                    3,
                    "I",
                    [(ROLES[target[target_index]], "")],
                    align_suffix(row_index, target_index + 1),
                )
            )
        if row_index < len(rows):
            options.append((4, "D", [], align_suffix(row_index + 1, target_index)))
        if (
            row_index < len(rows)
            and target_index < len(target)
            and faults[row_index] in (None, "truncated")
        ):
            (_, role, text), penalty = rows[row_index], 3 if faults[row_index] else 0
            if (role or "").startswith(target[target_index]):
                options.append(
                    (
                        penalty,
                        "K",
                        [(role, text)],
                        align_suffix(row_index + 1, target_index + 1),
                    )
                )
            if target[target_index] in ROLES:
                options.append(
                    (
                        3 + penalty,
                        "R",
                        [(ROLES[target[target_index]], text)],
                        align_suffix(row_index + 1, target_index + 1),
                    )
                )
        candidates = (
            (edit_cost + cost, edit + audit, (*head, *tail))
            for edit_cost, edit, head, (cost, audit, tail) in options
        )
        return min(
            candidates,
            default=(0 if target_index == len(target) else float("inf"), "", ()),
        )

    return align_suffix(0, 0)


def repair_conversation(rows: list[tuple]) -> tuple[tuple, tuple]:
    """Repair a conversation's (turn, role, text) rows and return the summary and the repaired (role, text) rows."""
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    targets = [
        "",
        *(
            prefix + "ua" * pair_count
            for prefix in ("", "s")
            for pair_count in range(1, len(rows) + 1)
        ),
    ]
    cost, audit, repaired = min(
        find_min_cost_alignment(rows, target) for target in targets
    )

    turns = {row[0] for row in rows} - {None}
    initials = [(row[1] or "")[:1] for row in rows]
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    fault_counts = (
        find_faults(rows).count(fault) for fault in ("blank", "duplicate", "truncated")
    )
    illegal_transitions = sum(
        previous + current not in ("su", "ua", "au")
        for previous, current in zip(initials, initials[1:])
    )
    digest = hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in repaired).encode()
    ).hexdigest()
    return (gaps, *fault_counts, illegal_transitions, cost, audit, digest), repaired
