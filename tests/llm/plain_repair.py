"""Reference implementation of conversation repair, using dynamic programming over turns or exhaustive search."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

WHITE_SPACE = " \t\n\x0b\x0c\r"
SOUND = re.compile("(s?(ua)+)?")
SOUND_SO_FAR = re.compile("s?(ua)*u?")


def diagnose_turns(rows: Iterable[tuple]) -> list[tuple]:
    """Sort (turn, role, text) rows and append each row's fault, or None if it has none."""
    normalized = [(turn, role or "", text or "") for turn, role, text in rows]
    seen, diagnosed = set(), []
    for turn, role, text in sorted(
        normalized, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    ):
        last_char = text.rstrip(WHITE_SPACE)[-1:]
        faults = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        diagnosed.append(
            (
                turn,
                role,
                text,
                next((name for name, detected in faults.items() if detected), None),
            )
        )
        seen.add((role, text))
    return diagnosed


def generate_edits(role: str, text: str, fault: str | None) -> Iterator[tuple]:
    """Yield (cost, audit code, resulting turns) for each allowed edit of a row."""
    yield 4, "D", ()
    if fault in (None, "truncated"):
        penalty = 3 if fault else 0
        yield penalty, "K", ((role, text),)
        yield from (
            (penalty + 3, "R", ((new_role, text),))
            for new_role in ("user", "assistant")
        )


INSERTIONS = [(3, "I", ((role, ""),)) for role in ("user", "assistant")]


def get_role_initials(turns: Iterable[tuple]) -> str:
    return "".join(role[:1] or "?" for role, _ in turns)


def find_min_cost_repair(rows: list[tuple], exhaustive: bool = False) -> tuple:
    """Return the minimum (cost, audit, turns). Unless ``exhaustive``, prune to the best repair per last role."""

    def apply_edits(repairs: list[tuple], edits: list[tuple]) -> list[tuple]:
        candidates = (
            tuple(old + new for old, new in zip(repair, edit))
            for repair in repairs
            for edit in edits
        )
        return [
            repair
            for repair in candidates
            if SOUND_SO_FAR.fullmatch(get_role_initials(repair[2]))
        ]

    def add_insertions(repairs: list[tuple]) -> list[tuple]:
        with_one_insertion = apply_edits(repairs, INSERTIONS)
        return (
            repairs + with_one_insertion + apply_edits(with_one_insertion, INSERTIONS)
        )

    repairs = [(0, "", ())]
    for _, role, text, fault in rows:
        repairs = apply_edits(
            add_insertions(repairs), list(generate_edits(role, text, fault))
        )
        if not exhaustive:
            repairs = list(
                {
                    get_role_initials(repair[2][-1:]): repair
                    for repair in sorted(repairs, reverse=True)
                }.values()
            )
    return min(
        repair
        for repair in add_insertions(repairs)
        if SOUND.fullmatch(get_role_initials(repair[2]))
    )


def build_report_row(rows: Iterable[tuple]) -> tuple:
    """Return the expected ``build_repair_report`` row for one conversation, without its ID."""
    rows = diagnose_turns(rows)
    turn_numbers, (cost, audit, turns) = {row[0] for row in rows} - {
        None
    }, find_min_cost_repair(rows)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(
            sum(row[3] == fault for row in rows)
            for fault in ("blank", "duplicate", "truncated")
        ),
        sum(
            previous[1][:1] + current[1][:1] not in ("su", "ua", "au")
            for previous, current in pairwise(rows)
        ),
        cost,
        audit,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in turns).encode()
        ).hexdigest(),
    )
