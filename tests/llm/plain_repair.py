"""Pure-Python reference implementation of conversation repair, used to verify the library."""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise

REPORT_COLUMNS = [
    "conv_id",
    "gaps",
    "blank",
    "duplicate",
    "truncated",
    "illegal",
    "cost",
    "audit",
    "repaired_sha256",
]


def find_faults(turns):
    faults = []
    for index, (_, text) in enumerate(turns):
        last_char = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        seen = turns[index] in turns[:index]
        faults.append(
            "blank"
            if not last_char
            else "duplicate" if seen else None if last_char in ".!?" else "truncated"
        )
    return faults


def find_min_cost_repair(turns):
    """Return the best ``(cost, audit, turns)`` over all edits, keeping the cheapest partial repairs per last role."""

    def prune_repairs(repairs):
        best = {}
        for cost, audit, repaired in repairs:
            initials = "".join(role[:1] or "?" for role, _ in repaired)
            if re.fullmatch("s?(ua)*u?", initials):
                key = (initials[-1:], len(audit))
                best[key] = min(
                    (cost, audit, repaired), best.get(key, (cost, audit, repaired))
                )
        min_costs = {
            last_role: min(best[key][0] for key in best if key[0] == last_role)
            for last_role, _ in best
        }
        return [
            repair
            for (last_role, _), repair in best.items()
            if repair[0] == min_costs[last_role]
        ]

    def expand_with_inserts(repairs):
        for _ in range(3):
            extended = [
                (c + 3, a + "I", [*r, (role, "")])
                for c, a, r in repairs
                for role in ("user", "assistant")
            ]
            repairs = prune_repairs(repairs + extended)
        return repairs

    repairs = expand_with_inserts([(0, "", [])])
    for (role, text), fault in zip(turns, find_faults(turns)):
        penalty, edits = 3 * (fault == "truncated"), [(4, "D", [])]
        if fault not in ("blank", "duplicate"):
            edits += [
                (penalty, "K", [(role, text)]),
                *(
                    (3 + penalty, "R", [(new_role, text)])
                    for new_role in ("user", "assistant")
                ),
            ]
        repairs = expand_with_inserts(
            [
                (c + cost, a + edit, r + rows)
                for c, a, r in repairs
                for cost, edit, rows in edits
            ]
        )
    return min(
        repair
        for repair in repairs
        if re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repair[2]))
    )


def reference_report(rows, conv_ids=()):
    """Build the expected report from ``(conv_id, turn, role, text)`` rows, including ``conv_ids`` that have no rows."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    report = []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn, *(" " if v is None else v for v in (role, text)))
        )
    for conv_id, conv_rows in conversations.items():
        turn_numbers, turns = {row[1] for row in conv_rows if row[0]}, [
            row[2:] for row in sorted(conv_rows)
        ]
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = map(
            find_faults(turns).count, ("blank", "duplicate", "truncated")
        )
        illegal_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, audit, repaired = find_min_cost_repair(turns)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        report.append(
            (
                conv_id,
                gaps if gaps < 2**63 else None,
                *fault_counts,
                illegal_transitions,
                cost,
                audit,
                digest,
            )
        )
    return report
