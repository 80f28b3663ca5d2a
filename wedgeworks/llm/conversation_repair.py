"""Cheapest repair of chat conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty or reads ``(s?(ua)+)?``: an optional system turn, then user and
assistant in turns. Every conversation becomes a signature with one letter a turn, for its role and
fault. What is left to pay depends only on the rest of the signature and on where in the grammar the
repair stands, so signatures are read as one automaton that shares their common ends: sorted by their
last letters, each new ending costs one node, and all conversations that end alike use that node's
costs and edits.

Turns stream through in order; no step holds the texts of a conversation at once. Blank means without
any character but space and the control characters 9 to 13.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edits and their costs, in the order that settles ties. A cut-off turn that stays costs more.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
CUT_OFF_COST = 5
#: Places in the grammar: at the start, after the system turn, after a user's and after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where an inserted or re-assigned turn leads from each place; where it does not lead to USER, it is the assistant's.
NEXT = (USER, USER, ASSISTANT, USER)
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: Signature letter of a turn that has to go, and of a role that the grammar does not know.
MUST_GO, OTHER = "d", "x"
_LEGAL = ("su", "ua", "au")

_SPACE = " \t\n\x0b\x0c\r"
_LONGEST = (1 << 63) - 1
_PLAN = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"

Node = tuple[tuple[int, ...], str]


def _settled(options: list[dict[str, int]]) -> Node:
    """Least cost and first edit for each place, given the cost of every edit but inserting."""
    least = [min(found.values(), default=_LONGEST) for found in options]
    for _ in range(len(least)):
        least = [min(cost, COSTS[INSERT] + least[NEXT[at]]) for at, cost in enumerate(least)]
    edits = "".join(min(e for e, cost in (found | {INSERT: COSTS[INSERT] + least[NEXT[at]]}).items() if cost == least[at])
                    for at, found in enumerate(options))
    return tuple(least), edits


#: After the last turn a conversation may end at the start or after an assistant's turn.
END: Node = _settled([{" ": 0}, {}, {}, {" ": 0}])


def before(letter: str, rest: Node) -> Node:
    """The node for a turn of this signature letter in front of ``rest``."""
    costs, options = rest[0], []
    stays = CUT_OFF_COST if letter.isupper() else 0
    for at in range(4):
        found = {DELETE: COSTS[DELETE] + costs[at]}
        if letter != MUST_GO:
            found[REROLE] = COSTS[REROLE] + stays + costs[NEXT[at]]
            kept = _KEPT.get((at, letter.lower()))
            if kept is not None:
                found[KEEP] = COSTS[KEEP] + stays + costs[kept]
        options.append(found)
    return _settled(options)


def cheapest_edits(signatures: Iterator[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits of each signature; signatures that end alike should follow each other.

    The path through the automaton to the last signature is at hand, so only the letters before the
    common end cost new nodes.
    """
    path, last = [END], ""
    for signature in signatures:
        shared = 0
        if signature == last:
            shared = len(last)
        else:
            for a, b in zip(reversed(signature), reversed(last)):
                if a != b:
                    break
                shared += 1
        del path[shared + 1:]
        for letter in reversed(signature[:len(signature) - shared]):
            path.append(before(letter, path[-1]))
        if signature != last or not shared:
            edits, at, left = [], START, len(signature)
            while (edit := path[left][1][at]) != " ":
                edits.append(edit)
                if edit == KEEP:
                    at = _KEPT[at, signature[-left].lower()]
                elif edit != DELETE:
                    at = NEXT[at]
                if edit != INSERT:
                    left -= 1
            answer = path[-1][0][START], "".join(edits)
        last = signature
        yield answer


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns with the columns that set their order: turn with nulls first, then role and text.

    Of the text its beginning and a hash are compared, so that the order can be had without it.
    """
    sound = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    return sound.withColumns({"begin": F.substring("text", 1, 32), "same": F.xxhash64("role", "text")})


_ORDER = ("turn", "role", "begin", "same")


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns in order: rows (conv_id, turn, initial, fault, same)."""

    def summary(conv: int | None, turns: list[int], letters: list[str], initials: list[str]) -> tuple:
        spread = turns[-1] - turns[0] + 1 - len(set(turns)) if turns else 0
        illegal = sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:]))
        return conv, min(spread, _LONGEST), *(faults[f] for f in ("blank", "duplicate", "truncated")), illegal, "".join(letters)

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "signature"]
    current: object = summary  # no conversation yet
    for batch in batches:
        rows = []
        for conv, turn, initial, fault, same in zip(*(c.to_pylist() for c in batch.columns)):
            if conv != current or current is summary:
                if current is not summary:
                    rows.append(summary(current, turns, letters, initials))
                current, turns, letters, initials, seen = conv, [], [], [], set()
                faults = dict.fromkeys(("blank", "duplicate", "truncated", "none"), 0)
            if turn is not None:
                turns.append(turn)
            if fault != "blank" and same in seen:
                fault = "duplicate"
            seen.add(same)
            faults[fault] += 1
            letter = initial if initial in ("s", "u", "a") else OTHER
            letters.append(MUST_GO if fault in ("blank", "duplicate") else letter.upper() if fault == "truncated" else letter)
            initials.append(initial)
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], _SUMMARY)
    if current is not summary:
        yield pa.RecordBatch.from_pylist([dict(zip(names, summary(current, turns, letters, initials)))], _SUMMARY)


_SUMMARY = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal")),
                      ("signature", pa.string())])


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the signature, the last column, by cost and edits. The path lives on between batches."""
    held: list[pa.RecordBatch] = []

    def signatures() -> Iterator[str]:
        for batch in batches:
            held.append(batch)
            yield from batch.column(6).to_pylist()

    answers = cheapest_edits(signatures())
    for first in answers:
        batch = held.pop()
        costs, audits = zip(first, *(next(answers) for _ in range(batch.num_rows - 1)))
        yield pa.RecordBatch.from_arrays([*batch.columns[:6], pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                         names=[*batch.schema.names[:6], "cost", "audit"])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id; gaps, the turn numbers missing between the least and the greatest; the number of
    turns that are blank, that repeat the role and text of an earlier one, or whose text does not end
    with a sentence mark, each turn counted once, for the first of these; illegal, the neighbours whose
    roles may not follow each other; cost; and audit, the initials of the edits Delete, Insert, Keep and
    Rerole in order. Blank and repeated turns are always deleted. Among equally cheap repairs the one
    whose audit sorts first is taken.

    A null role or text counts as one space. Turns without a number come first; turns that share one are
    ordered by role and text. A null conv_id is a conversation too. No turns give no rows.
    """
    end = F.rtrim(F.col("text"), F.lit(_SPACE))
    fault = F.when(end == "", "blank").when(F.right(end, F.lit(1)).isin(".", "!", "?"), "none").otherwise("truncated")
    ordered = (_ordered_turns(turns).select("conv_id", *_ORDER, F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
               .repartition("conv_id").sortWithinPartitions("conv_id", *_ORDER))
    found = ordered.select("conv_id", "turn", "initial", "fault", "same").mapInArrow(
        _summaries, "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, signature string").checkpoint()
    # Many conversations may have one signature: the id lets the ranges cut between them.
    ending = [F.reverse("signature"), F.col("conv_id")]
    return found.repartitionByRange(*ending).sortWithinPartitions(*ending).mapInArrow(_solve, _PLAN)


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's plan followed by its turns in order, in one task."""
    ordered = _ordered_turns(turns).select("conv_id", F.lit(1).alias("part"), *_ORDER, "text", F.lit(None).cast(_struct()).alias("plan"))
    heads = plans.select("conv_id", F.lit(0).alias("part"), *(F.lit(None).cast(ordered.schema[c].dataType).alias(c) for c in (*_ORDER, "text")),
                         F.struct(*plans.columns).alias("plan"))
    return (heads.unionByName(ordered).repartition("conv_id").sortWithinPartitions("conv_id", "part", *_ORDER)
            .select("part", "role", "text", "plan"))


def _struct() -> str:
    return "struct<" + ",".join(c.strip().replace(" ", ":") for c in _PLAN.split(",")) + ">"


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[tuple[str, str, str]]]]:
    """Per conversation its plan and an iterator over its repaired turns (edit, role, text)."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))

    def repaired(audit: str) -> Iterator[tuple[str, str, str]]:
        at = START
        for edit in audit:
            role, text = ("", "") if edit == INSERT else next(rows)[1:3]
            if edit == DELETE:
                continue
            if edit == KEEP:
                at = _KEPT[at, role[0]]
            else:
                at = NEXT[at]
                role = _ROLES[at]
            yield edit, role, text

    for _, _, _, plan in rows:
        turns = repaired(plan["audit"])
        yield plan, turns
        for _ in turns:  # whatever was not asked for still has to pass
            pass


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: rows (conv_id, position from 0, edit, role, text).

    ``plans`` is ``plan_repairs(turns)``. A conversation with nothing left has no rows.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for plan, found in _repaired(batches):
            for position, turn in enumerate(found):
                rows.append((plan["conv_id"], position, *turn))
                if len(rows) == 1000:
                    yield batch(rows)
                    rows = []
        if rows:
            yield batch(rows)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                          names=["conv_id", "position", "edit", "role", "text"])

    return _with_plans(turns, plans).mapInArrow(repair, "conv_id bigint, position bigint, edit string, role string, text string")


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``plans`` with the SHA-256 of each repaired conversation, written as ``role:text`` lines."""
    names = [c.split()[0] for c in _PLAN.split(",")]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        for plan, found in _repaired(batches):
            sha, joint = hashlib.sha256(), ""
            for _, role, text in found:
                sha.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
            done.append(plan | {"repaired_sha256": sha.hexdigest()})
            if len(done) == 1000:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)

    schema = pa.schema([(c, pa.string() if c == "audit" else pa.int64()) for c in names] + [("repaired_sha256", pa.string())])
    return _with_plans(turns, plans).mapInArrow(digest, _PLAN + ", repaired_sha256 string")
