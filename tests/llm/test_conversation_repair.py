"""All conversations here are made up for the tests."""

import hashlib
import random
import re

import pytest

from wedgeworks.llm.conversation_repair import COSTS, CUT_OFF_COST, cheapest_edits, plan_repairs, repaired_digests, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SOUND = re.compile(r"(s?(ua)+)?")


def brute_force(signature: str) -> tuple[int, str]:
    """The cheapest edits by trying all of them up to a cost."""
    best = (COSTS["D"] * len(signature) + 1, "")

    def go(left: str, cost: int, roles: str, audit: str) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if not left and SOUND.fullmatch(roles):
            best = min(best, (cost, audit))
        for role in "ua":
            go(left, cost + COSTS["I"], roles + role, audit + "I")
        if left:
            stays = CUT_OFF_COST if left[0].isupper() else 0
            go(left[1:], cost + COSTS["D"], roles, audit + "D")
            if left[0] != "d":
                for role in "ua":
                    go(left[1:], cost + COSTS["R"] + stays, roles + role, audit + "R")
                go(left[1:], cost + stays, roles + left[0].lower(), audit + "K")

    go(signature, 0, "", "")
    return best


def test_cheapest_edits_equal_brute_force():
    rng = random.Random(5)
    signatures = {"".join(rng.choices("dsuaxSUAX", weights=(2, 3, 5, 5, 1, 1, 2, 2, 1), k=rng.randrange(7))) for _ in range(300)}
    ordered = sorted(signatures, key=lambda s: s[::-1])
    assert list(cheapest_edits(iter(ordered))) == [brute_force(s) for s in ordered]
    shuffled = rng.sample(ordered, len(ordered)) + ["", "", "ua", "ua"]
    assert list(cheapest_edits(iter(shuffled))) == [brute_force(s) for s in shuffled]


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
        (2, 3, "user", "Hello."), (2, 3, "user", "Hello."), (2, 7, "assistant", "It stops he"), (2, None, "user", " \t"),
        (3, 0, "assistant", "Yes."), (3, 1, "assistant", "No."),
        (4, 0, None, None), (5, None, "user", "x" * 50_000 + "."), (5, None, "assistant", "é?\n"),
        (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_faults_edits_and_text(turns):
    plans = plan_repairs(turns)
    found = {r.conv_id: tuple(r)[1:] for r in repaired_digests(turns, plans).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Hello.", "assistant:Hi!")),
        2: (3, 1, 1, 1, 2, 8, "DDDD", sha()),
        3: (0, 0, 0, 0, 1, 1, "RK", sha("user:Yes.", "assistant:No.")),
        4: (0, 1, 0, 0, 0, 2, "D", sha()),
        5: (0, 0, 0, 0, 0, 2, "RR", sha("user:é?\n", "assistant:" + "x" * 50_000 + ".")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:Who?", "assistant:Me.")),
    }
    rows = [tuple(r)[1:] for r in repaired_turns(turns, plans).where("conv_id = 3").orderBy("position").collect()]
    assert rows == [(0, "R", "user", "Yes."), (1, "K", "assistant", "No.")]


def test_empty_table_and_other_columns(spark, turns):
    assert plan_repairs(turns.limit(0)).count() == 0
    more = turns.selectExpr("*", "1 as part", "'x' as plan", "2 as audit")
    assert sorted(map(str, plan_repairs(more).collect())) == sorted(map(str, plan_repairs(turns).collect()))
    assert repaired_digests(more, plan_repairs(more)).count() == 6
