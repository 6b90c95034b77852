import functools
import random
import sys

from tabulon.llm.dialogue_repair import Alignment, repair, repair_dialogues

#: What may follow each state of a sound dialogue; it may end in `start` or `a`.
FOLLOWS = {"start": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns: str) -> tuple[int, str]:
    """Least cost and edits by trying every edit in every state of the pattern."""

    @functools.cache
    def rest(i: int, state: str, inserts: int) -> tuple[float, str]:
        found = [(0, "")] if i == len(turns) and state in ("start", "a") else []

        def go(cost: int, edit: str, *to) -> None:
            later = rest(*to)
            found.append((cost + later[0], edit + later[1]))

        if i < len(turns):
            go(2, "D", i + 1, state, 0)
        for letter in FOLLOWS[state]:
            if letter != "s" and inserts < 3:
                go(5, "I", i, letter, inserts + 1)
            if i < len(turns) and turns[i] != "x":
                cut = 5 if turns[i].isupper() else 0
                if turns[i].lower() == letter:
                    go(cut, "K", i + 1, letter, 0)
                elif letter != "s":
                    go(cut + 1, "R", i + 1, letter, 0)
        return min(found, default=(float("inf"), ""))

    return rest(0, "start", 0)


def test_repairs_match_trying_everything():
    rng = random.Random(5)
    for n in range(2000):
        turns = "".join(rng.choices("suaoxSUA", (2, 6, 6, 1, 1, 1, 1, 1), k=n % 14))
        assert Alignment(turns).cheapest() == plain_repair(turns), turns


def test_long_dialogue():
    rng = random.Random(6)
    turns = "".join(rng.choice("uaxU") if rng.random() < 0.1 else "ua"[i % 2] for i in range(900))
    limit = sys.getrecursionlimit()
    sys.setrecursionlimit(20_000)
    assert Alignment(turns).cheapest() == plain_repair(turns)
    sys.setrecursionlimit(limit)
    cost, audit, source, roles = repair("ua" * 5000 + "u")
    assert cost == 2 and audit.count("D") == 1 and len(source) == 10_000


def test_faults_and_repaired_turns(spark):
    # Made-up dialogues with deliberate faults.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 3, "assistant", "Hello."), (1, 3, "assistant", "Hello."), (1, 4, "user", "And th"),
        (2, None, None, None), (2, 5, "user", " \n"),
        (3, 1, "user", "One?"), (3, 2, "user", "Two. \t"),
        (None, 1, "user", "Alone."),
    ]
    got = {r.conv_id: r for r in repair_dialogues(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (1, 0, 1, 1, 1, 4, "KKKDD")
    assert [tuple(t) for t in one.repaired] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")]
    assert (got[2].gaps, got[2].blank, got[2].audit, got[2].repaired) == (0, 2, "DD", [])
    assert (got[3].illegal, got[3].cost, got[3].audit) == (1, 1, "KR") and got[3].repaired[1].role == "assistant"
    assert got[None].audit == "D"
    assert repair_dialogues(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
