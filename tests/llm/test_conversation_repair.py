"""Conversation repair against an enumeration of all edits, on small made-up chats."""

import hashlib
import itertools
import random
import re

from fleetscope.llm import conversation_repair as repair

TURNS = "conv_id long, turn long, role string, text string, place string, edit int"
ROLES = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
TEXTS = ["Hello.", "Hello.", "Is it?", "cut off", "and then ", "", " \t\n", "é中!", None, "Yes! \n"]


def word_end(text):
    return "".join(re.findall(r"[^\x20\x09-\x0D]", text))[-1:]


def faults_of(turns):
    seen, found = set(), []
    for turn in turns:
        end = word_end(turn[1])
        found.append("blank" if not end else "duplicate" if turn in seen else "truncated" if end not in ".!?" else None)
        seen.add(turn)
    return found


def cheapest(turns):
    """Cost, edits and repaired turns, from every combination of edits and of inserted turns."""
    options = []
    for (role, text), fault in zip(turns, faults_of(turns)):
        cut = 5 if fault == "truncated" else 0
        choice = [(2, "D", None)]
        if fault not in ("blank", "duplicate"):
            choice += [(cut, "K", (role, text))] + [(cut + 1, "R", (new, text)) for new in ("user", "assistant")]
        options.append(choice)
    inserts = [[]] + [[(5, "I", (role, ""))] for role in ("user", "assistant")] + [[(5, "I", ("user", "")), (5, "I", ("assistant", ""))]]
    best = None
    for edits in itertools.product(*options):
        for where in range(len(turns) + 1):
            for extra in inserts:
                steps = [*edits[:where], *extra, *edits[where:]]
                kept = [turn for _, _, turn in steps if turn]
                if all(role for role, _ in kept) and re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in kept)):
                    found = (sum(s[0] for s in steps), "".join(s[1] for s in steps), kept)
                    best = min(best or found, found, key=lambda f: f[:2])
    return best


def made_up(seed, conversations, longest):
    pick = random.Random(seed)
    return [(i, pick.choice([0, 1, 2, 5, None]), pick.choice(ROLES), pick.choice(TEXTS), "x", i)
            for i in range(conversations) for _ in range(pick.randint(1, longest))]


def ordered(rows, conv_id):
    turns = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text, *_ in rows if c == conv_id))
    return [turn[2:] for turn in turns]


def test_report_equals_trying_all_edits(spark):
    rows = made_up(7, 60, 5)
    # conversation 60 has no turns left
    ids = spark.createDataFrame([(i,) for i in [*range(61), 3, 3]], "conv_id long")
    got = {r["conv_id"]: r for r in repair.repair_report(spark.createDataFrame(rows, TURNS), ids).collect()}
    assert len(got) == 61
    for i in range(60):
        turns = ordered(rows, i)
        cost, audit, kept = cheapest(turns)
        faults = faults_of(turns)
        numbers = [r[1] for r in rows if r[0] == i and r[1] is not None]
        text = "\n".join(f"{role}:{said}" for role, said in kept)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        assert tuple(got[i])[1:] == (
            max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(pair not in ("su", "ua", "au") for pair in pairs), cost, audit, hashlib.sha256(text.encode()).hexdigest())
    assert tuple(got[60])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_repaired_turns_and_empty_table(spark):
    chat = [(1, 0, "user", "Hi there."), (1, 1, "user", "I am well."), (1, 2, "user", "Hi there."), (2, None, "assistant", "Alone.")]
    faults = repair.find_faults(spark.createDataFrame(chat, "conv_id long, turn long, role string, text string"))
    steps = repair.apply_repairs(faults, repair.plan_repairs(faults)).orderBy("conv_id", "step").collect()
    assert [(s["edit"], s["role"], s["text"]) for s in steps] == [
        ("K", "user", "Hi there."), ("R", "assistant", "I am well."), ("D", None, None), ("D", None, None)]
    none = spark.createDataFrame([], TURNS)
    assert repair.repair_report(none, none).count() == 0


def test_edits_leave_memory_early_and_long_chats_stay_linear():
    repairer, open_turns = repair.Repairer(), 0
    for place in range(20_000):
        open_turns += 1 - len(repairer.add(place, "ua"[place % 2], None))
        assert open_turns < 10
    # one role only: what is best for the first turn depends on the last one
    repairer, final = repair.Repairer(), []
    for place in range(20_001):
        final += repairer.add(place, "u", None)
    assert "".join(node.edits for node in final + repairer.finish()) == "D" + "KR" * 10_000
