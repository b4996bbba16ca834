"""Repairing conversations and the tree of their beginnings, against plain versions.

All conversations here are made up."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from lakeaudit.llm import jobs, prefix_tree, repair

CHATS = "conv_id bigint, turn bigint, role string, text string, extra int"


def chats(spark, *rows):
    return spark.createDataFrame([(*r, 1) for r in rows], CHATS)


def best_first(turns):
    """Cheapest edits by Dijkstra's algorithm over whole (cost, letters) pairs."""
    todo, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, at, state = heapq.heappop(todo)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in ("", "a"):
            return cost, letters
        speaker = "a" if state == "u" else "u"
        heapq.heappush(todo, (cost + 3, letters + "I", at, speaker))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(todo, (cost + 4, letters + "D", at + 1, state))
            if fault not in ("blank", "duplicate"):
                short = 3 * (fault == "truncated")
                heapq.heappush(todo, (cost + 3 + short, letters + "R", at + 1, speaker))
                if initial in {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}[state]:
                    heapq.heappush(todo, (cost + short, letters + "K", at + 1, initial))


def test_edits_are_the_cheapest_and_come_first():
    rng = random.Random(4)
    for size in [*range(10)] * 200 + [300]:
        turns = tuple((rng.choice(("s", "u", "u", "a", "a", "x", "")), rng.choice(("", "", "", "blank", "duplicate", "truncated")))
                      for _ in range(size))
        assert repair.cheapest_edits(turns) == best_first(turns), turns


def test_long_conversations_take_time_in_proportion(monkeypatch):
    tried = []
    steps = repair.steps
    monkeypatch.setattr(repair, "steps", lambda *a: tried.append(1) or steps(*a))
    rng = random.Random(5)
    turns = tuple((rng.choice("suuaa"), rng.choice(("", "", "blank", "truncated"))) for _ in range(5_000))
    repair.cheapest_edits(turns)
    assert len(tried) < 40 * len(turns)


def test_repairs(spark):
    table = chats(
        spark,
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi!"), (2, 1, "user", "Hi!"), (2, 4, "user", "What now?"), (2, 5, "assistant", "No idea"),
        (3, None, None, None), (3, 2, "assistant", "So."),
        (None, 0, "user", "Who am I?"))
    plans = repair.plan_repairs(table)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 2, 10, "KDIKK"),
                     3: (0, 1, 0, 0, 1, 7, "DIK"), None: (0, 0, 0, 0, 0, 3, "KI")}
    assert (found[2][5], found[2][6]) == best_first((("u", ""), ("u", "duplicate"), ("u", ""), ("a", "truncated")))
    turns = {(r.conv_id, r.place): (r.role, r.text) for r in repair.repaired_turns(table, plans).collect()}
    assert [turns[3, i] for i in (0, 1)] == [("user", ""), ("assistant", "So.")]
    assert [turns[None, i] for i in (0, 1)] == [("user", "Who am I?"), ("assistant", "")]
    more = {r.conv_id: r for r in jobs.conversation_repairs(table, chats(spark, (1, 0, "", ""), (9, 0, "", ""))).collect()}
    assert set(more) == {1, 9} and (more[9].cost, more[9].audit) == (0, "")
    assert more[9].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert more[1].repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hi!\nassistant:Hello.").hexdigest()


def plain_tree(sequences):
    """Every row of the tree, by listing all beginnings."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sequences.items():
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    rows = set()
    for node, ids in members.items():
        under = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                  sum(len(n) == len(node) + 1 for n in under), sum(n not in parents for n in under),
                  sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n),
                  hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("longest", [1, 6, 21])
def test_tree_of_beginnings(spark, longest):
    rng = random.Random(longest)
    sequences = {i: tuple((rng.choice(("user", "assistant")), rng.choice(("é", "no"))) for _ in range(rng.randint(0, longest)))
                 for i in range(40)}
    sequences[50] = sequences[51] = tuple(("user", "same") for _ in range(longest))
    rows = [(c, t, *turn) for c, turns in sequences.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in sequences], "conv_id bigint")
    assert {tuple(r) for r in prefix_tree.shared_beginnings(chats(spark, *rows), ids).collect()} == plain_tree(sequences)


def test_odd_and_empty_conversations(spark):
    odd = chats(spark, (None, None, None, None), (1, None, "user", None), (1, 0, None, "x" * 100_000), (1, 0, None, "x" * 100_000))
    rows = prefix_tree.shared_beginnings(odd).collect()
    assert {(r.conv_id, r.depth, r.n_convs) for r in rows} == {(1, 0, 2), (None, 1, 1), (1, 1, 1), (1, 2, 1), (1, 3, 1)}
    assert prefix_tree.shared_beginnings(odd.limit(0)).count() == 0
    assert repair.plan_repairs(odd.limit(0)).count() == 0 and jobs.conversation_repairs(odd.limit(0)).count() == 0
    assert {r.conv_id: r.audit for r in repair.plan_repairs(odd).collect()} == {None: "D", 1: best_first(
        (("u", "blank"), ("", "truncated"), ("", "duplicate")))[1]}
