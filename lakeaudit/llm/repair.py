"""Repairing the structure of damaged conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by exchanges of
a user's and an assistant's turn.  Blank and repeated turns must go.  What else to
keep, delete, insert or give to the other speaker is decided for each conversation
by depth-first branch and bound over its turns' roles and faults, without texts.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeaudit.llm.runs import map_runs, together

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# Longer conversations than this are hardly ever alike, so their edits aren't remembered.
REMEMBERED = 64

# Where a conversation stands after its last turn, and what may follow:
# nothing yet, a system turn, a user's turn, a finished exchange.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
FINISHED = ("", "a")

_VISIBLE = r"[^\x20\x09-\x0D]"
_FINISHED_TEXT = r"[.!?][\x20\x09-\x0D]*\z"
# A turn's place among others of the same number; equal turns are interchangeable.
_ORDER = ("role", "head", "digest")


def steps(turn: tuple[str, str] | None, state: str):
    """(letter, state after it, cost, turns used) of each edit that can come next, in
    the order of their letters: Delete, Insert, Keep, Rerole.  ``turn`` is a role's
    initial and a fault, or None behind the last turn."""
    speaker = "a" if state == "u" else "u"
    if turn is None:
        return [("I", speaker, INSERT, 0)]
    initial, fault = turn
    if fault in ("blank", "duplicate"):
        return [("D", state, DELETE, 1), ("I", speaker, INSERT, 0)]
    short = TRUNCATED if fault == "truncated" else 0
    found = [("D", state, DELETE, 1), ("I", speaker, INSERT, 0)]
    if initial in NEXT[state]:
        found.append(("K", NEXT[state][initial], short, 1))
    return [*found, ("R", speaker, REROLE + short, 1)]


def suffix_bounds(turns) -> list[dict[str, int]]:
    """The least that the turns from each one on can cost after each state, if the
    last exchange may stay unfinished."""
    bounds = [dict.fromkeys(NEXT, 0)]
    for turn in reversed(turns):
        after = bounds[-1]
        here = {s: min(cost + after[to] for _, to, cost, used in steps(turn, s) if used) for s in NEXT}
        # One inserted turn can come first; a second one would lead back.
        bounds.append({s: min(here[s], INSERT + here["a" if s == "u" else "u"]) for s in NEXT})
    return bounds[::-1]


def cheapest_edits(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """The least cost of edits that make the conversation sound, and their letters;
    among equally cheap ones, those that come first in ASCII order.

    Edits are tried in the order of their letters.  So of two ways to reach a node
    (a turn and a state) at equal cost the first one is the better, and a node needs
    to remember only its least cost.
    """
    bounds = suffix_bounds(turns)
    # At most two inserted turns finish what the bound leaves unfinished.
    best, audit = bounds[0][""] + 2 * INSERT + 1, ""
    least: dict[tuple[int, str], int] = {}
    path: list[str] = []
    stack = [(0, "", 0, 0, "")]
    while stack:
        at, state, cost, depth, letter = stack.pop()
        if cost + bounds[at][state] >= best or cost >= least.get((at, state), best):
            continue
        least[at, state] = cost
        del path[depth:]
        path.append(letter)
        if at == len(turns) and state in FINISHED:
            best, audit = cost, "".join(path)
            continue
        turn = turns[at] if at < len(turns) else None
        stack += [(at + used, to, cost + more, depth + 1, edit)
                  for edit, to, more, used in reversed(steps(turn, state))]
    return best, audit


@lru_cache(maxsize=50_000)
def remembered_edits(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    return cheapest_edits(turns)


def _turns(conversations: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                                F.left(text, F.lit(64)).alias("head"), F.md5(text).alias("digest"))


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """How to repair every conversation: ``conv_id, gaps, blank, duplicate, truncated,
    illegal, cost, audit``.

    ``conversations`` has ``conv_id, turn, role, text``; turns of equal number, and
    those without one, which come first, follow each other by role and text.  Null
    roles and texts count as empty, rows without an id as one conversation.

    The counts tell how many turn numbers are missing, how many turns are blank,
    repeat an earlier role and text, or stop without a final mark (each turn counts
    for the first of these), and how many neighbours don't follow each other as
    system, user and assistant do.  ``audit`` has a letter for each edit in order:
    Keep, Rerole, Delete, Insert.
    """
    def work(rows):
        turns, said, numbers, low, high, last = [], set(), 0, None, None, None
        for turn, role, visible, finished, digest in rows:
            if turn is not None and turn != high:   # in ascending order
                low, high, numbers = turn if low is None else low, turn, numbers + 1
            fault = ("blank" if not visible else "duplicate" if (role, digest) in said
                     else "" if finished else "truncated")
            said.add((role, digest))
            turns.append((role[:1], fault))
        pairs = [a[0] + b[0] for a, b in zip(turns, turns[1:])]
        faults = [f for _, f in turns]
        edits = remembered_edits if len(turns) <= REMEMBERED else cheapest_edits
        yield (high - low + 1 - numbers if numbers else 0,
               *map(faults.count, ("blank", "duplicate", "truncated")),
               sum(p not in ("su", "ua", "au") for p in pairs), *edits(tuple(turns)))

    # Texts stay behind: a conversation's turns come as a few bytes each.
    light = (_turns(conversations).withColumns({"visible": F.col("text").rlike(_VISIBLE),
                                                "finished": F.col("text").rlike(_FINISHED_TEXT)}).drop("text"))
    return map_runs(together(light, ["conv_id"], ["turn", *_ORDER]), ["conv_id"],
                    ["turn", "role", "visible", "finished", "digest"], work,
                    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                    "cost bigint, audit string")


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations, ``conv_id, place, role, text``, each
    conversation's together and in order.

    ``plans`` are those of ``plan_repairs`` for the same conversations."""
    turns = _turns(conversations)
    audits = plans.select("conv_id", "audit", *[F.lit(None).cast(turns.schema[c].dataType).alias(c)
                                                for c in turns.columns if c != "conv_id"])
    both = audits.unionByName(turns.withColumn("audit", F.lit(None).cast("string")))

    def work(rows):
        audit = next(rows)[0]
        system = (len(audit) - audit.count("D")) % 2
        place = 0
        for letter in audit:
            role, text = next(rows)[1:] if letter != "I" else ("", "")
            if letter == "D":
                continue
            if letter != "K":
                role = "user" if (place - system) % 2 == 0 else "assistant"
            yield place, role, text
            place += 1

    order = [F.col("audit").isNull(), "turn", *_ORDER]
    return map_runs(together(both, ["conv_id"], order), ["conv_id"], ["audit", "role", "text"], work,
                    "place int, role string, text string")
