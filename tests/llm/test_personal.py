"""Personal data in texts.  All addresses, numbers and secrets here are made up."""

import random
import re

import numpy as np
import pytest

from lakeaudit.llm import personal
from lakeaudit.llm.boosting import boost

# The fixed formats, as plain patterns.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def model():
    return personal.fit(["Some plain words that stand around other words in a text."] * 3)


def plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1]))
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 16 <= len(digits) <= 19 and total % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]:
                found.append((kind, *m.span()))
    return found


def test_rules_equal_plain_patterns():
    rng = random.Random(2)
    for n in range(20_000):
        text = "".join(rng.choices("12 -. 4" if n % 4 == 0 else "aZ.@@-+ ()12345 .0é_%:", k=rng.randint(0, 60)))
        assert personal.rule_spans(text) == plain_spans(text), text


@pytest.mark.parametrize("run", ["1", "a", "a.b-", "1 ", "1.", "+1 ", "@", "a@", "A1", "1:", "(", "DE12 ", "a (at) "])
def test_long_runs_are_read_in_one_go(run, model):
    """A pattern that starts anew at every character would take hours."""
    personal.find_spans(run * (1_000_000 // len(run)), model)


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(4_000, 5))
    answers = ((rows[:, 1] > 0) ^ (rows[:, 3] > 0.5)).astype(int)
    trees = boost(rows[:3_000], answers[:3_000])
    assert ((trees.chances(rows[3_000:]) > 0.5) == answers[3_000:]).mean() > 0.95


def test_further_kinds_are_found_by_context(model):
    rng = random.Random(11)
    counts = {(p, h): 0 for p in (0, 1) for h in (False, True)}
    for _ in range(2_000):
        _, words, value, is_personal = personal._examples(rng)
        text = f"Other words, then {words}{value} and so on"
        start = text.index(words + value) + len(words)
        rules, further = personal.find_spans(text, model)
        counts[is_personal, any(a < start + len(value) and b > start for _, a, b in rules + further)] += 1
    assert counts[1, True] > 0.95 * (counts[1, True] + counts[1, False])
    assert counts[0, True] < 0.02 * (counts[0, True] + counts[0, False])


def test_documents(spark, model):
    texts = ["write to jo@mail.example.org now", None, "", "nothing 12 here", "é +1 (017) 555-7713, 1.2.3.4",
             'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"', "x " * 100_000 + "a@b.cd"]
    docs = spark.createDataFrame([(i, t, "web") for i, t in enumerate(texts)] + [(None, texts[0], None)] * 2,
                                 "doc_id bigint, text string, spans string")
    rows = personal.find_personal_data(docs, model).collect()
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in rows}
    assert len(rows) == len(texts) + 2
    assert found == {0: [("email", 9, 28)], None: [("email", 9, 28)], 1: [], 2: [], 3: [], 5: [("secret", 9, 49)],
                     4: [("ip", 21, 28), ("phone", 2, 19)], 6: [("email", 200_000, 200_006)]}
    cleaned = personal.redact(docs, model)
    assert cleaned.schema == docs.schema
    kept = {r.doc_id: r.text for r in cleaned.collect()}
    assert (kept[0], kept[1], kept[4], kept[5]) == ("write to [email] now", None, "é [phone], [ip]", 'token = "[secret]"')
    nothing = docs.limit(0)
    assert personal.find_personal_data(nothing, personal.learn(nothing)).count() == 0
