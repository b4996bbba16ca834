"""Personal data in texts: fixed rules for common formats, boosted trees for the rest.

E-mail addresses, IP addresses, card and phone numbers written in full are found by
rules.  For what these miss, generous patterns propose spans, which may overlap.
Boosted trees judge each one by its format and by the words before it, and those
above their kind's threshold are taken.  No text comes with marked personal data, so
the trees learn from made-up values, and harmless ones that look alike, put into
texts of the corpus.
"""

from __future__ import annotations

import random
import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeaudit.llm.batches import map_batches, small_batches
from lakeaudit.llm.boosting import Trees, boost

# The trees are fitted on Spark's driver, on as many made-up examples, each put into a
# stretch of another text.
EXAMPLES = 4_000
STRETCH = 400
PRECISION = 0.995

# In the order in which spans are listed; the rules know the first four.
KINDS = ("email", "ip", "card", "phone", "iban", "id", "secret")
RULE_KINDS = KINDS[:4]

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Proposals beyond the rules.  Each starts at the beginning of a run of its
# characters, so that long runs are read once.
_PROPOSALS = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]++ ?(?:[\[(](?:at|AT|@)[\])]|@) ?[A-Za-z0-9-]++"
                        r"(?: ?(?:[\[(](?:dot|DOT|\.)[\])]|\.) ?[A-Za-z0-9-]++)+"),
    "ip": re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){3,7}(?![\w:])"),
    "iban": re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
    "secret": re.compile(r"(?<![\w+/-])(?=[^0-9]{0,40}[0-9])[\w+/-]{12,200}+={0,2}(?![\w+/-])"),
}
_NUMBER = re.compile(r"(?<![0-9])[(]?[0-9][0-9 ()./-]*[0-9]")
_GATE = re.compile(r"[0-9@]|[\[(](?:at|AT)[\])]")

# Words that announce a kind of personal data, and words that announce something else.
CUES = {
    "phone": "phone tel tél telefon teléfono téléphone mobile mobil handy cell fax call whatsapp appel ruf",
    "secret": "token secret password passwort passwd pwd key apikey api_key bearer credential contraseña",
    "card": "card karte carte tarjeta visa mastercard amex credit",
    "bank": "iban account konto compte cuenta bank",
    "id": "ssn social passport ausweis passeport identity dni nir license",
    "contact": "mail email contact write kontakt schreib",
    "other": "order invoice isbn issn version commit checksum sha1 md5 uuid serial ref build date page rechnung "
             "facture bestellung article total price doi patent model",
}
_CUE_OF = {word: i for i, words in enumerate(CUES.values()) for word in words.split()}
_WORD = re.compile(r"[^\W\d]+")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def checks_97(iban: str) -> bool:
    """Whether an account number's check digits are right."""
    plain = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the rules find, in the order of kinds and places."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", max(end, at + 1))
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in _DIGIT_GROUPS.finditer(text):
        if m.end() - m.start() >= 16:
            digits = only_digits(m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(only_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def proposals(text: str) -> list[tuple[str, int, int]]:
    """Spans that may hold personal data of a kind."""
    found = [(kind, *m.span()) for kind, pattern in _PROPOSALS.items() for m in pattern.finditer(text)]
    for m in _NUMBER.finditer(text):
        if m.end() - m.start() >= 7:
            digits = len(only_digits(m[0]))
            found += [(kind, *m.span()) for kind, low, high in (("card", 12, 19), ("phone", 7, 15), ("id", 8, 15))
                      if low <= digits <= high]
    return found


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """What a proposed span looks like and what stands around it."""
    span = text[start:end]
    digits = only_digits(span)
    letters = sum(c.isalpha() for c in span)
    groups = re.findall(r"[0-9]+", span)
    before = text[max(0, start - 40):start]
    cues = [0.0] * len(CUES)
    for nearness, word in enumerate(_WORD.findall(before.lower())[-4:], 1):
        if word in _CUE_OF:
            cues[_CUE_OF[word]] = float(nearness)
    return [KINDS.index(kind), len(span), len(digits), letters, len(span) - len(digits) - letters, len(set(span)),
            sum(c.isupper() for c in span), len(groups), max(map(len, groups), default=0), len(groups[0]) if groups else 0,
            digits.startswith("0"), span.startswith("("), bool(digits) and luhn(digits), "." in span, "/" in span, "-" in span,
            kind == "iban" and checks_97(span), all(c in string.hexdigits for c in span), bool(re.match(r"(19|20)\d\d\D", span)),
            bool(re.search(r"\D(19|20)\d\d$", span)), sum(a.isalpha() != b.isalpha() for a, b in zip(span, span[1:])),
            before[-1:] in ('"', "'", "=", ":"), text[start - 1:start].isalnum(), text[end:end + 1].isalnum(), *cues]


def _examples(rng: random.Random):
    """A made-up value with the words before it, its kind, and whether it is personal."""
    def digits(n):
        return "".join(rng.choices(string.digits, k=n))

    def mixed(n):
        return "".join(rng.choices(string.ascii_letters + string.digits, k=n))

    def hexadecimal(n):
        return "".join(rng.choices("0123456789abcdef", k=n))

    def checked(n):
        body = digits(n - 1)
        return next(body + d for d in string.digits if luhn(body + d))

    def iban():
        country, body = rng.choice(("DE", "FR", "ES", "GB", "NL")), digits(rng.randint(12, 22))
        code = next(f"{country}{c:02d}{body}" for c in range(2, 99) if checks_97(f"{country}{c:02d}{body}"))
        return " ".join(code[i:i + 4] for i in range(0, len(code), 4)) if rng.random() < .5 else code

    def words(n):
        return ["".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8))) for _ in range(n)]

    def cue(*names):
        return rng.choice(" ".join(CUES[n] for n in names).split()) + rng.choice((": ", " ", " = ", '="', ' = "', ". "))

    phone = rng.choice((f"0{digits(3)} {digits(6)}", f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}",
                        f"0{digits(1)} " + " ".join(digits(2) for _ in range(4)), f"0{digits(9)}"))
    date = rng.choice((f"20{digits(2)}-0{rng.randint(1, 9)}-1{digits(1)}", f"1{digits(1)}/0{rng.randint(1, 9)}/20{digits(2)}",
                       f"1{digits(1)}.0{rng.randint(1, 9)}.19{digits(2)}"))
    secret = rng.choice((hexadecimal(rng.choice((32, 40, 64))), mixed(rng.randint(16, 44)), "sk_" + mixed(24)))
    name, host = words(2)
    return rng.choice((
        ("phone", cue("phone"), phone, 1), ("secret", cue("secret"), secret, 1), ("iban", rng.choice(("", cue("bank"))), iban(), 1),
        ("card", cue("card"), checked(rng.randint(13, 15)), 1), ("id", cue("id"), f"{digits(3)}-{digits(2)}-{digits(4)}", 1),
        ("email", rng.choice(("", cue("contact"))), f"{name} (at) {host} (dot) com", 1),
        ("email", rng.choice(("", cue("contact"))), f"{name}[at]{host}.org", 1),
        ("ip", "", ":".join(hexadecimal(4) for _ in range(8)), 1),
        ("phone", "", date, 0), ("phone", cue("other"), digits(rng.randint(7, 15)), 0), ("phone", cue("other"), phone, 0),
        ("phone", "", " ".join(digits(rng.randint(1, 5)) for _ in range(4)), 0), ("card", cue("other"), digits(rng.randint(12, 19)), 0),
        ("phone", "", f"{digits(3)}.{digits(3)}.{digits(3)}", 0), ("phone", "", digits(rng.randint(7, 19)), 0),
        ("secret", cue("other"), secret, 0), ("secret", "", "-".join(words(4)) + "-" + digits(4), 0),
        ("secret", "", "_".join(words(3)) + digits(1), 0), ("secret", rng.choice(("", cue("other"))), hexadecimal(40), 0),
        ("iban", "", f"AB{digits(2)} {digits(4)} {digits(4)}", 0), ("ip", "", ":".join(digits(2) for _ in range(4)), 0),
        ("secret", "https://", f"{host}/{name}/" + "-".join(words(3)) + digits(3), 0),
    ))


@dataclass
class Model:
    trees: Trees
    thresholds: dict[str, float]


def fit(texts: list[str], seed: int = 7, precision: float = PRECISION) -> Model:
    """Trees from two thirds of the examples.  On the last third, each kind gets the
    lowest threshold above which at least ``precision`` of its spans are personal."""
    rng = random.Random(seed)
    rows, answers, fold = [], [], []
    for i in range(EXAMPLES):
        text = texts[i % len(texts)] if texts else ""
        gap = text.find(" ", rng.randint(0, len(text))) + 1
        kind, words, value, personal = _examples(rng)
        start = min(gap, 200) + len(words)
        nearby = text[max(0, gap - 200):gap] + words + value + rng.choice((" ", ". ", '" ', ", ")) + text[gap:gap + 20]
        for proposed, a, b in proposals(nearby):
            if a < start + len(value) and b > start:
                whole = abs(a - start) + abs(b - start - len(value)) <= 2
                rows.append(features(nearby, proposed, a, b))
                answers.append(int(personal and whole and proposed == kind))
                fold.append(i % 3)
    rows, answers, fold = np.array(rows, float), np.array(answers), np.array(fold)
    trees = boost(rows[fold < 2], answers[fold < 2])
    chances, right, kinds = trees.chances(rows[fold == 2]), answers[fold == 2], rows[fold == 2, 0]
    thresholds = {}
    for k, kind in enumerate(KINDS):
        order = np.argsort(-chances[kinds == k], kind="stable")
        sure = right[kinds == k][order].cumsum() >= precision * np.arange(1, len(order) + 1)
        last = np.flatnonzero(sure)
        thresholds[kind] = max(0.5, float(chances[kinds == k][order][last[-1]])) if len(last) else 2.0
    return Model(trees, thresholds)


def learn(docs: DataFrame, examples: int = EXAMPLES, stretch: int = STRETCH) -> Model:
    """A model for texts like those of ``docs``, of which some ``examples``, chosen by
    hash, give a stretch each.  Without texts, the made-up values stand alone."""
    chance = F.xxhash64("doc_id", "text")
    some = docs.where(F.length("text") > 0).where(F.pmod(chance, F.lit(max(1, docs.count()))) < 2 * examples)
    start = F.pmod(chance, F.length("text")).cast("int") + 1
    pieces = some.select(F.substr("text", start, F.lit(stretch)).alias("piece")).distinct()
    return fit([r.piece for r in pieces.orderBy(F.xxhash64("piece"), "piece").limit(examples).collect()])


def find_spans(text: str | None, model: Model) -> tuple[list, list]:
    """The spans that the rules find, and further ones (kind, start, end) that the trees
    choose.  The latter overlap neither the rules' spans nor likelier ones."""
    if not text or not _GATE.search(text):
        return [], []
    rules = rule_spans(text)
    proposed = proposals(text)
    if not proposed:
        return rules, []
    chances = model.trees.chances(np.array([features(text, *p) for p in proposed], float))
    good = [(-c, p) for c, p in zip(chances.tolist(), proposed) if c >= model.thresholds[p[0]]]
    taken = bytearray(len(text)) if good else b""
    for _, a, b in rules if good else ():
        taken[a:b] = b"\1" * (b - a)
    further = []
    for _, (kind, a, b) in sorted(good):
        if not any(taken[a:b]):
            taken[a:b] = b"\1" * (b - a)
            further.append((kind, a, b))
    return rules, further


def in_order(spans) -> list:
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, rules, spans`` of every document, from its whole text: the spans found
    by rules, and all spans.  Each has its ``kind``, ``start`` and ``stop`` in code
    points; they are sorted by kind, as in ``KINDS``, and start.

    Null and empty texts have none.  Repeated documents each get their row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def row(spans):
            return [dict(zip(("kind", "start", "stop"), s)) for s in in_order(spans)]

        def work(batch):
            found = [find_spans(t, shared.value) for t in batch["text"]]
            return {"doc_id": batch["doc_id"], "rules": [row(r) for r, _ in found], "spans": [row(r + f) for r, f in found]}
        return work

    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<kind:string,start:int,stop:int>>"
    return map_batches(docs.select("doc_id", "text"), make, f"doc_id {kind}, rules {spans}, spans {spans}")


def redact(docs: DataFrame, model: Model) -> DataFrame:
    """The documents with each stretch of personal data replaced by its kind, as in
    ``write to [email]``.  Where spans overlap, the first one names the whole stretch."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(text):
        rules, further = find_spans(text, shared.value)
        parts, end = [], 0
        for kind, a, b in sorted(rules + further, key=lambda s: s[1:]):
            if a >= end:
                parts += [text[end:a], f"[{kind}]"]
            end = max(end, b)
        return "".join(parts) + text[end:] if parts else text

    def run(batches):
        for batch in small_batches(batches):
            at = batch.schema.get_field_index("text")
            texts = pa.array(map(clean, batch.column(at).to_pylist()), batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(run, docs.schema)
