"""Chat conversations as packed training sequences that share common turns.

Conversations that start with the same turns form a prefix tree.  A sequence
holds such trees depth-first, every shared turn once.  Position ids count along
each conversation's own path, and each turn lists the earlier stretches of the
sequence that it may attend to: its ancestors.  A tree with more tokens than a
sequence takes continues in the next one, which repeats the turns still needed.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeaudit.llm.batches import map_batches

MAX_TOKENS = 16_384
# Equal conversations add no tokens, so their number is limited as well.
MAX_CONVERSATIONS = 1_000

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
_OPEN = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(TURN) + r"(.*?)" + re.escape(SAYS) + r"(.*?)" + re.escape(END), re.S)

PACKED = ("tokens array<int>, positions array<int>, loss array<boolean>, "
          "turns array<struct<start:int,stop:int,attends:array<struct<start:int,stop:int>>>>, "
          "conversations array<struct<conv_id:{},turn:int>>")


def escape(text: str) -> str:
    """The text with a backslash in every ``<|``, so that it holds no control string."""
    return _OPEN.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def tokenizer_file(path: str | None = None) -> str:
    """The definition of a byte-level tokenizer, by default from ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def load_tokenizer(definition: str):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


class Sequence:
    """A packed sequence that is being filled: a prefix tree of turns."""

    def __init__(self, encode):
        self.encode = encode
        self.children: list[dict] = [{}]
        self.parts: list[tuple] = [()]
        self.tokens = 0
        self.ends: list[tuple] = []

    def add(self, conv_id, turns) -> None:
        node = 0
        for role, text in turns:
            below = self.children[node].get((role, text))
            if below is None:
                below = self.children[node][role, text] = len(self.parts)
                self.children.append({})
                self.parts.append((role == "assistant", *self.encode(role, text)))
                self.tokens += sum(map(len, self.parts[-1][1:]))
            node = below
        self.ends.append((conv_id, node))

    def row(self) -> dict:
        """The tree depth-first; conversations without turns end at turn -1."""
        tokens, positions, loss, turns, order = [], [], [], [], {0: -1}
        todo = [(n, 0, []) for n in reversed(self.children[0].values())]
        start = 0
        while todo:
            node, position, attends = todo.pop()
            says, head, text, end = self.parts[node]
            size = len(head) + len(text) + len(end)
            order[node] = len(turns)
            turns.append({"start": start, "stop": start + size,
                          "attends": [{"start": a, "stop": b} for a, b in attends]})
            tokens += [head, text, end]
            positions.append(np.arange(position, position + size, dtype=np.int32))
            loss += [np.zeros(len(head), bool), np.full(len(text), says), np.zeros(len(end), bool)]
            if attends and attends[-1][1] == start:
                attends = [*attends[:-1], (attends[-1][0], start + size)]
            else:
                attends = [*attends, (start, start + size)]
            start += size
            todo += [(n, position + size, attends) for n in reversed(self.children[node].values())]
        none = [np.zeros(0, np.int32)]
        return {"tokens": np.concatenate([*none, *tokens]).astype(np.int32),
                "positions": np.concatenate([*none, *positions]),
                "loss": np.concatenate([np.zeros(0, bool), *loss]), "turns": turns,
                "conversations": [{"conv_id": c, "turn": order[n]} for c, n in self.ends]}


def pack_conversations(conversations: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Packed sequences, one a row: ``tokens, positions, loss, turns, conversations``.

    ``conversations`` has ``conv_id, turn, role, text``; turns of equal number
    follow each other by role and text, and null roles and texts count as empty.
    Rows without an id form one conversation.  Only assistants' words count for
    the loss.  A conversation is never split, however long it is.
    """
    import pyarrow as pa
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = (conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
             .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")))
    # A hash of every beginning, by which relatives of any depth come together.
    def longer(start, turn):
        last = F.xxhash64(F.element_at(start, -1), turn)
        return F.array_append(start, last)
    starts = F.aggregate("turns", F.array(F.lit(0).cast("bigint")), longer)
    near = (whole.select("conv_id", "turns", starts.alias("starts"))
            .repartitionByRange("starts", "conv_id").sortWithinPartitions("starts", "conv_id"))
    ddl = PACKED.format(conversations.schema["conv_id"].dataType.simpleString())
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    shared = conversations.sparkSession.sparkContext.broadcast(tokenizer)

    def pack(batches):
        encoder = load_tokenizer(shared.value)
        marks: dict[str, list[int]] = {}

        def ids(text: str):
            return np.array(encoder.encode(text, add_special_tokens=False).ids, np.int32)

        def encode(role: str, text: str):
            if role not in marks:
                marks[role] = ids(TURN + escape(role) + SAYS)
            return marks[role], ids(escape(text)), marks.setdefault(END, ids(END))

        open_one = Sequence(encode)
        for batch in batches:
            for conv_id, turns in zip(*(c.to_pylist() for c in batch.columns[:2])):
                open_one.add(conv_id, [tuple(t.values()) for t in turns])
                if open_one.tokens >= max_tokens or len(open_one.ends) >= MAX_CONVERSATIONS:
                    yield pa.RecordBatch.from_pylist([open_one.row()], schema=schema)
                    open_one = Sequence(encode)
        if open_one.ends:
            yield pa.RecordBatch.from_pylist([open_one.row()], schema=schema)

    return near.mapInArrow(pack, ddl)


def unpack(row: dict, decode):
    """(conv_id, formatted text, turns, texts under the loss mask) of every
    conversation in a packed sequence, by following what its last turn attends to."""
    tokens, loss = np.array(row["tokens"], np.int64), np.array(row["loss"], bool)
    spans = {(t["start"], t["stop"]): None for t in row["turns"]}
    starts = np.array([a for a, _ in spans], np.int64)
    for a, b in spans:
        said = decode(tokens[a:b])
        masked = unescape(decode(tokens[a:b][loss[a:b]]))
        (role, text), = _TURN.findall(said)
        spans[a, b] = said, unescape(role), unescape(text), masked
    stretches = list(spans.values())
    for c in row["conversations"]:
        path = []
        if c["turn"] >= 0:
            last = row["turns"][c["turn"]]
            for s in [*last["attends"], last]:
                path += stretches[np.searchsorted(starts, s["start"]):np.searchsorted(starts, s["stop"])]
        yield c["conv_id"], "".join(p[0] for p in path), [p[1:3] for p in path], "".join(p[3] for p in path)


def conversation_digests(packed: DataFrame, tokenizer: str) -> DataFrame:
    """Each conversation as read back from the packed sequences: ``conv_id,
    n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.

    Comparing them with the source shows that packing lost nothing."""
    shared = packed.sparkSession.sparkContext.broadcast(tokenizer)
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")

    def make():
        decoder = load_tokenizer(shared.value)

        def decode(tokens) -> str:
            return decoder.decode(tokens.tolist(), skip_special_tokens=False)

        def work(batch):
            rows = []
            for values in zip(*batch.values()):
                for conv_id, formatted, turns, loss in unpack(dict(zip(batch, values)), decode):
                    said = "".join(f"{role}\n{text}\n" for role, text in turns)
                    rows.append((conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                                 hashlib.sha256(loss.encode()).hexdigest(), len(formatted)))
            return dict(zip(names, map(list, zip(*rows)))) if rows else {n: [] for n in names}
        return work

    kind = packed.schema["conversations"].dataType.elementType["conv_id"].dataType.simpleString()
    return map_batches(packed, make, f"conv_id {kind}, n_turns bigint, turns_sha256 string, "
                                     "loss_chars bigint, loss_sha256 string, formatted_chars bigint")
