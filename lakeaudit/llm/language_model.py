"""An interpolated modified Kneser-Ney language model over word pairs.

Spark counts the words and then the pairs of neighbouring words.  Tasks send
sorted, summed arrays instead of single rows, and every shard of the model ends
up as a few sorted arrays in the shared folder.  Workers map these files into
memory to look counts up, so the model may be larger than a worker's memory.

A text's tokens are its words and one end mark, which also stands before the
first word.  A word's id is its position among the sorted hashes of all words; a
pair's key joins two ids.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs as files
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeaudit.llm.batches import as_bytes, map_batches, small_batches, spaced_words
from lakeaudit.llm.sorted_arrays import (PACKED, Mapped, Shards, firsts, from_planes, packed, planes, save,
                                         shards_of, unpacked)
from lakeaudit.session import new_work_dir

# Text bytes whose words, and tokens whose pairs, make up one shard.
WORD_SHARD = 32 << 20
PAIR_SHARD = 2 << 20
END = xxhash.xxh64_intdigest(b"\n")
# What a shard of pairs says about the words of one shard of words (``home``),
# or, with ``home`` -1, about itself.
STATS = "home bigint, shard bigint, first bigint, size bigint, ids binary, stats binary"


class Hashes(dict):
    """64-bit hashes of words, remembered while they keep coming."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 400_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def token_hashes(texts, hashes: Hashes) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts in one array, and each text's number of them."""
    each = []
    for text in texts:
        words = spaced_words(text)
        own = np.empty(len(words) + 1, np.uint64)
        own[:-1] = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        own[-1] = END
        each.append(own)
    return np.concatenate(each), np.array([len(x) for x in each])


@dataclass
class Model:
    """Where the arrays lie, and the few totals that turn counts into
    probabilities.  ``tokens`` and ``words`` are those learned from."""

    folder: str
    words: Shards
    pairs: Shards | None = None
    tokens: int = 0
    size: int = 0
    pair_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    preceded: int = 0
    rest: float = 1.0


def discounts(n: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many entries were
    counted once to four times."""
    n1, n2, n3, n4 = (max(float(x), 0.5) for x in n)
    y = n1 / (n1 + 2 * n2)
    return np.array([0, np.clip(1 - 2 * y * n2 / n1, 0.1, 1), np.clip(2 - 3 * y * n3 / n2, 0.1, 2),
                     np.clip(3 - 4 * y * n4 / n3, 0.1, 3)])


def _summed(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of a shard's rows and their summed counts."""
    keys, counts = unpacked(table, np.uint32)
    first = firsts(keys)
    return keys[first], np.add.reduceat(counts.astype(np.int64), first)


def _count_words(texts: DataFrame, folder: str) -> tuple[Shards, list]:
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, int(size // WORD_SHARD).bit_length())

    def count(batches):
        hashes = Hashes()
        for batch in small_batches(batches):
            tokens, _ = token_hashes(batch.column(0).to_pylist(), hashes)
            keys, counts = np.unique(tokens, return_counts=True)
            yield packed(keys >> np.uint64(64 - bits), keys, counts.astype(np.uint32))

    def store(key: tuple, table: pa.Table) -> pa.Table:
        shard, (keys, counts) = key[0].as_py(), _summed(table)
        save(folder, f"words-{shard}", keys)
        save(folder, f"times-{shard}", counts)
        save(folder, f"until-{shard}", np.cumsum(counts))
        return pa.table({"shard": [shard], "first": keys[:1].view(np.int64), "size": [len(keys)],
                         "total": [int(counts.sum())]})

    rows = (texts.mapInArrow(count, PACKED).groupBy("shard")
            .applyInArrow(store, "shard bigint, first bigint, size bigint, total bigint").collect())
    return shards_of("words", rows), rows


def _count_pairs(texts: DataFrame, model: Model, totals: np.ndarray) -> DataFrame:
    """Store the pair counts.  Returns for the words of each shard how many words
    follow them once, twice and more often, and how many precede them; and for
    each shard of pairs how many were counted once to four times."""
    folder, size = model.folder, model.size
    schema = to_arrow_schema(StructType.fromDDL(STATS))

    def count(batches):
        hashes, mapped = Hashes(), Mapped(folder)
        for batch in small_batches(batches):
            tokens, _ = token_hashes(batch.column(0).to_pylist(), hashes)
            words, back = np.unique(tokens, return_inverse=True)
            ids, (times, until) = model.words.find(mapped, words, {"times": np.int64, "until": np.int64})
            # Words before this one, in tokens; a frequent word's pairs are dealt
            # out over its stretch, so that no shard outgrows the others.
            before = until - times + totals[np.searchsorted(model.words.starts, ids, "right") - 1]
            # Every text ends with the mark that also stands before the next one.
            pairs = (np.roll(ids[back], 1).astype(np.uint64) << np.uint64(32)) | ids[back].astype(np.uint64)
            keys, counts = np.unique(pairs, return_counts=True)
            left = np.searchsorted(ids, (keys >> np.uint64(32)).astype(np.int64))
            right = (keys & np.uint64(0xFFFFFFFF)).astype(np.float64)
            spot = before[left] + times[left] * (right / size)
            yield packed((spot // PAIR_SHARD).astype(np.int64), keys, counts.astype(np.uint32))

    def store(key: tuple, table: pa.Table) -> pa.Table:
        shard, (keys, counts) = key[0].as_py(), _summed(table)
        more = np.flatnonzero(counts > 1)
        save(folder, f"pairs-{shard}", keys)
        save(folder, f"repeated-{shard}", more.astype(np.uint32))
        save(folder, f"repeats-{shard}", counts[more])
        left, right = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        ids = np.union1d(left, right)
        left = np.searchsorted(ids, left)
        stats = np.stack([np.bincount(left[counts == 1], minlength=len(ids)),
                          np.bincount(left[counts == 2], minlength=len(ids)),
                          np.bincount(left[counts > 2], minlength=len(ids)),
                          np.bincount(np.searchsorted(ids, right), minlength=len(ids))], 1).astype(np.uint32)
        cuts = np.searchsorted(ids, model.words.starts[1:])
        rows = [{"home": i, "ids": planes(np.diff(own, prepend=0)), "stats": planes(held.ravel())}
                for i, (own, held) in enumerate(zip(np.split(ids, cuts), np.split(stats, cuts))) if len(own)]
        seen = np.array([(counts == i).sum() for i in (1, 2, 3, 4)], np.int64)
        rows.append({"home": -1, "shard": shard, "first": int(keys[:1].view(np.int64)[0]), "size": len(keys),
                     "stats": seen.tobytes()})
        return pa.Table.from_pylist(rows, schema=schema)

    return texts.mapInArrow(count, PACKED).groupBy("shard").applyInArrow(store, STATS)


def train(docs: DataFrame, folder: str) -> Model:
    """Learn from the whole texts of ``docs`` and keep the model in ``folder``,
    a new folder that all executors reach.  A null text counts as empty."""
    store, path = files.FileSystem.from_uri(folder)
    store.create_dir(path)
    texts = docs.select(as_bytes("text"))
    words, rows = _count_words(texts, folder)
    model = Model(folder, words, tokens=sum(r["total"] for r in rows), size=sum(r["size"] for r in rows))
    if not rows:
        return model
    if model.size >= 1 << 32:
        raise ValueError("a model holds fewer than 2**32 different words")
    ordered = [r["total"] for r in sorted(rows, key=lambda r: r["shard"])]
    starts, numbers = words.starts, words.numbers
    sizes = np.append(starts[1:], model.size) - starts

    def store_words(key: tuple, table: pa.Table) -> pa.Table:
        home = key[0].as_py()
        if home < 0:
            return table
        sums = np.zeros((sizes[home], 4), np.uint32)
        for ids, stats in zip(table["ids"].to_pylist(), table["stats"].to_pylist()):
            at = np.cumsum(from_planes(ids, np.int64)) - starts[home]
            sums[at] += from_planes(stats, np.uint32).reshape(-1, 4)
        for name, values in zip(("once", "twice", "more", "before"), sums.T):
            save(folder, f"{name}-{numbers[home]}", values)
        before = sums[:, 3]
        seen = np.array([(before == i).sum() for i in (1, 2, 3, 4)], np.int64)
        return pa.Table.from_pylist([{"home": home, "first": int(before.sum(dtype=np.int64)),
                                      "size": int((before > 0).sum()), "stats": seen.tobytes()}],
                                    schema=table.schema)

    found = (_count_pairs(texts, model, np.cumsum(ordered) - ordered)
             .groupBy("home").applyInArrow(store_words, STATS).collect())
    pairs = [r for r in found if r["home"] < 0]
    by_word = [r for r in found if r["home"] >= 0]

    def seen(rows):
        return sum(np.frombuffer(bytes(r["stats"]), np.int64) for r in rows)

    model.pairs = shards_of("pairs", pairs)
    model.pair_discounts = discounts(seen(pairs))
    model.word_discounts = discounts(seen(by_word))
    model.preceded = sum(r["first"] for r in by_word)
    once, twice = seen(by_word)[:2]
    often = sum(r["size"] for r in by_word) - once - twice
    model.rest = float(model.word_discounts[1:] @ [once, twice, often]) / model.preceded
    return model


def _pair_counts(model: Model, mapped: Mapped, pairs: np.ndarray) -> np.ndarray:
    keys, back = np.unique(pairs, return_inverse=True)
    at, _ = model.pairs.find(mapped, keys, {})
    counts = (at >= 0).astype(np.float64)
    shard = np.searchsorted(model.pairs.starts, at, "right") - 1
    for i in np.unique(shard[at >= 0]):
        own = np.flatnonzero((shard == i) & (at >= 0))
        more = mapped.read(f"repeated-{model.pairs.numbers[i]}", np.uint32)
        if len(more):
            place = (at[own] - model.pairs.starts[i]).astype(np.uint32)
            spot = np.minimum(np.searchsorted(more, place), len(more) - 1)
            held = more[spot] == place
            counts[own[held]] = mapped.read(f"repeats-{model.pairs.numbers[i]}", np.int64)[spot[held]]
    return counts[back]


def token_scores(model: Model, mapped: Mapped, tokens: np.ndarray):
    """Each token's count in the training tokens and its log10 probability."""
    columns = {"times": np.int64, "once": np.uint32, "twice": np.uint32, "more": np.uint32, "before": np.uint32}
    words, back = np.unique(tokens, return_inverse=True)
    if model.pairs:
        ids, (times, once, twice, more, before) = model.words.find(mapped, words, columns)
    else:
        ids, (times, once, twice, more, before) = np.full(len(words), -1), np.zeros((5, len(words)))
    unseen = model.rest / (model.size + 1)
    off = model.word_discounts[np.minimum(before, 3).astype(int)]
    alone = (before - off) / max(1, model.preceded) + unseen
    left = np.roll(back, 1)
    chance = alone[back]
    known = np.flatnonzero(times[left] > 0)
    if len(known):
        a, b = left[known], back[known]
        pairs = (ids[a].astype(np.uint64) << np.uint64(32)) | np.maximum(ids[b], 0).astype(np.uint64)
        counts = np.where(ids[b] >= 0, _pair_counts(model, mapped, pairs), 0)
        taken = model.pair_discounts[np.minimum(counts, 3).astype(int)]
        spread = np.stack([once, twice, more], 1) @ model.pair_discounts[1:]
        chance[known] = (counts - taken + spread[a] * chance[known]) / times[a]
    return times[back], np.log10(chance)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every
    document: the log10 probabilities of its whole text under add-one counts of
    single words and under the model.  A null text counts as empty and has only
    its end mark.  Repeated documents each get their row."""
    def make():
        mapped, hashes = Mapped(model.folder), Hashes()

        def work(batch):
            tokens, lengths = token_hashes(batch["text"], hashes)
            times, scores = token_scores(model, mapped, tokens)
            first = np.cumsum(lengths) - lengths
            base = np.log10((times + 1) / (model.tokens + model.size + 1))
            return {"doc_id": batch["doc_id"], "n_tokens": lengths,
                    "n_known": np.add.reduceat((times > 0).astype(np.int64), first),
                    "train_tokens": np.full(len(first), model.tokens),
                    "base_score": np.add.reduceat(base, first), "score": np.add.reduceat(scores, first)}
        return work

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", as_bytes("text")), make,
                       f"doc_id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, "
                       "base_score double, score double")


def score_documents(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Scores of all documents under a model of those that ``learn_from``
    selects, and whether each was ``held_out``."""
    model = train(docs.where(learn_from), new_work_dir(docs.sparkSession, "language-model"))
    scored = score(docs, model)
    return scored.select("doc_id", (~learn_from).alias("held_out"), *scored.columns[1:])
