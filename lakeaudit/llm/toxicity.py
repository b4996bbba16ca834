"""Toxicity scores by multiple-instance learning.

Labels exist for documents only.  Every sentence gets a probability from its
words and their character sequences; a document is toxic if any sentence is, so
the sentences combine by noisy-or: ``1 - prod(1 - p)``.  Fitting this to the
document labels also teaches the sentence scores, which then point out the
offending sentences.
"""

from __future__ import annotations

import math
import re
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeaudit.llm.batches import as_bytes, filter_by_text, map_batches, plain_words

# The model is fitted on Spark's driver, on at most this many labelled
# documents of at most this many characters each.
MAX_TRAINING_DOCS = 5_000
MAX_TRAINING_CHARS = 10_000
FEATURES = 1 << 18
THRESHOLD = 0.3

_SENTENCE = re.compile(rb"[^.!?\n]+[.!?]*")


def features(word: bytes) -> list[int]:
    """Hashed features of a word: itself and its sequences of four bytes."""
    marked = b"^" + word + b"$"
    parts = {marked, *(marked[i:i + 4] for i in range(len(marked) - 3))}
    return [zlib.crc32(p) % FEATURES for p in parts]


@dataclass
class Model:
    weights: dict[int, float]
    bias: float


class WordWeights(dict):
    """A word's summed weight, computed when the word is first met."""

    def __init__(self, model: Model, keep: int = 500_000):
        self.weight, self.keep = model.weights.get, keep

    def __missing__(self, word: bytes) -> float:
        if len(self) >= self.keep:
            self.clear()
        value = self[word] = sum(self.weight(f, 0.0) for f in features(word))
        return value


def sentence_scores(text: bytes | None, model: Model, weights: WordWeights):
    """(sentence, log of one plus odds) for each sentence that has words."""
    out = []
    for sentence in _SENTENCE.findall(text or b""):
        words = plain_words(sentence)
        if words:
            z = model.bias + sum(map(weights.__getitem__, words))
            out.append((sentence, math.log1p(math.exp(z)) if z < 30 else z))
    return out


def noisy_or(scores) -> float:
    """``1 - prod(1 - p)`` from each sentence's ``-log(1 - p)``."""
    return -math.expm1(-sum(s for _, s in scores))


def telling(docs: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Whether each feature's presence depends on the label: a chi-squared test
    over the documents that also asks for an effect of 1% of its maximum."""
    least = 15 + len(docs) / 100
    have = np.zeros((2, FEATURES))
    for ids, _, label in docs:
        have[label, np.unique(ids)] += 1
    n = np.bincount([label for *_, label in docs], minlength=2)[:, None]
    expected = have.sum(0) * n / n.sum()
    with np.errstate(divide="ignore", invalid="ignore"):
        chi = ((have - expected) ** 2 * (1 / expected + 1 / (n - expected))).sum(0)
    return np.nan_to_num(chi) >= least


def fit(texts: list[bytes], labels: list[int], steps: int = 4_000, batch: int = 50,
        rate: float = 0.3, decay: float = 1e-4, seed: int = 7) -> Model:
    """Adagrad on the noisy-or likelihood of the document labels, over the
    features that tell the labels apart.

    Without documents of both labels there is nothing to learn, and every
    sentence scores next to nothing.
    """
    known: dict[bytes, np.ndarray] = {}
    docs = []
    for text, label in zip(texts, labels):
        ids, sizes = [], []
        for sentence in _SENTENCE.findall(text or b""):
            words = plain_words(sentence)
            for word in words:
                if word not in known:
                    known[word] = np.array(features(word), np.int32)
                ids.append(known[word])
            if words:
                sizes.append(sum(len(known[w]) for w in words))
        if sizes:
            docs.append((np.concatenate(ids), np.array(sizes), int(label > 0)))
    if len({label for *_, label in docs}) < 2:
        return Model({}, -20.0)
    told = np.flatnonzero(telling(docs))
    slot = np.full(FEATURES, -1)
    slot[told] = np.arange(len(told))
    bags = []
    for ids, sizes, label in docs:
        kept = slot[ids] >= 0
        sentence = np.repeat(np.arange(len(sizes)), sizes)[kept]
        bags.append((slot[ids[kept]], sentence, len(sizes), label))
    w, b = np.zeros(len(told)), -4.0
    seen_w, seen_b = np.full(len(told), 1e-2), 1e-2
    order = np.random.default_rng(seed)
    for _ in range(-(-steps * batch // len(bags))):
        turn = order.permutation(len(bags))
        for at in range(0, len(turn), batch):
            part = [bags[i] for i in turn[at:at + batch]]
            counts = np.array([d[2] for d in part])
            first = np.cumsum(counts) - counts
            ids = np.concatenate([d[0] for d in part])
            sentence = np.concatenate([d[1] + f for d, f in zip(part, first)])
            y = np.array([d[3] for d in part])
            z = np.bincount(sentence, w[ids], counts.sum()) + b
            total = np.add.reduceat(np.logaddexp(0, z), first)
            slope = np.where(y == 1, -1 / np.expm1(np.clip(total, 1e-3, 500)), 1.0)
            step = np.repeat(slope, counts) / (1 + np.exp(-np.clip(z, -500, 500)))
            g = np.bincount(ids, step[sentence], len(told)) / len(part) + decay * w
            gb = step.sum() / len(part)
            seen_w += g * g
            seen_b += gb * gb
            w -= rate * g / np.sqrt(seen_w)
            b -= rate * gb / math.sqrt(seen_b)
    return Model(dict(zip(told.tolist(), w.tolist())), b)


def learn(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
          max_docs: int = MAX_TRAINING_DOCS, max_chars: int = MAX_TRAINING_CHARS) -> Model:
    """Fit on labelled documents, chosen by the hash of their id.

    ``usable`` limits the labels by their ``doc_id``.  Labels that are null are
    ignored; if a document has several, it counts as toxic if any says so.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    if usable is not None:
        known = known.where(usable)
    chosen = (known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))
    short = docs.select("doc_id", "text").where(F.length("text") <= max_chars)
    rows = (short.join(F.broadcast(chosen), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(max_docs)
            .select(as_bytes("text"), F.col("toxic").cast("int").alias("toxic")).toArrow())
    return fit(rows["text"].to_pylist(), rows["toxic"].to_pylist())


def score_toxicity(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, score, n_sentences, offending`` of every document, from its
    whole text: the noisy-or score and the sentences that reach ``threshold``
    by themselves.

    Null and empty texts have no sentences and score 0.  Repeated documents
    each get their row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    alone = -math.log1p(-threshold)

    def make():
        model = shared.value
        weights = WordWeights(model)

        def work(batch):
            found = [sentence_scores(t, model, weights) for t in batch["text"]]
            return {"doc_id": batch["doc_id"], "score": [noisy_or(f) for f in found],
                    "n_sentences": [len(f) for f in found],
                    "offending": [[s.decode(errors="replace").strip() for s, v in f if v >= alone]
                                  for f in found]}
        return work

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", as_bytes("text")), make,
                       f"doc_id {kind}, score double, n_sentences int, offending array<string>")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        weights = WordWeights(shared.value)
        return lambda text: noisy_or(sentence_scores(text, shared.value, weights)) < threshold

    return filter_by_text(docs, make)
