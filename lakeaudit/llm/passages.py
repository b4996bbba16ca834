"""Removing passages that repeat within or across documents.

A text is read as a sequence of sentences.  A passage may be pasted into the
middle of a sentence, so sentences are also cut after words chosen by their
hash; equal passages are then cut alike wherever they stand.  Every run of
several consecutive sentences, and every run of several consecutive pieces, is
hashed, and the hashes meet over the whole corpus.
Those of several documents are kept as sorted arrays with the document that comes
first; a second pass over the texts removes the sentences and pieces inside any repeat of a
run but its first.  Texts themselves are never shuffled.
"""

from __future__ import annotations

import itertools
import re
import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs as files
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lakeaudit.llm.batches import as_bytes, plain_words, small_batches
from lakeaudit.llm.sorted_arrays import PACKED, Mapped, Shards, firsts, packed, save, shards_of, unpacked
from lakeaudit.session import new_work_dir

# Sentences that repeat together go, however short they are.
SENTENCES = 3
RUN = 6
MIN_WORDS = 8
# Shorter repeats within sentences are everyday phrases, and stay.
MIN_PASSAGE = 35
# One word in so many ends a piece within a sentence.  Short pieces lose little of
# a passage at its ends, where its first and last piece hold other words too.
CUT_EVERY = 3
# Text bytes whose runs make up one shard of the hashes, and are read at a time.
SHARD = 16 << 20
BATCH = 3 << 20

# An odd number without a pattern in its bits.
_BASE = 0x9E3779B97F4A7C15
_TOKEN = re.compile(rb"\s*\S+\s*")
_SENTENCE_END = re.compile(rb"[.!?][\"')\]]*\s*$|\n")


class Tokens(dict):
    """For a word as written: its plain form, the number of plain words in it and
    whether a piece (1) or a sentence (2) ends after it.  The empty word stands for
    the end of a text."""

    def __missing__(self, token: bytes) -> tuple[bytes, int, int]:
        if len(self) >= 500_000:
            self.clear()
        words = plain_words(token)
        if not token or _SENTENCE_END.search(token):
            ends = 2
        else:
            ends = int(bool(words) and zlib.crc32(words[-1]) % CUT_EVERY == 0)
        value = self[token] = b" ".join(words), len(words), ends
        return value


def pieces(text: bytes, known: Tokens) -> list[bytes]:
    """The text cut into pieces; joined, they are the text again."""
    out, part = [], []
    for token in _TOKEN.findall(text):
        part.append(token)
        if known[token][2]:
            out.append(b"".join(part))
            part = []
    if part:
        out.append(b"".join(part))
    return out or [text] * bool(text)


def run_hashes(texts, known: Tokens, run: int = RUN, min_words: int = MIN_WORDS, sentences: int = SENTENCES):
    """Of every run in some texts: its hash, its text, its first piece and the piece
    after, and whether it is one of whole sentences.

    A run is ``sentences`` consecutive sentences; or ``run`` consecutive pieces, or
    more where these hold fewer than ``min_words`` words.  Upper case, punctuation and
    pieces without words make no difference.  Each piece is hashed once; a run's hash
    is the polynomial of its pieces' hashes, taken from running sums.
    """
    digest, prints, sizes, places, sentence_of, sentence = xxhash.xxh64_intdigest, [], [], [], [], 0
    for number, text in enumerate(texts):
        piece, part, size = 0, [], 0
        for token in [*_TOKEN.findall(text or b""), b""]:
            plain, words, ends = known[token]
            if words:
                part.append(plain)
                size += words
            if ends:
                if size:
                    prints.append(digest(b" ".join(part)))
                    sizes.append(size)
                    places.append((number, piece))
                    sentence_of.append(sentence)
                    part, size = [], 0
                piece += 1
                if ends == 2:
                    sentence += 1
    n = len(prints)
    text, piece = np.array(places, np.int64).reshape(-1, 2).T
    until = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64))])
    first = np.arange(n)
    stop = np.maximum(first + run, np.searchsorted(until, until[:-1] + min_words))
    # Sentences with words, by their first piece.  A run of both kinds is there once.
    begins = np.append(firsts(np.array(sentence_of, np.int64)) if n else first, n)
    start, end = begins[:-sentences], begins[sentences:]
    whole = np.zeros(n, bool)
    same = stop[start] == end
    whole[start[same]] = True
    first, stop = np.append(first, start[~same]), np.append(stop, end[~same])
    whole = np.append(whole, np.ones(len(first) - n, bool))
    first, stop, whole = first[stop <= n], stop[stop <= n], whole[stop <= n]
    within = text[first] == text[stop - 1]
    first, stop, whole = first[within], stop[within], whole[within]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(np.array(prints, np.uint64) * _powers(_BASE, n), out=sums[1:])
    hashes = (sums[stop] - sums[first]) * _powers(pow(_BASE, -1, 1 << 64), n)[first]
    return hashes, text[first], np.stack([piece[first], piece[stop - 1] + 1], 1), whole


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a number, modulo 2**64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def without(parts: list[bytes], repeated: set[int], whole: set[int], min_passage: int) -> tuple[bytes, int]:
    """The text without the pieces of ``whole`` repeated sentences and without other
    repeated pieces, where they stand together in passages of at least
    ``min_passage`` words; and how many went."""
    gone = set(whole)
    for _, group in itertools.groupby(sorted(repeated), lambda i, n=itertools.count(): i - next(n)):
        passage = list(group)
        if sum(len(plain_words(parts[i])) for i in passage) >= min_passage:
            gone.update(passage)
    return b"".join(p for i, p in enumerate(parts) if i not in gone), len(gone)


def shared_runs(docs: DataFrame, folder: str, run: int = RUN, min_words: int = MIN_WORDS) -> Shards:
    """Store the hashes of runs that stand in several documents, each with the
    smallest key among these documents."""
    store, path = files.FileSystem.from_uri(folder)
    store.create_dir(path)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, int(size // SHARD).bit_length())

    def gather(batches):
        known = Tokens()
        for batch in small_batches(batches, BATCH):
            keys = batch.column(0).to_numpy().view(np.uint64)
            hashes, text, _, _ = run_hashes(batch.column(1).to_pylist(), known, run, min_words)
            order = np.lexsort((keys[text], hashes))
            hashes, owners = hashes[order], keys[text][order]
            # Two documents of a batch are enough to show that a run is shared.
            new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])])
            hashes, owners = hashes[new[:len(hashes)]], owners[new[:len(owners)]]
            third = np.concatenate([[False, False], hashes[2:] == hashes[:-2]])[:len(hashes)]
            if len(hashes):
                yield packed(hashes[~third] >> np.uint64(64 - bits), hashes[~third], owners[~third])

    def meet(key: tuple, table: pa.Table) -> pa.Table:
        shard, (hashes, owners) = key[0].as_py(), unpacked(table, np.uint64)
        first = firsts(hashes)
        lowest, highest = np.minimum.reduceat(owners, first), np.maximum.reduceat(owners, first)
        shared = lowest != highest
        hashes, lowest = hashes[first][shared], lowest[shared]
        save(folder, f"runs-{shard}", hashes)
        save(folder, f"owner-{shard}", lowest)
        found = min(1, len(hashes))
        return pa.table({"shard": np.full(found, shard), "first": hashes[:1].view(np.int64),
                         "size": np.full(found, len(hashes))})

    rows = (docs.select(F.xxhash64("doc_id", "text"), as_bytes("text")).mapInArrow(gather, PACKED)
            .groupBy("shard").applyInArrow(meet, "shard bigint, first bigint, size bigint").collect())
    return shards_of("runs", rows)


def remove_repeats(docs: DataFrame, removed: str | None = None, run: int = RUN,
                   min_words: int = MIN_WORDS, min_passage: int = MIN_PASSAGE) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``; other columns stay.
    ``removed`` names a further column for the number of pieces taken out.

    Documents are ordered by a hash of their id and text, so that no source is
    always the one to lose; the first keeps the passage.  Null and empty texts
    stay as they are, and rows that repeat both id and text count as one
    document.  A document that only repeats others ends up empty.
    """
    folder = new_work_dir(docs.sparkSession, "shared-runs")
    shared = shared_runs(docs, folder, run, min_words)
    place = docs.columns.index("text")
    schema = StructType([*docs.schema, *([StructField(removed, IntegerType())] if removed else [])])
    names = schema.names

    def clean(batches):
        known, mapped = Tokens(), Mapped(folder)
        for batch in small_batches(batches, BATCH):
            *columns, keys = batch.columns
            keys = keys.to_numpy().view(np.uint64)
            texts = columns[place].cast(pa.binary()).to_pylist()
            hashes, text, span, whole = run_hashes(texts, known, run, min_words)
            each, back = np.unique(hashes, return_inverse=True)
            at, (owner,) = shared.find(mapped, each, {"owner": np.uint64})
            # A repeat stands in a later document, or later in its own one.
            again = np.ones(len(hashes), bool)
            again[np.unique(text * len(each) + back, return_index=True)[1]] = False
            again |= (at[back] >= 0) & (owner[back] != keys[text])
            found: dict[int, tuple[set, set]] = {}
            for i, (first, stop), sure in zip(text[again].tolist(), span[again].tolist(), whole[again].tolist()):
                repeated = found.setdefault(i, (set(), set()))
                repeated[0].update(range(first, stop))
                if sure:
                    repeated[1].update(range(first, stop))
            gone = np.zeros(len(texts), np.int32)
            for i, repeated in found.items():
                texts[i], gone[i] = without(pieces(texts[i], known), *repeated, min_passage)
            columns[place] = pa.array(texts, pa.binary()).cast(batch.schema.field(place).type)
            if removed:
                columns.append(pa.array(gone))
            yield pa.RecordBatch.from_arrays(columns, names)

    keyed = docs.select("*", F.xxhash64("doc_id", "text"))
    return keyed.toDF(*(f"c{i}" for i in range(len(keyed.columns)))).mapInArrow(clean, schema)
