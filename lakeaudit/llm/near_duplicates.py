"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Fingerprints of 64 bits link at up to ``MAX_BITS`` differing bits.  Two that
link differ by at most half as many bits in one of their 32-bit halves, so each
half has a tree of its own and is searched within that smaller radius.

A level of a tree measures the Hamming distance to a vantage point and sends
near fingerprints inwards, far ones outwards; the path is the shard.  By the
triangle inequality, linked fingerprints have nearly equal distances, so they
part only at a level where one lies just inside the boundary.  Such boundary
fingerprints also go to the outer shard, where the two meet; as slightly more
fingerprints lie inside, this also keeps the shards even.  Shards compare
whole fingerprints exactly and return a link to one representative, never all
pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeaudit.llm.batches import as_bytes, map_batches, spaced_words
from lakeaudit.operators.components import connected_components
from lakeaudit.session import cut_lineage

SHINGLE = 3
MAX_BITS = 3
SHARD = 1_000


def simhash(text: bytes | None, shingle: int = SHINGLE) -> int:
    """Each bit is the majority among the hashes of the text's word shingles."""
    words = spaced_words(text)
    if not words:
        return 0
    runs = (b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1)))
    ones, n = np.zeros(64, np.int64), 0
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(r, 42) for r in runs), np.uint64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at:at + (1 << 15)]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
        n += len(part)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, text_hash, fingerprint`` of every document's whole text."""
    def make():
        return lambda batch: {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"],
                              "fingerprint": [simhash(t, shingle) for t in batch["text"]]}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), as_bytes("text")),
                       make, f"doc_id {kind}, text_hash bigint, fingerprint bigint")


def vantage_points(levels: int, seed: int = 11) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 32, levels, dtype=np.uint32)


def shards(half: np.ndarray, points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """(index, shard) of every shard in which a half-fingerprint can meet those
    within ``radius``: its own, and outer ones across a boundary."""
    index, shard = np.arange(len(half)), np.zeros(len(half), np.int64)
    for point in points:
        distance = np.bitwise_count(half[index] ^ point)
        outside = distance > 16
        crossing = ~outside & (distance > 16 - radius)
        index = np.concatenate([index, index[crossing]])
        shard = np.concatenate([2 * shard + outside, 2 * shard[crossing] + 1])
    return index, shard


def link_within(prints: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprint, representative) for the linked ones among distinct
    fingerprints.  Grows one component at a time; a fingerprint that has joined
    one leaves the rest, so large groups get cheaper as they grow.

    Bits are counted on unsigned values: NumPy counts those of a negative
    number's absolute value."""
    rest, linked, heads = np.unique(prints).view(np.uint64), [], []
    while len(rest) > 1:
        head, rest = rest[0], rest[1:]
        edge = [head]
        while edge and len(rest):
            near = np.bitwise_count(rest ^ edge.pop()) <= max_bits
            if near.any():
                found = rest[near]
                rest = rest[~near]
                edge.extend(found)
                linked.append(found)
                heads.append(np.full(len(found), head))
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *linked]).view(np.int64), np.concatenate([none, *heads]).view(np.int64)


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, shard: int = SHARD) -> DataFrame:
    """Links ``a, b`` that connect every two of the distinct ``fingerprint``
    values within ``max_bits`` of each other, directly or through others."""
    n = prints.count()
    levels = max(0, math.ceil(math.log2(max(1, n / shard))))
    radius = max_bits // 2

    def spread(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            halves = values.view(np.uint32).reshape(-1, 2)
            for tree in (0, 1):
                index, code = shards(halves[:, tree], vantage_points(levels, tree), radius)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(2 * code + tree), pa.array(values[index])], ["shard", "fingerprint"])

    def link(table: pa.Table) -> pa.Table:
        return pa.table(dict(zip("ab", link_within(table["fingerprint"].to_numpy(), max_bits))))

    return (prints.select("fingerprint").mapInArrow(spread, "shard bigint, fingerprint bigint")
            .groupBy("shard").applyInArrow(link, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, text_hash, fingerprint, root, component_id`` of every document.

    Documents of one component share ``root``; ``component_id`` is the smallest
    ``doc_id`` in it (null only if none has an id).  Texts without words, null
    ones among them, have fingerprint zero and link like any other.  Repeated
    documents each get their row.
    """
    known = cut_lineage(fingerprints(docs, shingle))
    prints = cut_lineage(known.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    joined = connected_components(link_fingerprints(prints, max_bits))
    rooted = cut_lineage(
        prints.join(joined, prints.fingerprint == joined.node, "left")
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = cut_lineage(rooted.join(firsts, "root").select("fingerprint", "root", "component_id"))
    return (known.join(named, "fingerprint")
            .select("doc_id", "text_hash", "fingerprint", "root", "component_id"))


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of every near-duplicate group, the one with the smallest
    ``doc_id``, with all its columns."""
    groups = near_duplicates(docs, shingle, max_bits)
    kept = (groups.groupBy("root")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("kept"))
            .select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash")))
    rows = docs.select(F.struct("*").alias("doc"))
    return (rows.join(cut_lineage(kept), F.col("doc.doc_id").eqNullSafe(F.col("kept_id"))
                      & (F.xxhash64("doc.text") == F.col("kept_hash")))
            .dropDuplicates(["kept_id", "kept_hash"]).select("doc.*"))
