"""Finding benchmark passages in documents with Wu-Manber multi-pattern search.

The searched patterns are windows of ``WINDOW`` consecutive words of each
benchmark item; an item with fewer words is one window.  Windows of one length
share a matcher.  It slides over a document's words and looks only at the block
of words at the end of the current position: the shift table says how far no
window can end, and where the shift is zero the windows that end in this block
are compared word by word.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeaudit.llm.batches import as_bytes, filter_by_text, map_batches, plain_words
from lakeaudit.session import cut_lineage

WINDOW = 13
# Benchmark text held in a task's memory at a time; more is searched in passes.
MAX_BENCHMARK_BYTES = 32 << 20

HITS = "hit_spans array<struct<first:int,stop:int>>, hit_items array<string>"


class Matcher:
    """Wu-Manber search for word patterns of one length."""

    def __init__(self, size: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.size, self.block = size, min(2, size)
        self.far = size - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ends: dict[tuple[bytes, ...], list] = defaultdict(list)
        for pattern, items in patterns.items():
            for end in range(self.block, size + 1):
                key = pattern[end - self.block:end]
                self.shift[key] = min(self.shift.get(key, self.far), size - end)
            self.ends[pattern[size - self.block:]].append((list(pattern), items))

    def find(self, words: list[bytes]):
        """(first word, items) of every occurrence, from left to right."""
        size, block, far = self.size, self.block, self.far
        shift, end, last = self.shift.get, self.size, len(words)
        while end <= last:
            key = tuple(words[end - block:end])
            step = shift(key, far)
            if step:
                end += step
                continue
            found = words[end - size:end]
            for pattern, items in self.ends[key]:
                if pattern == found:
                    yield end - size, items
            end += 1


def matchers(items: list[tuple[str | None, bytes | None]], window: int = WINDOW) -> list[Matcher]:
    """One matcher for each length among the items' windows."""
    by_size: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = plain_words(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            by_size[size][tuple(words[i:i + size])].add(item)
    return [Matcher(size, patterns) for size, patterns in sorted(by_size.items())]


def search(words: list[bytes], found_by: list[Matcher]) -> tuple[list[tuple[int, int]], set]:
    """Merged word spans covered by any window, and the items they come from."""
    spans, items = [], set()
    for matcher in found_by:
        for first, owners in matcher.find(words):
            spans.append((first, first + matcher.size))
            items |= owners
    return merged(spans), items - {None}


def merged(spans) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, stop in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((first, stop))
    return out


def is_contaminated(n_hit: int, n_words: int) -> bool:
    """At least one word in twenty stands inside a benchmark window."""
    return n_hit > 0 and 20 * n_hit >= n_words


def benchmark_parts(benchmark: DataFrame, max_bytes: int = MAX_BENCHMARK_BYTES) -> list:
    """The items in parts of about ``max_bytes`` of text, each small enough to
    broadcast; one part unless the benchmark is larger than that."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), as_bytes("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // max_bytes + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    return [items.where(part == i) for i in range(n)]


def _broadcast(docs: DataFrame, part: DataFrame):
    rows = [(r["item_id"], bytes(r["text"]) if r["text"] is not None else None)
            for r in part.collect()]
    return docs.sparkSession.sparkContext.broadcast(rows)


def find_benchmark(docs: DataFrame, benchmark: DataFrame,
                   max_bytes: int = MAX_BENCHMARK_BYTES) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, n_items, items_sha256,
    contaminated, items``.

    A null or empty text has no words and is clean.  Items without words are
    never found; an item without an id counts as a hit but is not listed.
    Repeated documents each get their row.
    """
    found = docs.select("doc_id", as_bytes("text")).withColumns(
        {"hit_spans": F.expr("cast(array() as array<struct<first:int,stop:int>>)"),
         "hit_items": F.expr("cast(array() as array<string>)")})
    ddl = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text binary, n_words bigint, {HITS}"
    parts = benchmark_parts(benchmark, max_bytes)
    for i, part in enumerate(parts):
        items = _broadcast(docs, part)
        last = i == len(parts) - 1

        def make(items=items, last=last):
            found_by = matchers(items.value)

            def work(batch):
                out = {"doc_id": batch["doc_id"], "text": [None if last else t for t in batch["text"]],
                       "n_words": [], "hit_spans": [], "hit_items": []}
                for text, spans, known in zip(batch["text"], batch["hit_spans"], batch["hit_items"]):
                    words = plain_words(text)
                    more, owners = search(words, found_by)
                    spans = merged([*((s["first"], s["stop"]) for s in spans), *more])
                    out["n_words"].append(len(words))
                    out["hit_spans"].append([{"first": a, "stop": b} for a, b in spans])
                    out["hit_items"].append(sorted(owners.union(known)))
                return out
            return work

        found = map_batches(found.select("doc_id", "text", "hit_spans", "hit_items"), make, ddl)
        if not last:
            found = cut_lineage(found)
    hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["first"])
    return (found.withColumn("n_hit", hit)
            .select("doc_id", "n_words", "n_hit",
                    F.size("hit_items").cast("bigint").alias("n_items"),
                    F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                    ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
                    .alias("contaminated"),
                    F.col("hit_items").alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame,
                      max_bytes: int = MAX_BENCHMARK_BYTES) -> DataFrame:
    """The documents that no benchmark part contaminates, with all their columns.

    A benchmark of several parts needs their hits added up before it can judge, so
    the documents are then joined with the contaminated ones by id and text.
    """
    parts = benchmark_parts(benchmark, max_bytes)
    if len(parts) > 1:
        key = F.xxhash64("doc_id", "text")
        found = find_benchmark(docs.select(key.alias("doc_id"), "text"), benchmark, max_bytes)
        bad = found.where("contaminated").select(F.col("doc_id").alias("bad")).distinct()
        return docs.join(bad, key == F.col("bad"), "left_anti")
    items = _broadcast(docs, parts[0])

    def make():
        found_by = matchers(items.value)

        def keep(text):
            words = plain_words(text)
            spans, _ = search(words, found_by)
            return not is_contaminated(sum(b - a for a, b in spans), len(words))
        return keep

    return filter_by_text(docs, make)
