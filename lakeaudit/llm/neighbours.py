"""Approximate nearest neighbours with cross-polytope hashing.

A table of the index turns every unit vector by a pseudo-random rotation (three
rounds of random signs and a fast Hadamard transform) and files it under the
nearest signed axis.  A query looks into the buckets of its nearest few axes in
every table, and the candidates found there are ranked by their exact distance.

Tables are built and searched inside Spark tasks, each over its own part of the
vectors; only the queries, in blocks of bounded size, are sent to all tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeaudit.session import cut_lineage

TABLES = 12
PROBES = 14
# Queries broadcast at a time.
QUERY_BLOCK = 10_000
RESULT = "query_id bigint, vec_id bigint, score double"


def rotate(vectors: np.ndarray, table: int, rounds: int = 3) -> np.ndarray:
    """Pseudo-random rotation of the rows, padded to a power of two."""
    n, width = vectors.shape
    size = 1 << max(1, (width - 1).bit_length())
    signs = np.random.default_rng(table).choice((-1.0, 1.0), (rounds, size))
    out = np.zeros((n, size))
    out[:, :width] = vectors
    for sign in signs:
        out *= sign
        step = 1
        while step < size:
            pairs = out.reshape(n, -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
            out = out.reshape(n, size)
            step *= 2
        out /= np.sqrt(size)
    return out


def axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each row, nearest first."""
    turned = rotate(vectors, table)
    both = np.concatenate([-turned, turned], 1)
    if probes >= both.shape[1]:
        return np.argsort(both, 1)
    if probes == 1:
        return both.argmin(1)[:, None]
    near = np.argpartition(both, probes, 1)[:, :probes]
    return np.take_along_axis(near, np.argsort(np.take_along_axis(both, near, 1), 1), 1)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Tables:
    """Cross-polytope tables over some vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, tables: int):
        self.ids, self.vectors, self.filed = ids, vectors, []
        for table in range(tables):
            bucket = axes(unit(vectors), table, 1)[:, 0]
            order = np.argsort(bucket, kind="stable")
            self.filed.append((order, bucket[order]))

    def nearest(self, query: int, vector: np.ndarray, probed: list[np.ndarray], k: int):
        """(ids, distances) of the best ``k`` among the candidates, without the query."""
        found = []
        for (order, bucket), own in zip(self.filed, probed):
            low, high = np.searchsorted(bucket, own), np.searchsorted(bucket, own, "right")
            found.extend(order[a:b] for a, b in zip(low, high) if a < b)
        rows = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        rows = rows[self.ids[rows] != query]
        return best(self.ids[rows], np.sqrt(((self.vectors[rows] - vector) ** 2).sum(1)), k)


def best(ids: np.ndarray, scores: np.ndarray, k: int):
    if len(ids) > 4 * k:
        near = scores <= np.partition(scores, k - 1)[k - 1]
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, scores))[:k]
    return ids[order], scores[order]


def usable_vectors(vectors: DataFrame, keep: int) -> DataFrame:
    """``vec_id, embedding`` as doubles, without vectors that are null, zero or
    hold null or non-finite components.  An id with several vectors has the
    smallest.  Of equal vectors only the ``keep`` smallest ids can be among a
    query's nearest, so the others are left out."""
    def bad(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    values = F.col("embedding").cast("array<double>")
    whole = (vectors.select("vec_id", values.alias("embedding"))
             .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
                    & ~F.coalesce(F.exists("embedding", bad), F.lit(True))
                    & F.exists("embedding", lambda x: x != 0))
             .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    return whole.withColumn("copy", F.row_number().over(equal))


def _search(index: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, tables: int,
            probes: int) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast((ids, queries))

    def run(batches):
        import pyarrow as pa
        ids, queries = shared.value
        probed = None
        found: list[tuple] = [(np.zeros(0, np.int64), np.zeros(0))] * len(ids)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch.column(1)
            part = Tables(batch.column(0).to_numpy(), rows.flatten().to_numpy().reshape(len(rows), -1), tables)
            if probed is None:
                probed = np.stack([axes(unit(queries), t, probes) for t in range(tables)], 1)
            for i, query in enumerate(ids):
                more = part.nearest(query, queries[i], probed[i], k)
                found[i] = best(*(np.concatenate(x) for x in zip(found[i], more)), k)
        for i, query in enumerate(ids):
            if len(found[i][0]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found[i][0]), query)), pa.array(found[i][0]), pa.array(found[i][1])],
                    ["query_id", "vec_id", "score"])

    return index.select("vec_id", "embedding").mapInArrow(run, RESULT)


def _in_blocks(queries: DataFrame, width: int, n: int):
    """The queries as (ids, vectors), at most about ``QUERY_BLOCK`` at a time."""
    blocks = n // QUERY_BLOCK + 1
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if rows.num_rows:
            vectors = rows["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, width)
            yield rows["vec_id"].to_numpy(), vectors


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, tables: int = TABLES,
                       probes: int = PROBES) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``vectors`` that
    ``queries`` selects, its ``k`` nearest others by Euclidean distance.

    Nearest first, ties to the smaller id.  Vectors of another width than most take no
    part.  Without queries there are no rows.  A query
    whose buckets hold fewer than ``k`` others is searched again in all buckets,
    so fewer than ``k`` rows mean that there are no more vectors.
    """
    rows = cut_lineage(usable_vectors(vectors, k + 1))
    width = rows.select(F.mode(F.size("embedding"), True)).first()[0]
    rows = rows.where(F.size("embedding") == width)
    index = rows.where(F.col("copy") <= k + 1)
    asked = rows.where(queries).select("vec_id", "embedding")
    found = None if width is None else _ranked(index, asked, width, k, tables, probes)
    if found is not None:
        short = asked.join(found.where(F.col("rank") == k), F.col("query_id") == asked.vec_id, "left_anti")
        exhaustive = _ranked(index, short, width, k, 1, 2 * (1 << max(1, (width - 1).bit_length())))
        if exhaustive is not None:
            again = exhaustive.select("query_id").distinct()
            found = found.join(again, "query_id", "left_anti").unionByName(exhaustive)
    empty = vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    return empty if found is None else found.select(empty.columns)


def _ranked(index: DataFrame, asked: DataFrame, width: int, k: int, tables: int, probes: int):
    """The ranked rows of every block of queries; None without queries."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    out = None
    for ids, queries in _in_blocks(asked, width, asked.count()):
        found = _search(index, ids, queries, k, tables, probes)
        found = cut_lineage(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
        out = found if out is None else out.unionByName(found)
    return out
