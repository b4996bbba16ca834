"""Python over groups of rows that are read in order, one row at a time, so that
a group may be larger than a task's memory."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeaudit.llm.batches import small_batches

NOTHING_SHA256 = hashlib.sha256(b"").hexdigest()


def together(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The rows with all of a group in one partition, group by group and in order."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def map_runs(df: DataFrame, keys: Sequence[str], columns: Sequence[str], work: Callable, ddl: str,
             max_rows: int = 1_000, max_chars: int = 4 << 20) -> DataFrame:
    """Rows made from each run of rows with equal ``keys``, as ``together`` leaves them.

    ``work`` gets an iterator over the run's ``columns`` and yields tuples of what
    ``ddl`` declares; the keys stand before it.  The order of rows is kept, so the
    result is again a table of runs.
    """
    kept = StructType([df.schema[k] for k in keys])
    schema = StructType([*kept, *StructType.fromDDL(ddl)])
    arrow, n = to_arrow_schema(schema), len(keys)

    def run(batches):
        rows = (row for batch in small_batches(batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
        made, chars = [], 0
        for key, run_rows in groupby(rows, lambda row: row[:n]):
            for row in work(row[n:] for row in run_rows):
                made.append(key + row)
                chars += sum(len(v) for v in row if isinstance(v, str))
                if len(made) >= max_rows or chars >= max_chars:
                    yield _batch(made, arrow)
                    made, chars = [], 0
        if made:
            yield _batch(made, arrow)

    return df.select(*keys, *columns).mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def joined_sha256(df: DataFrame, keys: Sequence[str], text: str, separator: str) -> DataFrame:
    """``keys, sha256``: the digest of each run's texts, joined by ``separator``."""
    def work(rows):
        digest = hashlib.sha256()
        for at, (value,) in enumerate(rows):
            digest.update(((separator if at else "") + value).encode())
        yield (digest.hexdigest(),)

    return map_runs(df, keys, [text], work, "sha256 string")
