"""Running Python over column batches inside Spark tasks, and the word rules
that several operators share."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Byte table: ASCII letters lower-cased, digits and all bytes of non-ASCII
# characters kept, everything else turned into a space.
_LETTERS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128
                 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_LETTERS).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z only) runs of anything but ASCII white space."""
    return text.lower().split() if text else []


def as_bytes(name: str) -> Column:
    """A text column as UTF-8 bytes, the form the word rules work on."""
    return F.col(name).cast("binary").alias(name)


def small_batches(batches, max_bytes: int = 8 << 20):
    """The same rows in batches of about ``max_bytes`` of text at most, so that
    what Python makes of a batch stays small however long the texts are."""
    for batch in batches:
        sizes = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if pa.types.is_binary(column.type) or pa.types.is_string(column.type):
                sizes += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            if stop > start:
                yield batch.slice(start, stop - start)


def map_batches(df: DataFrame, make: Callable, ddl: str) -> DataFrame:
    """Rows made by Python from the rows of ``df``, one batch at a time.

    ``make()`` runs once per task and returns a function from one batch, given
    as a dict of lists, to the output columns in the same form.
    """
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def run(batches):
        work = make()
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_pydict(work(batch.to_pydict()), schema=schema)

    return df.mapInArrow(run, ddl)


def filter_by_text(docs: DataFrame, make: Callable, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes, unchanged and without a shuffle.

    ``make()`` runs once per task and returns the test of one text (UTF-8
    bytes, or None for a null text).
    """
    def run(batches):
        keep = make()
        for batch in small_batches(batches):
            column = batch.column(batch.schema.get_field_index(text))
            texts = column.cast(pa.large_binary()).to_pylist()
            yield batch.filter(pa.array([keep(t) for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def remainder(column: str, divisor: int) -> Column:
    """CRC-32 of an id written as text, modulo ``divisor``; null for a null id."""
    return F.crc32(F.col(column).cast("string")) % divisor


def held_out(column: str, divisor: int, fold: int = 2) -> Column:
    """Whether an id falls into the fold that learning never sees."""
    return F.coalesce(remainder(column, divisor) == fold, F.lit(False))
