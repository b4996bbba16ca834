"""Exact column profiles of a table whose rows arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeaudit.operators.profile import frequency_table, merge_frequencies, profile_from_frequencies
from lakeaudit.sinks.batch_log import BatchLog


def stream_profile(stream: DataFrame, state_dir: str, checkpoint_dir: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Keep the value frequencies of ``stream`` in ``state_dir``.

    Each micro-batch writes its own frequency table to a batch log (a
    replayed batch overwrites its folder, so nothing is counted twice, and a
    write costs only the batch).  ``read_stream_profile`` sums the batches
    and folds them into the profile, which equals the batch profile of all
    rows seen.
    """
    spark = stream.sparkSession
    log = BatchLog(spark, f"{state_dir}/frequencies")

    def process(batch: DataFrame, batch_id: int) -> None:
        log.write(frequency_table(batch), batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(process)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_stream_profile(spark: SparkSession, state_dir: str, schema: T.StructType) -> DataFrame:
    freq = BatchLog(spark, f"{state_dir}/frequencies").read()
    if freq is None:
        freq = spark.createDataFrame([], "_ord int, _key string, _n long")
    return profile_from_frequencies(merge_frequencies(freq), schema)
