"""Streams over test-built folders of files: restart, no loss, no double count."""

from pyspark.sql import functions as F

from lakeaudit.jobs import _stream_table
from lakeaudit.operators.profile import profile
from lakeaudit.streaming.profile import read_stream_profile, stream_profile
from tests.conftest import data_dir


def _write_parts(df, folder, parts):
    for i in range(parts):
        df.where(F.abs(F.hash(*df.columns)) % parts == i).coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/part={i}")


def _stream(spark, folder, schema, n=1):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", n)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_stream_profile_restart_equals_batch(spark, tmp_out):
    df = spark.read.parquet(f"{data_dir('sf0.001')}/contact_events.parquet")
    src, state, ckpt = f"{tmp_out}/src", f"{tmp_out}/state", f"{tmp_out}/ckpt"
    _write_parts(df, src, 2)
    stream_profile(_stream(spark, src, df.schema), state, ckpt).awaitTermination()
    df.write.parquet(f"{src}/part=9")                # more rows arrive after a stop
    stream_profile(_stream(spark, src, df.schema), state, ckpt).awaitTermination()
    stream_profile(_stream(spark, src, df.schema), state, ckpt).awaitTermination()
    got = read_stream_profile(spark, state, df.schema).collect()
    want = profile(df.unionByName(df)).collect()
    assert sorted(got) == sorted(want)


def test_small_files_share_a_batch(spark, tmp_out):
    spark.range(50).repartition(5).write.parquet(f"{tmp_out}/numbers.parquet")
    for size, batches in ((1 << 20, 1), (1, 5)):
        seen = []
        (_stream_table(spark, tmp_out, "numbers", size).writeStream.trigger(availableNow=True)
         .option("checkpointLocation", f"{tmp_out}/ck{size}")
         .foreachBatch(lambda batch, _: seen.append(batch.count())).start().awaitTermination())
        assert len(seen) == batches and sum(seen) == 50


def test_large_files_share_a_batch(spark, tmp_out):
    spark.range(5).coalesce(1).write.parquet(f"{tmp_out}/numbers.parquet")
    for name in ("x", "y"):
        # Made up for the test: nothing but a size, as the batches are not read.
        with open(f"{tmp_out}/numbers.parquet/{name}.parquet", "wb") as f:
            f.truncate(100 << 20)
    seen = []
    (_stream_table(spark, tmp_out, "numbers").writeStream.trigger(availableNow=True)
     .option("checkpointLocation", f"{tmp_out}/ck")
     .foreachBatch(lambda _, batch_id: seen.append(batch_id)).start().awaitTermination())
    assert seen == [0]
