"""A Spark data source that lists every file below some directories.

Spark's own listing leaves out names that start with ``_`` or ``.``, so leftovers of
broken writes, which may hold personal data, stay unseen.  This one lists them too::

    spark.dataSource.register(LakeFiles)
    spark.read.format("lake_files").load("/projects/crm/data/clean")

Spark's driver lists only the upper directories, until there are enough to share out;
executors list what lies below them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from lakeaudit.sources.listing import file_system, ship_by_value

ROWS_PER_BATCH = 10_000


@dataclass
class Directories(InputPartition):
    """Directories of which one task lists the files, with or without what lies deeper."""
    paths: list[tuple[str, bool]]


class LakeFiles(DataSource):
    """``file_path, size_bytes, modified_at`` of every file below the given paths.

    Option ``tasks``: among how many tasks to share out the directories, if there are as
    many."""

    @classmethod
    def name(cls) -> str:
        return "lake_files"

    def schema(self) -> str:
        return "file_path string, size_bytes bigint, modified_at timestamp"

    def reader(self, schema) -> DataSourceReader:
        roots = self.options["roots"].split("\n") if "roots" in self.options else [self.options["path"]]
        return LakeFilesReader(roots, int(self.options.get("tasks", 200)))


class LakeFilesReader(DataSourceReader):
    def __init__(self, roots: list[str], tasks: int):
        self.roots, self.tasks = roots, tasks

    def partitions(self) -> list[Directories]:
        from pyarrow import fs
        opened, waiting = [], list(dict.fromkeys(self.roots))
        while waiting and len(waiting) < self.tasks:
            below = []
            for path in waiting:
                store, inner, prefix = file_system(path)
                opened.append((path, False))
                below += [prefix + f.path for f in store.get_file_info(fs.FileSelector(inner))
                          if f.type == fs.FileType.Directory]
            waiting = below
        every = opened + [(path, True) for path in waiting]
        return [Directories(every[i::self.tasks]) for i in range(min(self.tasks, len(every)))]

    def read(self, partition: Directories) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        todo = list(partition.paths)
        while todo:
            path, deep = todo.pop()
            store, inner, prefix = file_system(path)
            # A directory may go while the lake is being listed.
            found = store.get_file_info(fs.FileSelector(inner, allow_not_found=True))
            if deep:
                todo += [(prefix + f.path, True) for f in found if f.type == fs.FileType.Directory]
            files = [f for f in found if f.type == fs.FileType.File]
            for at in range(0, len(files), ROWS_PER_BATCH):
                some = files[at:at + ROWS_PER_BATCH]
                yield pa.RecordBatch.from_pydict({
                    "file_path": pa.array([prefix + f.path for f in some], pa.string()),
                    "size_bytes": pa.array([f.size for f in some], pa.int64()),
                    "modified_at": pa.array([f.mtime_ns // 1000 for f in some], pa.timestamp("us", "UTC"))})


def list_every_file(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Every file below ``roots``, hidden ones and side files included."""
    ship_by_value(__name__)
    spark.dataSource.register(LakeFiles)
    tasks = 2 * spark.sparkContext.defaultParallelism
    return spark.read.format("lake_files").option("roots", "\n".join(roots)).option("tasks", tasks).load()
