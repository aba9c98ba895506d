"""Running streaming jobs to completion over what is available, with saved progress.

Every job keeps its progress (offsets, state) in a checkpoint folder and its
output in a sink folder; rerunning with the same folders continues where the
last run stopped, without reading a file twice.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from millrace.sources.tables import SCHEMAS, table_path
from millrace.sources.storage import new_work_dir


@dataclass(frozen=True)
class StreamDirs:
    """Folders of one streaming job: sink tables and checkpoints live under ``root``."""

    root: str

    def sink(self, name: str = "out") -> str:
        return os.path.join(self.root, "tables", name)

    def checkpoint(self, name: str = "out") -> str:
        return os.path.join(self.root, "checkpoints", name)


def work_dirs(spark: SparkSession, job: str) -> StreamDirs:
    return StreamDirs(new_work_dir(spark, job))


def read_stream(spark: SparkSession, base_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """``table`` under ``base_dir`` read as a stream of new files, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(base_dir, table)
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isFile():
        # A table stored as a single file: watch its folder for that file name only.
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop (progress saved in ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_parquet(df: DataFrame, dirs: StreamDirs, name: str = "out") -> None:
    """Append the rows a streaming query emits to a Parquet table (exactly once, via the sink log)."""
    run_available(df.writeStream.format("parquet").outputMode("append").option("path", dirs.sink(name)), dirs.checkpoint(name))
