"""Where jobs put intermediate and incremental state.

Iterative jobs cut their lineage with reliable ``checkpoint()`` and
incremental jobs keep their tables and progress under the shared folder that
the cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; only a local-mode session without it (a test or a laptop run) gets a
fresh temporary folder, since on a cluster a machine-local folder would not be
visible to the other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="millrace-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")


class Materializer:
    """Writes intermediate results of an iterative job as Parquet tables and reads them back.

    Reading a written table cuts the lineage like a reliable checkpoint, and
    its statistics are the real file sizes, so the optimizer's size
    estimates do not compound from one iteration to the next.  With
    ``keep`` set, tables older than the last ``keep`` are deleted; only
    tables this object wrote are ever removed.
    """

    def __init__(self, spark: SparkSession, job: str, keep: int | None = None):
        self.spark = spark
        self.root = new_work_dir(spark, job)
        self.keep = keep
        self._written: list[str] = []
        self._count = 0

    def __call__(self, df):
        path = os.path.join(self.root, f"step-{self._count:06d}")
        self._count += 1
        df.write.mode("errorifexists").parquet(path)
        self._written.append(path)
        while self.keep is not None and len(self._written) > self.keep + 1:
            self._delete(self._written.pop(0))
        return self.spark.read.parquet(path)

    def _delete(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
