"""Where jobs keep the tables they write.

Jobs write into a run folder below the shared folder that the cluster names
in ``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a private temporary folder, which is then registered as its checkpoint
folder too.  Every run takes a fresh, uniquely named sub-folder, so no job
ever has to delete anything to start clean.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder for written tables and stream checkpoints."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach")
        folder = tempfile.mkdtemp(prefix="ledgerloom-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """Return a new, unused folder for one run of ``job``."""
    return f"{shared_folder(spark)}/ledgerloom/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Test a path on whatever file system it names (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """List the sub-folders of ``path``, sorted by name; empty when it is missing."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(hadoop_path) if s.isDirectory())
