"""Session-level helpers: the shared work folder and small file operations.

Jobs that write tables, checkpoints or quarantines put them under the folder
named by ``spark.checkpoint.dir``, which on a cluster is shared storage
(HDFS, object store) that survives the loss of any executor. On a local
master with no such setting a fresh temporary folder is configured, which is
what tests do; on a cluster an unset setting is an error rather than a silent
fall-back to a machine-local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, configuring one only on a local master."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None) \
        or sc.getConf().get(_CHECKPOINT_KEY, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="ticktide-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/work/{purpose}-{uuid.uuid4().hex[:12]}"


class FileSystem:
    """Minimal file operations through Hadoop's FileSystem API.

    Uses the same storage layer Spark reads and writes with, so paths on
    HDFS or object stores behave like local ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def is_folder(self, path: str) -> bool:
        p = self._path(path)
        return bool(self._fs.exists(p) and self._fs.getFileStatus(p).isDirectory())

    def names(self, path: str) -> list[str]:
        """Names of what a folder holds; none if it does not exist."""
        if not self.is_folder(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._path(path))]

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._path(src), self._path(dst)))

    def remove(self, path: str) -> None:
        """Remove a file or folder. Callers only name what they made in the same run."""
        self._fs.delete(self._path(path), True)

    def write_text(self, path: str, text: str) -> None:
        """Write a new small text file: whole under another name, then renamed.

        An existing file is never replaced.
        """
        tmp = f"{path}.{uuid.uuid4().hex[:8]}.tmp"
        out = self._fs.create(self._path(tmp), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self.rename(tmp, path):
            raise FileExistsError(path)

    def read_text(self, path: str) -> str | None:
        p = self._path(path)
        if not self._fs.exists(p):
            return None
        stream = self._fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


# Settings for a large cluster, applied when the session is built (market operators
# never change session settings themselves). AQE sizes shuffles at run time,
# splits skewed sort-merge join partitions, and turns a join into a broadcast
# only when the measured size of one side is under its threshold.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4096",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_cluster_settings(builder):
    """Add :data:`CLUSTER_SETTINGS` to a ``SparkSession.Builder``."""
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    return builder
