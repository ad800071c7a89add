"""Landing folder maintenance: list landed files and archive old ones.

The manifest is computed by Spark from a file listing (``binaryFile``
without reading contents), and the moves are Hadoop FileSystem renames, so
the same code works on local disks, HDFS and object stores. Only files the
manifest flags are moved; names without an epoch are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktide.session import FileSystem
from ticktide.sources.snapshots import archive_manifest


def list_landed(spark: SparkSession, landing_dir: str, pattern: str = "*.json*") -> DataFrame:
    """Paths of the files in a landing folder (contents are not read)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .load(landing_dir).select("path"))


def landing_manifest(spark: SparkSession, landing_dir: str, as_of: int,
                     min_age: int) -> DataFrame:
    """Archive manifest of a landing folder: path, name epoch, archive flag."""
    return archive_manifest(list_landed(spark, landing_dir), as_of, min_age)


def archive_files(spark: SparkSession, manifest: DataFrame, archive_dir: str) -> int:
    """Move every file flagged ``archive`` into ``archive_dir``; returns the count.

    Renames are metadata operations issued from the driver while streaming
    over the flagged paths; the file contents never pass through it.
    """
    fs = FileSystem(spark, archive_dir)
    fs.mkdirs(archive_dir)
    moved = 0
    flagged = manifest.where(F.col("archive")).select("path")
    for row in flagged.toLocalIterator():
        name = row.path.rstrip("/").rsplit("/", 1)[-1]
        if fs.rename(row.path, f"{archive_dir.rstrip('/')}/{name}"):
            moved += 1
    return moved


def archive_landed(spark: SparkSession, landing_dir: str, archive_dir: str, as_of: int, min_age: int) -> int:
    """Move the files of a landing folder that are old enough; returns how many moved."""
    return archive_files(spark, landing_manifest(spark, landing_dir, as_of, min_age), archive_dir)
