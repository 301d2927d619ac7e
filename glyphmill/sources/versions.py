"""Tables that change together: each change writes a new version, then publishes it in one step.

A store is a folder. ``version-000001`` and so on hold the tables of each version, and an empty
file in ``published`` names each finished one. Readers take the latest published version, so they
see either all tables before a change or all after it. A change that was stopped has published
nothing; the next one overwrites what it left. One change may run at a time.

Earlier versions stay until whoever owns the store removes them; :func:`earlier_versions` lists them.
The folder may lie on any file system that Spark can write to.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop


def exists(spark: SparkSession, path: str) -> bool:
    files, folder = _path(spark, path)
    return files.exists(folder)


def published(spark: SparkSession, store: str) -> list[int]:
    """The numbers of all published versions, ascending."""
    files, folder = _path(spark, f"{store}/published")
    return sorted(int(entry.getPath().getName()) for entry in files.listStatus(folder)) if files.exists(folder) else []


def latest_version(spark: SparkSession, store: str) -> int | None:
    """The number of the latest published version, None if there is none yet."""
    return max(published(spark, store), default=None)


def earlier_versions(spark: SparkSession, store: str) -> list[str]:
    """The folders of all versions but the latest; they still hold what later changes took out."""
    return [version_path(store, number) for number in published(spark, store)[:-1]]


def version_path(store: str, number: int) -> str:
    return f"{store}/version-{number:06d}"


def publish(spark: SparkSession, store: str, number: int) -> None:
    """Make a completely written version the latest one."""
    files, marker = _path(spark, f"{store}/published/{number:06d}")
    files.create(marker, False).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    files, folder = _path(spark, path)
    files.delete(folder, True)
