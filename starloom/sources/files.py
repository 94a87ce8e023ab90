"""Marker file helpers for any Hadoop-compatible file system (HDFS, object store or local disk)."""

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in sorted order."""
    file_system, path = _resolve(spark, pattern)
    statuses = file_system.globStatus(path)
    if not statuses:
        return []
    # Concatenate the paths in the JVM, since a Py4J call per path would be slow for a table with a long history.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, path = _resolve(spark, location)
    file_system.create(path, False).close()


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
