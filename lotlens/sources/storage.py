"""Read-only path utilities backed by the same Hadoop file systems that Spark reads from."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists and is a file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether Spark finished writing ``folder``, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/_SUCCESS")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, so that equivalent locations compare equal."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_child_names(spark: SparkSession, location: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]
