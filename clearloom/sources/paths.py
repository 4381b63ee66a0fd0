"""Path utilities built on the Hadoop FileSystem API to support HDFS, object stores and local directories."""

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def list_child_names(spark: SparkSession, location: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return (
        [entry.getPath().getName() for entry in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
