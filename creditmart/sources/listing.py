"""Path utilities built on the Hadoop FileSystem API and the session's Hadoop configuration."""

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories if the file does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def list_partition_values(
    spark: SparkSession, directory: str, column: str
) -> list[str]:
    """List the values of the `column=value` partitions directly under `directory`, if it exists."""
    return list_entry_suffixes(spark, directory, f"{column}=")


def list_entry_suffixes(spark: SparkSession, directory: str, prefix: str) -> list[str]:
    """List the suffixes of names starting with `prefix` in `directory`, if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def find_first_entry(spark: SparkSession, directory: str) -> str | None:
    """Return one entry name from `directory` without a full listing, or None if it is empty."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    entries = fs.listStatusIterator(hadoop_path)
    return entries.next().getPath().getName() if entries.hasNext() else None


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
