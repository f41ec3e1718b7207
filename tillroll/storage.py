"""File and directory helpers for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def replace_table(rows: DataFrame, folder: str) -> None:
    """Overwrite a Parquet table and write a ``_SUCCESS`` marker, even if markers are disabled by default."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(folder, mode="overwrite")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``replace_table`` finished writing the table."""
    return exists(spark, f"{folder}/_SUCCESS")


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Overwrite a marker file with one line of text."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(f"{text}\n".encode())


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the text of a marker file, or an empty string if it is missing or partially written."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode().rpartition("\n")[0]


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory created by this process."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)
