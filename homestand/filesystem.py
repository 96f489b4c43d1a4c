"""Hadoop FileSystem helpers for directory listings and small-file I/O. None of them delete files."""

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid a Py4J round trip per entry.
    children = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(children).mkString("\0")
    return sorted(
        child.rpartition("/")[2] for child in joined_paths.split("\0") if child
    )


def total_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size of a directory's contents in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a marker or a report, overwriting any existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the entire contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
