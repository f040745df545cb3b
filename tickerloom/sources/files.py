"""File utilities backed by the Hadoop file system that Spark is configured to use."""

import os

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder. The path must exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def require_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``FileNotFoundError`` with the input's description if the path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} is missing: there is nothing at {path}")


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if it does not exist and return its fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def allows_unicode_names(spark: SparkSession, path: str) -> bool:
    """Return whether non-ASCII file names are supported at the path.

    On a local file system, Java replaces non-ASCII characters with "?" unless Spark was started with a UTF-8 locale.
    """
    fs, _ = _get_fs_and_path(spark, path)
    return (
        fs.getUri().getScheme() != "file"
        or spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"
    )


def require_readable_names(spark: SparkSession, folder: str) -> None:
    """Raise ``OSError`` if Spark would silently skip a path under the folder because it cannot encode its name."""
    if allows_unicode_names(spark, folder):
        return
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    for parent, dir_names, file_names in os.walk(
        fs.makeQualified(hadoop_path).toUri().getPath()
    ):
        if non_ascii_names := [
            name for name in dir_names + file_names if not name.isascii()
        ]:
            raise OSError(
                f"Spark cannot read {non_ascii_names[0]!a} in {parent!a}; start it with LC_ALL=C.UTF-8"
            )


def get_file_version(spark: SparkSession, path: str) -> str:
    """Return a version tag, built from modification time and size, that changes when the file is replaced."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getModificationTime()}-{status.getLen()}"


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
