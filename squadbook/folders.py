"""File and directory operations missing from Spark's API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of ``folder``, including its scheme."""
    file_system, path = get_filesystem_and_path(spark, folder)
    return file_system.makeQualified(path).toString()


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it does not exist."""
    file_system, path = get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(path)]


def create_directory(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    file_system, path = get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)


def exists(spark: SparkSession, name: str) -> bool:
    """Return whether a file or directory exists at the path ``name``."""
    file_system, path = get_filesystem_and_path(spark, name)
    return file_system.exists(path)


def rename(spark: SparkSession, old: str, new: str) -> None:
    """Rename a file, raising ``FileExistsError`` if the destination exists."""
    file_system, path = get_filesystem_and_path(spark, new)
    if file_system.exists(path):
        raise FileExistsError(f"{new} exists already")
    if not file_system.rename(get_filesystem_and_path(spark, old)[1], path):
        raise OSError(f"{old} could not be renamed to {new}")


def create_text(spark: SparkSession, file: str, text: str) -> None:
    """Create a small text file via a temp file and rename, so readers never see a partial write."""
    temp_file = f"{file.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    file_system, path = get_filesystem_and_path(spark, temp_file)
    stream = file_system.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_file, file)


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small text file into a string."""
    file_system, path = get_filesystem_and_path(spark, file)
    stream = file_system.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def get_filesystem_and_path(spark: SparkSession, folder: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``folder``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
