"""Small files and folders in any store that Hadoop reaches."""

from __future__ import annotations

from pyspark.sql import SparkSession

# What this process wrote. Nothing else is ever removed.
_made: set[str] = set()


def join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def _fs_and_path(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what a folder holds; none if it does not exist."""
    fs, jpath = _fs_and_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(jpath)] if fs.exists(jpath) else []


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = True) -> None:
    """Write a small text file in one call."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    made(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file in one call."""
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def made(path: str) -> str:
    """Remember that this process wrote ``path``."""
    _made.add(path)
    return path


def was_made(path: str) -> bool:
    """Whether this process wrote ``path`` and has not removed it."""
    return path in _made


def remove_made(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that this process wrote; refuse any other."""
    if path not in _made:
        raise ValueError(f"{path} was not written by this process")
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)
    _made.discard(path)
