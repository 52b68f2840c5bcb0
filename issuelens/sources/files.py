"""Folders on any file system that Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

VERSION_PREFIX = "version="


def _open(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, path: str) -> bool:
    fs, path = _open(spark, path)
    return fs.exists(path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, path = _open(spark, path)
    fs.mkdirs(path)


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder to a name that is not taken, in one step."""
    fs, source = _open(spark, path)
    if not fs.rename(source, _open(spark, target)[1]):
        raise OSError(f"cannot rename {path} to {target}")


def finished(spark: SparkSession, folder: str) -> list[str]:
    """The names in ``folder`` that hold whole data: files, and folders whose
    write committed. Hidden names are left out."""
    fs, path = _open(spark, folder)
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")) and (status.isFile() or exists(spark, f"{folder}/{name}/_SUCCESS")):
            names.append(name)
    return sorted(names)


def visible(spark: SparkSession, folder: str) -> list[str]:
    """All names in ``folder`` but the hidden ones."""
    fs, path = _open(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def versions(spark: SparkSession, root: str, complete_only: bool = True) -> list[int]:
    """Snapshot numbers under ``root``. A snapshot counts as written only when
    its write committed (the ``_SUCCESS`` marker), so a run that died half way
    is never read."""
    if not exists(spark, root):
        return []
    names = finished(spark, root) if complete_only else visible(spark, root)
    numbers = (name.removeprefix(VERSION_PREFIX) for name in names if name.startswith(VERSION_PREFIX))
    return sorted(int(number) for number in numbers if number.isdigit())


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version:06d}"
