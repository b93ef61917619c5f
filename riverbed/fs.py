"""Folder listing and renaming on the cluster file system (HDFS, object stores, local).

These go through Hadoop's ``FileSystem`` so that the same code works on any
path Spark itself can read; only folder names cross to the driver.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm.org.apache.hadoop.fs.Path


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty if it is missing."""
    fs, Path = _fs(spark, path)
    p = Path(path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host of the file system that Spark would use for it."""
    fs, Path = _fs(spark, path)
    return fs.makeQualified(Path(path)).toString()


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, Path = _fs(spark, path)
    fs.mkdirs(Path(path))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or folder; on HDFS and local disks this is atomic."""
    fs, Path = _fs(spark, src)
    if not fs.rename(Path(src), Path(dst)):
        raise RuntimeError(f"could not move {src} to {dst}")


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created itself earlier in the same run."""
    fs, Path = _fs(spark, path)
    fs.delete(Path(path), True)


def numbered(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Sorted numbers N of the entries ``<prefix>N`` inside ``path``."""
    return sorted(int(n[len(prefix):]) for n in list_names(spark, path) if n.startswith(prefix))


def size(spark: SparkSession, path: str) -> int:
    """Total bytes of the files below ``path``."""
    fs, Path = _fs(spark, path)
    p = Path(path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Bytes of every file below ``path``, by its path from there as a URI has it (special characters encoded)."""
    fs, Path = _fs(spark, path)
    root = Path(path)
    if not fs.exists(root):
        return {}
    start = len(fs.makeQualified(root).toUri().getRawPath().rstrip("/")) + 1
    found, files = {}, fs.listFiles(root, True)
    while files.hasNext():
        status = files.next()
        found[status.getPath().toUri().getRawPath()[start:]] = status.getLen()
    return found


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small file; it must not exist yet."""
    fs, Path = _fs(spark, path)
    out = fs.create(Path(path), False)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, Path = _fs(spark, path)
    stream = fs.open(Path(path))
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
