"""Write-once batch folders: the idempotent file sink of the jobs.

Every attempt to write a batch fills a new hidden folder, which readers skip, and takes the
batch's name only when it is complete. So a crash at any moment leaves either no batch or a
whole one, and the next attempt needs no repair. A complete batch is never written again:
that makes retries and repeated runs harmless. The name is taken by a rename, which is one step
on HDFS and on local disks; on an object store, use a file system layer that offers the same.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrameWriter, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if there is no such folder."""
    fs, p = _fs(spark, path)
    return sorted(x.getPath().getName() for x in fs.listStatus(p)) if fs.exists(p) else []


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (not a folder) on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a completely written batch."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _write_note(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def extent(spark: SparkSession, *paths: str) -> str:
    """Names of the inputs with their numbers of files and bytes, which change when an input grows."""
    found = []
    for path in paths:
        fs, p = _fs(spark, path)
        size = fs.getContentSummary(p)
        found.append(f"{path} ({size.getFileCount()} files, {size.getLength()} bytes)")
    return ", ".join(found)


def write_once(spark: SparkSession, writer: DataFrameWriter, path: str, fmt: str = "parquet",
               source: str | None = None, notes: Callable[[str], dict[str, str]] | None = None) -> bool:
    """Write a batch folder unless it is already complete; returns whether it wrote.

    ``writer`` is a configured ``df.write`` (options, partitioning); the mode is set here.
    With ``source``, the batch remembers where it came from, and a completed batch from elsewhere
    or of unknown origin is an error instead of being taken for a repetition. ``notes`` gets the
    folder of the written data and returns small texts to keep beside it, see :func:`read_note`.
    """
    path = path.rstrip("/")
    if is_complete(spark, path):
        known = read_note(spark, f"{path}/_source")
        if source is not None and known != source:
            raise ValueError(f"{path} already holds a batch of {known}, not of {source}")
        return False
    if exists(spark, path):
        raise FileExistsError(f"{path} exists, but is no complete batch")
    parent, name = path.rsplit("/", 1)
    attempt = f"{parent}/_attempt-{name.split('=')[-1]}-{uuid.uuid4().hex[:12]}"
    writer.mode("errorifexists").format(fmt).save(attempt)
    kept = {**(notes(attempt) if notes else {}), **({"source": source} if source is not None else {})}
    for note, text in kept.items():
        _write_note(spark, f"{attempt}/_{note}", text)
    fs, new = _fs(spark, attempt)
    if exists(spark, path) or not fs.rename(new, _fs(spark, path)[1]):
        raise FileExistsError(f"{path} was written by another job at the same time")
    return True
