"""Small metadata operations on the Hadoop file system of a path (local, HDFS, object stores).

Only listings and tiny commit/manifest files go through here; data is always read and written
by Spark itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def plain_path(spark: SparkSession, path: str) -> str:
    """The path without its scheme and host."""
    return _fs_path(spark, path)[1].toUri().getPath()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str, dirs: bool | None = None) -> list[str]:
    """Names directly inside `path` (files, folders or both), sorted; [] if it is absent."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        if dirs is None or bool(status.isDirectory()) == dirs:
            out.append(status.getPath().getName())
    return sorted(out)


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file; fails if it already exists, so commits never overwrite.

    The text is written under a hidden name and then renamed, so a reader never sees a part.
    """
    fs, p = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    partial = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}")
    stream = fs.create(partial, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    modes = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(modes, 1)
    options[0] = modes.NONE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(partial), fs.makeQualified(p), options)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs_path(spark, src)
    jvm = spark.sparkContext._jvm
    return bool(fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst)))


def data_files(spark: SparkSession, path: str, suffix: str | tuple[str, ...]) -> list[str]:
    """Paths of all files ending in `suffix` (or one of them) under `path`, at any depth, hidden
    ones skipped."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    found = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        status = it.next()
        fp = status.getPath()
        parts = fp.toString()[len(p.toString()):].split("/")
        if fp.getName().endswith(suffix) and not any(s.startswith(("_", ".")) for s in parts if s):
            found.append(fp.toString())
    return sorted(found)


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files (not folders) matching a glob such as `landing/*.csv`."""
    fs, p = _fs_path(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return sorted(s.getPath().toString() for s in found if s.isFile())


def empty_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files without content that match a path or glob, or lie in such a folder."""
    fs, p = _fs_path(spark, pattern)
    found = []
    for status in fs.globStatus(p) or []:
        inside = fs.listStatus(status.getPath()) if status.isDirectory() else [status]
        found += [s.getPath() for s in inside if s.isFile() and not s.getLen()]
    return sorted(f.toString() for f in found if not f.getName().startswith(("_", ".")))


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a UTF-8 text file, without its line break; None for an empty file.

    A file whose name ends as a compressed one's, such as `.gz`, is decompressed.
    """
    fs, p = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark.sparkContext._jsc.hadoopConfiguration()).getCodec(p)
    stream = fs.open(p)
    try:
        if codec is not None:
            stream = codec.createInputStream(stream)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    return None if line is None else line.lstrip("\ufeff")
