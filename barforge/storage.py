"""Small file-system helpers that go through Hadoop, so paths work on any
file system Spark can reach (local disk, HDFS, object stores)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_committed_table(spark: SparkSession, path: str) -> bool:
    """True when a Spark write committed a table at ``path`` (``_SUCCESS`` exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder that the caller made itself."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file, replacing it if present."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def replace_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file so that readers see the old text or the new one, never a part."""
    written = f"{path}.{uuid.uuid4().hex[:12]}"
    write_text_file(spark, written, text)
    fs, hpath = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    target = fs.makeQualified(hpath)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(jvm.org.apache.hadoop.fs.Path(written)), target, options)


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
