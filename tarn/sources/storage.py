"""Small file-system helpers that go through Hadoop's FileSystem API.

They work for any storage Spark can reach (local, HDFS, object stores) and only
touch metadata or small text files such as table histories; data rows are
always read and written by Spark jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    path: str
    size: int
    modified_ms: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def list_files(spark: SparkSession, path: str, recursive: bool = True) -> list[FileInfo]:
    """Data files under a folder, skipping hidden (``.``) and marker (``_``) names."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    it = fs.listFiles(jpath, recursive)
    while it.hasNext():
        st = it.next()
        p = st.getPath()
        rel = str(p.toString())[len(str(fs.makeQualified(jpath).toString())):]
        if any(part.startswith((".", "_")) and "=" not in part for part in rel.split("/") if part):
            continue
        out.append(FileInfo(str(p.toString()), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out, key=lambda f: f.path)


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Write a small text file; with ``overwrite=False`` it fails if the file exists."""
    fs, jpath = _fs(spark, path)
    stream = fs.create(jpath, overwrite)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, jsrc = _fs(spark, src)
    jvm = spark.sparkContext._jvm
    return bool(fs.rename(jsrc, jvm.org.apache.hadoop.fs.Path(dst)))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath))
