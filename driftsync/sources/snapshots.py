"""Versioned Parquet tables: every write goes to a new folder, then becomes current.

Layout of a table root::

    <root>/version-00000001/part-*.parquet   written by Spark
    <root>/version-00000001/_COMMITTED        written last, holds the row count

A version may also name data folders elsewhere under the root in its marker, bucket
by bucket (see :mod:`driftsync.sources.buckets`); readers then take those.

Readers take the highest version that carries the ``_COMMITTED`` marker.  A
write that fails part way leaves no marker, so the table keeps its previous
version; a table being read is never left empty or half written.  Older
versions stay in place (they are the table's history) and are never removed by
the library.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^version-(\d{8})$")
MARKER = "_COMMITTED"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, the path as an object of it, and the JVM."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def _versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    fs, jroot, jvm = file_system(spark, root)
    if not fs.exists(jroot):
        return []
    found = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        match = _VERSION.match(name)
        if match and status.isDirectory():
            committed = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER))
            found.append((int(match.group(1)), committed))
    return sorted(found)


def current_version(spark: SparkSession, root: str) -> int | None:
    """Number of the newest committed version, or None for a table never written."""
    committed = [v for v, ok in _versions(spark, root) if ok]
    return committed[-1] if committed else None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version-{version:08d}"


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The newest committed version of the table at ``root``."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return read_version(spark, root, version, schema)


def read_version(spark: SparkSession, root: str, version: int, schema=None) -> DataFrame:
    """One committed version of the table at ``root``, whichever way its rows are stored."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    parts = commit_info(spark, root, version).get("buckets")
    if parts is None:
        return reader.parquet(version_path(root, version))
    folders = [f"{root.rstrip('/')}/{folder}" for bucket in parts for folder in bucket["folders"]]
    if not folders:
        return spark.createDataFrame([], schema)
    return reader.parquet(*folders)


def commit_info(spark: SparkSession, root: str, version: int) -> dict:
    """The payload of a version's commit marker: its row count and any tag written with it."""
    fs, jpath, jvm = file_system(spark, f"{version_path(root, version)}/{MARKER}")
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return json.loads(reader.readLine())
    finally:
        stream.close()


def versions_committed(spark: SparkSession, root: str) -> list[int]:
    """Numbers of every committed version, oldest first."""
    return [v for v, ok in _versions(spark, root) if ok]


def committed_rows(spark: SparkSession, root: str, version: int) -> int:
    return int(commit_info(spark, root, version)["rows"])


def write_json(spark: SparkSession, path: str, payload: dict) -> None:
    """Write ``payload`` to a new file."""
    fs, jpath, _ = file_system(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(json.dumps(payload).encode("utf-8")))
    finally:
        out.close()


def commit_version(df: DataFrame, root: str, *, rows=None, expected_rows: int | None = None, tag=None, ready=None) -> int:
    """Write ``df`` as the next version of ``root`` and make it current.

    ``rows`` gives the written row count when the caller measures it during the
    write: an int, or a callable evaluated after the write (for example reading
    an observation).  Otherwise the new folder's row count is read back.  When
    ``expected_rows`` is given and differs, the version is left uncommitted and
    an error is raised, so the previous version stays current.  ``tag`` (a dict,
    or a callable evaluated after the write) is stored in the commit marker.
    ``ready`` is called once everything is written, just before the version
    becomes current; if it raises, the version stays uncommitted.
    """
    spark = df.sparkSession
    taken = [v for v, _ in _versions(spark, root)]
    version = (taken[-1] if taken else 0) + 1
    folder = version_path(root, version)
    df.write.mode("errorifexists").parquet(folder)
    if callable(rows):
        rows = rows()
    if rows is None:
        rows = spark.read.parquet(folder).count()
    if expected_rows is not None and rows != expected_rows:
        raise RuntimeError(f"{folder}: wrote {rows} rows, expected {expected_rows}; not committed")
    if callable(tag):
        tag = tag()
    if ready is not None:
        ready()
    write_json(spark, f"{folder}/{MARKER}", {"rows": rows, **(tag or {})})
    return version
