"""Small file-system helpers that go through Hadoop, so they work on any
storage the cluster can reach (local disk in tests, object stores or HDFS on
a cluster)."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from perilstack.session import shared_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when absent)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file; it appears whole or not at all.

    Fails when ``path`` exists, so of two writers one wins.
    """
    fs, jpath = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(jpath) or not fs.rename(tmp, jpath):
        raise FileExistsError(path)


def commit(spark: SparkSession, folder: str, text: str) -> int:
    """Add ``text`` to the numbered records of ``folder``; returns its number.

    Earlier records stay, so a stop at any time leaves the last one in force.
    """
    number = max(_records(spark, folder), default=0) + 1
    write_record(spark, folder, number, text)
    return number


def write_record(spark: SparkSession, folder: str, number: int, text: str) -> None:
    """Add record ``number`` to ``folder``; fails if another writer added it first."""
    write_text(spark, f"{folder}/r{number:08d}", text)


def last_commit(spark: SparkSession, folder: str) -> str | None:
    """The record of ``folder`` in force, or ``None`` before the first."""
    numbers = _records(spark, folder)
    return read_text(spark, f"{folder}/r{max(numbers):08d}") if numbers else None


def _records(spark: SparkSession, folder: str) -> list[int]:
    return [int(name[1:]) for name in list_children(spark, folder) if re.fullmatch(r"r\d{8}", name)]


def resumable(spark: SparkSession, purpose: str, source: str, job: Callable[[str], DataFrame]) -> DataFrame:
    """Run ``job`` in a folder that it finds again after a stop.

    A call gets the folder of the last run for the same ``purpose`` and ``source`` if
    that one did not end, and a new folder otherwise.  The job keeps its progress there
    and does its work before it returns.
    """
    runs = f"{shared_dir(spark)}/{purpose}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"
    run = json.loads(last_commit(spark, runs) or '{"ended": true}')
    if run["ended"]:
        run = {"folder": f"{runs}/run-{uuid.uuid4().hex[:12]}", "ended": False}
        commit(spark, runs, json.dumps(run))
    result = job(run["folder"])
    commit(spark, runs, json.dumps(run | {"ended": True}))
    return result


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
