"""Which stored folders make up a table, switched in one step.

A table's rows lie in part folders that are never changed once written. A small numbered file lists
the parts of one state of the table, and the highest number counts. A new state is written beside
the old one and becomes visible when its list appears, which is the last step. So a stop at any
moment leaves the old rows or the new ones, and jobs that still read the old ones can finish.

One writer per table is assumed. Old parts stay in the table's folder until its owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

LISTS = "_lists"


def _place(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    files, place = _place(spark, path)
    return files.exists(place)


def _latest(spark: SparkSession, folder: str) -> int:
    """The number of the table's newest list; 0 when it has none."""
    files, place = _place(spark, f"{folder}/{LISTS}")
    if not files.exists(place):
        return 0
    names = [f.getPath().getName() for f in files.listStatus(place)]
    return max([int(name) for name in names if name.isdigit()], default=0)


def current_parts(spark: SparkSession, folder: str) -> list[str]:
    """The folders that hold the table's rows now, in the order in which they were added."""
    number = _latest(spark, folder)
    if not number:
        return []
    files, place = _place(spark, f"{folder}/{LISTS}/{number:012d}")
    stream = files.open(place)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return [f"{folder}/{name}" for name in text.split("\n") if name]


def write_part(folder: str, rows: DataFrame) -> str:
    """Store rows beside the table, not yet part of it."""
    path = f"{folder}/part-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return path


def switch_parts(spark: SparkSession, folder: str, parts: list[str]) -> None:
    """Make the table consist of these parts. The list is written under another name first, so it
    appears whole or not at all."""
    number = _latest(spark, folder) + 1
    files, draft = _place(spark, f"{folder}/{LISTS}/_{uuid.uuid4().hex}")
    stream = files.create(draft, False)
    try:
        stream.write(bytearray("\n".join(p.rsplit("/", 1)[1] for p in parts).encode("utf-8")))
    finally:
        stream.close()
    if not files.rename(draft, _place(spark, f"{folder}/{LISTS}/{number:012d}")[1]):
        raise RuntimeError(f"another writer changed {folder}")
