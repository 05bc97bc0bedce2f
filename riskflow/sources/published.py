"""Tables that are replaced in one step, as a whole or by parts.

Every table, or every part of one, has two places on disk.  A new version is
written to the place that is not in use, and then one small file, renamed into
its name, points readers to it.  So a job that fails half-way leaves the earlier version
as it was, a reader that began with the earlier version can finish, and a table
never takes more than twice its size.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Key of a table without parts in the pointer file.
WHOLE = ""


def read_note(spark: SparkSession, path: str) -> dict:
    """The content of a small file written by :func:`write_note`; nothing while there is none."""
    jvm = spark.sparkContext._jvm
    note = jvm.org.apache.hadoop.fs.Path(path)
    fs = note.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(note):
        return {}
    stream = fs.open(note)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small file in one step: readers find the earlier content or this one."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fresh, note = jvm.org.apache.hadoop.fs.Path(f"{path}_next"), jvm.org.apache.hadoop.fs.Path(path)
    stream = fresh.getFileSystem(conf).create(fresh, True)
    try:
        stream.write(bytearray(json.dumps(content, sort_keys=True).encode()))
    finally:
        stream.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fresh.toUri(), conf).rename(fresh, note, options)


def _places(spark: SparkSession, path: str) -> dict[str, int]:
    """Which of the two places holds each part now."""
    return read_note(spark, f"{path}/_current")


def _switch(spark: SparkSession, path: str, places: dict[str, int]) -> None:
    write_note(spark, f"{path}/_current", places)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a whole table and return the new version."""
    spark = df.sparkSession
    place = 1 - _places(spark, path).get(WHOLE, 1)
    df.write.mode("overwrite").parquet(f"{path}/place={place}")
    _switch(spark, path, {WHOLE: place})
    return read_table_now(spark, path)


def read_table_now(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table written by :func:`replace_table`."""
    return spark.read.parquet(f"{path}/place={_places(spark, path)[WHOLE]}")


def replace_parts(df: DataFrame, path: str, part: str, values: Iterable) -> None:
    """Replace the parts ``values`` (of column ``part``) of a table by the rows of ``df``, all in one step.

    A value without rows in ``df`` loses its part; other parts stay.  ``df`` may be computed from the table itself.
    """
    spark, places = df.sparkSession, _places(df.sparkSession, path)
    values = [str(v) for v in values]
    fresh = {v: 1 - places.get(v, 1) for v in values}
    ones = [v for v in values if fresh[v]]
    # Files of a good size: small parts in one, large ones in several.
    placed = df.withColumn("place", F.col(part).cast("string").isin(ones).cast("int") if ones else F.lit(0)).hint("rebalance", part).persist()
    try:
        written = {r[0] for r in placed.select(F.col(part).cast("string")).distinct().collect()}
        if not written <= set(values):
            raise ValueError(f"rows of parts that are not to be replaced: {sorted(written - set(values))}")
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part, "place").parquet(f"{path}/parts")
    finally:
        placed.unpersist()
    _switch(spark, path, {v: p for v, p in (places | fresh).items() if v not in values or v in written})


def read_parts(spark: SparkSession, path: str, part: str) -> DataFrame | None:
    """All current parts of a table written by :func:`replace_parts`; ``None`` while it has none."""
    places = _places(spark, path)
    if not places:
        return None
    folders = [f"{path}/parts/{part}={value}/place={place}" for value, place in sorted(places.items())]
    return spark.read.option("basePath", f"{path}/parts").parquet(*folders).drop("place")
