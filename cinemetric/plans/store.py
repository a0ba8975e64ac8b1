"""Stored tables with one row per key, tables of batches, and result folders.

Parquet has no MERGE, and a job must never overwrite what it reads. A
:class:`KeyedTable` therefore only appends; its readers keep the newest row of
each key. An upsert costs the size of its rows, however large the table is.

Result folders and a stream's batches are *published*: written to a hidden
folder first and renamed once complete. Readers never see half of one, and
writing one again after a crash changes nothing.

Result folders keep the line format of the batch jobs: ``name<TAB>value`` text
lines, with by-year rows ``genre,year<TAB>count`` in a ``by_year`` sub-folder.
"""

from __future__ import annotations

import os
import time
import uuid
from datetime import datetime, timezone
from hashlib import md5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators.newest import newest_rows


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def publish(rows: DataFrame, folder: str, fmt: str = "parquet") -> bool:
    """Write ``rows`` as a new folder that appears complete or not at all.

    False, and nothing is written, if the folder is there already.
    """
    spark = rows.sparkSession
    if _exists(spark, folder):
        return False
    parent, name = os.path.split(folder.rstrip("/"))
    attempt = f"{parent}/.{name}-{uuid.uuid4().hex[:12]}"
    rows.write.format(fmt).save(attempt)
    fs, source = _hadoop_fs(spark, attempt)
    if not fs.rename(source, _hadoop_fs(spark, folder)[1]):
        raise OSError(f"could not rename {attempt} to {folder}")
    return True


class KeyedTable:
    """A stored table with one row for each combination of ``keys``.

    Of several rows with the same key, the one with the greatest ``newest`` columns
    counts, in whatever order rows arrive. Without such columns it is the one stored
    last. Storing the same rows again, as a stream does with the batch it was stopped
    in, changes nothing.

    Readers go through all rows ever stored. A table that is updated often should now
    and then be copied by :meth:`copy_to`, which leaves the older rows behind.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], newest: tuple[str, ...] = ()):
        self.spark, self.root = spark, root.rstrip("/")
        self.keys, self.newest = list(keys), list(newest)
        self._last = 0

    def read(self, schema: str | None = None) -> DataFrame | None:
        """The stored rows; before the first upsert None, or an empty frame of ``schema``."""
        if not _exists(self.spark, self.root):
            return None if schema is None else self.spark.createDataFrame([], schema)
        rows = self.spark.read.parquet(self.root)
        return newest_rows(rows, self.keys, [*self.newest, "_stored_at"]).drop("_stored_at")

    def upsert(self, rows: DataFrame) -> None:
        """Store rows in place of those with the same keys; others stay."""
        # The clock gives the order of upserts, also across restarts; within a run it never stands still.
        self._last = max(time.time_ns() // 1000, self._last + 1)
        rows.withColumn("_stored_at", F.lit(self._last).cast("long")).write.mode("append").parquet(self.root)

    def copy_to(self, root: str) -> KeyedTable:
        """A new table at ``root`` with the current rows only."""
        table = KeyedTable(self.spark, root, self.keys, tuple(self.newest))
        table.upsert(self.read())
        return table


def replace_table(rows: DataFrame, root: str, run_id: str) -> None:
    """Store ``rows`` as the whole new content of the table at ``root``; older contents stay beside it."""
    fs, path = _hadoop_fs(rows.sparkSession, root)
    fs.mkdirs(path)
    publish(rows, f"{root}/run={run_id}")


def replaced_table(spark: SparkSession, root: str) -> DataFrame:
    """The content that was stored last by :func:`replace_table`."""
    fs, path = _hadoop_fs(spark, root)
    runs = [f.getPath().getName() for f in fs.listStatus(path) if f.getPath().getName().startswith("run=")]
    return spark.read.parquet(f"{root}/{max(runs)}")


class OnceTable:
    """A stored table that holds each key once, however often it arrives.

    Rows lie in one folder per value of ``part``, a column that equal keys share
    (such as a range of offsets). An append compares its rows with the folders
    it touches only, so its work doesn't grow with the table, and repeating it
    adds nothing.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], part: str):
        self.spark, self.root, self.keys, self.part = spark, root.rstrip("/"), list(keys), part

    def read_parts(self, parts: list[str], schema) -> DataFrame:
        """The rows of some folders; ``schema`` is the table's."""
        paths = [p for v in parts if _exists(self.spark, p := f"{self.root}/{self.part}={v}")]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)

    def unseen(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """The rows whose keys are new, each once, and the folders that ``rows`` belong to."""
        parts = [r[0] for r in rows.select(self.part).distinct().collect()]
        stored = self.read_parts(parts, rows.schema)
        return rows.dropDuplicates(self.keys).join(stored.select(*self.keys), self.keys, "left_anti"), parts

    def append(self, rows: DataFrame) -> list[str]:
        """Store the rows whose keys are new; returns the folders that ``rows`` belong to."""
        rows = rows.persist()
        try:
            new, parts = self.unseen(rows)
            if parts:
                new.write.mode("append").partitionBy(self.part).parquet(self.root)
            return parts
        finally:
            rows.unpersist()


# ---------------------------------------------------------------- result folders

def new_run_id() -> str:
    """A run folder name that sorts in the order runs were written."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:6]


def format_value(col: Column) -> Column:
    """Text of a result value; null becomes the empty field."""
    return F.coalesce(col.cast("string"), F.lit(""))


def result_lines(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """``key<TAB>value`` text lines, ordered by key."""
    return (df.select(key.alias("_k"), format_value(value).alias("_v"))
            .orderBy("_k")
            .select(F.concat_ws("\t", "_k", "_v").alias("value")))


def write_result_folder(rows: DataFrame, folder: str, fmt: str = "text") -> str:
    """Write rows, by default text lines, into the folder of a run.

    A folder that is there already is left as it is, so repeating a run under
    its id changes nothing; nothing is ever deleted.
    """
    publish(rows, folder, fmt)
    return folder


def result_folder(results_root: str, run_id: str, kind: str) -> str:
    """Folder of one result kind in one run: <results_root>/<run>/<kind>."""
    return os.path.join(results_root, run_id, kind)


class BatchLog:
    """Append-only table of a stream's batches, each stored once.

    A batch is published under its number, so repeating it after a crash adds nothing
    and no earlier batch is looked at. A stream's ``writer`` is its checkpoint: batch
    numbers start anew with it.
    """

    def __init__(self, spark: SparkSession, root: str, writer: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.writer = f"w{md5(writer.encode()).hexdigest()[:8]}"

    def append(self, rows: DataFrame, batch_id: int) -> bool:
        """Store a batch; False if it is stored already."""
        folder = f"{self.root}/writer={self.writer}"
        fs, path = _hadoop_fs(self.spark, folder)
        fs.mkdirs(path)
        return publish(rows, f"{folder}/batch={batch_id}")

    def read(self, schema: str) -> DataFrame:
        """The rows of all batches."""
        if not _exists(self.spark, self.root):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.root).drop("writer", "batch")
