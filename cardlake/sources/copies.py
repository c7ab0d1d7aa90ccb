"""Partition folders that are replaced as a whole, so that a write stopped at any point loses and mixes nothing.

A partition, ``<root>/<column>=<value>/``, has room for two copies, of which one is current. A write fills the other one
and, once all files are there, makes it current by creating one empty file in ``<root>/_copies/``. Readers ask that
folder which copy to read. Until the file exists they see the old rows, and an unfinished copy is never read; the next write
replaces it. A reader that has begun goes on with its copy, which stays until the write after the next.
"""

from __future__ import annotations

import os
from collections.abc import Collection, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COPY, CURRENT = "copy", "_copies"


def hadoop_path(spark: SparkSession, path: str):
    """The file system that ``path`` belongs to, and the path as an object of it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def current_copies(spark: SparkSession, root: str) -> dict[str, int]:
    """How often each finished partition was written; one listing, however many partitions there are."""
    fs, folder = hadoop_path(spark, os.path.join(root, CURRENT))
    written: dict[str, int] = {}
    for status in fs.listStatus(folder) if fs.exists(folder) else ():
        value, _, number = status.getPath().getName().rpartition("@")
        written[value] = max(int(number), written.get(value, 0))
    return written


def copy_folder(root: str, column: str, value, number: int) -> str:
    return os.path.join(root, f"{column}={value}", f"{COPY}={number % 2}")


def _make_current(spark: SparkSession, root: str, value, number: int) -> None:
    fs, mark = hadoop_path(spark, os.path.join(root, CURRENT, f"{value}@{number:06d}"))
    fs.create(mark, True).close()


def replace_partition(df: DataFrame, root: str, column: str, value, fmt: str = "parquet") -> None:
    """Make ``df`` the rows of one partition, also where it is empty; other partitions stay."""
    spark = df.sparkSession
    number = current_copies(spark, root).get(str(value), 0) + 1
    df.write.mode("overwrite").format(fmt).save(copy_folder(root, column, value, number))
    _make_current(spark, root, value, number)


def replace_partitions(df: DataFrame, root: str, column: str, values: Collection) -> None:
    """Replace several partitions in one job with the rows of ``df``, which must hold some for each of ``values``.

    Each partition changes at once. If the run stops between two of them, running it again completes it.
    """
    spark = df.sparkSession
    written = current_copies(spark, root)
    numbers = {value: written.get(str(value), 0) + 1 for value in values}
    copies = spark.createDataFrame([(v, n % 2) for v, n in numbers.items()], f"{column} {df.schema[column].dataType.simpleString()}, {COPY} int")
    placed = df.join(copies, column).hint("rebalance", F.col(column))
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column, COPY).parquet(root)
    for value, number in numbers.items():
        _make_current(spark, root, value, number)


def empty_other_copy(spark: SparkSession, root: str, column: str, value, fmt: str = "parquet") -> None:
    """Leave no rows in the copy of a partition that is not current, for rows that must not be kept anywhere."""
    current = current_copies(spark, root)[str(value)]
    other = copy_folder(root, column, value, current + 1)
    fs, folder = hadoop_path(spark, other)
    if fs.exists(folder):
        read_partition(spark, root, column, value, fmt).limit(0).write.mode("overwrite").format(fmt).save(other)


def read_partition(spark: SparkSession, root: str, column: str, value, fmt: str = "parquet") -> DataFrame:
    """Rows of one partition without the partition column; one that was never finished is an error."""
    number = current_copies(spark, root).get(str(value))
    if number is None:
        raise AnalysisException(f"no finished {column}={value} in {root}")
    return spark.read.format(fmt).load(copy_folder(root, column, value, number))


def read_partitions(spark: SparkSession, root: str, column: str, values: Iterable | None = None) -> DataFrame | None:
    """Rows of the finished ones among ``values``, by default of all partitions, with the partition column; None without any."""
    written = current_copies(spark, root)
    wanted = written if values is None else [str(v) for v in values if str(v) in written]
    paths = [copy_folder(root, column, v, written[v]) for v in wanted]
    return spark.read.option("basePath", root).parquet(*paths).drop(COPY) if paths else None
