"""File sources and sinks: dated snapshots, warehouse partitions and BI extracts.

Replacement is always done by Spark's own commit protocol, never by deleting
folders by hand:

* Date partitions (``<root>/<name>/run_date=<D>/``) are replaced as a whole,
  also by an empty frame, and other dates are untouched. A run that stops
  part-way leaves the date as it was (see :mod:`cardlake.sources.copies`).
* Whole folders (extracts) use ``mode("overwrite")``; readers ignore the
  hidden ``_temporary`` folder of an attempt that never committed.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardlake.sources import copies
from cardlake.sources.copies import hadoop_path

DATE_COLUMN = "run_date"
SNAPSHOT_COLUMN = "snapshot_date"


def write_partition_folder(
    df: DataFrame, root: str, column: str, value, n_files: int | None = None, fmt: str = "parquet"
) -> None:
    """Replace one partition folder of the table at ``root`` with ``df``, whatever ``df`` holds; other folders stay.

    An empty frame leaves an empty partition with its schema. ``n_files`` fixes the number of files; by default Spark
    writes one file per task.
    """
    out = df.repartition(n_files) if n_files is not None else df
    out.write.mode("overwrite").format(fmt).save(_partition_path(root, column, value))


def write_date_partition(
    df: DataFrame, root: str, day: _dt.date, date_column: str = DATE_COLUMN, n_files: int | None = None, fmt: str = "parquet"
) -> None:
    """Replace the ``day`` partition of the table at ``root`` with ``df``; other days stay.

    Until all of ``df`` is written, readers get the day's earlier rows.
    """
    copies.replace_partition(df.repartition(n_files) if n_files is not None else df, root, date_column, day.isoformat(), fmt)


def read_date_partition(
    spark: SparkSession, root: str, day: _dt.date, date_column: str = DATE_COLUMN, fmt: str = "parquet"
) -> DataFrame:
    """Rows of one date partition, without the partition column; a date whose write was never finished is an error."""
    return copies.read_partition(spark, root, date_column, day.isoformat(), fmt)


def write_snapshot(df: DataFrame, root: str, table: str, day: _dt.date) -> int:
    """Write the day's snapshot of ``table`` under ``root``, replacing that day; returns rows written.

    The row count is observed while writing, so the data is read once.
    """
    obs = Observation(f"snapshot_{table}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write_date_partition(counted, os.path.join(root, table), day, SNAPSHOT_COLUMN)
    return int(obs.get["rows"])


def read_snapshot(spark: SparkSession, root: str, table: str, day: _dt.date, days_back: int = 0) -> DataFrame:
    """The snapshot of ``table`` for ``day`` minus ``days_back`` days."""
    target = day - _dt.timedelta(days=days_back)
    return read_date_partition(spark, os.path.join(root, table), target, SNAPSHOT_COLUMN)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Headed CSV; with ``schema`` no inference pass is made (the production setting)."""
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def write_parquet(df: DataFrame, path: str, n_files: int | None = 5, mode: str = "overwrite") -> None:
    """Write Parquet, rebalanced to ``n_files`` files when given."""
    out = df.repartition(n_files) if n_files else df
    out.write.mode(mode).parquet(path)


def store_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, for results that several later steps use."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, n_files: int | None = None, mode: str = "overwrite") -> None:
    """Headed CSV for BI, quoting fields that hold commas, quotes or line breaks."""
    out = df.repartition(n_files) if n_files else df
    out.write.mode(mode).option("header", True).option("escape", '"').csv(path)


def write_single_file(df: DataFrame, path: str, fmt: str = "csv") -> str:
    """Write a small report as exactly one file in ``path``, replacing the previous one.

    ``coalesce(1)`` funnels the rows through one task, so this is only for
    reports whose size is bounded by their grouping keys, never for row-level
    tables. Returns the path of the single data file.
    """
    writer = df.coalesce(1).write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
    writer.format(fmt).save(path)
    spark = df.sparkSession
    files = [
        r["p"]
        for r in spark.read.format("binaryFile").load(path).select(F.col("path").alias("p")).collect()
        if not os.path.basename(r["p"]).startswith(("_", "."))
    ]
    if len(files) != 1:
        raise RuntimeError(f"expected one data file in {path}, found {len(files)}")
    return files[0]


def write_orc(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).orc(path)


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.orc(path)


def write_partitioned(df: DataFrame, path: str, by: list[str], fmt: str = "parquet") -> None:
    """Write partitioned by ``by``; a rewrite replaces only the partitions it writes.

    The rows of a partition are brought together first, so that it gets few files; Spark splits a large partition and
    merges small ones by their size. NULL keys form their own partition (Spark's default partition name).
    """
    (
        df.hint("rebalance", *map(F.col, by)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .format(fmt)
        .save(path)
    )


def _partition_path(root: str, column: str, value) -> str:
    text = value.isoformat() if isinstance(value, _dt.date) else str(value)
    return os.path.join(root, f"{column}={text}")


def list_partition_values(spark: SparkSession, root: str, column: str) -> list[str]:
    """Values of ``column`` for which a partition folder exists under ``root`` (a listing, no scan)."""
    fs, p = hadoop_path(spark, root)
    if not fs.exists(p):
        return []
    prefix = f"{column}="
    return sorted(
        s.getPath().getName()[len(prefix):]
        for s in fs.listStatus(p)
        if s.isDirectory() and s.getPath().getName().startswith(prefix)
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder ``path`` was completed: Spark then leaves a _SUCCESS file."""
    fs, marker = hadoop_path(spark, os.path.join(path, "_SUCCESS"))
    return fs.exists(marker)


def list_date_partitions(spark: SparkSession, root: str) -> list[_dt.date]:
    """The dates whose partition under ``root`` was completely written."""
    return sorted(map(_dt.date.fromisoformat, copies.current_copies(spark, root)))


def read_partition_folder(spark: SparkSession, root: str, column: str, value, fmt: str = "parquet") -> DataFrame:
    """Rows of one partition folder, read by its path (without the partition column)."""
    return spark.read.format(fmt).load(_partition_path(root, column, value))


def read_partition_folders(spark: SparkSession, root: str, column: str, values, fmt: str = "parquet") -> DataFrame:
    """Rows of the listed partition folders that exist, read by their paths, with the partition column."""
    present = set(list_partition_values(spark, root, column))
    paths = [os.path.join(root, f"{column}={v}") for v in values if str(v) in present]
    reader = spark.read.format(fmt).option("basePath", root)
    if not paths:
        schema = reader.load(root).schema
        return spark.createDataFrame([], schema)
    return reader.load(paths)
