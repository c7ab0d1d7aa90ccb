"""Writes that stop part-way: stored days and id blocks keep their rows, and running again completes them."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from cardlake.sources import copies, files
from cardlake.sources.tables import read_table

DAY = dt.date(2019, 11, 1)


class Stopped(Exception):
    pass


def stop(*_):
    raise Stopped


def rows(df):
    return sorted(map(tuple, df.collect()))


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "x int")


def test_a_day_keeps_its_rows_until_the_new_ones_are_complete(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "t")
    with monkeypatch.context() as patched:
        patched.setattr(copies, "_make_current", stop)
        with pytest.raises(Stopped):
            files.write_date_partition(numbers(spark, 1), root, DAY)
    with pytest.raises(AnalysisException):  # all files are there, but the write never ended
        files.read_date_partition(spark, root, DAY)
    assert files.list_date_partitions(spark, root) == []
    for old, new in ((1, 2), (2, 3), (3, 4)):
        files.write_date_partition(numbers(spark, old), root, DAY)
        failing = numbers(spark, *range(50)).repartition(5).select(F.when(F.col("x") < 49, F.col("x")).otherwise(F.raise_error(F.lit("stopped")).cast("int")).alias("x"))
        with pytest.raises(Exception, match="stopped"):
            files.write_date_partition(failing, root, DAY)
        assert rows(files.read_date_partition(spark, root, DAY)) == [(old,)]
        reading = files.read_date_partition(spark, root, DAY)
        files.write_date_partition(numbers(spark, new), root, DAY)
        assert rows(reading) == [(old,)]  # a reader that has begun goes on
        assert rows(files.read_date_partition(spark, root, DAY)) == [(new,)]
    assert len(os.listdir(os.path.join(root, f"run_date={DAY}"))) == 2


def test_partitioned_writes_make_few_files(spark, tmp_path):
    months = spark.range(3000).repartition(8).select((F.col("id") % 12).alias("month"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    files.write_partitioned(months, str(tmp_path / "few"), ["month"])
    assert len(list((tmp_path / "few").rglob("part-*.parquet"))) == 12
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    try:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
        files.write_partitioned(months.withColumn("month", F.lit(1)), str(tmp_path / "large"), ["month"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    assert len(list((tmp_path / "large").rglob("part-*.parquet"))) > 3
