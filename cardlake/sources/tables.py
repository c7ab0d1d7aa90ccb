"""Reading the raw tables of a source folder.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory of part files). Reads conform to the declared raw
schema, so projections and filters written later still prune columns and push
predicates into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardlake.schemas import RAW_SCHEMAS, conform


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``source_dir``, conformed to its raw schema when one is declared."""
    schema = RAW_SCHEMAS.get(name)
    df = spark.read.parquet(table_path(source_dir, name))
    return conform(df, schema) if schema is not None else df


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, source_dir, n) for n in names)
