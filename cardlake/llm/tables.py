"""Reading text tables, stable folds of documents and intermediate tables in shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.session import run_folder
from cardlake.sources.tables import table_path


def read_text_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``name`` as stored; text columns are whole texts."""
    return spark.read.parquet(table_path(source_dir, name))


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number of a document: crc32 of its id as text, modulo ``folds``; a null id counts as ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def settle(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and read it back.

    This cuts the lineage: a later stage that loses an executor rereads the files instead of repeating the work.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
