"""The daily job as a command: ``python -m cardlake SOURCE LAKE WAREHOUSE RUN_DATE``, also under ``spark-submit``.

The source is a folder of tables or a database. A database is named by its JDBC URL; its further options, such as user,
password and driver, are session settings that begin with ``spark.cardlake.jdbc.``, so that no password stands on the command
line. With ``--days-back N`` the command rebuilds the warehouse table of N days before the run date from the snapshots
stored then, and reads no source.
"""

from __future__ import annotations

import argparse
import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cardlake.plans.daily import rebuild_day, run_day
from cardlake.schemas import RAW_SCHEMAS
from cardlake.session import build_session
from cardlake.sources import jdbc
from cardlake.sources.tables import read_table

TABLES = ("user_data", "card_data", "transaction_data")
#: Session settings with this start are options of the source database.
JDBC_OPTION = "spark.cardlake.jdbc."


def source_readers(spark: SparkSession, source: str, n_readers: int = 2) -> list[tuple[str, Callable[[], DataFrame]]]:
    """Each source table's name with a function that reads it: from a folder, or from a database by ``n_readers`` connections."""
    if not source.startswith("jdbc:"):
        return [(name, lambda name=name: read_table(spark, source, name)) for name in TABLES]
    settings = spark.sparkContext.getConf().getAll()
    options = {"url": source} | {k.removeprefix(JDBC_OPTION): v for k, v in settings if k.startswith(JDBC_OPTION)}
    return [(name, jdbc.jdbc_reader(spark, options, name, RAW_SCHEMAS[name], key="id", n=n_readers)) for name in TABLES]


def main(arguments: Sequence[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    """Run the day that the arguments name and return the rows of each result, or rebuild a past day and return its warehouse rows.

    Any failure ends the command with an error.
    """
    parser = argparse.ArgumentParser(prog="cardlake", description="Snapshot, warehouse table and extract of one day.")
    parser.add_argument("source", help="folder of the source tables, each as <table>.parquet, or the JDBC URL of a database")
    parser.add_argument("lake", help="folder of the dated snapshots")
    parser.add_argument("warehouse", help="folder of the warehouse tables and extracts")
    parser.add_argument("run_date", type=_dt.date.fromisoformat, help="yyyy-MM-dd")
    parser.add_argument("--days-back", type=int, help="rebuild the day so many days before RUN_DATE from its stored snapshots")
    parser.add_argument("--readers", type=int, default=2, help="connections that read a database table together")
    args = parser.parse_args(arguments)
    spark = spark or build_session("cardlake-daily")
    if args.days_back is not None:
        return rebuild_day(spark, args.lake, args.warehouse, args.run_date - _dt.timedelta(days=args.days_back))
    return run_day(spark, source_readers(spark, args.source, args.readers), args.lake, args.warehouse, args.run_date)
