"""The warehouse as a star schema for BI tools: facts about transactions and four dimension tables they refer to.

Attributes of users and cards stand only in their dimensions, so a change of address rewrites no fact. Every fact refers to
one row of each dimension: those without a merchant or a date refer to a row for the unknown one. Each table keeps a
partition for each run date, which is replaced as a whole.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators.clean import clean_cards, clean_users
from cardlake.operators.joins import USER_CARD_CARD_COLUMNS, WIDE_BY_CARD_COLUMNS, WIDE_TRANSACTION_COLUMNS, wide_table_by_card
from cardlake.operators.merchants import merchant_directory
from cardlake.rules import AS_WRITTEN, Rules
from cardlake.sources import files

FACTS = "fact_transaction"
#: Each dimension and its key, which the facts hold under the same name.
DIMENSIONS = {"dim_user": "user_id", "dim_card": "card_id", "dim_merchant": "merchant_key", "dim_date": "date_key"}
#: Keys of the rows that stand for no known merchant and no known date.
UNKNOWN_MERCHANT, UNKNOWN_DATE = "unknown", 0


def _merchant_key():
    return F.coalesce(F.col("merchant_id").cast("string"), F.lit(UNKNOWN_MERCHANT)).alias("merchant_key")


def _date_key(day: str):
    """The date as a number such as 20191031."""
    d = F.col(day)
    return F.coalesce(F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d), F.lit(UNKNOWN_DATE)).alias("date_key")


def transaction_facts(users_raw: DataFrame, cards_raw: DataFrame, txns_raw: DataFrame, rules: Rules = AS_WRITTEN) -> DataFrame:
    """The transactions of the card-level wide table with a key into each dimension."""
    wide = wide_table_by_card(users_raw, cards_raw, txns_raw, rules)
    return wide.select("user_id", "card_id", _merchant_key(), _date_key("transaction_date"), *WIDE_TRANSACTION_COLUMNS)


def merchant_dimension(txns_raw: DataFrame) -> DataFrame:
    """The merchant directory and one row for the unknown merchant."""
    unknown = txns_raw.sparkSession.createDataFrame([(None,)], "merchant_id bigint")
    return merchant_directory(txns_raw).unionByName(unknown, allowMissingColumns=True).select(_merchant_key(), "*")


def date_dimension(facts: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest fact, and one row for unknown dates."""
    day = F.col("transaction_date")
    span = facts.agg(F.min(day).alias("first"), F.max(day).alias("last")).filter("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    every = days.unionByName(facts.sparkSession.createDataFrame([(None,)], "date date"))
    return every.select(
        _date_key("date"), "date", F.year("date").alias("year"), F.quarter("date").alias("quarter"), F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"), (F.weekday("date") + 1).alias("day_of_week"), (F.weekday("date") >= 5).alias("weekend"),
    )


def store_star(
    users_raw: DataFrame, cards_raw: DataFrame, txns_raw: DataFrame, root: str, run_date: _dt.date, rules: Rules = AS_WRITTEN
) -> None:
    """Write the five tables of a run date under ``root``, the facts first."""
    spark, rules = users_raw.sparkSession, rules.at(run_date)
    files.write_date_partition(transaction_facts(users_raw, cards_raw, txns_raw, rules), os.path.join(root, FACTS), run_date)
    dimensions = {
        "dim_user": clean_users(users_raw, rules),
        "dim_card": clean_cards(cards_raw, rules),
        "dim_merchant": merchant_dimension(txns_raw),
        "dim_date": date_dimension(read_star(spark, root, FACTS, run_date)),
    }
    for name, rows in dimensions.items():
        files.write_date_partition(rows, os.path.join(root, name), run_date)


def read_star(spark: SparkSession, root: str, table: str, run_date: _dt.date) -> DataFrame:
    return files.read_date_partition(spark, os.path.join(root, table), run_date)


def check_star(spark: SparkSession, root: str, run_date: _dt.date) -> DataFrame:
    """Rows of each stored table, and the facts that don't refer to exactly one row of a dimension; none should.

    Facts are counted by key before they meet the dimension, so a merchant with a tenth of them is one row there.
    """
    facts = read_star(spark, root, FACTS, run_date)
    report = [(FACTS, facts.count(), None)]
    for name, key in DIMENSIONS.items():
        rows = read_star(spark, root, name, run_date)
        once = rows.groupBy(key).count().filter("count = 1")
        unmatched = facts.groupBy(key).agg(F.count(F.lit(1)).alias("facts")).join(once, key, "left_anti")
        report.append((name, rows.count(), unmatched.agg(F.coalesce(F.sum("facts"), F.lit(0))).first()[0]))
    return spark.createDataFrame(report, "table_name string, row_count bigint, unmatched_facts bigint")


def wide_from_star(spark: SparkSession, root: str, run_date: _dt.date) -> DataFrame:
    """The card-level wide table, put together again from facts, users and cards."""
    facts, users, cards = (read_star(spark, root, name, run_date) for name in (FACTS, "dim_user", "dim_card"))
    joined = facts.join(users, "user_id").join(cards.select(*USER_CARD_CARD_COLUMNS), "card_id")
    return joined.select(*WIDE_BY_CARD_COLUMNS)
