"""Cleaned tables stored in buckets of cards, so that transactions meet their cards without moving.

The join of transactions to cards is the largest step of every report. Here it is prepared once a day: cards with their
owners, and distinct transactions, are each written in the same number of buckets by card and owner, sorted within them.
Spark then joins bucket to bucket. Rows are shuffled when they are stored, and no report shuffles them again before the join.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators.clean import clean_transactions
from cardlake.operators.joins import join_transactions_by_card, user_cards
from cardlake.rules import AS_WRITTEN, Rules

CARDS, TRANSACTIONS = "cards_with_owners", "transactions_by_card"


def _store(df: DataFrame, root: str, name: str, keys: tuple[str, str], buckets: int) -> None:
    writer = df.write.bucketBy(buckets, *keys).sortBy(*keys)
    writer.mode("overwrite").option("path", os.path.join(root, name.rpartition(".")[2])).saveAsTable(name)


def store_buckets(
    users_raw: DataFrame, cards_raw: DataFrame, transactions_raw: DataFrame, root: str, database: str, buckets: int, rules: Rules = AS_WRITTEN
) -> None:
    """Clean the day's tables and store them as tables of ``database`` with their files under ``root``.

    A bucket should fit in an executor's memory for sorting: take about one for each million transactions.
    """
    users_raw.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    # dealt out as Spark deals rows to buckets, so that each task writes one file
    cards = user_cards(users_raw, cards_raw, rules).repartition(buckets, "card_id", "user_id")
    _store(cards, root, f"{database}.{CARDS}", ("card_id", "user_id"), buckets)
    transactions = transactions_raw.repartition(buckets, "card_id", "client_id").distinct()
    _store(clean_transactions(transactions, rules), root, f"{database}.{TRANSACTIONS}", ("card_id", "client_id"), buckets)


def wide_from_buckets(spark: SparkSession, database: str) -> DataFrame:
    """The card-level wide table, joined from the stored tables bucket by bucket."""
    return join_transactions_by_card(spark.table(f"{database}.{CARDS}"), spark.table(f"{database}.{TRANSACTIONS}"))
