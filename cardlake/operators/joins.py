"""Warehouse joins: users to cards, then cards to transactions.

Two forms of the wide table exist. ``wide_table_by_user`` is the daily job as
originally written: transactions join on the user alone, so each repeats once
per card its user holds. ``wide_table_by_card`` joins each transaction once, to
its own card and that card's owner.

No join is hinted. Spark (with AQE) broadcasts a side only when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold``; otherwise both sides
shuffle on the join keys and AQE splits partitions of hot keys (a busy card or
user) across several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators.clean import (
    CLEAN_CARD_COLUMNS,
    CLEAN_TRANSACTION_COLUMNS,
    CLEAN_USER_COLUMNS,
    clean_cards,
    clean_transactions,
    clean_users,
)
from cardlake.operators.repeats import distinct_rows
from cardlake.rules import AS_WRITTEN, Rules

# Card columns carried into the joined tables: the owner key and the stamp
# duplicate user columns.
USER_CARD_CARD_COLUMNS = tuple(c for c in CLEAN_CARD_COLUMNS if c not in ("client_id", "current_date"))
USER_CARD_COLUMNS = CLEAN_USER_COLUMNS + USER_CARD_CARD_COLUMNS
# Transaction columns carried into the wide tables.
WIDE_TRANSACTION_COLUMNS = tuple(c for c in CLEAN_TRANSACTION_COLUMNS if c not in ("client_id", "card_id"))
WIDE_BY_CARD_COLUMNS = USER_CARD_COLUMNS + WIDE_TRANSACTION_COLUMNS
WIDE_BY_USER_COLUMNS = (
    CLEAN_USER_COLUMNS + tuple(c for c in USER_CARD_CARD_COLUMNS if c != "card_id") + WIDE_TRANSACTION_COLUMNS
)


def join_users_cards(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Clean users joined to their clean cards: one row per card with a known owner."""
    u = users.alias("u")
    c = cards.alias("c")
    joined = u.join(c, F.col("u.user_id") == F.col("c.client_id"), "inner")
    return joined.select(
        *[F.col(f"u.{n}") for n in CLEAN_USER_COLUMNS],
        *[F.col(f"c.{n}") for n in USER_CARD_CARD_COLUMNS],
    )


def join_transactions_by_user(user_cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """Transactions joined on the user alone: one row per (card, transaction) of the same user."""
    uc = user_cards.alias("uc")
    t = transactions.alias("t")
    joined = uc.join(t, F.col("uc.user_id") == F.col("t.client_id"), "inner")
    return joined.select(
        *[F.col(f"uc.{n}") for n in CLEAN_USER_COLUMNS],
        *[F.col(f"uc.{n}") for n in USER_CARD_CARD_COLUMNS if n != "card_id"],
        *[F.col(f"t.{n}") for n in WIDE_TRANSACTION_COLUMNS],
    )


def join_transactions_by_card(user_cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """Transactions joined to their own card, kept only when the card belongs to the same user."""
    uc = user_cards.alias("uc")
    t = transactions.alias("t")
    cond = (F.col("t.card_id") == F.col("uc.card_id")) & (F.col("t.client_id") == F.col("uc.user_id"))
    joined = t.join(uc, cond, "inner")
    return joined.select(
        *[F.col(f"uc.{n}") for n in USER_CARD_COLUMNS],
        *[F.col(f"t.{n}") for n in WIDE_TRANSACTION_COLUMNS],
    )


def user_cards(users_raw: DataFrame, cards_raw: DataFrame, rules: Rules = AS_WRITTEN) -> DataFrame:
    """Clean both tables and join users to cards."""
    return join_users_cards(clean_users(users_raw, rules), clean_cards(cards_raw, rules))


def wide_table_by_card(
    users_raw: DataFrame, cards_raw: DataFrame, transactions_raw: DataFrame, rules: Rules = AS_WRITTEN
) -> DataFrame:
    """The card-level wide table: each distinct transaction row joined once to its card and user.

    Identical raw transaction rows count once. They are looked for among the rows
    of one card and user, so that the same shuffle serves the join.
    Transactions whose user or card is unknown, or whose card belongs to another
    user, drop out.
    """
    txns = clean_transactions(distinct_rows(transactions_raw, "card_id", "client_id"), rules)
    return join_transactions_by_card(user_cards(users_raw, cards_raw, rules), txns)


def wide_table_by_user(
    users_raw: DataFrame, cards_raw: DataFrame, transactions_raw: DataFrame, rules: Rules = AS_WRITTEN, parts: int | None = None
) -> DataFrame:
    """The daily job's wide table as written: each transaction repeats once per card of its user.

    The multiplicity is bounded by the cards a user holds; repeated input rows
    are kept. ``parts`` fixes in how many partitions of whole users the rows
    come; transactions are dealt out before the join multiplies them.
    """
    txns = clean_transactions(transactions_raw, rules)
    if parts is not None:
        txns = txns.filter(F.col("client_id").isNotNull()).repartition(parts, "client_id")
    owned = user_cards(users_raw, cards_raw, rules)
    # the cards of a piece are few, so they are looked up in memory and its transactions need no sort
    return join_transactions_by_user(owned if parts is None else owned.hint("shuffle_hash"), txns)
