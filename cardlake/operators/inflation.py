"""How the user-only join multiplies rows, computed without materialising the blow-up.

The user-only join emits cards x transactions rows per user. Its row count per
user is the product of two keyed counts, so this report aggregates each side
first and multiplies, instead of building the joined table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators.joins import user_cards, wide_table_by_card
from cardlake.rules import AS_WRITTEN, Rules


def user_join_inflation(
    users_raw: DataFrame, cards_raw: DataFrame, txns_raw: DataFrame, rules: Rules = AS_WRITTEN
) -> DataFrame:
    """Per user with rows in the user-only join: its cards and both joins' row counts."""
    cards = user_cards(users_raw, cards_raw, rules).groupBy("user_id").agg(F.count(F.lit(1)).alias("cards"))
    txns = txns_raw.groupBy(F.col("client_id").alias("t_user")).agg(F.count(F.lit(1)).alias("txn_rows"))
    by_card = wide_table_by_card(users_raw, cards_raw, txns_raw, rules).groupBy(
        F.col("user_id").alias("w_user")
    ).agg(F.count(F.lit(1)).alias("card_join_rows"))
    joined = cards.join(txns, F.col("user_id") == F.col("t_user"), "inner").join(
        by_card, F.col("user_id") == F.col("w_user"), "left"
    )
    return joined.select(
        "user_id",
        F.col("cards").cast("bigint").alias("cards"),
        (F.col("cards") * F.col("txn_rows")).cast("bigint").alias("user_join_rows"),
        F.coalesce(F.col("card_join_rows"), F.lit(0)).cast("bigint").alias("card_join_rows"),
    )
