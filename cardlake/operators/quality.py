"""Data-quality checks and profiles.

Checks return DataFrames rather than printing. Counts over a table are single
aggregations (one pass, one tiny final task); key checks are anti and left
joins that Spark plans as shuffle or size-checked broadcast joins.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.parsing import digit_count, parse_amount, parse_event_time, whole_years
from cardlake.rules import AS_WRITTEN, Rules
from cardlake.schemas import TRANSACTION_COLUMNS


def _unpivot_counts(row: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    """Turn a one-row frame of counts into one row per count."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return row.selectExpr(f"stack({len(names)}, {pairs}) as ({name_col}, {value_col})")


def coordinate_null_counts(users_raw: DataFrame, rules: Rules = AS_WRITTEN) -> DataFrame:
    """Missing home coordinates before and after the latitude rule, in one pass."""
    proj = users_raw.select(
        F.col("latitude").alias("lat_raw"),
        F.col("longitude").alias("lon_raw"),
        *[rule.alias(n) for n, rule in _clean_coordinates(rules).items()],
    )
    return proj.agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("lat_raw").isNull()).alias("lat_null_raw"),
        F.count_if(F.col("lon_raw").isNull()).alias("lon_null_raw"),
        F.count_if(F.col("lat_clean").isNull()).alias("lat_null_clean"),
        F.count_if(F.col("lon_clean").isNull()).alias("lon_null_clean"),
    )


def _clean_coordinates(rules: Rules) -> dict:
    lat, lon = F.col("latitude"), F.col("longitude")
    if rules.inclusive_coordinates:
        return {"lat_clean": F.when(lat.between(-90, 90), lat), "lon_clean": F.when(lon.between(-180, 180), lon)}
    return {"lat_clean": F.when((lat > -90) & (lat < 90), lat), "lon_clean": lon}


def users_missing_coordinates(users: DataFrame) -> DataFrame:
    """Clean users whose latitude or longitude is missing."""
    return users.filter(F.col("latitude").isNull() | F.col("longitude").isNull()).select(
        "user_id", "latitude", "longitude"
    )


def amex_card_number_check(cards_raw: DataFrame) -> DataFrame:
    """Label each card number ``valid`` or ``invalid``, expecting 15 digits for Amex and 16 for any other brand."""
    length = digit_count("card_number")
    expected = F.when(F.col("card_brand") == "Amex", 15).otherwise(16)
    return cards_raw.select(
        F.col("id").alias("card_id"),
        "card_brand",
        "card_number",
        length.alias("length"),
        F.when(length == expected, "valid").otherwise("invalid").alias("length_validation"),
    )


def card_number_check(cards_raw: DataFrame) -> DataFrame:
    """Label each card number ``valid`` or ``invalid``: 16 digits are valid for every brand (no checksum)."""
    length = digit_count("card_number")
    valid = length == 16
    return cards_raw.select(
        F.col("id").alias("card_id"),
        "card_number",
        length.alias("length"),
        F.when(valid, "valid").otherwise("invalid").alias("length_validation"),
    )


def card_length_counts(cards_raw: DataFrame) -> DataFrame:
    """Cards per card-number length, with the validity label."""
    checked = card_number_check(cards_raw)
    return checked.groupBy("length").agg(
        F.first("length_validation").alias("length_validation"), F.count(F.lit(1)).alias("cards")
    )


def non_sixteen_digit_cards(cards_raw: DataFrame) -> DataFrame:
    """Cards whose number has a known length other than 16 digits."""
    length = digit_count("card_number")
    return cards_raw.select(
        F.col("id").alias("card_id"), "card_brand", "card_number", length.alias("length")
    ).filter(F.col("length").isNotNull() & (F.col("length") != 16))


def distinct_count(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Number of distinct values of ``column``, NULL counted as one value when present."""
    return df.select(column).distinct().agg(F.count(F.lit(1)).alias(alias))


def age_consistency(users_raw: DataFrame, rules: Rules = AS_WRITTEN) -> DataFrame:
    """Users per difference between the recorded age and the age derived from the birth month."""
    born = F.when(
        F.col("birth_month").between(1, 12) & F.col("birth_year").between(1, 9999),
        F.make_date("birth_year", "birth_month", F.lit(1)),
    )
    derived = whole_years(born, rules.as_of)
    diff = (F.col("current_age") - derived).cast("int")
    return users_raw.groupBy(diff.alias("difference")).agg(F.count(F.lit(1)).alias("users"))


def join_key_audit(users_raw: DataFrame, cards_raw: DataFrame, txns_raw: DataFrame) -> DataFrame:
    """Rows whose join keys find no partner, one row per check, all five always present.

    The three transaction checks come from one pass: transactions left-join
    the user keys and the card keys, and one aggregate counts the misses.
    """
    user_keys = users_raw.select(F.col("id").alias("uid")).distinct()
    card_keys = cards_raw.select(F.col("id").alias("cid"), F.col("client_id").alias("owner"))
    t = txns_raw.select("client_id", "card_id")
    checked = (
        t.join(user_keys, t.client_id == user_keys.uid, "left")
        .join(card_keys, t.card_id == card_keys.cid, "left")
    )
    txn_counts = checked.agg(
        F.count_if(F.col("uid").isNull()).alias("txn_unknown_user"),
        F.count_if(F.col("cid").isNull()).alias("txn_unknown_card"),
        F.count_if(F.col("cid").isNotNull() & F.coalesce(F.col("owner") != F.col("client_id"), F.lit(True)))
        .alias("txn_card_other_user"),
    )
    c = cards_raw.select("client_id")
    card_counts = c.join(user_keys, c.client_id == user_keys.uid, "left_anti").agg(
        F.lit("card_unknown_user").alias("check_name"), F.count(F.lit(1)).alias("rows")
    )
    u = users_raw.select("id")
    owners = cards_raw.select(F.col("client_id").alias("owner")).distinct()
    user_counts = u.join(owners, u.id == owners.owner, "left_anti").agg(
        F.lit("user_without_card").alias("check_name"), F.count(F.lit(1)).alias("rows")
    )
    names = ["txn_unknown_user", "txn_unknown_card", "txn_card_other_user"]
    return _unpivot_counts(txn_counts, names, "check_name", "rows").unionByName(card_counts).unionByName(user_counts)


def column_null_profile(df: DataFrame) -> DataFrame:
    """NULLs in every column of ``df``, one row per column, from a single aggregation."""
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns]
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    pairs = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return row.selectExpr(f"stack({len(df.columns)}, {pairs}) as (column_name, null_count)", "__rows as rows")


# ---------------------------------------------------------------- duplicates and quarantine


def transaction_versions(txns_raw: DataFrame) -> DataFrame:
    """Distinct transaction rows, each with the number of distinct rows sharing its id.

    The de-duplication shuffles on the whole row; the per-id count is a
    partial aggregate joined back on id, so a much-repeated id is split by
    adaptive skew handling rather than landing in one task.
    """
    distinct_rows = txns_raw.distinct()
    versions = distinct_rows.groupBy(F.col("id").alias("vid")).agg(F.count(F.lit(1)).alias("versions"))
    return distinct_rows.join(versions, distinct_rows.id == versions.vid, "inner").select(
        *TRANSACTION_COLUMNS, "versions"
    )


# Quarantine reasons, in the order the checks apply.
QUARANTINE_REASONS = ("bad_date", "bad_amount", "unknown_user", "unknown_card", "card_owner_mismatch")


def quarantine_reasons(users_raw: DataFrame, cards_raw: DataFrame, txns_raw: DataFrame) -> DataFrame:
    """Every raw transaction row with the first failing check's name, or NULL when it passes."""
    user_keys = users_raw.select(F.col("id").alias("__uid")).distinct()
    card_keys = cards_raw.select(F.col("id").alias("__cid"), F.col("client_id").alias("__owner"))
    checked = txns_raw.join(user_keys, F.col("client_id") == F.col("__uid"), "left").join(
        card_keys, F.col("card_id") == F.col("__cid"), "left"
    )
    reason = (
        F.when(parse_event_time("date").isNull(), "bad_date")
        .when(parse_amount("amount").isNull(), "bad_amount")
        .when(F.col("__uid").isNull(), "unknown_user")
        .when(F.col("__cid").isNull(), "unknown_card")
        .when(F.coalesce(F.col("__owner") != F.col("client_id"), F.lit(True)), "card_owner_mismatch")
    )
    return checked.select(*TRANSACTION_COLUMNS, reason.alias("reason"))


def split_quarantine(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split checked rows into (rows that may enter the warehouse, quarantined rows with reason)."""
    passed = checked.filter(F.col("reason").isNull()).select(*TRANSACTION_COLUMNS)
    failed = checked.filter(F.col("reason").isNotNull())
    return passed, failed


def _values_by_column(df: DataFrame, side: str) -> DataFrame:
    """One row for each value of each column, as text, marked with its side. In numbers -0.0 is written as 0.0."""
    texts = [F.when(F.col(c) == 0, F.lit(0).cast(kind)).otherwise(F.col(c)) if kind in ("double", "float") else F.col(c) for c, kind in df.dtypes]
    values = F.array(*(F.struct(F.lit(c).alias("column_name"), t.cast("string").alias("value")) for c, t in zip(df.columns, texts)))
    return df.select(F.explode(values).alias("v")).select("v.*", F.lit(side).alias("side"))


def profile_changes(tables: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Rows, NULLs and distinct values of every column before and after, and values that are new, per table and column.

    ``tables`` maps a table's name to its earlier and its later delivery. Values are compared as delivered. Equal ones are
    counted within each task first, so a value that fills a column sends one row for each task.
    """
    profiles = []
    for name, (before, after) in tables.items():
        values = _values_by_column(before, "before").union(_values_by_column(after, "after"))
        counts = values.groupBy("column_name", "value").agg(F.count_if(F.col("side") == "before").alias("b"), F.count_if(F.col("side") == "after").alias("a"))
        filled, unseen = F.col("value").isNotNull(), F.col("value").isNotNull() & (F.col("b") == 0)
        sums = {
            "rows_before": F.sum("b"), "rows_after": F.sum("a"),
            "nulls_before": F.sum(F.when(~filled, F.col("b"))), "nulls_after": F.sum(F.when(~filled, F.col("a"))),
            "distinct_before": F.count_if(filled & (F.col("b") > 0)), "distinct_after": F.count_if(filled & (F.col("a") > 0)),
            "unseen_values": F.count_if(unseen), "unseen_rows": F.sum(F.when(unseen, F.col("a"))),
        }
        columns = before.sparkSession.createDataFrame([(name, c) for c in before.columns], "table_name string, column_name string")
        found = counts.groupBy("column_name").agg(*(value.alias(c) for c, value in sums.items()))
        profiles.append(columns.join(found, "column_name", "left").select("table_name", "column_name", *(F.coalesce(c, F.lit(0)).alias(c) for c in sums)))
    return reduce(DataFrame.unionByName, profiles)
