"""Cleaning stages: one pure ``DataFrame -> DataFrame`` function per entity.

Each stage only projects its raw table, so Catalyst keeps it inside whole-stage
code generation and prunes whatever a later query does not read. No stage
filters, shuffles or runs an action.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions import categories as cat
from cardlake.functions import parsing as p
from cardlake.rules import AS_WRITTEN, Rules

CLEAN_USER_COLUMNS = (
    "user_id", "retirement_age", "birth_year", "birth_month", "gender", "address",
    "latitude", "longitude", "per_capita_income", "yearly_income", "total_debt",
    "credit_score", "num_credit_cards", "birth_date", "current_date", "current_new_age",
    "dept_to_income_ration", "credit_score_indicator",
)

CLEAN_CARD_COLUMNS = (
    "card_id", "client_id", "card_brand", "card_type", "card_number", "expires", "cvv",
    "has_chip", "num_cards_issued", "credit_limit", "acct_open_date", "year_pin_last_changed",
    "card_on_dark_web", "current_date", "account_age", "years_since_pin_change",
    "card_type_category", "card_brand_category",
)

CLEAN_TRANSACTION_COLUMNS = (
    "Transaction_id", "date", "client_id", "card_id", "amount", "use_chip", "merchant_id",
    "merchant_city", "merchant_state", "zip", "mcc", "errors", "use_card", "use_online",
    "year", "month", "day", "hour_of_day", "transaction_date", "category",
)


def clean_users(users: DataFrame, rules: Rules = AS_WRITTEN) -> DataFrame:
    """Clean the user snapshot.

    Money columns become doubles, the birth date and age are derived (the
    recorded ``current_age`` is replaced), a debt-to-income ratio and a credit
    band are added, latitude is range-checked and gender standardised. ``id``
    becomes ``user_id``.
    """
    income = p.parse_money("yearly_income", rules.strip_thousands)
    debt = p.parse_money("total_debt", rules.strip_thousands)
    born = p.first_of_month("birth_year", "birth_month")
    if rules.inclusive_coordinates:
        lat = F.when(F.col("latitude").between(-90, 90), F.col("latitude"))
        lon = F.when(F.col("longitude").between(-180, 180), F.col("longitude"))
    else:
        lat = F.when((F.col("latitude") > -90) & (F.col("latitude") < 90), F.col("latitude"))
        lon = F.col("longitude")
    return users.select(
        F.col("id").cast("bigint").alias("user_id"),
        F.col("retirement_age").cast("int").alias("retirement_age"),
        F.col("birth_year").cast("int").alias("birth_year"),
        F.col("birth_month").cast("int").alias("birth_month"),
        cat.standardize_gender("gender", rules).alias("gender"),
        F.col("address"),
        lat.cast("double").alias("latitude"),
        lon.cast("double").alias("longitude"),
        p.parse_money("per_capita_income", rules.strip_thousands).alias("per_capita_income"),
        income.alias("yearly_income"),
        debt.alias("total_debt"),
        F.col("credit_score").cast("int").alias("credit_score"),
        F.col("num_credit_cards").cast("int").alias("num_credit_cards"),
        born.alias("birth_date"),
        F.lit(rules.as_of).alias("current_date"),
        p.whole_years(born, rules.as_of).alias("current_new_age"),
        F.round(F.try_divide(debt, F.when(income != 0, income)), 2).alias("dept_to_income_ration"),
        cat.credit_score_band("credit_score", rules).alias("credit_score_indicator"),
    )


def clean_cards(cards: DataFrame, rules: Rules = AS_WRITTEN) -> DataFrame:
    """Clean the card snapshot.

    Month-year text becomes dates, the limit a double and the flags booleans;
    account age, PIN age and type and brand groups are derived. ``id`` becomes
    ``card_id``.
    """
    opened = p.parse_month_year("acct_open_date", rules.lenient_month_year)
    pin = p.year_to_date("year_pin_last_changed")
    return cards.select(
        F.col("id").cast("bigint").alias("card_id"),
        F.col("client_id").cast("bigint").alias("client_id"),
        F.col("card_brand"),
        F.col("card_type"),
        F.col("card_number").cast("bigint").alias("card_number"),
        p.parse_month_year("expires", rules.lenient_month_year).alias("expires"),
        F.col("cvv").cast("int").alias("cvv"),
        p.parse_flag("has_chip").alias("has_chip"),
        F.col("num_cards_issued").cast("int").alias("num_cards_issued"),
        p.parse_money("credit_limit", rules.strip_thousands).alias("credit_limit"),
        opened.alias("acct_open_date"),
        pin.alias("year_pin_last_changed"),
        p.parse_flag("card_on_dark_web").alias("card_on_dark_web"),
        F.lit(rules.as_of).alias("current_date"),
        p.whole_years(opened, rules.as_of).alias("account_age"),
        p.whole_years(pin, rules.as_of).alias("years_since_pin_change"),
        cat.card_type_category("card_type").alias("card_type_category"),
        cat.card_brand_category("card_brand").alias("card_brand_category"),
    )


def clean_transactions(transactions: DataFrame, rules: Rules = AS_WRITTEN) -> DataFrame:
    """Clean the transaction snapshot.

    The amount becomes a double, the event time is parsed once and split into
    date parts, channel flags, upper-cased location, ZIP text, a merchant
    category group and a standardised error reason are added. Repeated rows are
    kept; ``id`` becomes ``Transaction_id``; ``date`` stays raw text.
    """
    # A column of its own: where repeats are dropped just before, Spark would else parse the text anew for each date part.
    parsed = transactions.withColumn("event_time", p.parse_event_time("date"))
    ts, use_chip = F.col("event_time"), F.col("use_chip")
    return parsed.select(
        F.col("id").cast("bigint").alias("Transaction_id"),
        F.col("date"),
        F.col("client_id").cast("bigint").alias("client_id"),
        F.col("card_id").cast("bigint").alias("card_id"),
        p.parse_amount("amount", rules.keep_amount_sign).alias("amount"),
        use_chip,
        F.col("merchant_id").cast("bigint").alias("merchant_id"),
        F.upper("merchant_city").alias("merchant_city"),
        F.upper("merchant_state").alias("merchant_state"),
        p.zip_text("zip", rules.pad_zip).alias("zip"),
        F.col("mcc").cast("int").alias("mcc"),
        cat.normalize_errors("errors", rules).alias("errors"),
        F.coalesce(use_chip == "Swipe Transaction", F.lit(False)).alias("use_card"),
        F.coalesce(use_chip == "Online Transaction", F.lit(False)).alias("use_online"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        p.clock_text(ts).alias("hour_of_day"),
        F.to_date(ts).alias("transaction_date"),
        cat.mcc_category("mcc").alias("category"),
    )


def integer_hour(transactions: DataFrame) -> DataFrame:
    """``hour_of_day`` as the integer hour (0-23), with the ``HH:mm:ss`` text kept as ``time_of_day``."""
    return transactions.withColumns({
        "time_of_day": F.col("hour_of_day"),
        "hour_of_day": F.substring("hour_of_day", 1, 2).try_cast("int"),
    })


def _last_four(number: Column) -> Column:
    return F.when(number.isNotNull(), F.lpad((F.abs(number) % 10000).cast("string"), 4, "0"))


def mask_card_details(wide: DataFrame) -> DataFrame:
    """A table safe to hand to BI: the card number reduced to its last four digits, the CVV dropped."""
    last4 = _last_four(F.col("card_number")).alias("card_last4")
    cols = [c for c in wide.columns if c != "cvv"]
    return wide.select(*[last4 if c == "card_number" else F.col(c) for c in cols])


def pseudonymize(wide: DataFrame, secret: str) -> DataFrame:
    """The wide table for analysts: keys in place of user and card ids, and no columns that identify a person.

    A key is a hash of the id keyed with ``secret``, so rows of one user or card still belong together, the same secret
    gives the same keys again, and without it no key can be worked out from an id. The secret is part of the query
    plan: keep plans and event logs of this job as safe as the secret itself.
    """

    def key(kind: str, value: str) -> Column:
        inner = F.sha2(F.concat(F.lit(f"{secret}:{kind}:"), F.col(value).cast("string")), 256)
        return F.sha2(F.concat(F.lit(f"{secret}:"), inner), 256).alias(f"{kind}_key")

    return wide.select(
        key("user", "user_id"), key("card", "card_id"), "birth_year", "gender", "credit_score_indicator",
        _last_four(F.col("card_number")).alias("card_last_four"), "card_brand_category", "card_type_category",
        "transaction_date", "amount", "use_card", "use_online", "merchant_id", "merchant_state", "category",
    )
