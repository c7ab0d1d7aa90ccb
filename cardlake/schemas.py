"""Raw schemas of the three source tables.

These are the fixed column lists and types the ingest reads and every later
stage expects. All integer ids are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

USER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("current_age", T.IntegerType()),
    T.StructField("retirement_age", T.IntegerType()),
    T.StructField("birth_year", T.IntegerType()),
    T.StructField("birth_month", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("per_capita_income", T.StringType()),
    T.StructField("yearly_income", T.StringType()),
    T.StructField("total_debt", T.StringType()),
    T.StructField("credit_score", T.IntegerType()),
    T.StructField("num_credit_cards", T.IntegerType()),
])

CARD_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("card_brand", T.StringType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("card_number", T.LongType()),
    T.StructField("expires", T.StringType()),
    T.StructField("cvv", T.IntegerType()),
    T.StructField("has_chip", T.StringType()),
    T.StructField("num_cards_issued", T.IntegerType()),
    T.StructField("credit_limit", T.StringType()),
    T.StructField("acct_open_date", T.StringType()),
    T.StructField("year_pin_last_changed", T.IntegerType()),
    T.StructField("card_on_dark_web", T.StringType()),
])

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("card_id", T.LongType()),
    T.StructField("amount", T.StringType()),
    T.StructField("use_chip", T.StringType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("merchant_city", T.StringType()),
    T.StructField("merchant_state", T.StringType()),
    T.StructField("zip", T.DoubleType()),
    T.StructField("mcc", T.IntegerType()),
    T.StructField("errors", T.StringType()),
])

# The table of raw CSV lines: one row per line of a landed CSV file.
CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
])

RAW_SCHEMAS = {
    "user_data": USER_SCHEMA,
    "card_data": CARD_SCHEMA,
    "transaction_data": TRANSACTION_SCHEMA,
    "user_data_next": USER_SCHEMA,
    "card_data_next": CARD_SCHEMA,
    "transaction_data_new": TRANSACTION_SCHEMA,
    "transaction_csv": CSV_LINES_SCHEMA,
}

TRANSACTION_COLUMNS = tuple(f.name for f in TRANSACTION_SCHEMA.fields)
USER_COLUMNS = tuple(f.name for f in USER_SCHEMA.fields)
CARD_COLUMNS = tuple(f.name for f in CARD_SCHEMA.fields)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types.

    Fails when a column is missing; widening casts (int ids to bigint) are
    applied, so sources that store narrower types still conform. A source that
    already has exactly the schema is returned as it is.
    """
    if [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]:
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"source lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
