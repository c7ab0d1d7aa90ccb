"""Helpers comparing Spark results with DuckDB reference SQL over the same Parquet tables."""

import datetime
import decimal
import math

import duckdb

TABLES = ("user_data", "card_data", "transaction_data", "user_data_next", "card_data_next",
          "transaction_data_new", "transaction_csv", "card_data_history")


def duck(source_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def as_multiset(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_key)
