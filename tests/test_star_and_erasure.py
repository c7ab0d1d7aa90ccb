"""The star schema gives the wide table back, and erased users leave no trace in any stored file."""

import datetime as dt

import pytest

from cardlake import catalog
from cardlake.operators.merchants import merchant_directory
from cardlake.plans import  star_schema
from cardlake.sources import files
from cardlake.sources.tables import read_tables

from sample_tables import TINY

DAY = catalog.RUN_DATE


def test_facts_and_dimensions_give_the_wide_table(spark, tmp_path):
    star_schema.store_star(*read_tables(spark, TINY, *catalog.SOURCE_TABLES), str(tmp_path), DAY)
    wide, expected = star_schema.wide_from_star(spark, str(tmp_path), DAY), catalog._wide(spark, TINY)
    assert wide.columns == expected.columns and wide.count() == expected.count()
    assert wide.exceptAll(expected).count() == 0
    facts = star_schema.read_star(spark, str(tmp_path), star_schema.FACTS, DAY)
    assert not {"address", "credit_limit"} & set(facts.columns)


def test_merchants_are_found_without_moving_whole_transactions(spark):
    txns = spark.sql("""
        select 1L as id, date, 7L as merchant_id, 'Rome' as merchant_city, '' as merchant_state, 5411 as mcc, amount, errors
        from values ('2019-01-01', 'a', null), ('2019-01-01', 'a', null), ('2019-01-01', null, 'a'), (null, 'a', null) as t(date, amount, errors)
    """)
    directory = merchant_directory(txns)
    assert [tuple(r) for r in directory.collect()] == [(7, "ROME", None, 5411, "Retail", 3)]
    node = directory._jdf.queryExecution().optimizedPlan()
    while "Repartition" not in node.nodeName():
        node = node.children().head()
    assert not {"date", "amount", "errors"} & {node.output().apply(i).name() for i in range(node.output().size())}


def test_facts_without_a_dimension_row_are_counted(spark, tmp_path):
    users, cards, txns = read_tables(spark, TINY, *catalog.SOURCE_TABLES)
    star_schema.store_star(users, cards, txns, str(tmp_path), DAY)
    facts = star_schema.read_star(spark, str(tmp_path), star_schema.FACTS, DAY)
    user, n = facts.groupBy("user_id").count().orderBy("user_id").first()
    dimension = star_schema.read_star(spark, str(tmp_path), "dim_user", DAY)
    files.write_date_partition(dimension.filter(dimension["user_id"] != user), str(tmp_path / "dim_user"), DAY)
    found = {r["table_name"]: r["unmatched_facts"] for r in star_schema.check_star(spark, str(tmp_path), DAY).collect()}
    assert found == {"fact_transaction": None, "dim_user": n, "dim_card": 0, "dim_merchant": 0, "dim_date": 0}


def test_a_day_without_transactions(spark, tmp_path):
    users, cards, txns = read_tables(spark, TINY, *catalog.SOURCE_TABLES)
    star_schema.store_star(users, cards, txns.limit(0), str(tmp_path), DAY)
    found = {r["table_name"]: (r["row_count"], r["unmatched_facts"]) for r in star_schema.check_star(spark, str(tmp_path), DAY).collect()}
    assert found["fact_transaction"] == (0, None) and found["dim_merchant"] == found["dim_date"] == (1, 0)


def stored_ids(spark, folder, pattern, column, fmt="parquet"):
    """Ids in all files below a folder, whichever copy they belong to."""
    reader = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern).option("header", True)
    return {int(r[0]) for r in reader.format(fmt).load(str(folder)).select(column).distinct().collect() if r[0] is not None}
