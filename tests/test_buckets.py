"""Reports from cards and transactions stored in common buckets."""

import pytest

from cardlake import catalog
from cardlake.plans import buckets
from cardlake.sources.tables import read_tables

from sample_tables import TINY


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_stored_buckets_join_without_an_exchange(spark, tmp_path, no_broadcast):
    buckets.store_buckets(*read_tables(spark, TINY, *catalog.SOURCE_TABLES), str(tmp_path), "by_card", 5, catalog.AS_WRITTEN.at(catalog.RUN_DATE))
    wide = buckets.wide_from_buckets(spark, "by_card")
    plan = wide._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert len(list((tmp_path / buckets.TRANSACTIONS).glob("part-*"))) == 5
    expected = catalog._wide(spark, TINY)
    assert wide.columns == expected.columns and wide.count() == expected.count()
    assert wide.exceptAll(expected).count() == 0


def test_reports_agree_with_those_of_the_wide_table(spark):
    found, expected = catalog.bucketed_report_mart(spark, TINY), catalog.warehouse_report_mart(spark, TINY)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
