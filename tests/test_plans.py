"""Plan shape: pruned scans, pushed filters, no Python evaluation and no Cartesian products."""

import pytest

from cardlake import catalog

from sample_tables import SMALL

PLANNED = ["daily_transaction_count", "user_yearly_spend", "top_spender_per_year", "merchant_error_rates",
           "join_key_audit", "approx_distinct_cards_per_merchant", "user_snapshot_diff", "clean_transactions",
           "transaction_dedup", "channel_mix_by_year"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_or_cartesian(spark, name):
    text = plan_text(getattr(catalog, name)(spark, SMALL))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_scans_read_only_needed_columns(spark):
    text = plan_text(catalog.daily_transaction_count(spark, SMALL))
    assert "user_data.parquet], PartitionFilters: [], PushedFilters: [IsNotNull(id)], ReadSchema: struct<id:bigint>" in text
    assert "ReadSchema: struct<id:bigint,client_id:bigint>" in text


def test_join_key_filters_reach_the_transaction_scan(spark):
    text = plan_text(catalog._wide(spark, SMALL))
    assert "PushedFilters: [IsNotNull(card_id), IsNotNull(client_id)]" in text
