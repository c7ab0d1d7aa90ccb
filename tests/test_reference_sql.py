"""Each query with stated reference SQL returns exactly the rows DuckDB computes from the raw tables."""

import pytest

from cardlake import catalog
from cardlake.operators.reference_sql import reference_sql

from compare import as_multiset, duck
from sample_tables import ODD, SMALL


@pytest.fixture(scope="module")
def small_duck():
    return duck(SMALL)


ODD_SAMPLE = ["clean_users", "clean_cards", "clean_transactions", "wide_table_by_card", "join_key_audit",
              "transaction_dedup", "user_yearly_spend", "refund_summary_by_merchant", "transaction_resend_check",
              "user_coordinate_repair", "column_null_profile", "snapshot_profile_change", "revenue_cube", "top_spender_per_year",
              "card_monthly_features", "bi_star_schema", "departed_user_erasure"]


@pytest.mark.parametrize("name", ODD_SAMPLE)
def test_matches_reference_sql_on_odd_rows(spark, name):
    df = getattr(catalog, name)(spark, ODD)
    assert as_multiset(df.collect()) == as_multiset(duck(ODD).execute(reference_sql(name)).fetchall())
