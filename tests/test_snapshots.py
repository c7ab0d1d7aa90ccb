"""Snapshot diffs, version histories and upserts against brute-force answers on made-up rows."""

import datetime as dt

from cardlake import catalog

from sample_tables import SMALL

D0, D1 = dt.date(2019, 11, 1), dt.date(2019, 11, 2)


def made_up(spark, data):
    return spark.createDataFrame(data, "id bigint, a string, b double")


def test_diff_against_brute_force(spark):
    old_rows = {r["id"]: r for r in spark.read.parquet(f"{SMALL}/user_data.parquet").collect()}
    new_rows = {r["id"]: r for r in spark.read.parquet(f"{SMALL}/user_data_next.parquet").collect()}
    expected = {}
    for k in old_rows.keys() | new_rows.keys():
        if k not in new_rows:
            expected[k] = ("delete", [])
        elif k not in old_rows:
            expected[k] = ("insert", [])
        else:
            changed = sorted(c for c in old_rows[k].asDict() if old_rows[k][c] != new_rows[k][c] and c != "id")
            if changed:
                expected[k] = ("update", changed)
    got = {r[0]: (r[1], list(r[2])) for r in catalog.user_snapshot_diff(spark, SMALL).collect()}
    assert got == expected


def test_merge_query_one_row_per_id(spark):
    merged = catalog.incremental_transaction_merge(spark, SMALL)
    stored = spark.read.parquet(f"{SMALL}/transaction_data.parquet")
    batch = spark.read.parquet(f"{SMALL}/transaction_data_new.parquet")
    ids = stored.select("id").union(batch.select("id")).distinct().count()
    assert merged.count() == ids == merged.select("id").distinct().count()
    from_batch = merged.join(batch.select("id").distinct(), "id", "left_semi")
    from_stored = merged.join(batch.select("id"), "id", "left_anti")
    assert from_batch.exceptAll(batch.select(*merged.columns)).count() == 0
    assert from_stored.exceptAll(stored.select(*merged.columns)).count() == 0


def test_newly_exposed_cards(spark):
    got = catalog.newly_exposed_cards(spark, SMALL)
    assert got.filter("recent_transactions < 0").count() == 0
    ids = {r[0] for r in got.collect()}
    assert len(ids) == got.count()
