"""The day's command, the analysts' extract and keyed tables, on small made-up rows."""

import datetime as dt
import os

import pytest

from cardlake import catalog, command
from cardlake.operators import clean, merchants
from cardlake.sources import files
from cardlake.streaming import sinks

from sample_tables import TINY


def test_rerun_replaces_the_day_and_a_missing_source_stops_it(spark, tmp_path):
    arguments = [TINY, str(tmp_path / "lake"), str(tmp_path / "warehouse"), "2019-11-01"]
    first = sorted(map(tuple, command.main(arguments, spark).collect()))
    assert [r[1] for r in first] == ["card_data", "extract", "transaction_data", "user_data", "warehouse"]
    assert sorted(map(tuple, command.main(arguments, spark).collect())) == first
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        command.main([str(tmp_path / "nothing"), *arguments[1:3], "2019-11-02"], spark)
    assert files.list_date_partitions(spark, str(tmp_path / "warehouse" / "wide_by_card")) == [dt.date(2019, 11, 1)]


def test_keys_of_the_extract_follow_ids_and_secret(spark):
    wide = catalog._wide(spark, TINY).select("*")
    ids = wide.select("user_id").distinct().count()
    keys = [{r[0] for r in clean.pseudonymize(wide, secret).select("user_key").distinct().collect()} for secret in "aab"]
    assert len(keys[0]) == ids and keys[0] == keys[1] and not keys[0] & keys[2]
    assert catalog.pseudonymous_extract(spark, TINY).count() == wide.count()


def test_usual_values_of_a_merchant(spark):
    rows = [(1, 7, " oslo ", None, 5411), (2, 7, "Oslo", "", 5411), (3, 7, "Bergen", None, 5812), (3, 7, "Bergen", None, 5812),
            (4, 8, "b", "NY", None), (5, 8, "a", "ca", None), (6, None, "x", "NY", 1)]
    txns = spark.createDataFrame(rows, "id long, merchant_id long, merchant_city string, merchant_state string, mcc int")
    got = sorted(map(tuple, merchants.merchant_directory(txns).collect()))
    assert got == [(7, "OSLO", None, 5411, "Retail", 3), (8, "A", "CA", None, "Other", 2)]


def test_keyed_table_survives_a_stopped_write_and_merges(spark, tmp_path):
    root = str(tmp_path / "table")

    def upsert(batch_id, *rows):
        sinks.upsert_keyed(spark.createDataFrame(rows, "k int, v int"), root, ["k"], batch_id, merge_every=2)

    def table():
        return sorted(map(tuple, sinks.read_keyed(spark, root, ["k"]).collect()), key=str)

    upsert(0, (1, 10), (None, 5))
    upsert(1, (1, 11), (2, 20))
    upsert(2, (2, 21))
    whole = table()
    assert whole == [(1, 11), (2, 21), (None, 5)]
    for kind, batch_id in (("changes", 2), ("merged", 1)):  # as if the write had stopped before its end
        os.remove(os.path.join(root, kind, f"batch_id={batch_id}", "_SUCCESS"))
    assert table() == [(1, 11), (2, 20), (None, 5)]
    upsert(1, (1, 11), (2, 20))
    upsert(2, (2, 21))
    assert table() == whole
