"""Monthly card features hold only what was known when the month began."""

import datetime as dt

from cardlake.operators.features import card_monthly_features
from cardlake.schemas import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA

AS_OF = dt.date(2019, 11, 1)
VERSIONS = "id bigint, valid_from date, expires string, has_chip string, credit_limit string, card_on_dark_web string"


def transactions(spark, rows):
    base = dict.fromkeys(TRANSACTION_COLUMNS)
    return spark.createDataFrame([base | dict(zip(("id", "card_id", "date", "amount"), r)) for r in rows], TRANSACTION_SCHEMA)


def features(spark, rows, versions=()):
    found = card_monthly_features(transactions(spark, rows), spark.createDataFrame(list(versions), VERSIONS), AS_OF)
    return {(r["card_id"], r["month"]): r for r in found.collect()}


ROWS = [
    (1, 7, "2018-08-15 10:00:00", "$10.00"), (2, 7, "2018-08-31 23:59:59", None), (3, 7, "2019-08-01 00:00:00", "$5.00"),
    (3, 7, "2019-08-01 00:00:00", "$5.00"), (4, 7, "2019-11-01 00:00:00", "$99.00"), (5, 8, "2019-10-03 10:00:00", "$1.00"),
    (6, None, "2019-01-01 10:00:00", "$1.00"), (7, 9, None, "$1.00"),
]


def test_windows_gaps_and_target(spark):
    found = features(spark, ROWS)
    assert {card for card, _ in found} == {7}  # card 8 began in the last month and has no later one
    months = sorted(month for _, month in found)
    assert len(months) == 14 and months[0] == dt.date(2018, 9, 1) and months[-1] == dt.date(2019, 10, 1)

    def of(year, month):
        r = found[7, dt.date(year, month, 1)]
        return r["transactions_1m"], r["amount_1m"], r["transactions_12m"], r["amount_12m"], r["months_since_last"], r["target_amount"]

    assert of(2018, 9) == (2, 10.0, 2, 10.0, 1, 0.0)
    assert of(2019, 8) == (0, 0.0, 2, 10.0, 12, 5.0)
    assert of(2019, 9) == (1, 5.0, 1, 5.0, 1, 0.0)
    assert of(2019, 10) == (0, 0.0, 1, 5.0, 2, 0.0)


def test_later_transactions_change_no_earlier_features(spark):
    before = features(spark, ROWS)
    after = features(spark, [*ROWS, (9, 7, "2019-09-20 10:00:00", "$1000.00")])
    for key, row in before.items():
        known = [c for c in row.asDict() if c != "target_amount"]
        if key[1] <= dt.date(2019, 9, 1):
            assert [row[c] for c in known] == [after[key][c] for c in known]


def test_version_on_the_first_of_the_month(spark):
    versions = [(7, dt.date(2018, 10, 1), None, None, "$100", "No"), (7, dt.date(2018, 10, 2), None, None, "$200", None)]
    found = features(spark, ROWS, versions)
    limits = [found[7, dt.date(2018, m, 1)]["credit_limit"] for m in (9, 10, 11)]
    assert limits == [None, 100.0, 200.0]
    assert found[7, dt.date(2018, 10, 1)]["card_on_dark_web"] is False and found[7, dt.date(2018, 11, 1)]["card_on_dark_web"] is None


def test_no_transactions(spark):
    assert features(spark, []) == {}
