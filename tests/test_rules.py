"""Edge cases of the column rules, on small made-up rows, with ANSI mode on and off."""

import datetime as dt

from pyspark.sql import functions as F

from cardlake.functions import categories as cat
from cardlake.functions import parsing as p
from cardlake.operators import quality
from cardlake.rules import AS_WRITTEN, CORRECTED

from sample_tables import rows


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def apply(spark, values, rule, kind="string"):
    df = one_col(spark, values, kind)
    return [r[0] for r in df.select(rule(F.col("v")).alias("o")).collect()]


def test_money(ansi_spark):
    vals = ["$1200", "$-5", "unknown", "", None, "$1,200", " $52000", "$ 1500", "1e5", "NaN", "$12.3.4", "12.50"]
    assert apply(ansi_spark, vals, p.parse_money) == [
        1200.0, -5.0, None, None, None, None, 52000.0, 1500.0, None, None, None, 12.5]
    assert apply(ansi_spark, ["$1,200"], lambda c: p.parse_money(c, strip_commas=True)) == [1200.0]


def test_amount_strips_sign_as_written(ansi_spark):
    vals = ["$1,234.50", "n/a", "$-77.00", "-$77.00", "USD 12.00", "$", None]
    assert apply(ansi_spark, vals, p.parse_amount) == [1234.5, None, 77.0, 77.0, None, None, None]
    assert apply(ansi_spark, ["$-77.00", "-$77.00"], lambda c: p.parse_amount(c, keep_sign=True)) == [-77.0, -77.0]


def test_month_year(ansi_spark):
    vals = ["03/2022", "03-2022", "13/2022", "3/2022", "March 2023", "2024-03", "", None, "00/2020"]
    got = apply(ansi_spark, vals, p.parse_month_year)
    assert got == [dt.date(2022, 3, 1), dt.date(2022, 3, 1), None, None, None, None, None, None, None]
    assert apply(ansi_spark, ["3/2022"], lambda c: p.parse_month_year(c, lenient=True)) == [dt.date(2022, 3, 1)]


def test_year_and_birth_dates(ansi_spark):
    assert apply(ansi_spark, [2008, 0, 1899, 3020, None], p.year_to_date, "int") == [
        dt.date(2008, 1, 1), None, dt.date(1899, 1, 1), dt.date(3020, 1, 1), None]
    df = ansi_spark.createDataFrame([(1980, 3), (1980, 13), (None, 3), (1980, 0)], "y int, m int")
    assert [r[0] for r in df.select(p.first_of_month("y", "m")).collect()] == [dt.date(1980, 3, 1), None, None, None]


def test_whole_years_truncate_toward_zero(ansi_spark):
    df = ansi_spark.createDataFrame(
        [(dt.date(1980, 2, 1),), (dt.date(1980, 3, 1),), (dt.date(2020, 6, 1),), (dt.date(3020, 1, 1),)], "d date")
    got = [r[0] for r in df.select(p.whole_years("d", dt.date(2020, 2, 15))).collect()]
    assert got == [40, 39, 0, -999]


def test_flags(ansi_spark):
    vals = ["YES", "No", "maybe", None, " y ", "0", "true", "N", "1"]
    assert apply(ansi_spark, vals, p.parse_flag) == [True, False, None, None, True, False, True, False, True]


def test_event_time(ansi_spark):
    vals = ["2010-01-01 07:05:00", "2018-07-21T15:25:00", "31/12/2015 23:10", "2016-02-30 10:00:00",
            "N/A", "", None, "2016-01-01 24:00:00", "2016-01-01 10:00:60", "2010-03-14 02:30:00"]
    got = apply(ansi_spark, vals, p.parse_event_time)
    assert got[:2] == [dt.datetime(2010, 1, 1, 7, 5), dt.datetime(2018, 7, 21, 15, 25)]
    assert got[2:9] == [None] * 7
    assert got[9] == dt.datetime(2010, 3, 14, 2, 30)
    assert apply(ansi_spark, ["2010-03-14 02:30:00", None], lambda c: p.clock_text(p.parse_event_time(c))) == [
        "02:30:00", None]


def test_event_times_in_looser_layouts_are_null(ansi_spark):
    loose = ["2016-1-05 10:00:00", "2016-01-05 10:00:0Z", "2016-01-05 10:00:00Z", " 2016-01-05 10:00:00", "2016-01-05", "2016-01-05 24:00:00", "2016-02-30 10:00:00"]
    assert apply(ansi_spark, loose, lambda c: p.parse_event_time(c)) == [None] * len(loose)


def test_zip_and_digits(ansi_spark):
    assert apply(ansi_spark, [501.0, 123456.0, None, float("nan")], p.zip_text, "double") == ["501", "123456", None, None]
    assert apply(ansi_spark, [501.0, 123456.0], lambda c: p.zip_text(c, pad=True), "double") == ["00501", "123456"]
    assert apply(ansi_spark, [1000000000000000, 100000000000000, None, -42], p.digit_count, "bigint") == [16, 15, None, 2]


def test_gender_and_credit_band(ansi_spark):
    vals = ["Male", "female", "Nonbinary", None, " M ", ""]
    assert apply(ansi_spark, vals, lambda c: cat.standardize_gender(c, AS_WRITTEN)) == ["M", None, None, None, None, None]
    assert apply(ansi_spark, vals, lambda c: cat.standardize_gender(c, CORRECTED)) == ["M", "F", "Other", None, "M", None]
    scores = [669, 670, 739, 740, 800, 801, 8000, 299, None]
    assert apply(ansi_spark, scores, lambda c: cat.credit_score_band(c, AS_WRITTEN), "int") == [
        "Poor", "Fair", "Fair", "Good", "Good", "Good", "Excellent", "Poor", "Poor"]
    assert apply(ansi_spark, scores, lambda c: cat.credit_score_band(c, CORRECTED), "int") == [
        "Poor", "Fair", "Fair", "Good", "Good", "Excellent", None, None, None]


def test_card_groups(ansi_spark):
    assert apply(ansi_spark, ["Credit", "Debit (Prepaid)", "credit", None], cat.card_type_category) == [
        "Credit Card", "Debit Card", "Other", "Other"]
    assert apply(ansi_spark, ["Amex", "VISA", None, "Visa "], cat.card_brand_category) == [
        "Amex", "Other Brand", "Other Brand", "Other Brand"]


def test_mcc_and_errors(ansi_spark):
    assert apply(ansi_spark, [5399, 5400, 5499, 5500, None, 3000, 4899, 5813], cat.mcc_category, "int") == [
        "Other", "Retail", "Retail", "Other", "Other", "Travel", "Telecom", "Food"]
    vals = [None, "N/A", "invalid pin,timeout", "Low balance", "Timeout", "Issuer declined", "null", " NA"]
    assert apply(ansi_spark, vals, lambda c: cat.normalize_errors(c, AS_WRITTEN)) == [
        "No Error", "No Error", "Timeout Error", "Low balance", "Timeout", "Transaction Declined", "No Error", " NA"]
    assert apply(ansi_spark, ["Timeout"], lambda c: cat.normalize_errors(c, CORRECTED)) == ["Timeout Error"]


def test_range_buckets(ansi_spark):
    days = [dt.date(2010, 1, 1), dt.date(2010, 1, 2), dt.date(2010, 12, 31), dt.date(2012, 1, 1), None]
    got = apply(ansi_spark, days, cat.date_range_bucket, "date")
    assert got == [None, ">2010-01-01 to <2010-12-31", None, "==2012-01-01", None]


def test_clean_users_ratio_and_latitude(ansi_spark):
    from cardlake.operators.clean import clean_users
    from cardlake.schemas import USER_SCHEMA

    made_up = [
        (1, 40, 65, 1980, 2, "Male", "1 Test Street", 89.9, 181.0, "$1", "$200", "$201", 700, 1),
        (2, 40, 65, 1980, 13, "Female", "2 Test Street", 90.0, -10.0, "$1", "$0", "$5", None, 1),
        (3, None, None, None, None, None, None, float("nan"), None, None, None, None, None, None),
    ]
    df = ansi_spark.createDataFrame(made_up, USER_SCHEMA)
    out = rows(clean_users(df, AS_WRITTEN.at(dt.date(2020, 2, 15))),
               "user_id", "latitude", "longitude", "dept_to_income_ration", "birth_date", "current_new_age")
    assert out[0] == (1, 89.9, 181.0, 1.01, dt.date(1980, 2, 1), 40)
    assert out[1] == (2, None, -10.0, None, None, None)
    assert out[2][1] is None


def test_integer_hour_and_card_masking(spark):
    from cardlake.operators.clean import integer_hour, mask_card_details

    # Made-up card numbers, not real ones.
    df = spark.createDataFrame([("07:05:00", 1000000000001234, 123), (None, None, None), ("23:59:59", 100000000000007, 9)],
                               "hour_of_day string, card_number bigint, cvv int")
    hours = rows(integer_hour(df), "hour_of_day", "time_of_day")
    assert hours == [(7, "07:05:00"), (None, None), (23, "23:59:59")]
    masked = mask_card_details(df)
    assert masked.columns == ["hour_of_day", "card_last4"]
    assert [r[0] for r in masked.select("card_last4").collect()] == ["1234", None, "0007"]


def test_a_line_break_after_an_event_time_is_no_event_time(ansi_spark):
    df = ansi_spark.createDataFrame([("2019-01-01 10:00:00\n",), ("2019-01-01 10:00:00",)], "date string")
    assert [r[0] is None for r in df.select(p.parse_event_time("date")).collect()] == [True, False]


def test_amex_numbers_have_fifteen_digits(ansi_spark):
    data = [(1, "Amex", 10**14), (2, "Amex", 10**15), (3, "Visa", 10**15), (4, "AMEX", 10**14), (5, None, None)]
    df = ansi_spark.createDataFrame(data, "id bigint, card_brand string, card_number bigint")
    assert [r["length_validation"] for r in quality.amex_card_number_check(df).collect()] == ["valid", "invalid", "valid", "invalid", "invalid"]
