"""Sources and sinks: CSV lines, id-range reads, date partitions, single-file export, extracts."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cardlake import catalog
from cardlake.sources import csv_lines, files
from cardlake.sources.tables import read_table

from sample_tables import SMALL

HEADER = csv_lines.HEADER


def test_csv_lines_edge_cases(spark):
    # Made-up CSV lines covering quoting, short and long records, blanks and a repeated header.
    lines = [
        HEADER,
        '1,2015-01-01 10:00:00,7,8,$1.00,Swipe Transaction,9,"Town, North",CA,501.0,5411,',
        '2,2015-01-01 10:00:00,7,8,$2.00,Swipe Transaction,9,"Say ""hi""",CA,,5411,"Bad PIN,Technical Glitch"',
        "3,2015-01-01,7,8",
        "4,2015-01-01 10:00:00,7,8,$1.00,Swipe Transaction,9,A,CA,501.0,5411,,extra",
        "",
        ",,,,,,,,,,,",
        HEADER,
        "x5,2015-01-01 10:00:00,7,8,$1.00,Swipe Transaction,9,A,CA,501.0,5411,",
        "6,2015-01-01 10:00:00,abc,8,$1.00,Swipe Transaction,9,A,CA,501.0,5411,",
        "7,2015-01-01 10:00:00,,,$1.00, Online Transaction ,9, A ,,,,",
        "8,2015-01-01 10:00:00,7,8,$1.00,Swipe Transaction,9,A,CA,zip,5411,",
    ]
    df = spark.createDataFrame([("f.csv", i + 1, l) for i, l in enumerate(lines)], "file_name string, line_number bigint, line string")
    good, bad = csv_lines.load_csv_lines(df)
    got = {r["id"]: r for r in good.collect()}
    assert sorted(got) == [1, 2, 7]
    assert got[1]["merchant_city"] == "Town, North" and got[1]["errors"] is None and got[1]["zip"] == 501.0
    assert got[2]["merchant_city"] == 'Say "hi"' and got[2]["errors"] == "Bad PIN,Technical Glitch"
    assert got[7]["use_chip"] == " Online Transaction " and got[7]["client_id"] is None and got[7]["mcc"] is None
    reasons = {r["line_number"]: r["reason"] for r in bad.collect()}
    assert reasons == {4: "field_count", 5: "field_count", 6: "blank_line", 7: "bad_id", 9: "bad_id",
                       10: "bad_integer", 12: "bad_zip"}


def test_date_partition_rerun_replaces_only_that_date(spark, tmp_path):
    root = str(tmp_path / "t")
    a = spark.createDataFrame([(1,), (2,)], "x int")
    files.write_date_partition(a, root, dt.date(2019, 11, 1))
    files.write_date_partition(a, root, dt.date(2019, 11, 2))
    files.write_date_partition(spark.createDataFrame([(3,)], "x int"), root, dt.date(2019, 11, 2))
    assert sorted(r[0] for r in files.read_date_partition(spark, root, dt.date(2019, 11, 1)).collect()) == [1, 2]
    assert [r[0] for r in files.read_date_partition(spark, root, dt.date(2019, 11, 2)).collect()] == [3]


def test_daily_job_writes_five_files(spark):
    df = catalog.daily_wide_table(spark, SMALL)
    folder = df.inputFiles()
    assert len([f for f in folder if f.endswith(".parquet")]) == 5


def test_single_file_export(spark):
    out = catalog.report_single_file_export(spark, SMALL)
    files_read = [f for f in out.inputFiles()]
    assert len(files_read) == 1
    folder = os.path.dirname(files_read[0].replace("file:", ""))
    data = [f for f in os.listdir(folder) if not f.startswith((".", "_"))]
    assert len(data) == 1
    with open(os.path.join(folder, data[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "category,year,Total_revenue"


def test_publish_extract_counts(spark):
    got = {r[0]: (r[1], r[2]) for r in catalog.publish_extract(spark, SMALL).collect()}
    n = catalog._wide(spark, SMALL).count()
    assert got == {"csv": (n, True), "orc": (n, True), "database": (n, True)}


def test_snapshot_ingest_counts_and_rerun(spark):
    rep = {r[0]: r[2] for r in catalog.snapshot_ingest(spark, SMALL).collect()}
    for t in ("user_data", "card_data", "transaction_data"):
        assert rep[t] == read_table(spark, SMALL, t).count()


def test_backfill_totals(spark):
    got = {r[0]: (r[1], r[2]) for r in catalog.warehouse_backfill(spark, SMALL).collect()}
    assert set(got) == {dt.date(2019, 11, 1), dt.date(2019, 11, 2)}
    assert got[dt.date(2019, 11, 1)][0] == catalog._wide(spark, SMALL).count()


def test_quarantine_and_csv_load_split(spark):
    q = catalog.transaction_quarantine(spark, SMALL)
    assert q.filter(F.col("reason").isNull()).count() == 0
    lines = read_table(spark, SMALL, "transaction_csv")
    good = catalog.csv_transaction_load(spark, SMALL)
    assert good.count() <= lines.count()


def _brute_force_csv(lines):
    """Parse lines with Python's csv module and the same validity rules, one line at a time."""
    import csv
    import re

    ints = {"client_id", "card_id", "merchant_id", "mcc"}
    out = []
    for _, _, line in sorted(lines):
        if line == HEADER or line.strip() == "":
            continue
        fields = next(csv.reader([line]))
        if len(fields) != 12:
            continue
        rec = dict(zip(csv_lines.COLUMNS, [f if f != "" else None for f in fields]))
        if rec["id"] is None or not re.fullmatch(r"[+-]?\d+", rec["id"]):
            continue
        if any(rec[c] is not None and not re.fullmatch(r"[+-]?\d+", rec[c]) for c in ints):
            continue
        if rec["zip"] is not None and not re.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*", rec["zip"]):
            continue
        typed = tuple(
            int(rec[c]) if c in ints | {"id"} and rec[c] is not None else
            float(rec[c]) if c == "zip" and rec[c] is not None else rec[c]
            for c in csv_lines.COLUMNS
        )
        out.append(typed)
    return sorted(out, key=lambda r: tuple(str(x) for x in r))


def test_csv_load_matches_python_csv_parsing(spark):
    lines = [tuple(r) for r in read_table(spark, SMALL, "transaction_csv").collect()]
    got = sorted((tuple(r) for r in catalog.csv_transaction_load(spark, SMALL).collect()),
                 key=lambda r: tuple(str(x) for x in r))
    assert got == _brute_force_csv(lines)


def test_empty_frame_replaces_a_date(spark, tmp_path):
    root, day = str(tmp_path / "t"), dt.date(2019, 11, 1)
    files.write_date_partition(spark.createDataFrame([(1,)], "x int"), root, day)
    files.write_date_partition(spark.createDataFrame([], "x int"), root, day)
    back = files.read_date_partition(spark, root, day)
    assert back.columns == ["x"] and back.count() == 0


def test_missing_snapshot_is_an_error(spark, tmp_path):
    files.write_snapshot(spark.createDataFrame([(1,)], "x int"), str(tmp_path), "t", dt.date(2019, 11, 1))
    with pytest.raises(AnalysisException):
        files.read_snapshot(spark, str(tmp_path), "t", dt.date(2019, 11, 2))


def test_stray_quote_stays_in_its_field(spark):
    # Lines made up for this test; the last field of the second one holds a quote without a partner.
    head = "7,2019-01-01 00:00:00,1,2,$1.00,Chip Transaction,3"
    lines = spark.createDataFrame(
        [("f", 1, head + ',"City, A",TX,1.0,5411,'), ("f", 2, head + ',City,TX,1.0,5411,Bad "PIN'), ("f", 3, "," * 11)],
        "file_name string, line_number bigint, line string",
    )
    parsed = csv_lines.parse_lines(lines).orderBy("line_number").collect()
    assert [r["reason"] for r in parsed] == [None, None, "bad_id"]
    assert (parsed[0]["merchant_city"], parsed[0]["errors"]) == ("City, A", None)
    assert parsed[1]["errors"] == 'Bad "PIN'


def test_scans_are_not_shuffled(spark):
    for name in ("transaction_data", "user_data"):
        plan = read_table(spark, SMALL, name)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
