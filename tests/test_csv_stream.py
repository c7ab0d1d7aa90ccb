"""Large CSV files that land for the stream are read in parts, with the line numbers of the whole file."""

import os

from cardlake.sources.csv_lines import HEADER, parse_lines, valid_records


def test_line_is_split_once_for_all_fields_and_checks(spark, tmp_path):
    spark.createDataFrame([("a.csv", 1, HEADER)], "file_name string, line_number long, line string").write.parquet(str(tmp_path / "lines"))
    plan = valid_records(parse_lines(spark.read.parquet(str(tmp_path / "lines"))))._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("regexp_extract_all") == 1
