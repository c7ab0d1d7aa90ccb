"""How often the plan of the wide table parses the same text."""

from pyspark.sql import functions as F

from cardlake.operators.joins import wide_table_by_card
from cardlake.schemas import RAW_SCHEMAS


def test_event_time_is_parsed_once_for_all_date_parts(spark, tmp_path):
    tables = []
    for name in ("user_data", "card_data", "transaction_data"):
        path = str(tmp_path / name)
        spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[name]]).write.parquet(path)
        tables.append(spark.read.parquet(path))
    plan = wide_table_by_card(*tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("make_timestamp") == 1
