"""Late arrivals: rows of a landed batch whose event time lies before the batch date."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.parsing import parse_event_time, wall_clock


def late_arrivals(batch: DataFrame, batch_date: _dt.date) -> DataFrame:
    """Per event date before ``batch_date``: late rows (repeats included) and distinct ids."""
    ts = parse_event_time("date")
    late = batch.select("id", ts.alias("event_time")).filter(F.col("event_time") < wall_clock(batch_date))
    return late.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("late_rows"), F.countDistinct("id").alias("distinct_ids")
    )
