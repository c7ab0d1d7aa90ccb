"""Filling invalid home coordinates with the median of the valid ones.

The median is exact without gathering the column anywhere. Each round counts the values between two bounds in a fixed
number of bins and goes on within the bin that holds the middle rank, until that bin holds one value only. So the
driver gets the same small number of rows each round, however many values there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 1000


def value_at_rank(values: DataFrame, rank: int, bins: int = BINS) -> float:
    """The value at ``rank`` (from 0) of the column v in ascending order; it holds no NULL and no NaN.

    Every round splits the smallest from the largest value left, and bins are equally wide, so the rounds are few.
    """
    infinity = float("inf")
    while True:
        finite = F.when(F.abs("v") < infinity, F.col("v"))
        low, high = values.agg(F.min(finite), F.max(finite)).first()
        width = None if low is None or low == high else high / bins - low / bins
        place = F.lit(0) if width is None else F.least(F.floor((F.col("v") - F.lit(low)) / F.lit(width)), F.lit(bins - 1))
        bin_of = F.when(F.col("v") == -infinity, -1).when(F.col("v") == infinity, bins).otherwise(place).cast("int")
        counts = values.groupBy(bin_of.alias("bin")).agg(F.count("v").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        for row in sorted(counts.collect()):
            if rank < row["n"]:
                break
            rank -= row["n"]
        if row["low"] == row["high"]:
            return row["low"]
        values = values.filter(F.col("v").between(row["low"], row["high"]))


def exact_median(df: DataFrame, column: str, bins: int = BINS) -> float | None:
    """The exact median of the non-NULL values of ``column``.

    For an even count it is the mean of the two middle values. Returns None
    for an empty column.
    """
    values = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    n = values.count()
    if n == 0:
        return None
    lower = value_at_rank(values, (n - 1) // 2, bins)
    up_to, above = values.agg(F.count_if(F.col("v") <= lower), F.min(F.when(F.col("v") > lower, F.col("v")))).first()
    return (lower + (lower if up_to > n // 2 else above)) / 2.0


def repair_coordinates(users_raw: DataFrame) -> DataFrame:
    """Each user's coordinates, with invalid or missing values replaced by the valid median.

    A latitude is valid between -90 and 90 inclusive, a longitude between -180
    and 180 inclusive. The two medians are single numbers, applied as literals.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    lat_ok = lat.isNotNull() & lat.between(-90, 90)
    lon_ok = lon.isNotNull() & lon.between(-180, 180)
    lat_median = exact_median(users_raw.filter(lat_ok), "latitude")
    lon_median = exact_median(users_raw.filter(lon_ok), "longitude")
    return users_raw.select(
        F.col("id").alias("user_id"),
        F.when(lat_ok, lat).otherwise(F.lit(lat_median).cast("double")).alias("latitude"),
        F.when(lon_ok, lon).otherwise(F.lit(lon_median).cast("double")).alias("longitude"),
        (~lat_ok).alias("lat_imputed"),
        (~lon_ok).alias("lon_imputed"),
    )
