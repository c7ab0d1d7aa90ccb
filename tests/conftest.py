import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="cardlake-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cardlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(work, "catalog"))
        .getOrCreate()
    )
    session.conf.set("cardlake.work.dir", work)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi_spark(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)
