"""Settings for tasks that hold whole texts in Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

from orrery.session import ship_package

BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS = 1000


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable in tasks and send them at most ``TEXTS`` texts at a time.

    Spark's default of 10,000 rows suits numbers; with texts it takes several times the memory.
    """
    ship_package(spark)
    if int(spark.conf.get(BATCH)) > TEXTS:
        spark.conf.set(BATCH, str(TEXTS))
