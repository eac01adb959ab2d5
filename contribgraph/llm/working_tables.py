"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from contribgraph.session import new_work_dir

#: Whether Spark deletes a query's shuffle files when it ends.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    What follows neither recomputes ``df`` nor depends on an executor's disk, and
    Spark knows the table's size when it picks a join. The shuffles that made the
    table are deleted once it stands, so the steps of a job don't add up on disk.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)
