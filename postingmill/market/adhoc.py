"""Ad hoc SQL queries over the jobs table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


def run_sql(
    jobs: DataFrame, sql: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run Spark SQL with the DataFrame registered as the temp view ``jobs``, binding ``:name`` parameters.

    The view exists for this statement only. Afterwards ``jobs`` resolves to the same table or view as before.
    """
    spark = jobs.sparkSession
    temp_view_exists = (
        spark.catalog.tableExists("jobs") and spark.catalog.getTable("jobs").isTemporary
    )
    previous_view = spark.table("jobs") if temp_view_exists else None
    jobs.createOrReplaceTempView("jobs")
    try:
        return spark.sql(sql, args=dict(parameters or {}))
    finally:
        spark.catalog.dropTempView("jobs")
        if previous_view is not None:
            previous_view.createTempView("jobs")
