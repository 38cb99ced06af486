"""Generic table profiling, e.g. before and after a load that changes the schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_non_nulls_by_column(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, name, data type, total row count and non-null count."""
    column_stats = (
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(df[f"`{name}`"]).alias("non_null"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, 1)
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
