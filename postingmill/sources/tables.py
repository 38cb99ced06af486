"""Access to the input tables in a data directory. Each is a Parquet file or directory named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postingmill.schemas import TABLES
from postingmill.sources.folders import Folder, get_overwrite_writer


def table_exists(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether an input table exists."""
    return bool(Folder(spark, data_dir).names(f"{table_name}.parquet"))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an input table's files, oldest first. By default, each micro-batch reads all new files."""
    reader = spark.readStream.schema(TABLES[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only if the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    get_overwrite_writer(df, path).save(format="parquet")
    return df.sparkSession.read.schema(df.schema).parquet(path)
