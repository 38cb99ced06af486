"""Table loading, column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.operators.broadcasting import broadcast_if_small


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``benchmark`` or ``labels`` from a data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8_bytes(column: str = "text") -> Column:
    """Return the column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def document_key(*extra_columns: str) -> Column:
    """Build a composite key from ``doc_id`` and a content hash, so documents with null or duplicate ids stay distinct."""
    return F.struct(
        F.col("doc_id"), F.xxhash64("text", *extra_columns).alias("variant")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    An expression referenced directly inside a higher-order function's lambda would be re-evaluated per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def exclude_by_key(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``key`` against the single-column DataFrame ``excluded_keys``, preserving all columns."""
    key_name = unique_column_name(docs, "unwanted")
    return docs.join(
        broadcast_if_small(excluded_keys.distinct().toDF(key_name)),
        key == F.col(key_name),
        "left_anti",
    )
