"""Read and write text documents of any size as a directory of part files, ordered by part number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.sources.folders import get_overwrite_writer

_LINES_PER_FILE = 100_000


def write_document(lines: DataFrame, path: str) -> None:
    """Overwrite the document with the ``line`` column of a sorted DataFrame, encoded as UTF-8."""
    get_overwrite_writer(lines.select("line"), path).save(
        format="text", maxRecordsPerFile=_LINES_PER_FILE
    )


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """Read a document as one row per ``line``. Sort by ``part``, then ``index``, to restore the line order."""
    file_name = F.col("_metadata.file_name")
    part = F.struct(
        F.regexp_extract(file_name, r"^part-(\d+)", 1).cast("long").alias("task"),
        F.regexp_extract(file_name, r"c(\d+)\.txt$", 1).cast("long").alias("file"),
    )
    trimmed_text = F.left("value", F.length("value") - 1)
    files = spark.read.text(path, wholetext=True).filter(F.col("value") != "")
    return files.select(
        part.alias("part"),
        F.posexplode(F.split(trimmed_text, "\n")).alias("index", "line"),
    )
