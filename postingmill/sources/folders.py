"""Directory operations on any Hadoop-compatible file system configured for Spark."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Matches names that don't start with "part-" (Spark part files), "_" (markers) or "." (checksums).
_NON_PART_FILE_GLOB = "{[^p_.]*,p[^a]*,pa[^r]*,par[^t]*,part[^-]*,p,pa,par,part}"


class Folder:
    """Hadoop FileSystem wrapper for a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        """Return whether the path points to a file."""
        return self._files.isFile(self._path)

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern."""
        matches = self._files.globStatus(self._path_type(self._path, pattern))
        return [status.getPath().getName() for status in matches or ()]

    def size(self) -> int:
        """Return the total size of all files in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def add_marker(self, name: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._files.create(self._path_type(self._path, name), False).close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in this directory."""
        if not self._files.rename(
            self._path_type(self._path, name), self._path_type(self._path, new_name)
        ):
            raise OSError(f"{name} in {self.full_path()} could not be renamed.")


def get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer for ``path``. Raise if it contains anything but previous Spark output."""
    folder = Folder(df.sparkSession, path)
    if folder.is_file() or any(
        "=" not in name for name in folder.names(_NON_PART_FILE_GLOB)
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier output and is not overwritten."
        )
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("path", path)
    )
