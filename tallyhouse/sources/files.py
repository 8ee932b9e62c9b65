"""File operations on any Hadoop-compatible file system configured for Spark."""

from collections.abc import Callable
from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark's minimum file split size, and the input size below which task startup overhead exceeds
# the processing time. Both are in bytes of compressed input.
_MIN_SPLIT_BYTES = 4 * 1024**2
_MIN_BYTES_PER_TASK = 128 * 1024


class SharedPath:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def scheme(self) -> str:
        return self._files.getUri().getScheme()

    @property
    def absolute(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        return self._files.getContentSummary(self._path).getFileCount()

    def children(self, pattern: str = "*") -> list[str]:
        """Return sorted child names matching a glob, or ``[]`` if the directory does not exist."""
        matches = self._files.globStatus(self._hadoop_path(self._path, pattern))
        return sorted(entry.getPath().getName() for entry in matches or ())

    def last_child(self, pattern: str) -> str | None:
        """Return the last child name matching a glob, or None if nothing matches."""
        matches = self._files.globStatus(self._hadoop_path(self._path, pattern))
        return matches[-1].getPath().getName() if matches else None

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as file:
            return file.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        with closing(self._files.create(self._path, False)) as file:
            file.write(text.encode())

    def move_to(self, destination: str) -> None:
        """Rename this path, raising ``FileExistsError`` if the destination already exists."""
        target = self._hadoop_path(destination)
        if self._files.exists(target) or not self._files.rename(self._path, target):
            error_cls = FileExistsError if self._files.exists(target) else OSError
            raise error_cls(f"cannot move {self.absolute} to {destination}")
        self.path, self._path = destination, target


class UniquePath(SharedPath):
    """A uniquely named path under ``parent``. Only this path type supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def read_or_create_text(
    spark: SparkSession, path: str, text_factory: Callable[[], str]
) -> str:
    """Read a small text file, creating it atomically from ``text_factory`` if it is missing."""
    file = SharedPath(spark, path)
    if not file.exists():
        temp_file = UniquePath(spark, path.rpartition("/")[0], "draft")
        temp_file.write_text(text_factory())
        temp_file.move_to(path)
    return file.read_text()


def suggest_partition_count(spark: SparkSession, path: str) -> int | None:
    """Suggest a partition count for expensive per-row work on input with too few splits.

    Return None if the existing splits provide enough parallelism, as with any large input.
    """
    input_path = SharedPath(spark, path)
    size_bytes = input_path.size()
    num_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    num_splits = max(input_path.file_count(), size_bytes // _MIN_SPLIT_BYTES)
    return num_tasks if num_tasks >= 2 * max(num_splits, 1) else None


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(struct).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_folder(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet output directory, or return an empty DataFrame if it does not exist yet."""
    if not SharedPath(spark, path).exists():
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path)


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, or all existing and new files under a directory, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # By default, Spark skips files more than a week older than the latest one.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
