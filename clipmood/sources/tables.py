"""Read and write tables by path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from clipmood.sources import files
from clipmood.sources.csv import read_csv
from clipmood.sources.schemas import Columns, to_ddl
from clipmood.sources.workspace import setting

_CSV_EXTENSIONS = (".csv", ".csv.gz", ".csv.bz2")
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def resolve_data_path(spark: SparkSession, path: str) -> str:
    """Return the committed attempt if ``path`` is a restartable job's output, else ``path``."""
    return files.find_committed_attempt(spark, path) or path


def read_table(
    spark: SparkSession, path: str, columns: Columns | None = None
) -> DataFrame:
    """Read a Parquet or CSV file or folder. CSV columns are cast to their declared types."""
    path = resolve_data_path(spark, path)
    if path.endswith(_CSV_EXTENSIONS) or files.exists(spark, f"{path}/*.csv*"):
        return read_csv(spark, path, columns or {})
    return spark.read.parquet(path)


def repartition_if_needed(df: DataFrame, num_cores: int | None = None) -> DataFrame:
    """Repartition a scan that would leave at least half the cores idle in expensive per-row work.

    This applies to small tables and multiline CSV files. Large tables are returned unchanged.
    """
    num_cores = num_cores or df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name, raw_line`` rows for line-by-line validation."""
    file_name = col("_metadata.file_name")
    return spark.read.text(path).select(file_name, col("value").alias("raw_line"))


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned_by_split(df: DataFrame, path: str) -> DataFrame:
    """Write wide rows like ``write_table``, partitioned by the ``side`` column.

    Concurrent writers let each task keep one file open per split, avoiding the default sort and
    its spill to disk.
    """
    with setting(df.sparkSession, _OPEN_FILES_SETTING, "4"):
        df.write.parquet(path, partitionBy="side", compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_stream(
    spark: SparkSession,
    folder: str,
    columns: Columns,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they land in a folder or its subfolders."""
    reader = spark.readStream.schema(to_ddl(columns)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def read_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files of any type from a folder as binary ``file_name, content`` rows."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    file_name = substring_index("path", "/", -1).alias("file_name")
    return reader.load(folder).select(file_name, "content")
