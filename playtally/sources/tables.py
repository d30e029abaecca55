"""Readers for input tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playtally.sources.files import Folder
from playtally.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table. The first micro-batch contains all existing rows."""
    return stream_files(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def to_stream_source_path(spark: SparkSession, path: str) -> str:
    """Convert a file path to a glob, as the streaming source only takes directories or globs."""
    if not Folder(spark, path).is_file():
        return path
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def stream_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream a single Parquet file, or all existing and new files under a directory."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(to_stream_source_path(spark, path))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw messages in a data directory."""
    return read_table(spark, data_dir, "play_messages")


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw messages in a data directory, with the backlog as one micro-batch."""
    return stream_table(spark, data_dir, "play_messages")
