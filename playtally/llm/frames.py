"""Helpers for adding operator results to a document DataFrame with arbitrary extra columns."""

from collections.abc import Callable, Mapping
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.llm.arrays import slice_by_bytes
from playtally.sources.scratch import materialize, ship_library

# Result columns by name, each a list, a NumPy array or an Arrow array.
Columns = Mapping[str, Any]

# A hash table of this many keys takes tens of megabytes.
_MAX_BROADCAST_KEYS = 500_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024 * 1024


def configure_session(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size, unless it is already set.

    Spark's default suits narrow rows. A batch of documents is copied several times, in JVM direct
    memory and in Python, both of which are outside the executor heap.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def sanitize_text(column: Column | str = "text") -> Column:
    """Convert a column to valid UTF-8 text, replacing null with the empty string."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with input columns."""
    return f"working_{uuid4().hex}"


def with_fields(df: DataFrame, results: Column, unpack: str | None = None) -> DataFrame:
    """Add the fields of the ``results`` struct as columns, replacing any with the same names.

    They are added to all columns of ``df``, or to the fields of its struct column ``unpack`` if given.
    """
    temp_col = temp_column_name()
    # A generator ensures the struct is evaluated once, however many filters use its fields.
    df = df.select(
        f"{unpack}.*" if unpack else "*", explode(array(results)).alias(temp_col)
    )
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def annotate(
    docs: DataFrame, compute_columns: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_columns`` to text slices of bounded size."""
    configure_session(docs.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    @arrow_udf(schema)
    def annotate_batch(texts: pa.Array) -> pa.Array:
        batches = [
            record_batch(compute_columns(texts[span]), arrow_schema)
            for span in slice_by_bytes(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return with_fields(docs, annotate_batch(sanitize_text()))


def document_key() -> Column:
    """Return a compact, null-safe join key built from the document id and a hash of its text."""
    return struct("doc_id", xxhash64(sanitize_text()).alias("text_hash"))


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Materialise a narrow DataFrame of join keys and broadcast it if its row count is small enough.

    Broadcasting avoids shuffling the corpus. Larger inputs fall back to a regular join.
    """
    materialized = materialize(keys, "keys")
    return (
        broadcast(materialized)
        if materialized.count() <= _MAX_BROADCAST_KEYS
        else materialized
    )


def exclude_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in the ``document_key`` column of ``doc_keys``."""
    key_col = temp_column_name()
    return _join_on_document_key(docs, doc_keys, key_col, "anti").drop(key_col)


def select_distinct_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each key in the ``document_key`` column of ``doc_keys``."""
    key_col = temp_column_name()
    return (
        _join_on_document_key(docs, doc_keys, key_col, "semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _join_on_document_key(
    docs: DataFrame, doc_keys: DataFrame, key_col: str, how: str
) -> DataFrame:
    keys = broadcast_if_small(doc_keys.select(col("document_key").alias(key_col)))
    return docs.withColumn(key_col, document_key()).join(keys, key_col, how)
