"""Readers for the probe log and the other input tables.

The probe log is read with a declared schema: the declared columns must be
present with the declared types, otherwise the read fails instead of guessing.
Columns the source adds beyond the declared ones are passed through unchanged
after them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHECK_LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("status_message", T.StringType()),
        T.StructField("response_time_ms", T.DoubleType()),
        T.StructField("fix", T.StringType()),
        T.StructField("checked_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

INPUT_TABLES = ("check_log", "model_catalog", "index_points", "questions", "chat_turns")


class SchemaMismatch(ValueError):
    """A source column is missing or has another type than declared."""


def table_path(source_dir: str, name: str) -> str:
    """Path of an input table in a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Check ``df`` against ``declared`` and order the declared columns first."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"source lacks declared column {field.name!r}")
        if actual[field.name] != field.dataType:
            raise SchemaMismatch(
                f"column {field.name!r} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    declared_names = [f.name for f in declared.fields]
    extras = [c for c in df.columns if c not in set(declared_names)]
    return df.select(*declared_names, *extras)


def read_check_log(spark: SparkSession, path: str) -> DataFrame:
    """The raw probe log at ``path`` (a Parquet file or folder)."""
    return conform(spark.read.parquet(path), CHECK_LOG_SCHEMA)


def read_source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One input table of ``source_dir``; the probe log gets its declared schema."""
    path = table_path(source_dir, name)
    if name == "check_log":
        return read_check_log(spark, path)
    return spark.read.parquet(path)
