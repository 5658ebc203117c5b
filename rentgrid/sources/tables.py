"""Reading the stored input tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentgrid.schemas import RAW_SCHEMA


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one stored table as written."""
    return spark.read.parquet(table_path(source_dir, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types.

    A missing column becomes a typed NULL; casts that are no-ops are removed
    by the optimizer, so a well-typed input costs nothing.
    """
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_raw_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw layer with its declared column order and types."""
    return conform(read_table(spark, source_dir, "raw_listings"), RAW_SCHEMA)
