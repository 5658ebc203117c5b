"""The flat extract: Parquet sink and scan, and a check of its types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentgrid.schemas import RAW_SCHEMA
from rentgrid.sources.raw_load import api_timestamp


def write_extract(extract: DataFrame, path: str) -> None:
    """Write the extract to one Parquet folder, replacing what it held."""
    extract.write.mode("overwrite").parquet(path)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _converts(c: F.Column, found: T.DataType, expected: T.DataType) -> F.Column:
    """True for a value that the raw load turns into a non-NULL value of the expected type."""
    name = expected.simpleString()
    if isinstance(expected, T.TimestampNTZType):
        return api_timestamp(c.cast("string")).isNotNull()
    if isinstance(expected, T.IntegerType) and isinstance(found, (T.DoubleType, T.FloatType)):
        return c.try_cast("int").isNotNull()
    return c.try_cast(name).isNotNull()


def extract_schema_check(extract: DataFrame) -> DataFrame:
    """One row per raw column (except loaded_at): expected and found type, match, castable."""
    spark = extract.sparkSession
    found = {f.name: f.dataType for f in extract.schema.fields}
    checks = []
    for f in RAW_SCHEMA.fields:
        if f.name == "loaded_at" or f.name not in found:
            continue
        c = F.col(f.name)
        skip = c.isNull()
        if isinstance(found[f.name], (T.DoubleType, T.FloatType)):
            skip = skip | F.isnan(c)
        checks.append((F.count_if(~skip & ~_converts(c, found[f.name], f.dataType)) == 0).alias(f.name))
    verdicts = extract.agg(*checks).first().asDict() if checks else {}
    rows = []
    for f in RAW_SCHEMA.fields:
        if f.name == "loaded_at":
            continue
        ft = found.get(f.name)
        rows.append(
            (
                f.name,
                f.dataType.simpleString(),
                ft.simpleString() if ft is not None else None,
                ft is not None and ft.simpleString() == f.dataType.simpleString(),
                bool(verdicts.get(f.name, False)),
            )
        )
    schema = "column_name string, expected_type string, found_type string, matches boolean, castable boolean"
    return spark.createDataFrame(rows, schema)

