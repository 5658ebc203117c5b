"""Typed reads of JSON values held as variants.

A JSON number reads as a number and anything else (a quoted number, text,
null, a missing element) reads as NULL; a JSON boolean reads as a boolean.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def json_number(v: Column, to: str = "double") -> Column:
    return F.when(F.schema_of_variant(v).rlike(_NUMBER_TYPES), F.try_variant_get(v, "$", to))


def json_boolean(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == F.lit("BOOLEAN"), F.try_variant_get(v, "$", "boolean"))


def json_text(v: Column) -> Column:
    """Text and other single values as text; NULL for objects and arrays."""
    return F.when(~F.schema_of_variant(v).rlike(r"^(OBJECT|ARRAY)"), F.try_variant_get(v, "$", "string"))
