"""Attribute rules of the warehouse dimensions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Property groups and the cleaned site property types that map to them; any
# other non-NULL type (including the strings 'townhouse' and 'unknown') is
# 'other', and a NULL type is 'unknown'.
PROPERTY_GROUPS = {
    "house": ["house", "single_family_home", "main_floor"],
    "apartment": ["apartment"],
    "condo": ["condo", "condo_community"],
    "townhouse": ["town_house", "town_house_community"],
    "multi_unit": ["duplex", "triplex", "fourplex", "multi_unit"],
    "room": ["room", "shared_room"],
}
UNKNOWN_TYPE = "unknown"
OTHER_GROUP = "other"


def property_group(property_type: Column, groups: dict | None = None) -> Column:
    """Map a cleaned property type to its group; NULL maps to 'unknown'."""
    groups = PROPERTY_GROUPS if groups is None else groups
    expr = F.when(property_type.isNull(), F.lit(UNKNOWN_TYPE))
    for group, types in groups.items():
        expr = expr.when(property_type.isin(*types), F.lit(group))
    return expr.otherwise(F.lit(OTHER_GROUP))


def property_type_key(property_type: Column) -> Column:
    """The dimension's type: a NULL type is stored as 'unknown'."""
    return F.coalesce(property_type, F.lit(UNKNOWN_TYPE))


def postal_fsa(postal_code: Column) -> Column:
    """Forward sortation area: first three characters, NULL when shorter."""
    return F.when(F.length(postal_code) >= 3, F.substring(postal_code, 1, 3))


def date_key(d: Column) -> Column:
    """The date as the integer yyyymmdd."""
    return F.date_format(d, "yyyyMMdd").cast("int")


def calendar_columns(d: Column) -> list[Column]:
    """The eight date-dimension columns of a date, in output order."""
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_of_week"),
    ]
