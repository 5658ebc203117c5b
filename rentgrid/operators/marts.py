"""Rent marts over the listing-level rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.functions import cleaning as C
from rentgrid.functions import dimensions as D
from rentgrid.operators.warehouse import fact_filter
from rentgrid.schemas import LOCATION_COLUMNS, SUMMARY_COLUMNS

SUMMARY_GROUP = ["full_date", "year", "month", "quarter", "postal_fsa", "property_group"]
SUMMARY_ORDER = ["full_date", "postal_fsa", "property_group"]


def summary_measures() -> list:
    """The thirteen measures of the rent summary, all map-side combinable."""
    return [
        F.count(F.lit(1)).alias("listing_count"),
        F.avg("rent_representative").alias("avg_rent"),
        F.min("rent_representative").alias("min_rent"),
        F.max("rent_representative").alias("max_rent"),
        F.avg("beds_avg").alias("avg_beds"),
        F.avg("bath_avg").alias("avg_baths"),
        F.avg("size_avg").alias("avg_size"),
        F.avg("rent_per_bed").alias("avg_rent_per_bed"),
        F.avg("rent_per_sqft").alias("avg_rent_per_sqft"),
        F.count("size_avg").alias("listings_with_size"),
        F.count("rent_per_sqft").alias("listings_with_rent_per_sqft"),
        F.count_if(F.col("rent_bound_type") == "range").alias("range_rent_count"),
        F.count_if(F.col("rent_bound_type") == "upper_bound_only").alias("upper_bound_only_count"),
    ]


def summarize(rows: DataFrame) -> DataFrame:
    """Group rows by load date, FSA and property group (NULL FSA is its own group)."""
    return (
        rows.where(F.col("rent_representative").isNotNull())
        .groupBy(*SUMMARY_GROUP)
        .agg(*summary_measures())
        .select(SUMMARY_COLUMNS)
    )


def order_summary(summary: DataFrame) -> DataFrame:
    """Ascending by date, FSA and group, NULLs last."""
    return summary.orderBy(*[F.col(c).asc_nulls_last() for c in SUMMARY_ORDER])


def rent_summary(enriched: DataFrame) -> DataFrame:
    """The summary mart over the listing-level mart, in its published order."""
    return order_summary(summarize(enriched))


def summary_rows_from_staging(staging: DataFrame) -> DataFrame:
    """Staged rows reduced to the columns the summary needs, without any join.

    The summary only uses values staging already determines, so it can skip
    the star schema: the same filters the fact applies, the FSA, the group and
    the date parts computed from the row itself.
    """
    loc = [F.col(c) for c in LOCATION_COLUMNS]
    d = F.to_date("loaded_at")
    return (
        fact_filter(staging)
        .where(F.col("loaded_at").isNotNull() & ~C.all_null(*loc))
        .select(
            d.alias("full_date"),
            F.year(d).alias("year"),
            F.month(d).alias("month"),
            F.quarter(d).alias("quarter"),
            D.postal_fsa(F.col("postal_code")).alias("postal_fsa"),
            D.property_group(F.col("property_type")).alias("property_group"),
            F.col("rent_avg").alias("rent_representative"),
            "rent_bound_type",
            "beds_avg",
            "bath_avg",
            "size_avg",
            C.unit_rent(F.col("rent_avg"), F.col("beds_avg")).alias("rent_per_bed"),
            C.unit_rent(F.col("rent_avg"), F.col("size_avg")).alias("rent_per_sqft"),
        )
    )


def rent_summary_from_staging(staging: DataFrame) -> DataFrame:
    """The rent summary computed straight from staging; equals the star-schema route."""
    return order_summary(summarize(summary_rows_from_staging(staging)))
