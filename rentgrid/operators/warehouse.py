"""Star schema: four dimensions and the listing snapshot fact.

Dimensions are built from all staged rows.  The listing and location
dimensions grow with the data and are joined with a shuffle (adaptive
execution splits the partition of the one building that holds a tenth of all
rows); Spark broadcasts the property and date dimensions while they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.functions import cleaning as C
from rentgrid.functions import dimensions as D
from rentgrid.operators.keys import assign_dense_keys
from rentgrid.session import pin
from rentgrid.schemas import (
    DIM_DATE_COLUMNS,
    DIM_LISTING_COLUMNS,
    DIM_LOCATION_COLUMNS,
    DIM_PROPERTY_COLUMNS,
    ENRICHED_COLUMNS,
    FACT_COLUMNS,
    LOCATION_COLUMNS,
)

_LISTING_ATTRS = ["listing_name", "created_date", "modified_date", "verified"]


def latest_per_listing(staging: DataFrame, attrs: list[str] = _LISTING_ATTRS) -> DataFrame:
    """The row with the latest loaded_at of each listing (NULL times last).

    Written as a ``max`` over a struct so it aggregates map-side: a listing
    with very many rows never lands whole in one task.  Ties on loaded_at pick
    the greatest remaining struct, so the choice is repeatable.
    """
    best = F.max(
        F.struct(
            F.col("loaded_at").isNotNull().alias("_has_time"),
            F.col("loaded_at"),
            *[F.col(a) for a in attrs],
        )
    ).alias("_best")
    return (
        staging.where(F.col("listing_id").isNotNull())
        .groupBy("listing_id")
        .agg(best)
        .select("listing_id", "_best.loaded_at", *[f"_best.{a}" for a in attrs])
    )


def build_dim_listing(staging: DataFrame) -> DataFrame:
    """One row per listing id from its latest staged row; keys follow the id's byte order."""
    latest = latest_per_listing(staging).drop("loaded_at")
    return assign_dense_keys(latest, ["listing_id"], "listing_key").select(DIM_LISTING_COLUMNS)


def distinct_locations(staging: DataFrame) -> DataFrame:
    """Distinct (street, postal code, coordinates), leaving out the all-NULL one."""
    cols = [F.col(c) for c in LOCATION_COLUMNS]
    return staging.select(*cols).where(~C.all_null(*cols)).distinct()


def build_dim_location(staging: DataFrame) -> DataFrame:
    """Distinct locations with their FSA and a dense key in natural-key order."""
    locs = distinct_locations(staging).withColumn("postal_fsa", D.postal_fsa(F.col("postal_code")))
    return assign_dense_keys(locs, LOCATION_COLUMNS, "location_key").select(DIM_LOCATION_COLUMNS)


def distinct_properties(staging: DataFrame) -> DataFrame:
    """Distinct (type, group) present; the group is judged on the staged type, then NULL becomes 'unknown'."""
    pt = F.col("property_type")
    return staging.select(D.property_type_key(pt).alias("property_type"), D.property_group(pt).alias("property_group")).distinct()


def build_dim_property(staging: DataFrame) -> DataFrame:
    """The property types present, with their group and a dense key."""
    props = distinct_properties(staging).withColumn("is_auxiliary_listing", F.lit(False))
    return assign_dense_keys(props, ["property_type", "property_group"], "property_key").select(
        DIM_PROPERTY_COLUMNS
    )


def build_dim_date(staging: DataFrame) -> DataFrame:
    """One row per calendar date of a non-NULL loaded_at, with calendar attributes."""
    dates = staging.where(F.col("loaded_at").isNotNull()).select(F.to_date("loaded_at").alias("d")).distinct()
    return dates.select(D.calendar_columns(F.col("d"))).select(DIM_DATE_COLUMNS)


def fact_filter(staging: DataFrame) -> DataFrame:
    """Staged rows with a rent and no inverted range."""
    return staging.where(
        F.col("has_rent")
        & ~F.col("invalid_rent_range")
        & ~F.col("invalid_beds_range")
        & ~F.col("invalid_bath_range")
        & ~F.col("invalid_size_range")
    )


def _prefixed(df: DataFrame, cols: list[str], prefix: str = "_d_") -> DataFrame:
    return df.select([F.col(c).alias(prefix + c) if c in cols else F.col(c) for c in df.columns])


def fact_measures(staging: DataFrame, *more: Column) -> DataFrame:
    """Valid staged rows with a place and a load time: id, location, the given columns, rents and sizes."""
    return (
        fact_filter(staging)
        .where(~C.all_null(*[F.col(c) for c in LOCATION_COLUMNS]) & F.col("loaded_at").isNotNull())
        .select(
            "listing_id",
            *LOCATION_COLUMNS,
            *more,
            F.col("rent_min_clean").alias("rent_min"),
            F.col("rent_max_clean").alias("rent_max"),
            F.col("rent_avg").alias("rent_representative"),
            "rent_bound_type",
            "beds_avg",
            "bath_avg",
            "size_avg",
            C.unit_rent(F.col("rent_avg"), F.col("beds_avg")).alias("rent_per_bed"),
            C.unit_rent(F.col("rent_avg"), F.col("size_avg")).alias("rent_per_sqft"),
            "images_count",
            "loaded_at",
        )
    )


def enriched_rows(staging: DataFrame, names: bool = False) -> DataFrame:
    """The listing-level mart without surrogate keys, straight from staging.

    A staged row settles every column but the listing's latest name, which costs a
    join and so is added only on request.
    """
    pt, day = F.col("property_type"), F.to_date("loaded_at")
    rows = fact_measures(
        staging,
        D.postal_fsa(F.col("postal_code")).alias("postal_fsa"),
        D.property_type_key(pt).alias("property_type"),
        D.property_group(pt).alias("property_group"),
        F.lit(False).alias("is_auxiliary_listing"),
        day.alias("full_date"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.quarter(day).alias("quarter"),
    )
    return rows.join(latest_per_listing(staging).select("listing_id", "listing_name"), "listing_id") if names else rows


def fact_join(
    staging: DataFrame,
    dim_listing: DataFrame,
    dim_location: DataFrame,
    dim_property: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Valid staged rows joined to all four dimensions, with unit rents; no snapshot key yet."""
    pt = F.col("property_type")
    rows = fact_measures(
        staging,
        D.property_type_key(pt).alias("_ptype"),
        D.property_group(pt).alias("_pgroup"),
        F.to_date("loaded_at").alias("_load_date"),
    )
    locs = _prefixed(dim_location, LOCATION_COLUMNS)
    cond = None
    for c in LOCATION_COLUMNS:
        term = rows[c].eqNullSafe(locs["_d_" + c])
        cond = term if cond is None else cond & term
    rows = rows.join(locs, cond).drop(*["_d_" + c for c in LOCATION_COLUMNS])

    # After the places, so that names are shuffled once less.
    listings = dim_listing.select("listing_key", "listing_id", "listing_name")
    rows = rows.join(listings, "listing_id")

    props = dim_property
    rows = rows.join(
        props,
        (rows["_ptype"] == props["property_type"]) & (rows["_pgroup"] == props["property_group"]),
    ).drop("_ptype", "_pgroup")

    dates = dim_date.select("date_key", "full_date", "year", "month", "quarter")
    return rows.join(dates, rows["_load_date"] == dates["full_date"]).drop("_load_date")


def fact_wide(
    staging: DataFrame,
    dim_listing: DataFrame,
    dim_location: DataFrame,
    dim_property: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Valid staged rows joined to all four dimensions, numbered by (listing_id, loaded_at).

    Carries the fact columns and the enriched-mart columns together, so the
    fact and the listing-level mart come from one join instead of joining the
    fact back to its dimensions.  The result is written once and read back.
    """
    rows = fact_join(staging, dim_listing, dim_location, dim_property, dim_date)
    # Values that follow from others are left out of the shuffles and worked out again from the stored rows.
    rent, day = C.range_midpoint(F.col("rent_min"), F.col("rent_max")), F.to_date("loaded_at")
    derived = {
        "rent_representative": rent,
        "rent_bound_type": C.rent_bound_type(F.col("rent_min"), F.col("rent_max")),
        "rent_per_bed": C.unit_rent(rent, F.col("beds_avg")),
        "rent_per_sqft": C.unit_rent(rent, F.col("size_avg")),
        "full_date": day,
        "year": F.year(day),
        "month": F.month(day),
        "quarter": F.quarter(day),
    }
    # Ties on (listing_id, loaded_at) are broken by every other column, so a
    # rerun on the same input gives every row the same key.
    order = ["listing_id", "loaded_at"] + [
        derived["rent_representative"].asc_nulls_last(),
        "rent_min",
        "rent_max",
        "beds_avg",
        "bath_avg",
        "size_avg",
        "images_count",
        "location_key",
        "property_key",
    ]
    keyed = assign_dense_keys(rows.drop(*derived), order, "snapshot_key").withColumns(derived)
    return keyed.select(*FACT_COLUMNS, *[c for c in ENRICHED_COLUMNS if c not in FACT_COLUMNS])


def fact_from_wide(wide: DataFrame) -> DataFrame:
    return wide.select(FACT_COLUMNS)


def enriched_from_wide(wide: DataFrame) -> DataFrame:
    return wide.select(ENRICHED_COLUMNS)


def build_fact_snapshot(staging, dim_listing, dim_location, dim_property, dim_date) -> DataFrame:
    """The listing snapshot fact."""
    return fact_from_wide(fact_wide(staging, dim_listing, dim_location, dim_property, dim_date))


def listing_enriched(
    fact: DataFrame,
    dim_listing: DataFrame,
    dim_location: DataFrame,
    dim_property: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Star join of a stored fact to its four dimensions by surrogate key."""
    j = (
        fact.join(dim_listing.select("listing_key", "listing_id", "listing_name"), "listing_key")
        .join(dim_location, "location_key")
        .join(dim_property, "property_key")
        .join(dim_date.select("date_key", "full_date", "year", "month", "quarter"), "date_key")
    )
    return j.select(ENRICHED_COLUMNS)


# Reasons a staged row does not reach the fact, in the order they are tested.
FACT_REASONS = [
    "invalid_rent_range",
    "invalid_beds_range",
    "invalid_bath_range",
    "invalid_size_range",
    "no_location",
    "no_load_date",
]


def fact_quarantine(staging: DataFrame) -> DataFrame:
    """Every staged row the fact leaves out, with the first reason.

    Every staged listing id, type and load date has a dimension row, so the
    only rows lost in the dimension joins are those with no location or no
    load time; these reasons therefore cover every dropped row.
    """
    reason = F.when(~F.col("has_rent"), F.lit("no_rent"))
    for flag in FACT_REASONS[:4]:
        reason = reason.when(F.col(flag), F.lit(flag))
    reason = reason.when(C.all_null(*[F.col(c) for c in LOCATION_COLUMNS]), F.lit("no_location")).when(
        F.col("loaded_at").isNull(), F.lit("no_load_date")
    )
    return staging.select("listing_id", "loaded_at", reason.alias("reason")).where(F.col("reason").isNotNull())


class StarSchema:
    """The four dimensions and the wide fact built from one staging frame.

    Staging is written once, since every dimension and the fact read it.
    """

    def __init__(self, staging: DataFrame, materialize_staging: bool = True):
        self.staging = pin(staging, "staging") if materialize_staging else staging
        self.dim_listing = build_dim_listing(self.staging)
        self.dim_location = build_dim_location(self.staging)
        self.dim_property = build_dim_property(self.staging)
        self.dim_date = pin(build_dim_date(self.staging), "dim_date")
        self.wide = fact_wide(self.staging, self.dim_listing, self.dim_location, self.dim_property, self.dim_date)

    @property
    def fact(self) -> DataFrame:
        return fact_from_wide(self.wide)

    @property
    def enriched(self) -> DataFrame:
        return enriched_from_wide(self.wide)

    def dims(self) -> dict[str, DataFrame]:
        return {
            "dim_listing": self.dim_listing,
            "dim_location": self.dim_location,
            "dim_property": self.dim_property,
            "dim_date": self.dim_date,
        }
