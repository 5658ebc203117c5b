"""Taking one faulty load out of the published layers.

Rows of other loads are copied as they are, surrogate keys included.  Only what the
load touched is worked out again: the latest row of its listings, the dimension rows
that it alone called for, and the rent summary of its date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.operators import marts, warehouse as wh
from rentgrid.operators.joins import null_safe_on
from rentgrid.plans import refresh as rf
from rentgrid.schemas import DIM_LISTING_COLUMNS, ENRICHED_COLUMNS, LOCATION_COLUMNS
from rentgrid.session import pin
from rentgrid.sources.layers import LayerStore, write_rows

NATURAL_FACT_COLUMNS = [
    "listing_id",
    "listing_name",
    "loaded_at",
    *LOCATION_COLUMNS,
    "property_type",
    "property_group",
    "full_date",
    "rent_representative",
    "rent_bound_type",
    "rent_per_bed",
    "rent_per_sqft",
]


def _still_called_for(dim: DataFrame, removed: DataFrame, remaining: DataFrame) -> DataFrame:
    """The dimension without rows whose natural key only removed rows hold."""
    gone = removed.subtract(remaining)
    return dim.join(gone, null_safe_on(dim, gone, gone.columns), "left_anti")


def _load_dates(staging: DataFrame) -> DataFrame:
    return staging.select(F.to_date("loaded_at").alias("full_date")).distinct()


def retract_load(spark: SparkSession, root: str, loaded_at: _dt.datetime | None) -> DataFrame:
    """Publish all tables of a full refresh under ``root`` without one load; return the listing-level mart.

    All tables change together, after the key checks.  A load that isn't there changes nothing.
    """
    store = LayerStore(spark, root)
    published = store.current()

    def old(ref: tuple[str, str]) -> DataFrame:
        return spark.read.parquet(published[ref]["location"])

    in_load = F.col("loaded_at").eqNullSafe(F.lit(loaded_at and loaded_at.isoformat()).cast("timestamp_ntz"))
    if loaded_at is None or old(rf.RAW).where(in_load).isEmpty():
        return old(rf.ENRICHED)
    attempt = store.new_attempt(f"without {loaded_at.isoformat()}")

    def new(ref: tuple[str, str], rows: DataFrame) -> DataFrame:
        path = store.table_path(attempt, *ref)
        write_rows(rows, path)
        return spark.read.parquet(path)

    new(rf.RAW, old(rf.RAW).where(~in_load))
    removed = old(rf.STAGING).where(in_load)
    remaining = new(rf.STAGING, old(rf.STAGING).where(~in_load))

    touched = removed.select("listing_id").distinct()
    # Aggregated first: one row per listing is shuffled, not every row of the staging table.
    latest = pin(wh.latest_per_listing(remaining).drop("loaded_at").join(touched, "listing_id", "left_semi"), "latest")
    listings, locations, properties, dates = map(old, rf.DIMS)
    restored = listings.select("listing_key", "listing_id").join(latest, "listing_id").select(DIM_LISTING_COLUMNS)
    dims = {
        "dim_listing": listings.join(touched, "listing_id", "left_anti").select(DIM_LISTING_COLUMNS).union(restored),
        "dim_location": _still_called_for(locations, wh.distinct_locations(removed), wh.distinct_locations(remaining)),
        "dim_property": _still_called_for(properties, wh.distinct_properties(removed), wh.distinct_properties(remaining)),
        "dim_date": _still_called_for(dates, _load_dates(removed), _load_dates(remaining)),
    }
    dims = {ref[1]: new(ref, dims[ref[1]]) for ref in rf.DIMS}

    fact = new(rf.FACT, old(rf.FACT).where(~in_load))
    # Few listings get another name back, so the rows of the mart are seldom shuffled for them.
    before = listings.select("listing_id", F.col("listing_name").alias("_before"))
    renamed = latest.join(before, "listing_id").where(~F.col("listing_name").eqNullSafe(F.col("_before")))
    names = pin(renamed.select("listing_id", F.struct("listing_name").alias("restored")), "names")
    name = F.when(F.col("restored").isNotNull(), F.col("restored.listing_name")).otherwise(F.col("listing_name"))
    enriched = old(rf.ENRICHED).where(~in_load).join(names, "listing_id", "left").withColumn("listing_name", name)
    enriched = new(rf.ENRICHED, enriched.select(ENRICHED_COLUMNS))
    same_day = F.col("full_date") == F.lit(loaded_at.date())
    summary = old(rf.SUMMARY).where(~same_day).union(marts.summarize(enriched.where(same_day)))
    new(rf.SUMMARY, marts.order_summary(summary))

    rf.require_sound_keys(dims, fact)
    store.commit(attempt, rf.REFRESH_TABLES)
    return enriched
