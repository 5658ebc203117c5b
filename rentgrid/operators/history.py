"""Version history (type-2) of each listing's descriptive attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRACKED = ["listing_name", "verified", "property_type", "street", "postal_code"]


def agreeing_loads(staging: DataFrame) -> DataFrame:
    """One row per listing and load whose rows agree on every tracked attribute.

    Agreement is tested with an aggregation: a load agrees when all its rows
    carry one distinct tracked tuple (NULL equal to NULL).
    """
    tuples = staging.where(F.col("loaded_at").isNotNull()).select("listing_id", "loaded_at", *TRACKED).distinct()
    return (
        tuples.groupBy("listing_id", "loaded_at")
        .agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*TRACKED)).alias("_t"))
        .where(F.col("_n") == 1)
        .select("listing_id", "loaded_at", *[F.col(f"_t.{c}").alias(c) for c in TRACKED])
    )


def _changed(prev_cols, cur_cols):
    cond = F.lit(False)
    for p, c in zip(prev_cols, cur_cols):
        cond = cond | ~p.eqNullSafe(c)
    return cond


def version_starts(staging: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """The loads at which a version starts: a listing's first, and each that changes a tracked attribute.

    ``latest`` holds the attributes that listings had before these loads.  The
    window runs over one row per listing and load, so a listing can fill it at
    most once per load.
    """
    w = Window.partitionBy("listing_id").orderBy("loaded_at")
    changed = _changed([F.lag(c).over(w) for c in TRACKED], [F.col(c) for c in TRACKED])
    loads = agreeing_loads(staging).withColumns({"_first": F.row_number().over(w) == 1, "_changed": changed})
    starts = loads.where("_first or _changed")
    if latest is not None:
        before = latest.select("listing_id", F.lit(True).alias("_known"), *[F.col(c).alias(f"_before_{c}") for c in TRACKED])
        continued = F.col("_known") & ~_changed([F.col(f"_before_{c}") for c in TRACKED], [F.col(c) for c in TRACKED])
        starts = starts.join(before, "listing_id", "left").where(~(F.col("_first") & F.coalesce(continued, F.lit(False))))
    return starts.select("listing_id", F.col("loaded_at").alias("valid_from"), *TRACKED)


def numbered_versions(starts: DataFrame) -> DataFrame:
    """Versions numbered from 1, each valid until the next one starts."""
    w = Window.partitionBy("listing_id").orderBy("valid_from")
    return starts.select(
        "listing_id",
        F.row_number().over(w).cast("int").alias("version"),
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        *TRACKED,
    )


def latest_attributes(starts: DataFrame) -> DataFrame:
    """Each listing's tracked attributes in its last version."""
    last = starts.groupBy("listing_id").agg(F.max(F.struct("valid_from", *TRACKED)).alias("_v"))
    return last.select("listing_id", *[f"_v.{c}" for c in TRACKED])
