"""Listing analytics over the staging table and the listing-level mart.

Per-listing questions are answered with aggregations (map-side combined) or
with windows over one row per listing and load, which a single listing can
fill only once per load; no window ever holds all raw rows of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.functions import cleaning as C
from rentgrid.schemas import LOCATION_COLUMNS

LATEST_ATTRS = [
    "listing_name",
    "postal_fsa",
    "property_group",
    "rent_representative",
    "rent_bound_type",
    "beds_avg",
    "bath_avg",
    "size_avg",
    "rent_per_sqft",
]


def latest_listings(enriched: DataFrame) -> DataFrame:
    """Each listing's fact row with the greatest loaded_at (ties: greatest remaining values).

    ``listing_name`` is part of it if the rows carry it.
    """
    attrs = [a for a in LATEST_ATTRS if a in enriched.columns]
    best = F.max(F.struct("loaded_at", *attrs)).alias("_b")
    return enriched.groupBy("listing_id").agg(best).select("listing_id", "_b.loaded_at", *[f"_b.{a}" for a in attrs])


def listing_load_rents(enriched: DataFrame) -> DataFrame:
    """One row per listing and load whose rows agree on the representative rent."""
    return (
        enriched.groupBy("listing_id", "loaded_at")
        .agg(
            F.min("rent_representative").alias("_lo"),
            F.max("rent_representative").alias("_hi"),
            F.count(F.lit(1)).alias("_n"),
            F.count("rent_representative").alias("_nn"),
        )
        .where((F.col("_lo") == F.col("_hi")) & (F.col("_n") == F.col("_nn")))
        .select("listing_id", "loaded_at", F.col("_lo").alias("rent"))
    )


def listing_rent_changes(enriched: DataFrame) -> DataFrame:
    """Every change of a listing's rent between consecutive agreeing loads."""
    w = Window.partitionBy("listing_id").orderBy("loaded_at")
    per_load = listing_load_rents(enriched).where(F.col("loaded_at").isNotNull())
    paired = per_load.select(
        "listing_id",
        F.lag("loaded_at").over(w).alias("prev_loaded_at"),
        "loaded_at",
        F.lag("rent").over(w).alias("prev_rent"),
        "rent",
    )
    change = F.col("rent") - F.col("prev_rent")
    return paired.where(F.col("prev_loaded_at").isNotNull() & (F.col("rent") != F.col("prev_rent"))).select(
        "listing_id",
        "prev_loaded_at",
        "loaded_at",
        "prev_rent",
        "rent",
        change.alias("change"),
        F.when(F.col("prev_rent") != 0, change / F.col("prev_rent")).alias("pct_change"),
    )


def price_drop_alerts(changes: DataFrame, latest: DataFrame, threshold: float = -0.05) -> DataFrame:
    """Listings whose rent fell by at least 5% at their most recent load."""
    l = latest.select("listing_id", F.col("loaded_at").alias("_latest"), "postal_fsa", "property_group")
    return (
        changes.where(F.col("pct_change") <= threshold)
        .join(l, "listing_id")
        .where(F.col("loaded_at") == F.col("_latest"))
        .select("listing_id", "prev_loaded_at", "loaded_at", "prev_rent", "rent", "pct_change", "postal_fsa", "property_group")
    )


def listing_turnover(staging: DataFrame) -> DataFrame:
    """Per load date: active, newly appearing and disappeared listings."""
    seen = (
        staging.where(F.col("loaded_at").isNotNull())
        .select("listing_id", F.to_date("loaded_at").alias("load_date"))
        .distinct()
    )
    life = seen.groupBy("listing_id").agg(F.min("load_date").alias("_first"), F.max("load_date").alias("_last"))
    active = seen.groupBy("load_date").agg(F.count(F.lit(1)).alias("active_listings"))
    new = life.groupBy(F.col("_first").alias("load_date")).agg(F.count(F.lit(1)).alias("new_listings"))
    last = life.groupBy(F.col("_last").alias("_prev")).agg(F.count(F.lit(1)).alias("gone_listings"))
    # One row per load date: a small table, ordered in one task for the previous date.
    dates = active.select(
        "load_date", "active_listings", F.lag("load_date").over(Window.orderBy("load_date")).alias("_prev")
    )
    return (
        dates.join(new, "load_date", "left")
        .join(last, "_prev", "left")
        .select(
            "load_date",
            F.col("active_listings").cast("long").alias("active_listings"),
            F.coalesce("new_listings", F.lit(0)).cast("long").alias("new_listings"),
            F.coalesce("gone_listings", F.lit(0)).cast("long").alias("gone_listings"),
        )
        .orderBy("load_date")
    )


def listing_lifetime(staging: DataFrame) -> DataFrame:
    """Per listing: first and last load, loads seen, rent range and name variants."""
    return staging.groupBy("listing_id").agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.countDistinct("loaded_at").alias("loads_seen"),
        F.min("rent_avg").alias("min_rent"),
        F.max("rent_avg").alias("max_rent"),
        F.countDistinct("listing_name").alias("name_count"),
    )


def location_listing_counts(enriched: DataFrame) -> DataFrame:
    """Facts, distinct listings and mean rent per location (NULL equals NULL)."""
    return enriched.groupBy(*LOCATION_COLUMNS).agg(
        F.first("postal_fsa").alias("postal_fsa"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.countDistinct("listing_id").alias("distinct_listings"),
        F.avg("rent_representative").alias("avg_rent"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def property_mix_by_fsa(summary: DataFrame) -> DataFrame:
    """Each property group's share of listings in its FSA on each load date."""
    w = Window.partitionBy("full_date", "postal_fsa")
    total = F.sum("listing_count").over(w)
    return summary.select(
        "full_date",
        "postal_fsa",
        "property_group",
        "listing_count",
        total.cast("long").alias("fsa_total"),
        (F.col("listing_count") / total).alias("share"),
    )


LUXURY_RENT = 20000.0


def luxury_rent_listings(enriched: DataFrame, above: float = LUXURY_RENT) -> DataFrame:
    """Facts whose representative rent is above 20,000; such rents are never capped."""
    return enriched.where(F.col("rent_representative") > above).select(
        "snapshot_key",
        "listing_id",
        "loaded_at",
        "rent_min",
        "rent_max",
        "rent_representative",
        "postal_fsa",
        "property_group",
    )


def monthly_rent_by_fsa(enriched: DataFrame) -> DataFrame:
    """Rent trend per calendar month and FSA."""
    return enriched.groupBy("year", "month", "postal_fsa").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.countDistinct("listing_id").alias("distinct_listings"),
        F.avg("rent_representative").alias("avg_rent"),
        F.avg("rent_per_sqft").alias("avg_rent_per_sqft"),
    )


def location_conflicts(dim_location: DataFrame, staging: DataFrame) -> DataFrame:
    """Addresses (street and postal code) with more than one coordinate pair."""
    pairs = (
        dim_location.where(F.col("street").isNotNull() & F.col("postal_code").isNotNull())
        .select(*LOCATION_COLUMNS)
        .distinct()
        .groupBy("street", "postal_code")
        .agg(F.count(F.lit(1)).alias("coordinate_pairs"))
        .where(F.col("coordinate_pairs") > 1)
    )
    listings = (
        staging.where(F.col("street").isNotNull() & F.col("postal_code").isNotNull())
        .groupBy("street", "postal_code")
        .agg(F.countDistinct("listing_id").alias("listings"))
    )
    return pairs.join(listings, ["street", "postal_code"], "left").select(
        "street", "postal_code", "coordinate_pairs", F.coalesce("listings", F.lit(0)).alias("listings")
    )


def with_search_area(enriched: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Add the search area of the run with a row's load time (the smallest run_id's), or 'unknown'."""
    areas = (
        crawl_runs.where(F.col("loaded_at").isNotNull())
        .groupBy(F.col("loaded_at").alias("_t"))
        .agg(F.min_by("search_area", "run_id").alias("_area"))
    )
    rows = enriched.join(areas, enriched["loaded_at"] == areas["_t"], "left")
    return rows.withColumn("search_area", F.coalesce("_area", F.lit("unknown"))).drop("_t", "_area")


def matched_rent_index(enriched: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Monthly rent index per search area over the listings that the area's month before also had.

    A listing's latest earlier month is compared with the area's: both come from
    windows over one row per listing and month, or per area and month.
    """
    rows = with_search_area(enriched.where("rent_representative > 0"), crawl_runs).withColumn("_n", F.col("year") * 12 + F.col("month"))
    rents = rows.groupBy("search_area", "listing_id", "year", "month", "_n").agg(F.avg("rent_representative").alias("_rent"))
    own = Window.partitionBy("search_area", "listing_id").orderBy("_n")
    rents = rents.withColumns({"_own_before": F.lag("_n").over(own), "_rent_before": F.lag("_rent").over(own)})
    # Listings are summed up by the month they had before; only the area's own month before counts.
    change = F.log(F.col("_rent") / F.col("_rent_before"))
    sums = rents.groupBy("search_area", "year", "month", "_n", "_own_before").agg(F.count("*").alias("_listings"), F.sum(change).alias("_change"))
    months = sums.select("search_area", "_n").distinct()
    months = months.withColumn("_before", F.lag("_n").over(Window.partitionBy("search_area").orderBy("_n")))
    matched = F.col("_own_before") == F.col("_before")
    ratios = sums.join(months, ["search_area", "_n"]).groupBy("search_area", "year", "month").agg(
        F.sum("_listings").alias("listings"),
        F.coalesce(F.sum(F.when(matched, F.col("_listings"))), F.lit(0)).alias("matched_listings"),
        F.sum(F.when(matched, F.col("_change"))).alias("_change"),
    )
    mean = F.when(F.col("matched_listings") > 0, F.col("_change") / F.col("matched_listings"))
    so_far = Window.partitionBy("search_area").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return ratios.select(
        "search_area", "year", "month", "listings", "matched_listings",
        F.exp(mean).alias("rent_ratio"),
        (100 * F.exp(F.sum(F.coalesce(mean, F.lit(0.0))).over(so_far))).alias("rent_index"),
    )


def time_on_market(enriched: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Share of listings still on offer after so many days, per search area and property group.

    Listings that are still on offer count as long as they were watched (the
    product-limit estimate), so they don't make stays look shorter than they are.
    """
    group = ["search_area", "property_group"]
    rows = with_search_area(enriched, crawl_runs).select(*group, "listing_id", "full_date")
    lives = rows.groupBy(*group, "listing_id").agg(F.min("full_date").alias("_first"), F.max("full_date").alias("_last"))
    # Load dates are few: one row per area and date.
    dates = Window.partitionBy("search_area").orderBy("full_date")
    loads = rows.select("search_area", "full_date").distinct().select(
        "search_area", F.col("full_date").alias("_last"), F.lead("full_date").over(dates).alias("_next"), F.min("full_date").over(dates).alias("_start")
    )
    watched = lives.join(loads, ["search_area", "_last"]).where(F.col("_first") > F.col("_start"))
    days = F.datediff(F.coalesce("_next", "_last"), "_first")
    lasting = watched.groupBy(*group, days.alias("days")).agg(F.count("*").alias("_n"), F.count("_next").alias("gone"))
    longer = Window.partitionBy(*group).orderBy(F.desc("days"))
    at_risk = lasting.withColumn("at_risk", F.sum("_n").over(longer)).where("gone > 0")
    so_far = Window.partitionBy(*group).orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return at_risk.select(*group, "days", "at_risk", "gone", F.product(1 - F.col("gone") / F.col("at_risk")).over(so_far).alias("share_remaining"))


def rent_summary_by_area(enriched: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Rents per search area and load date."""
    return with_search_area(enriched, crawl_runs).groupBy("search_area", "full_date").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.countDistinct("listing_id").alias("distinct_listings"),
        F.avg("rent_representative").alias("avg_rent"),
        F.min("rent_representative").alias("min_rent"),
        F.max("rent_representative").alias("max_rent"),
        F.avg("rent_per_sqft").alias("avg_rent_per_sqft"),
    )


STALE_DAYS = 60


def stale_listings(dim_listing: DataFrame, enriched: DataFrame, days: int = STALE_DAYS) -> DataFrame:
    """Listings still shown more than 60 days after their last modification."""
    last = enriched.groupBy("listing_id").agg(F.max("loaded_at").alias("last_loaded_at"))
    rows = dim_listing.select("listing_id", "listing_name", "modified_date").join(last, "listing_id")
    stale = F.datediff(F.to_date("last_loaded_at"), F.to_date("modified_date"))
    return rows.select(
        "listing_id", "listing_name", "modified_date", "last_loaded_at", stale.alias("days_stale")
    ).where(F.col("days_stale") > days)


TOP_CHEAPEST = 10


def cheapest_listings_by_fsa(latest: DataFrame, k: int = TOP_CHEAPEST) -> DataFrame:
    """The k cheapest current listings per FSA and whole bedroom count.

    The rank filter lets Spark cut each group to k rows before the shuffle,
    so a crowded FSA does not move all its rows into one task.
    """
    rows = latest.where(F.col("rent_representative") > 0).withColumn(
        "beds", F.floor("beds_avg").cast("long")
    )
    w = Window.partitionBy("postal_fsa", "beds").orderBy("rent_representative", "listing_id")
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("postal_fsa", "beds", "rank", "listing_id", "rent_representative", "property_group")
    )


CROSS_POST_KEY = LOCATION_COLUMNS + ["property_type", "beds_avg", "bath_avg", "size_avg", "rent_avg"]


def cross_posted_listings(staging: DataFrame) -> DataFrame:
    """Groups of two or more listing ids in one load describing the same unit."""
    keyed = staging.where(
        F.col("street").isNotNull()
        & F.col("postal_code").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("rent_avg").isNotNull()
    )
    ids = keyed.select("loaded_at", *CROSS_POST_KEY, "listing_id").distinct()
    groups = ids.groupBy("loaded_at", *CROSS_POST_KEY).agg(
        F.array_sort(F.collect_list("listing_id")).alias("listing_ids"), F.count(F.lit(1)).alias("n")
    )
    return groups.where(F.col("n") >= 2).select("loaded_at", "street", "postal_code", "rent_avg", "listing_ids", "n")


QUANTILE_ACCURACY = 10000


def rent_quantiles_by_fsa(latest: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 25th, 50th and 90th percentile of current rents per FSA and group.

    The percentile sketch merges map-side; its rank error is at most n / accuracy.
    """
    rents = latest.where(F.col("rent_representative").isNotNull())
    q = F.percentile_approx("rent_representative", [0.25, 0.5, 0.9], accuracy)
    return (
        rents.groupBy("postal_fsa", "property_group")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "postal_fsa",
            "property_group",
            "n",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p90"),
        )
    )


def approx_distinct_listings_by_fsa(enriched: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Fact rows and distinct listings per FSA, estimated by a theta sketch.

    The sketch merges map-side and keeps up to ``2**lg_entries`` hashes per group:
    smaller groups are exact, the standard error of larger ones is below 1%.
    """
    sketch = F.theta_sketch_agg("listing_id", lg_entries)
    return enriched.groupBy("postal_fsa").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.theta_sketch_estimate(sketch).alias("approx_listings")
    )
