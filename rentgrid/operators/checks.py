"""Key, reference and consistency checks.

Parquet tables enforce no primary, unique or foreign keys, so each constraint
is a small aggregation that counts violating rows.  The results are tiny (one
row per constraint or per load) and cheap to inspect before publishing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.functions import cleaning as C
from rentgrid.schemas import LOCATION_COLUMNS, RAW_COLUMNS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def rows_on_repeated_keys(df: DataFrame, keys: list[str], skip_null_keys: bool = True) -> DataFrame:
    """One-row frame: how many rows carry a key value that occurs more than once.

    NULL equals NULL in the grouping; with ``skip_null_keys`` rows whose key is
    entirely NULL are left to the not-NULL check.
    """
    rows = df
    if skip_null_keys:
        rows = rows.where(~C.all_null(*[F.col(k) for k in keys]))
    return (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))
    )


def raw_key_check(raw: DataFrame) -> DataFrame:
    """Per load, rows with a NULL listing_id and rows whose id repeats within the load."""
    nulls = (
        raw.groupBy("loaded_at")
        .agg(F.count_if(F.col("listing_id").isNull()).alias("violating_rows"))
        .withColumn("constraint_name", F.lit("listing_id_not_null"))
    )
    repeats = (
        raw.where(F.col("listing_id").isNotNull())
        .groupBy("loaded_at", "listing_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .groupBy("loaded_at")
        .agg(F.sum("_n").cast("long").alias("violating_rows"))
        .withColumn("constraint_name", F.lit("listing_id_unique"))
    )
    return (
        _union([nulls, repeats])
        .where(F.col("violating_rows") > 0)
        .select("loaded_at", "constraint_name", "violating_rows")
    )


# (table, surrogate key, natural key); the fact has no natural key check.
WAREHOUSE_KEYS = [
    ("dim_listing", "listing_key", ["listing_id"]),
    ("dim_location", "location_key", LOCATION_COLUMNS),
    ("dim_property", "property_key", ["property_type", "property_group"]),
    ("dim_date", "date_key", ["full_date"]),
    ("fact_rental_listing_snapshot", "snapshot_key", None),
]


def warehouse_key_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Fourteen rows: surrogate keys present and unique, natural keys unique."""
    out = []
    for name, key, natural in WAREHOUSE_KEYS:
        df = tables[name]
        out.append(
            df.agg(F.count_if(F.col(key).isNull()).cast("long").alias("violations")).select(
                F.lit(name).alias("table_name"), F.lit("key_not_null").alias("check_name"), "violations"
            )
        )
        out.append(
            rows_on_repeated_keys(df, [key]).select(
                F.lit(name).alias("table_name"), F.lit("key_unique").alias("check_name"), "violations"
            )
        )
        if natural:
            out.append(
                rows_on_repeated_keys(df, natural, skip_null_keys=False).select(
                    F.lit(name).alias("table_name"),
                    F.lit("natural_key_unique").alias("check_name"),
                    "violations",
                )
            )
    return _union(out)


FOREIGN_KEYS = [
    ("fact_listing_fk", "listing_key", "dim_listing"),
    ("fact_location_fk", "location_key", "dim_location"),
    ("fact_property_fk", "property_key", "dim_property"),
    ("fact_date_fk", "date_key", "dim_date"),
]


def foreign_key_check(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Four rows: fact rows whose key is NULL or has no dimension row."""
    out = []
    for name, key, dim in FOREIGN_KEYS:
        keys = dims[dim].select(key).distinct()
        # Counted per key first, so that a shuffle moves keys, not fact rows.
        missing = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).join(keys, key, "left_anti")
        out.append(
            missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("missing_rows")).select(
                F.lit(name).alias("constraint_name"), "missing_rows"
            )
        )
    return _union(out)


def violations_found(check: DataFrame, count_col: str) -> list:
    """The rows of a check result that report a violation (a small list)."""
    return check.where(F.col(count_col) > 0).collect()


def one_row(values: dict[str, DataFrame]) -> DataFrame:
    """Combine one-row, one-column frames into a single row, keeping the names."""
    parts = [df.select(F.lit(name).alias("_name"), F.col(df.columns[0]).cast("long").alias("_v")) for name, df in values.items()]
    return _union(parts).groupBy().agg(
        *[F.max(F.when(F.col("_name") == name, F.col("_v"))).alias(name) for name in values]
    )


def refresh_consistency_check(staging, fact, quarantine, enriched, summary) -> DataFrame:
    """Counts across layers and whether they agree."""
    count = lambda df: df.agg(F.count(F.lit(1)))
    row = one_row(
        {
            "staging_rows": count(staging),
            "fact_rows": count(fact),
            "quarantined_rows": count(quarantine),
            "enriched_rows": count(enriched),
            "summary_listings": summary.agg(F.coalesce(F.sum("listing_count"), F.lit(0))),
        }
    )
    return row.withColumn(
        "consistent",
        (F.col("fact_rows") == F.col("enriched_rows"))
        & (F.col("enriched_rows") == F.col("summary_listings"))
        & (F.col("staging_rows") == F.col("fact_rows") + F.col("quarantined_rows")),
    )


def data_quality_report(raw: DataFrame, staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Per load: rows surviving each layer and how often each kind of dirt occurs."""
    raw_counts = raw.groupBy("loaded_at").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("listing_id").isNull()).alias("null_ids"),
        F.count_if(F.col("rent_min") == 1).alias("rent_min_placeholders"),
        F.count_if(F.col("rent_max") == 1).alias("rent_max_placeholders"),
    )
    # Distinct rows with NULL equal to NULL and NaN equal to NaN (grouping semantics).
    repeats = (
        raw.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("loaded_at")
        .agg(F.sum(F.col("_n") - 1).alias("repeated_rows"))
    )
    staged = staging.groupBy("loaded_at").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if("invalid_rent_range").alias("invalid_rent"),
        F.count_if("invalid_beds_range").alias("invalid_beds"),
        F.count_if("invalid_bath_range").alias("invalid_bath"),
        F.count_if("invalid_size_range").alias("invalid_size"),
        F.count_if(C.all_null(*[F.col(c) for c in LOCATION_COLUMNS])).alias("no_location"),
    )
    facts = fact.groupBy("loaded_at").agg(F.count(F.lit(1)).alias("fact_rows"))

    def attach(left: DataFrame, right: DataFrame) -> DataFrame:
        r = right.withColumnRenamed("loaded_at", "_t")
        return left.join(r, left["loaded_at"].eqNullSafe(r["_t"]), "left").drop("_t")

    out = attach(attach(attach(raw_counts, repeats), staged), facts)
    counts = [
        "raw_rows",
        "null_ids",
        "repeated_rows",
        "rent_min_placeholders",
        "rent_max_placeholders",
        "staged_rows",
        "invalid_rent",
        "invalid_beds",
        "invalid_bath",
        "invalid_size",
        "no_location",
        "fact_rows",
    ]
    return out.select("loaded_at", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
