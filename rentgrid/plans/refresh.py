"""Full refresh: raw listings to all nine layer tables, published together.

Every table is written once into the refresh attempt's folder and read back
from there by the next step, so staging is computed once and each step's
input is pinned on shared storage (a lost executor only repeats its own
tasks).  The key checks run on the written tables; only when they find
nothing is the attempt committed, which publishes all tables at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.operators import checks as ck
from rentgrid.operators import marts, staging as stg, warehouse as wh
from rentgrid.sources.layers import LayerStore, write_rows

RAW = ("raw", "rental_listings")
STAGING = ("staging", "stg_rental_listings")
DIMS = [
    ("warehouse", "dim_listing"),
    ("warehouse", "dim_location"),
    ("warehouse", "dim_property"),
    ("warehouse", "dim_date"),
]
FACT = ("warehouse", "fact_rental_listing_snapshot")
ENRICHED = ("mart", "rental_listing_enriched")
SUMMARY = ("mart", "rent_summary_by_property_location")
REFRESH_TABLES = [RAW, STAGING, *DIMS, FACT, ENRICHED, SUMMARY]


class CheckFailed(RuntimeError):
    """A key check found violations; nothing new was published."""


def fingerprint(df: DataFrame, label: str) -> str:
    """Identifies an input by its files' names, sizes and times, so a restart can recognise its own attempt.

    Rows that don't come straight from files can't be recognised: each call gives another value.
    """
    try:
        files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    except AnalysisException:
        return f"{label}|{uuid.uuid4().hex}"
    n, total = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(20,0)"))).first()
    return f"{label}|{n}|{total}"


def require_sound_keys(dims: dict[str, DataFrame], fact: DataFrame) -> None:
    """Stop before publishing if a key is missing, repeated or without its dimension row."""
    tables = {**dims, "fact_rental_listing_snapshot": fact}
    problems = ck.violations_found(ck.warehouse_key_check(tables), "violations") + ck.violations_found(
        ck.foreign_key_check(fact, dims), "missing_rows"
    )
    if problems:
        raise CheckFailed(f"key checks failed, nothing published: {problems}")


def _run(
    spark: SparkSession,
    store: LayerStore,
    attempt: str,
    raw: Callable[[], DataFrame],
    extra: list[tuple[tuple[str, str], Callable[[], DataFrame]]],
    on_table_written: Callable[[str, str], None] | None,
) -> DataFrame:
    def table(ref: tuple[str, str], build: Callable[[], DataFrame]) -> DataFrame:
        path = store.table_path(attempt, *ref)
        if not store.is_complete(path):
            write_rows(build(), path)
            if on_table_written:
                on_table_written(*ref)
        return spark.read.parquet(path)

    for ref, build in extra:
        table(ref, build)
    raw_t = table(RAW, raw)
    staging = table(STAGING, lambda: stg.stage_listings(raw_t))
    dim_listing = table(DIMS[0], lambda: wh.build_dim_listing(staging))
    dim_location = table(DIMS[1], lambda: wh.build_dim_location(staging))
    dim_property = table(DIMS[2], lambda: wh.build_dim_property(staging))
    dim_date = table(DIMS[3], lambda: wh.build_dim_date(staging))
    dims = {"dim_listing": dim_listing, "dim_location": dim_location, "dim_property": dim_property, "dim_date": dim_date}

    fact_path = store.table_path(attempt, *FACT)
    if store.is_complete(fact_path):
        fact = spark.read.parquet(fact_path)
        enriched = table(ENRICHED, lambda: wh.listing_enriched(fact, dim_listing, dim_location, dim_property, dim_date))
    else:
        # One join produces both the fact and the listing-level mart.
        wide = wh.fact_wide(staging, dim_listing, dim_location, dim_property, dim_date)
        fact = table(FACT, lambda: wh.fact_from_wide(wide))
        enriched = table(ENRICHED, lambda: wh.enriched_from_wide(wide))
    table(SUMMARY, lambda: marts.rent_summary(enriched))

    require_sound_keys(dims, fact)
    refs = [ref for ref, _ in extra] + REFRESH_TABLES
    store.commit(attempt, refs)
    published = store.current()
    rows = [(layer, name, int(published[(layer, name)]["row_count"])) for layer, name in refs]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def full_refresh(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    resume: bool = False,
    on_table_written: Callable[[str, str], None] | None = None,
    label: str = "raw",
) -> DataFrame:
    """Rebuild and publish the nine layer tables from raw rows.

    Returns one row per published table: layer, table_name, row_count.  With
    ``resume`` an unfinished attempt on the same input is finished instead of
    starting over.
    """
    store = LayerStore(spark, root)
    fp = fingerprint(raw, label)
    attempt = (store.unfinished_attempt(fp) if resume else None) or store.new_attempt(fp)
    return _run(spark, store, attempt, lambda: raw, [], on_table_written)


def resume_full_refresh(spark: SparkSession, raw: DataFrame, root: str, label: str = "raw") -> DataFrame:
    """Finish a full refresh that stopped part-way, or run one if none is pending."""
    return full_refresh(spark, raw, root, resume=True, label=label)


def full_refresh_from_pages(
    spark: SparkSession,
    extract: Callable[[], DataFrame],
    raw_from_extract: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    fingerprint_of: str,
    root: str,
    resume: bool = False,
    on_table_written: Callable[[str, str], None] | None = None,
) -> DataFrame:
    """The whole run from stored pages: extract, raw load, and the nine tables, published together.

    ``raw_from_extract`` gives the raw rows and a report with one row per run.  The
    reports of all attempts, rejected runs included, are kept in ``<root>/load_reports``.
    """
    store = LayerStore(spark, root)
    attempt = (store.unfinished_attempt(fingerprint_of) if resume else None) or store.new_attempt(fingerprint_of)
    ref = ("extract", "listing_extract")

    def raw_rows() -> DataFrame:
        rows, report = raw_from_extract(spark.read.parquet(store.table_path(attempt, *ref)))
        report.write.mode("overwrite").parquet(f"{store.root}/load_reports/attempt={attempt}")
        return rows

    return _run(spark, store, attempt, raw_rows, [(ref, extract)], on_table_written)
