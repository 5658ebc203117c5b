"""Crawl-level jobs over scanned pages: audit, completeness, the flat extract, run report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.schemas import PAGE_EXTRACT_COLUMNS
from rentgrid.sources.pages import NODE_FIELDS, chosen_pages, complete_crawls, page_rows


def _used_edges(scan: DataFrame, chosen: DataFrame) -> DataFrame:
    """Edge rows of the chosen page of each (crawl, batch)."""
    used = chosen.select("page_id")
    return scan.where(F.col("edge_pos").isNotNull()).join(used, "page_id", "left_semi")


def page_audit(scan: DataFrame) -> DataFrame:
    """Per used crawl page: reported total, rows returned, paging state, new and running unique ids."""
    meta = page_rows(scan)
    chosen = chosen_pages(meta)
    used_meta = meta.join(chosen.select("page_id"), "page_id", "left_semi")
    ids = _used_edges(scan, chosen).where(F.col("listing_id").isNotNull()).select("crawl_id", "batch_num", "listing_id")
    first_seen = ids.groupBy("crawl_id", "listing_id").agg(F.min("batch_num").alias("batch_num"))
    new = first_seen.groupBy("crawl_id", "batch_num").agg(F.count(F.lit(1)).alias("new_unique"))
    w = Window.partitionBy("crawl_id").orderBy("batch_num").rowsBetween(Window.unboundedPreceding, 0)
    audit = used_meta.join(new, ["crawl_id", "batch_num"], "left").withColumn(
        "new_unique", F.coalesce("new_unique", F.lit(0)).cast("long")
    )
    return audit.select(
        "crawl_id",
        "batch_num",
        "page_id",
        "total_count",
        "rows_returned",
        "has_next_page",
        "end_cursor",
        "new_unique",
        F.sum("new_unique").over(w).cast("long").alias("running_unique"),
    )


def crawl_completeness(scan: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Per crawl: stored and unusable pages, batch gaps, repeated nodes, reported versus found."""
    meta = page_rows(scan)
    chosen = chosen_pages(meta)
    stored = meta.groupBy("crawl_id").agg(
        F.min("run_id").alias("run_id"),
        F.count(F.lit(1)).alias("pages_stored"),
        F.count_if(F.col("problem").isNotNull()).alias("unusable_pages"),
        F.max("batch_num").alias("last_batch"),
    )
    last_used = (
        meta.join(chosen.select("page_id"), "page_id", "left_semi")
        .groupBy("crawl_id")
        .agg(
            F.max_by(F.struct("total_count", "has_next_page"), "batch_num").alias("_last"),
        )
    )
    edges = (
        _used_edges(scan, chosen)
        .where(F.col("listing_id").isNotNull())
        .groupBy("crawl_id")
        .agg(F.count(F.lit(1)).alias("edges"), F.countDistinct("listing_id").alias("unique_listings"))
    )
    have = (
        chosen.join(stored.select("crawl_id", "last_batch"), "crawl_id")
        .where((F.col("batch_num") >= 1) & (F.col("batch_num") <= F.col("last_batch")))
        .groupBy("crawl_id")
        .agg(F.count(F.lit(1)).alias("_have"))
    )
    areas = crawl_runs.select("run_id", "search_area")
    out = (
        stored.join(last_used, "crawl_id", "left")
        .join(edges, "crawl_id", "left")
        .join(have, "crawl_id", "left")
        .join(areas, "run_id", "left")
    )
    edges_n = F.coalesce("edges", F.lit(0))
    unique_n = F.coalesce("unique_listings", F.lit(0))
    return out.select(
        "crawl_id",
        "run_id",
        "search_area",
        F.col("pages_stored").cast("long"),
        F.col("unusable_pages").cast("long"),
        F.col("last_batch").cast("int"),
        F.greatest(F.col("last_batch") - F.coalesce("_have", F.lit(0)), F.lit(0)).cast("long").alias("missing_batches"),
        edges_n.cast("long").alias("edges"),
        unique_n.cast("long").alias("unique_listings"),
        (edges_n - unique_n).cast("long").alias("repeated_nodes"),
        F.col("_last.total_count").alias("reported_total"),
        F.coalesce(F.col("_last.has_next_page") == F.lit(False), F.lit(False)).alias("ends_cleanly"),
    )


def extract_candidates(scan: DataFrame) -> DataFrame:
    """Extract rows of every crawl, with ``crawl_complete`` telling whether the crawl qualifies.

    The first occurrence is the least (batch_num, edge_pos), found with a
    ``min`` over a struct so repeats combine map-side.
    """
    meta = page_rows(scan)
    chosen = chosen_pages(meta)
    complete = complete_crawls(meta).withColumn("crawl_complete", F.lit(True))
    rows = _used_edges(scan, chosen).where(F.col("listing_id").isNotNull())
    carried = ["run_id"] + [c for c in NODE_FIELDS if c != "listing_id"]
    first = rows.groupBy("crawl_id", "listing_id").agg(
        F.min(F.struct("batch_num", "edge_pos", *carried)).alias("_f")
    )
    out = first.select("crawl_id", "listing_id", *[F.col(f"_f.{c}").alias(c) for c in carried])
    return out.join(complete, "crawl_id", "left").select(
        *PAGE_EXTRACT_COLUMNS, F.coalesce("crawl_complete", F.lit(False)).alias("crawl_complete")
    )


def ingest_search_pages(scan: DataFrame) -> DataFrame:
    """The flat extract: one row per crawl and listing id, from its first occurrence.

    A crawl missing a usable page for some batch is left out whole.
    """
    return extract_candidates(scan).where("crawl_complete").select(PAGE_EXTRACT_COLUMNS)


def crawl_run_report(
    crawl_runs: DataFrame, pages: DataFrame, extract: DataFrame, raw: DataFrame
) -> DataFrame:
    """Per weekly run: crawls and page rows stored, extract rows and listings, raw rows loaded."""
    page_counts = pages.groupBy("run_id").agg(
        F.countDistinct("crawl_id").alias("crawls"), F.count(F.lit(1)).alias("page_rows")
    )
    extract_counts = extract.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("extract_rows"), F.countDistinct("listing_id").alias("extract_listings")
    )
    raw_counts = raw.where(F.col("loaded_at").isNotNull()).groupBy("loaded_at").agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    runs = crawl_runs.select("run_id", "search_area", "status", "loaded_at")
    out = (
        runs.join(page_counts, "run_id", "left")
        .join(extract_counts, "run_id", "left")
        .join(raw_counts, "loaded_at", "left")
    )
    counts = ["crawls", "page_rows", "extract_rows", "extract_listings", "raw_rows"]
    return out.select(
        "run_id", "search_area", "status", "loaded_at", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]
    )
