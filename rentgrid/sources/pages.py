"""Stored search-response pages: parsing, validation and unnesting.

Each page row holds one GraphQL response as JSON text.  Whether a page is usable
depends on its syntax and its ``edges`` array alone.  Everything below is held as
variants and read field by field with a type test, so a field of an odd type
becomes NULL instead of spoiling the page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.functions.json_values import json_boolean, json_number, json_text

END_MARK = "end of page"
PAGE_COLUMNS = ["page_id", "crawl_id", "run_id", "batch_num", "http_status"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Page columns plus the problem (NULL when usable), paging metadata and the edges array."""
    # The parser stops where a value ends.  Only if nothing but the document stands before the end mark is the mark read.
    marked = F.concat(F.lit("["), F.col("body"), F.lit(f',"{END_MARK}"]'))
    documents = F.from_json(marked, "array<variant>", {"allowSingleQuotes": "false"})
    parsed = pages.select(*PAGE_COLUMNS, documents.alias("_docs"))
    whole = (F.size("_docs") == 2) & (F.try_variant_get(F.get("_docs", F.lit(1)), "$", "string") == END_MARK)
    parsed = parsed.select(*PAGE_COLUMNS, F.when(whole, F.get("_docs", F.lit(0))).alias("_doc"))
    listings = "$.data.rentalListings"
    edges = F.try_variant_get("_doc", f"{listings}.edges", "array<variant>")
    parsed = parsed.select("*", edges.alias("_edges"))
    problem = F.when(F.col("_doc").isNull(), F.lit("invalid_json")).when(F.col("_edges").isNull(), F.lit("no_listings"))
    part = lambda path: F.try_variant_get("_doc", f"{listings}.{path}", "variant")
    return parsed.select(
        *PAGE_COLUMNS,
        problem.alias("problem"),
        json_number(part("meta.totalCount"), "bigint").alias("total_count"),
        json_boolean(part("pageInfo.hasNextPage")).alias("has_next_page"),
        json_text(part("pageInfo.endCursor")).alias("end_cursor"),
        F.when(problem.isNull(), F.size("_edges")).cast("int").alias("rows_returned"),
        F.when(problem.isNull(), F.col("_edges")).alias("_edges"),
    )


def validate_search_pages(pages: DataFrame) -> DataFrame:
    """Page rows that cannot be used, with the problem: invalid_json or no_listings."""
    return (
        parse_pages(pages)
        .where(F.col("problem").isNotNull())
        .select("page_id", "crawl_id", "batch_num", "http_status", "problem")
    )


def node_columns(edge: Column) -> list[Column]:
    """The flat extract columns of one listing edge."""

    def part(path: str) -> Column:
        return F.try_variant_get(edge, f"$.node.{path}", "variant")

    ranges = {
        "longitude": "location[0]", "latitude": "location[1]",
        "rent_min": "rentRange[0]", "rent_max": "rentRange[1]",
        "beds_min": "bedsRange[0]", "beds_max": "bedsRange[1]",
        "bath_min": "bathsRange[0]", "bath_max": "bathsRange[1]",
        "size_min": "sizeRange[0]", "size_max": "sizeRange[1]",
    }
    return [
        json_text(part("id")).alias("listing_id"),
        json_text(part("name")).alias("name"),
        json_text(part("address.street")).alias("street"),
        json_text(part("address.postalCode")).alias("postal_code"),
        *[json_number(part(path)).alias(name) for name, path in ranges.items()],
        json_text(part("created")).alias("created_date"),
        json_text(part("modified")).alias("modified_date"),
        json_text(part("highlightStatus")).alias("highlight_status"),
        json_number(part("imagesCount"), "int").alias("images_count"),
        json_text(part("type")).alias("property_type"),
        json_boolean(part("verified")).alias("verified"),
    ]


NODE_FIELDS = [
    "listing_id",
    "name",
    "street",
    "postal_code",
    "longitude",
    "latitude",
    "rent_min",
    "rent_max",
    "beds_min",
    "beds_max",
    "bath_min",
    "bath_max",
    "size_min",
    "size_max",
    "created_date",
    "modified_date",
    "highlight_status",
    "images_count",
    "property_type",
    "verified",
]

PAGE_META = PAGE_COLUMNS + ["problem", "total_count", "has_next_page", "end_cursor", "rows_returned"]


def scan_pages(pages: DataFrame) -> DataFrame:
    """One row per edge of every usable page, plus one row for each page with no edges.

    Rows carry the page columns and metadata; a page's own row is the one with
    ``edge_pos`` 0 or NULL.  Usable-page edge rows have ``edge_pos`` >= 0.
    """
    parsed = parse_pages(pages)
    exploded = parsed.select(*PAGE_META, F.posexplode_outer("_edges").alias("edge_pos", "_edge"))
    return exploded.select(*PAGE_META, "edge_pos", *node_columns(F.col("_edge")))


def page_rows(scan: DataFrame) -> DataFrame:
    """One row per stored page row, with its metadata."""
    return scan.where(F.col("edge_pos").isNull() | (F.col("edge_pos") == 0)).select(*PAGE_META)


def page_scan(scan: DataFrame) -> DataFrame:
    """Every edge of every usable page row, stored copies and retries included."""
    return scan.where(F.col("problem").isNull() & F.col("edge_pos").isNotNull()).select(
        "page_id", "crawl_id", "run_id", "batch_num", F.col("edge_pos").cast("int").alias("edge_pos"), "listing_id", "name"
    )


def chosen_pages(pages_meta: DataFrame) -> DataFrame:
    """For each (crawl, batch) the usable page row with the smallest page_id."""
    return (
        pages_meta.where(F.col("problem").isNull())
        .groupBy("crawl_id", "batch_num")
        .agg(F.min("page_id").alias("page_id"))
    )


def complete_crawls(pages_meta: DataFrame) -> DataFrame:
    """Crawls with a usable page for every batch number from 1 to the largest of any stored page."""
    usable = F.when(F.col("problem").isNull() & (F.col("batch_num") >= 1), F.col("batch_num"))
    return (
        pages_meta.groupBy("crawl_id")
        .agg(F.max("batch_num").alias("_last"), F.countDistinct(usable).alias("_have"))
        .where((F.col("_last") >= 1) & (F.col("_have") == F.col("_last")))
        .select("crawl_id")
    )
