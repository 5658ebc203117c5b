"""Named jobs: each takes a session and the folder holding the stored tables.

Every job reads the stored tables it needs from ``source_dir`` and returns a
DataFrame; jobs that write put their output under the session's checkpoint
folder (``spark.checkpoint.dir``), in a new folder per run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.operators import analytics as an
from rentgrid.operators import checks as ck
from rentgrid.operators import crawl as cr
from rentgrid.operators import fair_rent as fr
from rentgrid.operators import rent_effect as re
from rentgrid.operators import comparables, dashboard, marts, relisting, short_term as st, staging as stg, warehouse as wh
from rentgrid.plans import incremental as inc
from rentgrid.plans import market_study as ms
from rentgrid.plans import refresh as rf
from rentgrid.plans import retract as rt
from rentgrid.session import apply_runtime_conf, is_local, pin, work_folder
from rentgrid.sources import extract as ex
from rentgrid.sources import jdbc as jd
from rentgrid.sources import pages as pg
from rentgrid.sources import raw_load as rl
from rentgrid.sources.layers import publish_table
from rentgrid.sources.tables import read_raw_listings, read_table
from rentgrid.streaming import jobs as sj


def _staged(spark: SparkSession, source_dir: str) -> DataFrame:
    apply_runtime_conf(spark)
    return stg.stage_listings(read_raw_listings(spark, source_dir))


def _star(spark: SparkSession, source_dir: str) -> wh.StarSchema:
    return wh.StarSchema(_staged(spark, source_dir))


def _enriched(spark: SparkSession, source_dir: str, names: bool = False) -> DataFrame:
    """Listing-level rows straight from staging, for questions that need no surrogate keys."""
    return wh.enriched_rows(_staged(spark, source_dir), names)


def stage_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path``; return it read back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def staging_quarantine(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Raw rows that staging turns away, kept in a table of their own at ``path``."""
    apply_runtime_conf(spark)
    rows = stg.staging_quarantine(read_raw_listings(spark, source_dir))
    return _stored(rows, path or work_folder(spark, "staging_quarantine"))


def build_dim_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.build_dim_listing(_staged(spark, source_dir))


def build_dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.build_dim_location(_staged(spark, source_dir))


def build_dim_property(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.build_dim_property(_staged(spark, source_dir))


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.build_dim_date(_staged(spark, source_dir))


def fact_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).fact


def fact_quarantine(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Staged rows that the fact turns away, kept in a table of their own at ``path``."""
    return _stored(wh.fact_quarantine(_staged(spark, source_dir)), path or work_folder(spark, "fact_quarantine"))


def listing_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).enriched


def rent_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.rent_summary(_enriched(spark, source_dir))


def rent_summary_from_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.rent_summary_from_staging(_staged(spark, source_dir))


# Checks -------------------------------------------------------------------


def raw_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return ck.raw_key_check(read_raw_listings(spark, source_dir))


def _warehouse_tables(star: wh.StarSchema) -> dict[str, DataFrame]:
    return {**star.dims(), "fact_rental_listing_snapshot": star.fact}


def warehouse_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return ck.warehouse_key_check(_warehouse_tables(_star(spark, source_dir)))


def foreign_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return ck.foreign_key_check(star.fact, star.dims())


def refresh_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return ck.refresh_consistency_check(
        star.staging,
        star.fact,
        wh.fact_quarantine(star.staging),
        star.enriched,
        marts.summarize(star.enriched),
    )


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    apply_runtime_conf(spark)
    raw = read_raw_listings(spark, source_dir)
    staged = pin(stg.stage_listings(raw), "staging")
    return ck.data_quality_report(raw, staged, wh.enriched_rows(staged))


# Analytics ----------------------------------------------------------------


def latest_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.latest_listings(_enriched(spark, source_dir, names=True))


def listing_rent_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.listing_rent_changes(_enriched(spark, source_dir))


def price_drop_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    enriched = _enriched(spark, source_dir)
    return an.price_drop_alerts(an.listing_rent_changes(enriched), an.latest_listings(enriched))


def listing_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.listing_turnover(_staged(spark, source_dir))


def listing_lifetime(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.listing_lifetime(_staged(spark, source_dir))


def location_listing_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.location_listing_counts(_enriched(spark, source_dir))


def property_mix_by_fsa(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.property_mix_by_fsa(marts.summarize(_enriched(spark, source_dir)))


def luxury_rent_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.luxury_rent_listings(_star(spark, source_dir).enriched)


def monthly_rent_by_fsa(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.monthly_rent_by_fsa(_enriched(spark, source_dir))


def location_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = pin(_staged(spark, source_dir), "staging")
    return an.location_conflicts(wh.distinct_locations(staged), staged)


def rent_summary_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.rent_summary_by_area(_enriched(spark, source_dir), read_table(spark, source_dir, "crawl_runs"))


def matched_rent_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.matched_rent_index(_enriched(spark, source_dir), read_table(spark, source_dir, "crawl_runs"))


def stale_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = pin(_staged(spark, source_dir), "staging")
    return an.stale_listings(wh.latest_per_listing(staged), wh.enriched_rows(staged))


def cheapest_listings_by_fsa(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.cheapest_listings_by_fsa(an.latest_listings(_enriched(spark, source_dir)))


def cross_posted_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.cross_posted_listings(_staged(spark, source_dir))


def rent_quantiles_by_fsa(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.rent_quantiles_by_fsa(an.latest_listings(_enriched(spark, source_dir)))


def approx_distinct_listings_by_fsa(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.approx_distinct_listings_by_fsa(_enriched(spark, source_dir))


def comparable_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return comparables.comparable_listings(_enriched(spark, source_dir))


def relisted_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return relisting.relisted_units(_staged(spark, source_dir))


def time_on_market(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.time_on_market(_enriched(spark, source_dir), read_table(spark, source_dir, "crawl_runs"))


def market_dashboard(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish the dashboard's table in layer ``mart`` under ``root``, replacing it in full."""
    table = dashboard.market_dashboard(_enriched(spark, source_dir), read_table(spark, source_dir, "crawl_runs"))
    return publish_table(spark, table, "mart", "market_dashboard", root or work_folder(spark, "layers"))


# Short-term lets --------------------------------------------------------------


def stage_short_term_stays(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store usable stays and, in a table of their own, those set aside; return the usable ones."""
    apply_runtime_conf(spark)
    root = root or work_folder(spark, "short_term_stays")
    units = read_table(spark, source_dir, "short_term_listings")
    judged = pin(st.judged_stays(read_table(spark, source_dir, "short_term_stays"), units), "judged_stays")
    _stored(judged.where("reason is not null").select("stay_id", "reason"), f"{root}/stays_set_aside")
    return _stored(judged.where("reason is null").drop("reason"), f"{root}/stays")


def short_term_income_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.short_term_income_gap(stage_short_term_stays(spark, source_dir), _enriched(spark, source_dir))


def short_term_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.short_term_occupancy(stage_short_term_stays(spark, source_dir), read_table(spark, source_dir, "short_term_listings"))


def short_term_break_even(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.short_term_break_even(stage_short_term_stays(spark, source_dir), _enriched(spark, source_dir))


def airbnb_density_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return re.density_impact(stage_short_term_stays(spark, source_dir), _enriched(spark, source_dir))


def short_term_rent_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return re.rent_effect(airbnb_density_impact(spark, source_dir), _enriched(spark, source_dir))


def short_term_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.short_term_conversions(read_table(spark, source_dir, "short_term_listings"), _staged(spark, source_dir))


def short_term_panel_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return re.panel_effect(read_table(spark, source_dir, "short_term_listings"), _enriched(spark, source_dir))


def publish_market_study(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Run the whole market study on the tables of ``source_dir`` and publish it under ``root``."""
    names = ("crawl_runs", "short_term_listings", "short_term_stays")
    tables = [read_table(spark, source_dir, name) for name in names]
    return ms.publish_market_study(spark, _staged(spark, source_dir), *tables, root or work_folder(spark, "layers"))


# Pages and crawls -----------------------------------------------------------


def _scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages parsed once and pinned, since every crawl job reads them twice."""
    apply_runtime_conf(spark)
    return pin(pg.scan_pages(read_table(spark, source_dir, "listing_pages")), "pages")


def validate_search_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    apply_runtime_conf(spark)
    return pg.validate_search_pages(read_table(spark, source_dir, "listing_pages"))


def page_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    apply_runtime_conf(spark)
    return pg.page_scan(pg.scan_pages(read_table(spark, source_dir, "listing_pages")))


def page_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return cr.page_audit(_scan(spark, source_dir))


def crawl_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return cr.crawl_completeness(_scan(spark, source_dir), read_table(spark, source_dir, "crawl_runs"))


def crawl_run_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return cr.crawl_run_report(
        read_table(spark, source_dir, "crawl_runs"),
        read_table(spark, source_dir, "listing_pages").select("run_id", "crawl_id"),
        read_table(spark, source_dir, "listing_extract").select("run_id", "listing_id"),
        read_raw_listings(spark, source_dir).select("loaded_at"),
    )


# Extract and raw load ---------------------------------------------------------


def ingest_pages_to(spark: SparkSession, pages: DataFrame, out_dir: str) -> DataFrame:
    """Write the extract (and the unusable page rows beside it); return the extract read back."""
    scan = pin(pg.scan_pages(pages), "pages")
    ex.write_extract(cr.ingest_search_pages(scan), f"{out_dir}/listing_extract")
    (
        scan.where(F.col("problem").isNotNull() & (F.col("edge_pos").isNull()))
        .select("page_id", "crawl_id", "batch_num", "http_status", "problem")
        .write.mode("overwrite")
        .parquet(f"{out_dir}/rejected_pages")
    )
    return ex.read_extract(spark, f"{out_dir}/listing_extract")


def ingest_search_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    apply_runtime_conf(spark)
    pages = read_table(spark, source_dir, "listing_pages")
    return ingest_pages_to(spark, pages, work_folder(spark, "ingest_search_pages"))


def load_extract_to(spark: SparkSession, extract: DataFrame, crawl_runs: DataFrame, raw_dir: str) -> DataFrame:
    """Load extract rows into the raw layer at ``raw_dir``; return the account of all runs."""
    rows, account = rl.load_extract(extract, crawl_runs)
    rl.write_raw_layer(rows, raw_dir)
    return account


def load_raw_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    apply_runtime_conf(spark)
    out = work_folder(spark, "load_raw_listings")
    report = load_extract_to(
        spark,
        read_table(spark, source_dir, "listing_extract"),
        read_table(spark, source_dir, "crawl_runs"),
        f"{out}/raw/rental_listings",
    )
    report.write.mode("overwrite").parquet(f"{out}/load_report")
    return rl.read_raw_layer(spark, f"{out}/raw/rental_listings")


def first_crawl_per_run(extract: DataFrame) -> DataFrame:
    """When several crawls of one run carry a listing, keep the row of the smallest crawl_id."""
    carried = [c for c in extract.columns if c not in ("run_id", "listing_id", "crawl_id")]
    return (
        extract.groupBy("run_id", "listing_id")
        .agg(F.min(F.struct("crawl_id", *carried)).alias("_r"))
        .select("run_id", "listing_id", *[F.col(f"_r.{c}").alias(c) for c in carried])
    )


def ingest_and_load_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    apply_runtime_conf(spark)
    out = work_folder(spark, "ingest_and_load_pages")
    extract = ingest_pages_to(spark, read_table(spark, source_dir, "listing_pages"), f"{out}/extract")
    report = load_extract_to(
        spark, first_crawl_per_run(extract), read_table(spark, source_dir, "crawl_runs"), f"{out}/raw/rental_listings"
    )
    report.write.mode("overwrite").parquet(f"{out}/load_report")
    return rl.read_raw_layer(spark, f"{out}/raw/rental_listings")


def load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the raw load does with every run, from the flat extracts and from stored pages."""
    apply_runtime_conf(spark)
    runs = read_table(spark, source_dir, "crawl_runs")
    pages = pin(pg.scan_pages(read_table(spark, source_dir, "listing_pages")), "pages")
    sources = {
        "extract": read_table(spark, source_dir, "listing_extract"),
        "pages": first_crawl_per_run(pin(cr.ingest_search_pages(pages), "extract")),
    }
    accounts = [rl.load_extract(rows, runs)[1].select(F.lit(source).alias("source"), "*") for source, rows in sources.items()]
    return accounts[0].unionByName(accounts[1])


def extract_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.extract_schema_check(read_table(spark, source_dir, "listing_extract"))


def extract_parquet_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    path = f"{work_folder(spark, 'extract_parquet_roundtrip')}/listing_extract"
    extract = read_table(spark, source_dir, "listing_extract")
    ex.write_extract(extract, path)
    return ex.read_extract(spark, path)


# Publishing -----------------------------------------------------------------


def publish_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_table(spark, read_raw_listings(spark, source_dir), "raw", "rental_listings", work_folder(spark, "layers"))


def full_refresh(spark: SparkSession, source_dir: str, root: str | None = None, resume: bool = False) -> DataFrame:
    """Rebuild all layers under ``root`` from the raw listings of ``source_dir``."""
    apply_runtime_conf(spark)
    return rf.full_refresh(spark, read_raw_listings(spark, source_dir), root or work_folder(spark, "layers"), resume)


def retract_load(
    spark: SparkSession, source_dir: str, root: str | None = None, loaded_at: _dt.datetime | None = None
) -> DataFrame:
    """Publish all loads under ``root``, take one out again, and return the remaining facts.

    Without ``loaded_at`` it is the load with the most raw rows, the earliest if several.
    """
    root = root or work_folder(spark, "layers")
    full_refresh(spark, source_dir, root)
    if loaded_at is None:
        loads = read_raw_listings(spark, source_dir).where("loaded_at is not null").groupBy("loaded_at").count()
        largest = loads.orderBy(F.desc("count"), "loaded_at").first()
        loaded_at = largest and largest.loaded_at
    return rt.retract_load(spark, root, loaded_at).select(rt.NATURAL_FACT_COLUMNS)


def raw_rows_from_extract(crawl_runs: DataFrame):
    """The raw load applied to an extract produced from pages: its rows and its report."""

    def load(extract: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows, account = rl.load_extract(first_crawl_per_run(extract), crawl_runs)
        return rows.drop("run_id"), account

    return load


def full_refresh_from_pages(spark: SparkSession, source_dir: str, root: str | None = None, resume: bool = False) -> DataFrame:
    """Rebuild the extract and all layers under ``root`` from the stored pages of ``source_dir``."""
    apply_runtime_conf(spark)
    pages = read_table(spark, source_dir, "listing_pages")
    runs = read_table(spark, source_dir, "crawl_runs")
    return rf.full_refresh_from_pages(
        spark,
        lambda: cr.ingest_search_pages(pin(pg.scan_pages(pages), "pages")),
        raw_rows_from_extract(runs),
        rf.fingerprint(pages, "pages") + rf.fingerprint(runs, "|runs"),
        root or work_folder(spark, "layers"),
        resume,
    )


# An embedded, in-memory database: it lives in this process only.
LOCAL_JDBC_URL = "jdbc:derby:memory:rentgrid;create=true"


def jdbc_append_raw(spark: SparkSession, source_dir: str, url: str | None = None) -> DataFrame:
    """Append the raw listings to a database; only a local session may do without ``url``."""
    if url is None:
        if not is_local(spark):
            raise ValueError("on a cluster, name a database that all executors reach")
        url = LOCAL_JDBC_URL
    return jd.jdbc_append_raw(read_raw_listings(spark, source_dir), url)


# Incremental maintenance ------------------------------------------------------


# Loads before this time form the initial warehouse; later loads are added one by one.
INCREMENTAL_CUTOFF = _dt.datetime(2025, 1, 1)


def incremental_snapshot_load(spark: SparkSession, source_dir: str) -> DataFrame:
    apply_runtime_conf(spark)
    return inc.incremental_snapshot_load(
        spark, read_raw_listings(spark, source_dir), work_folder(spark, "incremental"), INCREMENTAL_CUTOFF
    )


def upsert_dim_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    apply_runtime_conf(spark)
    return inc.upsert_dim_listing(spark, read_raw_listings(spark, source_dir), work_folder(spark, "upsert_dim_listing"))


# History and models -----------------------------------------------------------


def listing_history_versions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Merge the loads that the history under ``root`` lacks into it; return all versions.

    The newest load is merged by itself into the stored versions of those before it.
    """
    tables = inc.LoadedTables(spark, root or work_folder(spark, "listing_history"))
    staged = _staged(spark, source_dir)
    newest = staged.agg(F.max("loaded_at")).first()[0]
    if newest is not None:
        inc.add_to_history(tables, staged.where(F.col("loaded_at") < F.lit(newest.isoformat()).cast("timestamp_ntz")))
        inc.add_to_history(tables, staged)
    return inc.current_history(tables)


def fair_rent_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    latest = pin(an.latest_listings(_enriched(spark, source_dir, names=True)), "latest")
    model_path = f"{work_folder(spark, 'fair_rent')}/model"
    return pin(fr.fair_rent_estimate(latest, model_path), "fair_rent")


def undervalued_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return fr.undervalued_listings(fair_rent_estimate(spark, source_dir))


# Streaming --------------------------------------------------------------------


def stream_raw_to_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    apply_runtime_conf(spark)
    out = work_folder(spark, "stream_raw_to_staging")
    sj.stream_raw_to_staging(spark, source_dir, f"{out}/staging", f"{out}/_checkpoint", glob="raw_listings.parquet")
    return spark.read.parquet(f"{out}/staging")


def stream_rent_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    apply_runtime_conf(spark)
    out = work_folder(spark, "stream_rent_summary")
    sj.stream_rent_summary(spark, source_dir, f"{out}/summary", f"{out}/_checkpoint", glob="raw_listings.parquet")
    return sj.read_summary(spark, f"{out}/summary")


def stream_page_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    apply_runtime_conf(spark)
    out = work_folder(spark, "stream_page_ingest")
    sj.stream_page_ingest(spark, source_dir, out, f"{out}/_checkpoint", glob="listing_pages.parquet")
    return sj.read_stream_extract(spark, out)
