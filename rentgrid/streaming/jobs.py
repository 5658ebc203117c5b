"""Streaming versions of ingest, staging and the rent summary.

All three read their input folder as a file stream, record progress in a
checkpoint folder, and end equal to the batch job on everything that arrived:

* staging is a per-row projection, so rows are appended as they come, late
  rows included; the file sink's log makes the output exactly-once;
* the rent summary is a streaming aggregation without a watermark (its state
  is one row per date, FSA and group, so it stays small and no late row is
  ever dropped); each micro-batch upserts the changed groups into a new
  version of the summary table;
* page ingest appends the parsed nodes of usable pages to a node store and
  rebuilds the extract rows of the crawls a micro-batch touched, replacing
  those crawls' partitions, so an early page or a late missing batch is
  reflected as soon as it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.operators import crawl as cr
from rentgrid.operators import marts
from rentgrid.operators import staging as stg
from rentgrid.schemas import PAGE_EXTRACT_COLUMNS, RAW_SCHEMA, SUMMARY_COLUMNS
from rentgrid.sources import pages as pg

PAGES_SCHEMA = "page_id bigint, crawl_id bigint, run_id bigint, batch_num int, fetched_at timestamp_ntz, http_status int, body string"


def _source(spark: SparkSession, path: str, schema, glob: str | None, files_per_batch: int | None) -> DataFrame:
    """Stream a folder's files; with ``glob`` a table in it that is one file or a folder of files."""
    reader = spark.readStream.schema(schema).format("parquet")
    if glob:
        table, fs = _fs(spark, f"{path.rstrip('/')}/{glob}")
        if fs.exists(table) and fs.getFileStatus(table).isDirectory():
            path = f"{path.rstrip('/')}/{glob}"
        else:
            reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def stream_raw_to_staging(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Append staged rows of raw files as they land in ``raw_dir``."""
    raw = _source(spark, raw_dir, RAW_SCHEMA, glob, files_per_batch)
    writer = stg.stage_listings(raw).writeStream.format("parquet").option("checkpointLocation", checkpoint).option(
        "path", out_dir
    ).outputMode("append")
    return _run(writer, available_now)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> str | None:
    """The newest complete ``v=<n>`` folder of a versioned table (optionally older than ``before``)."""
    p, fs = _fs(spark, table_dir)
    if not fs.exists(p):
        return None
    best = None
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith("v="):
            continue
        n = int(name[2:])
        if before is not None and n >= before:
            continue
        if fs.exists(jvm_path(spark, f"{table_dir}/{name}/_SUCCESS")) and (best is None or n > best):
            best = n
    return f"{table_dir}/v={best}" if best is not None else None


def jvm_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


SUMMARY_KEY = ["full_date", "postal_fsa", "property_group"]


def _upsert_summary(table_dir: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.select(SUMMARY_COLUMNS)
        previous = latest_version(spark, table_dir, before=batch_id)
        merged = changed
        if previous is not None:
            old = spark.read.parquet(previous)
            cond = None
            for k in SUMMARY_KEY:
                term = old[k].eqNullSafe(changed[k])
                cond = term if cond is None else cond & term
            merged = old.join(changed, cond, "left_anti").unionByName(changed)
        # Rewriting the version of a replayed batch gives the same folder.
        merged.write.mode("overwrite").parquet(f"{table_dir}/v={batch_id}")

    return apply


def stream_rent_summary(
    spark: SparkSession,
    raw_dir: str,
    table_dir: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Keep the rent summary current while raw rows stream in."""
    raw = _source(spark, raw_dir, RAW_SCHEMA, glob, files_per_batch)
    rows = marts.summary_rows_from_staging(stg.stage_listings(raw)).where(F.col("rent_representative").isNotNull())
    agg = rows.groupBy(*marts.SUMMARY_GROUP).agg(*marts.summary_measures())
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_summary(table_dir))
    )
    return _run(writer, available_now)


def read_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return marts.order_summary(spark.read.parquet(latest_version(spark, table_dir)))


# Crawls are dealt over so many folders of the node store.
STORE_FOLDERS = 64


def _ingest_batch(store_dir: str, extract_dir: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Unusable pages are kept too: they tell how many batches a crawl has.
        folder = F.pmod(F.xxhash64("crawl_id"), F.lit(STORE_FOLDERS)).cast("int")
        scan = pg.scan_pages(batch).withColumn("batch", F.lit(batch_id)).withColumn("folder", folder)
        # Replaying a batch rewrites the same folders; repeated nodes cannot change the extract.
        writer = scan.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("folder", "batch").parquet(store_dir)
        store = spark.read.parquet(store_dir)
        touched = store.where(F.col("batch") == batch_id).select("crawl_id", "folder").distinct()
        # Only the folders of touched crawls are read.
        folders = [r[0] for r in touched.select("folder").distinct().collect()]
        rows = store.where(F.col("folder").isin(folders)).join(touched.select("crawl_id"), "crawl_id", "left_semi")
        (
            cr.extract_candidates(rows.drop("folder", "batch"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("crawl_id")
            .parquet(extract_dir)
        )

    return apply


def stream_page_ingest(
    spark: SparkSession,
    pages_dir: str,
    work_dir: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Ingest pages as they land; the extract is kept keyed by (crawl_id, listing_id)."""
    pages = _source(spark, pages_dir, PAGES_SCHEMA, glob, files_per_batch)
    writer = pages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _ingest_batch(f"{work_dir}/node_store", f"{work_dir}/extract")
    )
    return _run(writer, available_now)


def read_stream_extract(spark: SparkSession, work_dir: str) -> DataFrame:
    """The extract of every complete crawl seen so far."""
    rows = spark.read.parquet(f"{work_dir}/extract").where("crawl_complete")
    return rows.withColumn("crawl_id", F.col("crawl_id").cast("long")).select(PAGE_EXTRACT_COLUMNS)
