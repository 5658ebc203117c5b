"""Streams fed in several files, out of order, stopped and restarted, end equal to the batch jobs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rentgrid.plans import jobs
from rentgrid.operators import crawl as cr, marts, staging as stg
from rentgrid.sources import pages as pg
from rentgrid.sources.tables import read_raw_listings, read_table
from rentgrid.streaming import jobs as sj
from tests.compare import assert_same_rows


def _split(df, folder, parts, order_col):
    """Write ``parts`` files whose rows arrive out of their natural order."""
    os.makedirs(folder, exist_ok=True)
    staged = df.withColumn("_part", F.abs(F.hash(F.col(order_col).cast("string"))) % parts)
    files = []
    for p in reversed(range(parts)):
        path = os.path.join(folder, f"part{p}")
        staged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        files.append(path)
    return files


def _feed(files, source):
    os.makedirs(source, exist_ok=True)
    for f in files:
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                os.link(os.path.join(f, name), os.path.join(source, os.path.basename(f) + "-" + name))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="rentgrid-stream-")


def test_staging_stream_restarts(spark, small_dir, scratch):
    raw = read_raw_listings(spark, small_dir)
    files = _split(raw, f"{scratch}/parts", 4, "listing_id")
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    _feed(files[:2], src)
    sj.stream_raw_to_staging(spark, src, out, ck, files_per_batch=1)
    _feed(files[2:], src)
    sj.stream_raw_to_staging(spark, src, out, ck, files_per_batch=1)
    got = [tuple(r) for r in spark.read.parquet(out).collect()]
    want = [tuple(r) for r in stg.stage_listings(raw).collect()]
    assert_same_rows(got, want)


def test_summary_stream_restarts(spark, small_dir, scratch):
    raw = read_raw_listings(spark, small_dir)
    files = _split(raw, f"{scratch}/parts", 3, "loaded_at")
    src, table, ck = f"{scratch}/src", f"{scratch}/summary", f"{scratch}/ck"
    _feed(files[:1], src)
    sj.stream_rent_summary(spark, src, table, ck, files_per_batch=1)
    _feed(files[1:], src)
    sj.stream_rent_summary(spark, src, table, ck, files_per_batch=1)
    got = [tuple(r) for r in sj.read_summary(spark, table).collect()]
    want = [tuple(r) for r in marts.rent_summary_from_staging(stg.stage_listings(raw)).collect()]
    assert_same_rows(got, want)


def test_page_stream_restarts(spark, odd_dir, scratch):
    pages = read_table(spark, odd_dir, "listing_pages")
    files = _split(pages, f"{scratch}/parts", 4, "page_id")
    src, work, ck = f"{scratch}/src", f"{scratch}/work", f"{scratch}/ck"
    _feed(files[:2], src)
    sj.stream_page_ingest(spark, src, work, ck, files_per_batch=1)
    _feed(files[2:], src)
    sj.stream_page_ingest(spark, src, work, ck, files_per_batch=1)
    got = [tuple(r) for r in sj.read_stream_extract(spark, work).collect()]
    want = [tuple(r) for r in cr.ingest_search_pages(pg.scan_pages(pages)).collect()]
    assert_same_rows(got, want)


def test_streams_read_tables_that_are_folders(spark, small_dir, scratch):
    pages = read_table(spark, small_dir, "listing_pages")
    pages.repartition(3).write.parquet(f"{scratch}/in/listing_pages.parquet")
    got = jobs.stream_page_ingest(spark, f"{scratch}/in")
    want = cr.ingest_search_pages(pg.scan_pages(pages))
    assert got.dtypes == want.dtypes
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
