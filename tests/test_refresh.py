"""Refreshing layers from stored inputs: repeated, stopped and resumed runs, reports and quarantine tables."""

import os
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rentgrid.plans import jobs
from rentgrid.session import checkpoint_root
from rentgrid.sources.tables import read_raw_listings, read_table


@pytest.fixture(scope="module")
def some_loads(spark, odd_dir, tmp_path_factory):
    """A small input folder: the raw rows of a few loads."""
    folder = str(tmp_path_factory.mktemp("input"))
    raw = read_raw_listings(spark, odd_dir)
    times = raw.where("loaded_at is not null").select("loaded_at").distinct().orderBy("loaded_at").limit(3)
    raw.join(times, "loaded_at", "left_semi").write.parquet(f"{folder}/raw_listings.parquet")
    return folder


def rows_of(store):
    return {ref: Counter(map(str, store.read(*ref).collect())) for ref in store.current()}


def test_quarantined_rows_get_their_own_tables(spark, odd_dir, tmp_path):
    raw, staged = read_raw_listings(spark, odd_dir), jobs.stage_listings(spark, odd_dir)
    jobs.staging_quarantine(spark, odd_dir, str(tmp_path / "staging"))
    assert spark.read.parquet(str(tmp_path / "staging")).count() == raw.count() - staged.count() > 0
    jobs.fact_quarantine(spark, odd_dir, str(tmp_path / "fact"))
    ranges = "invalid_rent_range or invalid_beds_range or invalid_bath_range or invalid_size_range"
    nowhere = "coalesce(street, postal_code, string(longitude), string(latitude)) is null"
    want = staged.where(f"{ranges} or {nowhere} or loaded_at is null").count()
    assert spark.read.parquet(str(tmp_path / "fact")).count() == want > 0


def test_a_load_without_an_accepted_run_is_empty(spark, odd_dir, tmp_path):
    extract = read_table(spark, odd_dir, "listing_extract")
    runs = read_table(spark, odd_dir, "crawl_runs").withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))
    report = jobs.load_extract_to(spark, extract, runs, str(tmp_path / "raw"))
    assert {r.outcome for r in report.collect() if r.rows_offered} == {"no_load_time"}
    assert jobs.rl.read_raw_layer(spark, str(tmp_path / "raw")).count() == 0


def test_a_cluster_needs_a_shared_work_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, default: default))
    with pytest.raises(RuntimeError):
        checkpoint_root(session)
