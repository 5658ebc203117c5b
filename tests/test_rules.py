"""Checks with injected violations, estimate bounds, and the raw-load rules."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from rentgrid.operators import analytics as an, checks as ck
from rentgrid.operators import staging as stg
from rentgrid.operators.warehouse import StarSchema
from rentgrid.sources import raw_load as rl
from rentgrid.sources.tables import read_raw_listings, read_table


@pytest.fixture(scope="module")
def star(spark, odd_dir):
    return StarSchema(stg.stage_listings(read_raw_listings(spark, odd_dir)))


def test_clean_build_has_no_violations(star):
    tables = {**star.dims(), "fact_rental_listing_snapshot": star.fact}
    wk = ck.warehouse_key_check(tables).collect()
    assert len(wk) == 14 and all(r.violations == 0 for r in wk)
    fk = ck.foreign_key_check(star.fact, star.dims()).collect()
    assert len(fk) == 4 and all(r.missing_rows == 0 for r in fk)


def test_injected_violations_are_reported(star):
    dims = star.dims()
    broken_dims = {**dims, "dim_date": dims["dim_date"].limit(1)}
    fk = {r.constraint_name: r.missing_rows for r in ck.foreign_key_check(star.fact, broken_dims).collect()}
    assert fk["fact_date_fk"] > 0 and fk["fact_listing_fk"] == 0
    dup = dims["dim_property"].unionByName(dims["dim_property"].limit(1))
    wk = ck.warehouse_key_check({**dims, "dim_property": dup, "fact_rental_listing_snapshot": star.fact}).collect()
    got = {(r.table_name, r.check_name): r.violations for r in wk}
    assert got[("dim_property", "key_unique")] == 2
    assert got[("dim_property", "natural_key_unique")] == 2


def test_raw_key_check_counts_every_repeated_row(spark, odd_dir):
    raw = read_raw_listings(spark, odd_dir)
    got = {(r.loaded_at, r.constraint_name): r.violating_rows for r in ck.raw_key_check(raw).collect()}
    rows = raw.select("listing_id", "loaded_at").collect()
    want = {}
    counts = {}
    for r in rows:
        if r.listing_id is None:
            want[(r.loaded_at, "listing_id_not_null")] = want.get((r.loaded_at, "listing_id_not_null"), 0) + 1
        else:
            counts[(r.loaded_at, r.listing_id)] = counts.get((r.loaded_at, r.listing_id), 0) + 1
    for (t, _), n in counts.items():
        if n > 1:
            want[(t, "listing_id_unique")] = want.get((t, "listing_id_unique"), 0) + n
    assert got == want and want


def test_quantiles_within_rank_error(star):
    latest = an.latest_listings(star.enriched)
    groups = {}
    for r in latest.where(F.col("rent_representative").isNotNull()).collect():
        groups.setdefault((r.postal_fsa, r.property_group), []).append(r.rent_representative)
    rows = an.rent_quantiles_by_fsa(latest).collect()
    assert len(rows) == len(groups)
    for r in rows:
        rents = sorted(groups[(r.postal_fsa, r.property_group)])
        n = len(rents)
        assert r.n == n
        tol = math.ceil(0.01 * n)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(rents) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= tol


def test_distinct_estimate_within_five_percent(star):
    exact = {r.postal_fsa: r.n for r in star.enriched.groupBy("postal_fsa").agg(F.countDistinct("listing_id").alias("n")).collect()}
    for r in an.approx_distinct_listings_by_fsa(star.enriched).collect():
        assert abs(r.approx_listings - exact[r.postal_fsa]) <= 0.05 * exact[r.postal_fsa]


def test_raw_load_rules(spark):
    # Made-up extract rows: one good run, one run with a malformed date, one with a conflicting id.
    schema = "name string, listing_id string, rent_min double, created_date string, modified_date string, images_count double, run_id bigint"
    rows = [
        ("a", "1", 1500.0, "2024-11-11T01:25:01.498-05:00", "2024-10-19T02:03:12Z", 3.0, 1),
        ("a", "1", 1500.0, "2024-11-11T01:25:01.498-05:00", "2024-10-19T02:03:12Z", 3.0, 1),
        ("b", "2", float("nan"), None, "2024-09-07 22:14:59", None, 1),
        ("c", "3", 900.0, "not available", None, 1.0, 2),
        ("d", "4", 900.0, None, None, 1.0, 3),
        ("e", "4", 950.0, None, None, 1.0, 3),
        ("f", "5", 900.0, None, None, 1.0, 4),
    ]
    runs = spark.createDataFrame(
        [(1, "a", dt.datetime(2024, 11, 12)), (2, "a", dt.datetime(2024, 11, 13)), (3, "b", dt.datetime(2024, 11, 14)), (4, "b", None), (5, "b", None)],
        "run_id bigint, search_area string, loaded_at timestamp_ntz",
    )
    loaded, report = rl.load_extract(spark.createDataFrame(rows, schema), runs)
    got = sorted((r.listing_id, r.rent_min, r.created_date, r.modified_date, r.images_count) for r in loaded.collect())
    assert got == [
        ("1", 1500.0, dt.datetime(2024, 11, 11, 1, 25, 1, 498000), dt.datetime(2024, 10, 19, 2, 3, 12), 3),
        ("2", None, None, dt.datetime(2024, 9, 7, 22, 14, 59), None),
    ]
    account = sorted((r.run_id, r.rows_offered, r.rows_loaded, r.bad_date_rows, r.outcome) for r in report.collect())
    assert account == [
        (1, 3, 2, 0, "loaded"), (2, 1, 0, 1, "bad_date"), (3, 2, 0, 0, "conflicting_rows"), (4, 1, 0, 0, "no_load_time"), (5, 0, 0, 0, "no_rows")
    ]


def test_raw_reload_replaces(spark, small_dir, tmp_path):
    extract = read_table(spark, small_dir, "listing_extract")
    runs = read_table(spark, small_dir, "crawl_runs")
    rows, _ = rl.load_extract(extract, runs)
    path = str(tmp_path / "raw")
    rl.write_raw_layer(rows, path)
    first = rl.read_raw_layer(spark, path).count()
    rl.write_raw_layer(rows, path)
    assert rl.read_raw_layer(spark, path).count() == first > 0


def test_runs_with_one_load_time_reload_apart(spark, tmp_path):
    at = dt.datetime(2024, 11, 12)
    runs = spark.createDataFrame([(1, "a", at), (2, "b", at)], "run_id long, search_area string, loaded_at timestamp_ntz")
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (2, "x")], "run_id long, listing_id string")
    path = str(tmp_path / "raw")
    loaded, account = rl.load_extract(rows, runs)
    rl.write_raw_layer(loaded, path)
    assert {r.run_id: r.rows_loaded for r in account.collect()} == {1: 2, 2: 1}
    rl.write_raw_layer(rl.load_extract(rows.where("run_id = 2"), runs)[0], path)
    assert sorted(r.listing_id for r in rl.read_raw_layer(spark, path).collect()) == ["x", "x", "y"]
