"""Physical plans: built-ins only, equi-joins only, filters pushed to the scan, top-k cut before shuffling."""

import pytest

from rentgrid.operators import analytics as an, marts, staging as stg
from rentgrid.operators.warehouse import StarSchema
from rentgrid.session import pin
from rentgrid.sources.tables import read_raw_listings

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def star(spark, small_dir):
    return StarSchema(stg.stage_listings(read_raw_listings(spark, small_dir)))


def test_staging_is_one_scan_without_shuffle(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_listings.parquet")
    plan = plan_of(stg.stage_listings(raw))
    assert "Exchange" not in plan and plan.startswith("*(1)")
    assert "PushedFilters: [IsNotNull(listing_id)" in plan


def test_column_pruning_reaches_scan(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_listings.parquet")
    plan = plan_of(stg.stage_listings(raw).select("listing_id", "loaded_at"))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "created_date" not in scan and "street" not in scan


@pytest.mark.parametrize("build", ["fact", "enriched", "summary", "latest", "cheapest"])
def test_no_nested_loops_or_python(star, build):
    df = {
        "fact": lambda: star.fact,
        "enriched": lambda: star.enriched,
        "summary": lambda: marts.rent_summary(star.enriched),
        "latest": lambda: an.latest_listings(star.enriched),
        "cheapest": lambda: an.cheapest_listings_by_fsa(an.latest_listings(star.enriched)),
    }[build]()
    plan = plan_of(df)
    assert not [f for f in FORBIDDEN if f in plan]


def test_top_k_is_limited_before_the_shuffle(star):
    df = an.cheapest_listings_by_fsa(star.staging.select(
        "listing_id", "rent_avg", "beds_avg", "postal_code", "property_type"
    ).withColumnRenamed("rent_avg", "rent_representative").withColumnRenamed("postal_code", "postal_fsa")
     .withColumnRenamed("property_type", "property_group"))
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_latest_row_aggregates_map_side(star):
    plan = plan_of(an.latest_listings(star.enriched))
    assert "partial_max" in plan and "Window" not in plan


def test_a_table_much_larger_in_memory_than_in_its_files_is_not_broadcast(spark):
    stored = pin(spark.range(1_500_000))
    assert "BroadcastHashJoin" not in plan_of(spark.range(10**9).join(stored, "id"))
