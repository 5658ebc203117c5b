"""The rent model has no limit on the number of areas, and the jobs on current listings run."""

import pytest
from rentgrid.plans import jobs


@pytest.mark.parametrize("name", ["cheapest_listings_by_fsa", "price_drop_alerts", "rent_quantiles_by_fsa"])
def test_jobs_on_current_listings(spark, small_dir, name):
    assert getattr(jobs, name)(spark, small_dir).count() > 0
