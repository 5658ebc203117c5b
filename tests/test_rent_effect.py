"""Density of short-term lets and its least-squares fit against plain computations."""

import math
from collections import defaultdict

import numpy as np
from rentgrid.plans import jobs


def test_fit_equals_a_dense_one(spark, small_dir):
    density = {r.postal_fsa: r.avg_density for r in jobs.airbnb_density_impact(spark, small_dir).collect()}
    assert max(density.values()) > 0
    last = defaultdict(dict)
    for r in jobs.listing_enriched(spark, small_dir).collect():
        values = (r.rent_representative, r.beds_avg, r.bath_avg, r.property_group, r.postal_fsa)
        last[r.listing_id].setdefault(r.loaded_at, set()).add(values)
    rows = [next(iter(v[max(v)])) for v in last.values() if len(v[max(v)]) == 1]
    rows = [r for r in rows if None not in r and r[0] > 0]
    groups, regions = sorted({r[3] for r in rows}), sorted({r[4][0] for r in rows})
    x = np.array([[1, density[f], b, t, *[g == k for k in groups[1:]], *[f[0] == k for k in regions[1:]]] for _, b, t, g, f in rows], float)
    y = np.array([math.log(r[0]) for r in rows])
    want, squares, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    assert rank == x.shape[1]
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * squares[0] / (len(y) - len(want)))
    found = jobs.short_term_rent_effect(spark, small_dir).collect()
    assert [r.term for r in found] == ["intercept", "density", "beds", "baths", *[f"group:{g}" for g in groups[1:]], *[f"region:{r}" for r in regions[1:]]]
    assert np.allclose([r.coefficient for r in found], want, rtol=1e-6, atol=1e-9) and {r.observations for r in found} == {len(rows)}
    assert np.allclose([r.std_error for r in found], errors, rtol=1e-6)


def test_panel_fit_equals_a_dense_one(spark, small_dir):
    seen, units = defaultdict(lambda: (set(), [])), spark.read.parquet(f"{small_dir}/short_term_listings.parquet").collect()
    for r in jobs.listing_enriched(spark, small_dir).collect():
        if r.postal_fsa is not None and r.rent_representative > 0:
            ids, rents = seen[r.postal_fsa, r.year * 12 + r.month - 1]
            ids.add(r.listing_id)
            rents.append(math.log(r.rent_representative))
    month = lambda d: d.year * 12 + d.month - 1
    fsa = lambda u: (u.postal_code or "").replace(" ", "").upper()[:3]
    spans = [(fsa(u), month(u.listed_on), month(u.removed_on) if u.removed_on else 10**6) for u in units if not u.removed_on or u.removed_on >= u.listed_on]
    count = [sum(f == area and a <= m <= b for f, a, b in spans) for area, m in seen]
    areas, months = (sorted({k[i] for k in seen}) for i in (0, 1))
    x = np.array([[math.log(1 + n), *[k[0] == a for a in areas], *[k[1] == m for m in months]] for n, k in zip(count, seen)], float)
    found = {r.outcome: r for r in jobs.short_term_panel_effect(spark, small_dir).collect()}
    for outcome, y in {"supply": [math.log(len(ids)) for ids, _ in seen.values()], "rent": [np.mean(r) for _, r in seen.values()]}.items():
        fit, _, rank, _ = np.linalg.lstsq(x, np.array(y), rcond=None)
        variance = ((np.array(y) - x @ fit) ** 2).sum() / (len(y) - rank)
        error = math.sqrt(variance * np.linalg.pinv(x.T @ x)[0, 0])
        assert found[outcome].observations == len(y)
        assert math.isclose(found[outcome].coefficient, fit[0], rel_tol=1e-6) and math.isclose(found[outcome].std_error, error, rel_tol=1e-6)
