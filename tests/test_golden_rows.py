"""Hand-derived expectations on a small set of made-up raw rows.

Each row exercises one cleaning or modelling rule: placeholder rents, inverted
ranges, studios, luxury rents, blank postal codes and NULL types.
"""

import datetime as dt

import pytest

from rentgrid.operators import marts, staging as stg
from rentgrid.operators.warehouse import StarSchema, fact_quarantine
from rentgrid.schemas import RAW_SCHEMA

LOAD = dt.datetime(2024, 12, 30, 23, 30)
DEFAULT = dict(
    name="Unit", street="1 King St", postal_code="m5v 2t6", longitude=-79.39, latitude=43.64,
    beds_min=1.0, beds_max=1.0, bath_min=1.0, bath_max=1.0, size_min=None, size_max=None,
    property_type="apartment", loaded_at=LOAD,
)
ROWS = {
    "g01": dict(rent=(2000, 2400), beds_min=1.0, beds_max=2.0, bath_min=1.0, bath_max=2.0, size_min=500.0, size_max=600.0),
    "g02": dict(rent=(1, 1800)),
    "g03": dict(rent=(1, None)),
    "g04": dict(rent=(1, 1)),
    "g05": dict(rent=(None, None)),
    "g06": dict(rent=(1500, 1), beds_min=0.0, beds_max=0.0),
    "g07": dict(rent=(3000, 2500)),
    "g08": dict(rent=(25000, 25000), property_type=" House ", beds_min=5.0, beds_max=5.0, size_min=0.0, size_max=4000.0, postal_code="M4W1A1"),
    "g09": dict(rent=(None, 1600), property_type="basement", beds_min=-1.0, beds_max=2.0),
    "g10": dict(rent=(2000, 2000), beds_min=3.0, beds_max=1.0),
    "g11": dict(rent=(2000, 2000), bath_min=2.0, bath_max=1.0),
    "g12": dict(rent=(2000, 2000), size_min=900.0, size_max=500.0),
    "g13": dict(rent=(2000, 2000), street=" ", postal_code=None, longitude=None, latitude=None),
    "g14": dict(rent=(1200, 1200), street=None, postal_code=" ", longitude=None, latitude=None, property_type=None),
    "g15": dict(rent=(2000, 2000), name="  "),
    "g16": dict(rent=(0, 1000), property_type="room", beds_min=0.0, beds_max=1.0),
}


def _raw_rows():
    out = []
    for lid, o in ROWS.items():
        r = {**DEFAULT, **{k: v for k, v in o.items() if k != "rent"}}
        lo, hi = o["rent"]
        r.update(listing_id=lid, rent_min=None if lo is None else float(lo), rent_max=None if hi is None else float(hi))
        out.append(tuple(r.get(f.name) for f in RAW_SCHEMA.fields))
    return out


@pytest.fixture(scope="module")
def star(spark):
    raw = spark.createDataFrame(_raw_rows(), RAW_SCHEMA)
    return StarSchema(stg.stage_listings(raw), materialize_staging=False)


def test_row_counts(star):
    assert star.staging.count() == 12
    assert star.dim_listing.count() == 12
    assert star.dim_location.count() == 3
    assert star.dim_property.count() == 5
    assert star.dim_date.count() == 1
    assert star.fact.count() == 7
    assert star.enriched.count() == 7
    assert fact_quarantine(star.staging).count() == 5


def test_date_row(star):
    assert tuple(star.dim_date.first()) == (20241230, dt.date(2024, 12, 30), 2024, 12, 30, 4, "December", "Monday")


def test_fact_values(star):
    got = {
        r.listing_id: (r.rent_representative, r.rent_bound_type, r.rent_per_bed, r.rent_per_sqft)
        for r in star.enriched.collect()
    }
    want = {
        "g01": (2200.0, "range", 2200 / 1.5, 4.0),
        "g02": (1800.0, "upper_bound_only", 1800.0, None),
        "g06": (1500.0, "lower_bound_only", None, None),
        "g08": (25000.0, "range", 5000.0, 6.25),
        "g09": (1600.0, "upper_bound_only", 800.0, None),
        "g14": (1200.0, "range", 1200.0, None),
        "g16": (500.0, "range", 1000.0, None),
    }
    assert set(got) == set(want)
    for k, (rent, kind, per_bed, per_sqft) in want.items():
        g = got[k]
        assert g[0] == pytest.approx(rent) and g[1] == kind
        assert (g[2] is None) == (per_bed is None) and (per_bed is None or g[2] == pytest.approx(per_bed))
        assert (g[3] is None) == (per_sqft is None) and (per_sqft is None or g[3] == pytest.approx(per_sqft))


def test_summary(star):
    rows = [tuple(r)[4:] for r in marts.rent_summary(star.enriched).collect()]
    r4 = lambda v: None if v is None else round(v, 4)
    rows = [tuple(r4(v) if isinstance(v, float) else v for v in r) for r in rows]
    assert rows == [
        ("M4W", "house", 1, 25000.0, 25000.0, 25000.0, 5.0, 1.0, 4000.0, 5000.0, 6.25, 1, 1, 1, 0),
        ("M5V", "apartment", 3, 1833.3333, 1500.0, 2200.0, 0.8333, 1.1667, 550.0, 1633.3333, 4.0, 1, 1, 1, 1),
        ("M5V", "other", 1, 1600.0, 1600.0, 1600.0, 2.0, 1.0, None, 800.0, None, 0, 0, 0, 1),
        ("M5V", "room", 1, 500.0, 500.0, 500.0, 0.5, 1.0, None, 1000.0, None, 0, 0, 1, 0),
        (None, "unknown", 1, 1200.0, 1200.0, 1200.0, 1.0, 1.0, None, 1200.0, None, 0, 0, 1, 0),
    ]


def test_summary_routes_agree(star):
    a = [tuple(r) for r in marts.rent_summary(star.enriched).collect()]
    b = [tuple(r) for r in marts.rent_summary_from_staging(star.staging).collect()]
    assert a == b


def test_unknown_type_text_does_not_double_facts(spark):
    rows = _raw_rows()
    extra = dict(zip([f.name for f in RAW_SCHEMA.fields], rows[0]))
    extra.update(listing_id="g17", rent_min=1000.0, rent_max=1000.0, property_type="Unknown", beds_min=1.0,
                 beds_max=1.0, bath_min=1.0, bath_max=1.0, size_min=None, size_max=None)
    raw = spark.createDataFrame(rows + [tuple(extra[f.name] for f in RAW_SCHEMA.fields)], RAW_SCHEMA)
    star = StarSchema(stg.stage_listings(raw), materialize_staging=False)
    assert star.dim_property.count() == 6
    assert star.fact.count() == 8
