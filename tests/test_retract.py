"""Taking a load out of published layers equals never having loaded it."""

import datetime as dt
from collections import Counter

from rentgrid.operators import warehouse as wh
from rentgrid.plans import refresh as rf, retract as rt
from rentgrid.schemas import RAW_COLUMNS, RAW_SCHEMA


def counted(rows, leave_out=()):
    return Counter(map(repr, rows.select([c for c in rows.columns if c not in leave_out]).collect()))


def test_only_listings_that_get_another_name_back_are_joined_to_the_mart(spark, tmp_path, monkeypatch):
    # Made-up listings: the second load renames "b" only; "c" is seen in it alone.
    first, second = dt.datetime(2025, 1, 6), dt.datetime(2025, 1, 13)
    names = [("a", "Loft", first), ("b", "Flat", first), ("a", "Loft", second), ("b", "Best flat", second), ("c", "Room", second)]
    rows = [
        {"listing_id": i, "name": name, "loaded_at": at, "street": f"{i} Road", "rent_min": 900.0, "rent_max": 1100.0, "beds_min": 2.0}
        for i, name, at in names
    ]
    keyed, pinned = {}, {}
    assign, pin = wh.assign_dense_keys, rt.pin
    monkeypatch.setattr(wh, "assign_dense_keys", lambda df, order, key: keyed.update({key: df.columns}) or assign(df, order, key))
    monkeypatch.setattr(rt, "pin", lambda df, purpose: pinned.setdefault(purpose, pin(df, purpose)))

    raw = spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)
    rf.full_refresh(spark, raw, str(tmp_path))
    left = rt.retract_load(spark, str(tmp_path), second)

    got = left.select("listing_id", "listing_name", "rent_representative", "rent_bound_type", "rent_per_bed").collect()
    assert sorted(map(tuple, got)) == [("a", "Loft", 1000.0, "range", 500.0), ("b", "Flat", 1000.0, "range", 500.0)]
    assert [r.listing_id for r in pinned["names"].collect()] == ["b"]
    # Rents that follow from the bounds are not shuffled with the facts.
    assert not {"rent_representative", "rent_bound_type", "rent_per_bed", "rent_per_sqft"} & set(keyed["snapshot_key"])
