"""Units followed over several listings; all listings here are made up for the test."""

import datetime as dt
import random

from rentgrid.operators.relisting import relisted_units

COLUMNS = (
    "listing_id string, listing_name string, street string, postal_code string, property_type string, "
    "beds_avg double, bath_avg double, size_avg double, rent_avg double, loaded_at timestamp_ntz"
)
WORDS = "sunny bright quiet corner loft garden balcony river view modern brick cosy large top floor parking".split()


def weeks(listing, title, first, last, rent=2000.0, street="5 Elm St", beds=2.0, size=None):
    start = dt.datetime(2024, 1, 1)
    return [(listing, title, street, "M5V0Q7", "condo", beds, 1.0, size, rent, start + dt.timedelta(weeks=w)) for w in range(first, last + 1)]


def units(spark, rows):
    found = {}
    for r in relisted_units(spark.createDataFrame(rows, COLUMNS)).orderBy("unit_id", "listing_no").collect():
        found.setdefault(r.unit_id, []).append(r)
    return found


def test_chain_with_rents_and_gaps(spark):
    rows = weeks("a", "Sunny loft with river view - 5 Elm St", 0, 2) + weeks("b", "Bright loft with river view", 5, 6, 2200.0, "5  ELM st")
    rows += weeks("c", "Loft with river view", 8, 9, None) + weeks("d", "Loft with a river view", 12, 12, 2500.0)
    rows += weeks("other size", "Loft with river view", 20, 21, beds=3.0)
    rows += weeks("other words", "Basement near campus", 20, 21) + weeks("other place", "Loft with river view", 20, 21, street="6 Elm St")
    rows += weeks("no place", "Loft with river view", 20, 21, street=None) + weeks("no title", None, 20, 21)
    found = units(spark, rows)
    assert list(found) == ["a"]
    assert [(r.listing_id, r.listing_no, r.days_off_market, r.rent_change) for r in found["a"]] == [
        ("a", 1, None, None), ("b", 2, 21, 200.0), ("c", 3, 14, None), ("d", 4, 21, None)
    ]


def test_overlaps_and_twins_stay_apart(spark):
    rows = weeks("a", "Sunny loft", 0, 5) + weeks("b", "Sunny loft", 5, 9)  # on offer together in week 5
    rows += weeks("x", "Quiet garden flat", 0, 3) + weeks("y", "Quiet garden flat", 0, 3) + weeks("z", "Quiet garden flat", 6, 7)
    assert units(spark, rows) == {}
    rows += weeks("cheap", "Cosy river room", 0, 3, 900.0) + weeks("dear", "Cosy river room", 6, 7, 1400.0)
    rows += weeks("h1", "5 Elm St", 0, 3, beds=4.0) + weeks("h2", "5 Elm St", 6, 7, beds=4.0)
    assert units(spark, rows) == {}
    rows = weeks("s1", "5 Elm St", 0, 3, size=812.0) + weeks("s2", "5 Elm St", 6, 7, size=812.0)
    assert list(units(spark, rows)) == ["s1"]
    assert units(spark, []) == {}


def test_planted_relistings_in_one_building(spark):
    rng = random.Random(3)
    rows, planted = [], set()
    for n in range(150):
        title = rng.sample(WORDS, 6)
        first, gap = rng.randrange(40), rng.randrange(1, 4)
        beds = float(rng.randrange(1, 40))
        rows += weeks(f"old{n}", " ".join(title), first, first + 3, beds=beds)
        if n % 3:
            title[rng.randrange(6)] = rng.choice(["spacious", "renovated"])
            rng.shuffle(title)
            rows += weeks(f"new{n}", " ".join(title).title(), first + 3 + gap, first + 8, beds=beds)
            planted.add((f"old{n}", f"new{n}"))
    found = {(a.listing_id, b.listing_id) for unit in units(spark, rows).values() for a, b in zip(unit, unit[1:])}
    hits = len(found & planted)
    assert hits / len(planted) >= 0.9 and hits / len(found) >= 0.9
