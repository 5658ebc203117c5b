"""Load-by-load maintenance ends equal to building on all loads at once."""

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from rentgrid.operators import history as hs, staging as stg
from rentgrid.operators.warehouse import StarSchema, build_dim_listing
from rentgrid.plans import incremental as inc, jobs
from rentgrid.sources.tables import read_raw_listings
from tests.compare import assert_same_rows

CUTOFF = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def raw(spark, odd_dir):
    # A few weekly loads either side of the cutoff keep the loop short.
    days = [dt.date(2024, 12, 30), dt.date(2025, 1, 6)]
    return read_raw_listings(spark, odd_dir).where(F.to_date("loaded_at").isin(days)).cache()


def test_incremental_equals_batch(spark, raw, tmp_path):
    got = inc.incremental_snapshot_load(spark, raw, str(tmp_path / "wh"), CUTOFF)
    batch = StarSchema(stg.stage_listings(raw)).enriched.select(inc.FACT_NATURAL_COLUMNS)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in batch.collect()])


def rows_of(tables):
    names = ("dim_listing", "dim_location", "dim_property", "dim_date", "fact")
    return {n: sorted(map(str, tables.read(n).collect())) for n in names}


@pytest.mark.parametrize("tag", [inc.INITIAL_TAG, "0", inc.load_tag(CUTOFF)])
def test_adding_a_load_again_after_reopening_changes_nothing(spark, raw, tmp_path, tag):
    staged = stg.stage_listings(raw)
    tables = inc.LoadedTables(spark, str(tmp_path / "wh"))
    assert inc.add_load(tables, staged, tag)
    before = rows_of(tables)
    reopened = inc.LoadedTables(spark, str(tmp_path / "wh"))
    assert not inc.add_load(reopened, staged, tag)
    assert rows_of(reopened) == before


@pytest.mark.parametrize("stopped_at", ["dim_listing", "dim_location", "dim_date", "fact"])
def test_a_stopped_load_can_be_added_again_with_keys_unchanged(spark, raw, tmp_path, monkeypatch, stopped_at):
    staged = stg.stage_listings(raw)
    first, second = (staged.where(F.col("loaded_at") < CUTOFF), staged.where(F.col("loaded_at") >= CUTOFF))
    root = str(tmp_path / "wh")
    inc.add_load(inc.LoadedTables(spark, root), first, "a")
    keys = dict(map(tuple, inc.listing_keys(inc.LoadedTables(spark, root)).collect()))
    append = inc.LoadedTables.append

    def failing(self, table, rows, key=None):
        append(self, table, rows, key)
        if table == stopped_at:
            raise OSError("stopped")

    with monkeypatch.context() as m:
        m.setattr(inc.LoadedTables, "append", failing)
        with pytest.raises(OSError):
            inc.add_load(inc.LoadedTables(spark, root), second, "b")
    tables = inc.LoadedTables(spark, root)
    assert dict(map(tuple, inc.listing_keys(tables).collect())) == keys
    assert inc.add_load(tables, second, "b")
    after = dict(map(tuple, inc.listing_keys(tables).collect()))
    assert keys.items() <= after.items() and len(set(after.values())) == len(after)
    assert len(after) == staged.where("listing_id is not null").select("listing_id").distinct().count()


def test_facts_look_up_keys_among_their_own_load(spark, raw, tmp_path, monkeypatch):
    staged = stg.stage_listings(raw)
    tables, joined, fact_join = inc.LoadedTables(spark, str(tmp_path / "wh")), [], inc.wh.fact_join
    monkeypatch.setattr(inc.wh, "fact_join", lambda rows, *dims: joined.append(dims) or fact_join(rows, *dims))
    for tag, part in {"a": F.col("loaded_at") < CUTOFF, "b": F.col("loaded_at") >= CUTOFF}.items():
        inc.add_load(tables, staged.where(part), tag)
    own = staged.where(F.col("loaded_at") >= CUTOFF)
    assert joined[1][0].count() == own.where("listing_id is not null").select("listing_id").distinct().count()
    assert joined[1][1].count() == inc.wh.distinct_locations(own).count()


def test_steps_run_at_the_same_time(spark):
    met = threading.Barrier(2, timeout=30)
    inc.together(spark, met.wait, met.wait)


def test_upsert_equals_build(spark, raw, tmp_path):
    got = inc.upsert_dim_listing(spark, raw, str(tmp_path / "dim")).cache()
    keys = [r.listing_key for r in got.collect()]
    assert len(keys) == len(set(keys))
    want = build_dim_listing(stg.stage_listings(raw)).select("listing_id", "listing_name", "created_date", "modified_date", "verified")
    assert_same_rows(
        [tuple(r) for r in got.select("listing_id", "listing_name", "created_date", "modified_date", "verified").collect()],
        [tuple(r) for r in want.collect()],
    )


def expected_versions(staged):
    """The history worked out row by row."""
    loads = {}
    for r in staged.where("loaded_at is not null").collect():
        loads.setdefault((r.listing_id, r.loaded_at), set()).add(tuple(r[c] for c in hs.TRACKED))
    versions = {}
    for (listing, at), found in sorted(loads.items()):
        own = versions.setdefault(listing, [])
        if len(found) == 1 and (not own or [own[-1][1]] != [*found]):
            own.append((at, *found))
    rows = []
    for listing, own in versions.items():
        for i, (at, values) in enumerate(own):
            rows.append((listing, i + 1, at, own[i + 1][0] if i + 1 < len(own) else None, *values))
    return rows


def test_history_merged_load_by_load(spark, odd_dir, tmp_path):
    staged = stg.stage_listings(read_raw_listings(spark, odd_dir)).cache()
    times = sorted(r[0] for r in staged.where("loaded_at is not null").select("loaded_at").distinct().collect())
    root = str(tmp_path / "history")
    until = lambda ts: staged.where(F.col("loaded_at") <= F.lit(ts.isoformat()).cast("timestamp_ntz"))
    added = [inc.add_to_history(inc.LoadedTables(spark, root), until(ts)) for ts in (*times[:3], times[-2], times[-1])]
    assert added == [1, 1, 1, len(times) - 4, 1]
    assert inc.add_to_history(inc.LoadedTables(spark, root), staged) == 0
    got = inc.current_history(inc.LoadedTables(spark, root)).collect()
    assert_same_rows([tuple(r) for r in got], expected_versions(staged))
    other = inc.LoadedTables(spark, str(tmp_path / "late"))
    assert inc.current_history(other).count() == 0
    inc.add_to_history(other, staged.where(F.col("loaded_at") == F.lit(times[1].isoformat()).cast("timestamp_ntz")))
    with pytest.raises(ValueError):
        inc.add_to_history(other, until(times[1]))


def test_history_job_merges_the_newest_load_into_stored_versions(spark, odd_dir, tmp_path, monkeypatch):
    merged, starts = [], hs.version_starts
    monkeypatch.setattr(hs, "version_starts", lambda staged, latest=None: merged.append(latest is not None) or starts(staged, latest))
    got = jobs.listing_history_versions(spark, odd_dir, str(tmp_path / "history")).collect()
    assert merged == [False, True]
    assert_same_rows([tuple(r) for r in got], expected_versions(stg.stage_listings(read_raw_listings(spark, odd_dir))))
    assert len(jobs.listing_history_versions(spark, odd_dir, str(tmp_path / "history")).collect()) == len(got) and len(merged) == 2
