"""Incremental maintenance: add loads one at a time without rebuilding.

Surrogate keys are handed out once, when a member is first inserted, and never
change.  They need not be dense, only unique and never reused: a load's new
members are keyed ``next key + monotonically_increasing_id()`` as they are
written, and the write itself reports the largest.

Each load writes new folders only, and then one manifest as its last step.  The
manifest names the loads added, the folders that make up each table and the next
keys.  A load that stopped half-way has no manifest: its folders are never read,
and adding it again starts from the same state.  A load that a manifest names is
not added again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentgrid.functions import dimensions as D
from rentgrid.operators import history as hs
from rentgrid.operators import staging as stg
from rentgrid.operators import warehouse as wh
from rentgrid.operators.joins import null_safe_on
from rentgrid.schemas import FACT_COLUMNS, LOCATION_COLUMNS

INITIAL_TAG = "initial"
# Folders of a table after which its next load writes them together as one.
FOLDERS_BEFORE_MERGE = 24


def load_tag(ts) -> str:
    """The name of a load: its time, or ``none`` for rows without one."""
    return ts.isoformat() if ts is not None else "none"


class LoadedTables:
    """Append-only tables under ``root`` that grow by whole loads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.state = {"loads": [], "tables": {}, "next": {}, "schemas": {}}
        self._latest: dict[str, tuple[str, T.StructType]] = {}
        names = self._manifests()
        if names:
            stream = self._fs.open(self._path(f"{self.root}/_manifests/{names[-1]}"))
            try:
                self.state = json.loads(bytes(stream.readAllBytes()).decode())
            finally:
                stream.close()

    def _manifests(self) -> list[str]:
        folder = self._path(f"{self.root}/_manifests")
        if not self._fs.exists(folder):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(folder) if s.getPath().getName().endswith(".json"))

    def has(self, tag: str) -> bool:
        return tag in self.state["loads"]

    def read(self, table: str) -> DataFrame | None:
        """All rows of a table, this load's included; None before its first row."""
        folders = self.state["tables"].get(table)
        if not folders:
            return None
        schema = T.StructType.fromJson(self.state["schemas"][table])
        return self.spark.read.schema(schema).parquet(*folders)

    def latest(self, table: str) -> DataFrame:
        """Only the rows that the last ``append`` here wrote."""
        path, schema = self._latest[table]
        return self.spark.read.schema(schema).parquet(path)

    def append(self, table: str, rows: DataFrame, key: str | None = None) -> None:
        """Write rows in a new folder; those with a NULL ``key`` get a new one."""
        start = self.state["next"].get(table, 1)
        if key is not None:
            given = F.lit(start) + F.monotonically_increasing_id()
            rows = rows.withColumn(key, F.coalesce(F.col(key), given) if key in rows.columns else given)
        seen = Observation()
        rows = rows.observe(seen, F.count("*").alias("rows"), F.max(key or F.lit(0)).cast("long").alias("largest"))
        path = f"{self.root}/{table}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        self._latest[table] = (path, rows.schema)
        if not seen.get["rows"]:
            return
        self.state["schemas"].setdefault(table, rows.schema.jsonValue())
        self.state["tables"].setdefault(table, []).append(path)
        if key is not None:
            self.state["next"][table] = max(start, seen.get["largest"] + 1)

    def commit(self, *tags: str) -> None:
        """Make the loads' rows part of the tables; merges small folders now and then."""
        for table, folders in self.state["tables"].items():
            if len(folders) > FOLDERS_BEFORE_MERGE:
                path = f"{self.root}/{table}/{uuid.uuid4().hex}"
                self.read(table).hint("rebalance").write.parquet(path)
                self.state["tables"][table] = [path]
        self.state["loads"] += tags
        name = f"{self.root}/_manifests/{len(self.state['loads']):09d}"
        stream = self._fs.create(self._path(f"{name}.tmp"), True)
        try:
            stream.write(bytearray(json.dumps(self.state).encode()))
        finally:
            stream.close()
        if not self._fs.rename(self._path(f"{name}.tmp"), self._path(f"{name}.json")):
            raise RuntimeError(f"another writer has added a load to {self.root}")


def _unseen(candidates: DataFrame, existing: DataFrame | None, cols: list[str]) -> DataFrame:
    return candidates if existing is None else candidates.join(existing, null_safe_on(candidates, existing, cols), "left_anti")


def first_rows(tables: LoadedTables, table: str) -> DataFrame | None:
    """One row per member of a dimension: that of the load which gave it its key."""
    rows = tables.read(table)
    return None if rows is None else rows.where("_first").drop("_first")


def merge_members(tables: LoadedTables, table: str, members: DataFrame, natural: list[str], key: str) -> None:
    """Store a load's distinct members, each under its old key or a new one.

    So a load's facts find all their keys among its own members, and earlier ones are
    looked up once.
    """
    known = first_rows(tables, table)
    if known is None:
        members = members.withColumn(key, F.lit(None).cast("long"))
    else:
        known = known.select(key, *[F.col(c).alias(f"_known_{c}") for c in natural])
        same = [F.col(c).eqNullSafe(F.col(f"_known_{c}")) for c in natural]
        members = members.join(known, same, "left").select(*members.columns, key)
    tables.append(table, members.withColumn("_first", F.col(key).isNull()), key)


def merge_listings(tables: LoadedTables, staged: DataFrame) -> None:
    """Record the load's latest row of each listing, under its old key or a new one."""
    latest = wh.latest_per_listing(staged).withColumn("_load", F.lit(len(tables.state["loads"])))
    merge_members(tables, "dim_listing", latest, ["listing_id"], "listing_key")


def listing_keys(tables: LoadedTables) -> DataFrame | None:
    rows = first_rows(tables, "dim_listing")
    return None if rows is None else rows.select("listing_id", "listing_key")


def current_listings(tables: LoadedTables) -> DataFrame:
    """One row per listing: its key and the attributes of the latest load that had it."""
    kept = ["loaded_at", "listing_name", "created_date", "modified_date", "verified"]
    latest = tables.read("dim_listing").groupBy("listing_key", "listing_id").agg(F.max(F.struct("_load", *kept)).alias("_v"))
    return latest.select("listing_key", "listing_id", *[f"_v.{c}" for c in [*kept[1:], kept[0]]])


def together(spark: SparkSession, *steps: Callable[[], None]) -> None:
    """Run steps that don't need each other at the same time; the first failure is raised."""
    with ThreadPoolExecutor(len(steps)) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]:
            done.result()


def add_load(tables: LoadedTables, staged: DataFrame, tag: str) -> bool:
    """Merge one load's staged rows into the star schema; False when it was added before."""
    if tables.has(tag):
        return False
    locations = wh.distinct_locations(staged).withColumn("postal_fsa", D.postal_fsa(F.col("postal_code")))
    kinds = wh.distinct_properties(staged).withColumn("is_auxiliary_listing", F.lit(False))
    new_kinds = _unseen(kinds, tables.read("dim_property"), ["property_type", "property_group"])
    new_dates = _unseen(wh.build_dim_date(staged), tables.read("dim_date"), ["full_date"])
    together(
        tables.spark,
        lambda: merge_listings(tables, staged),
        lambda: merge_members(tables, "dim_location", locations, LOCATION_COLUMNS, "location_key"),
        lambda: tables.append("dim_property", new_kinds, "property_key"),
        lambda: tables.append("dim_date", new_dates),
    )
    kinds, dates = tables.read("dim_property"), tables.read("dim_date")
    if kinds is not None and dates is not None:
        facts = wh.fact_join(staged, tables.latest("dim_listing"), tables.latest("dim_location").drop("_first"), kinds, dates)
        tables.append("fact", facts.withColumn("snapshot_key", F.lit(None).cast("long")).select(FACT_COLUMNS), "snapshot_key")
    tables.commit(tag)
    return True


FACT_NATURAL_COLUMNS = [
    "listing_id",
    "loaded_at",
    "street",
    "postal_code",
    "longitude",
    "latitude",
    "property_type",
    "property_group",
    "full_date",
    "rent_representative",
    "rent_bound_type",
    "rent_per_bed",
    "rent_per_sqft",
]


def staged_by_load(raw: DataFrame, path: str) -> dict:
    """Stage all loads once, one folder each, so that adding one reads only its own rows."""
    spark = raw.sparkSession
    staged = stg.stage_listings(raw)
    staged.withColumn("_load", F.coalesce(F.date_format("loaded_at", "yyyyMMddHHmmssSSSSSS"), F.lit("none"))).repartition(
        "_load"
    ).write.partitionBy("_load").parquet(path)
    times = raw.select("loaded_at").distinct().orderBy(F.col("loaded_at").asc_nulls_first()).collect()
    rows = spark.read.schema(T.StructType([*staged.schema.fields, T.StructField("_load", T.StringType())])).parquet(path)
    name = lambda ts: ts.strftime("%Y%m%d%H%M%S%f") if ts is not None else "none"
    return {ts: rows.where(F.col("_load") == name(ts)).drop("_load") for (ts,) in times}


def incremental_snapshot_load(spark: SparkSession, raw: DataFrame, root: str, first_cutoff) -> DataFrame:
    """Build from loads before ``first_cutoff``, then add each later load alone in load order.

    Returns the final facts with natural keys in place of surrogate keys.
    """
    tables = LoadedTables(spark, f"{root}/warehouse")
    add_load(tables, stg.stage_listings(raw.where(F.col("loaded_at") < F.lit(first_cutoff))), INITIAL_TAG)
    later = raw.where(F.col("loaded_at") >= F.lit(first_cutoff))
    for ts, staged in staged_by_load(later, f"{root}/staged/{uuid.uuid4().hex}").items():
        add_load(tables, staged, load_tag(ts))
    facts = tables.read("fact")
    if facts is None:
        raise ValueError("no load holds a valid listing")
    return (
        facts.join(listing_keys(tables), "listing_key")
        .join(first_rows(tables, "dim_location").drop("postal_fsa"), "location_key")
        .join(tables.read("dim_property").drop("is_auxiliary_listing"), "property_key")
        .join(tables.read("dim_date").select("date_key", "full_date"), "date_key")
        .select(FACT_NATURAL_COLUMNS)
    )


def upsert_dim_listing(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Maintain the listing dimension load by load: insert unseen ids, update known ones.

    Keys are given at first insert and never change.  Returns the final dimension
    with the load time of the row kept.
    """
    tables = LoadedTables(spark, f"{root}/listings")
    for ts, staged in staged_by_load(raw, f"{root}/staged/{uuid.uuid4().hex}").items():
        if not tables.has(load_tag(ts)):
            merge_listings(tables, staged)
            tables.commit(load_tag(ts))
    return current_listings(tables)


def add_to_history(tables: LoadedTables, staged: DataFrame) -> int:
    """Merge all loads that the listing history lacks, in one step; returns how many.

    Only starts of versions are stored, so nothing is rewritten when one ends.
    Loads must come in order of time: one before the latest stored load is refused.
    """
    times = [ts for (ts,) in staged.where("loaded_at is not null").select("loaded_at").distinct().collect()]
    new = sorted(ts for ts in times if not tables.has(load_tag(ts)))
    if not new:
        return 0
    if tables.state["loads"] and load_tag(new[0]) < max(tables.state["loads"]):
        raise ValueError(f"the history already holds loads after {new[0]}")
    stored = tables.read("version_starts")
    latest = None if stored is None else hs.latest_attributes(stored)
    later = staged.where(F.col("loaded_at") >= F.lit(new[0].isoformat()).cast("timestamp_ntz"))
    tables.append("version_starts", hs.version_starts(later, latest))
    tables.commit(*map(load_tag, new))
    return len(new)


def current_history(tables: LoadedTables) -> DataFrame:
    """All versions of every listing with their validity; empty before the first load."""
    starts = tables.read("version_starts")
    if starts is None:
        text = "listing_name string, verified boolean, property_type string, street string, postal_code string"
        starts = tables.spark.createDataFrame([], f"listing_id string, valid_from timestamp_ntz, {text}")
    return hs.numbered_versions(starts)
