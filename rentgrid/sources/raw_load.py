"""Loading flat extracts into the raw layer.

Each run's rows get the declared raw types and the run's load time stamp.  A
run is all-or-nothing: a date text that is not a timestamp, or one listing id
with two different rows, rejects the whole run.  The raw layer is stored
partitioned by run, so reloading a run replaces exactly its own rows, also if
another run has the same load time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.functions.cleaning import nan_to_null
from rentgrid.schemas import DOUBLE_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from rentgrid.session import pin

DATE_COLUMNS = ["created_date", "modified_date"]


def api_timestamp(text: Column) -> Column:
    """Wall-clock time written in the text; a 'Z' or UTC offset is dropped, not applied."""
    return text.try_cast("timestamp_ntz")


def typed_extract(extract: DataFrame) -> DataFrame:
    """Extract rows with raw types (matched by column name) plus run_id and a bad-date flag."""
    types = {f.name: f.dataType for f in RAW_SCHEMA.fields}
    present = set(extract.columns)

    def col(name: str) -> Column:
        # Columns are matched by name; one the extract lacks loads as NULL.
        return F.col(name) if name in present else F.lit(None).cast(types.get(name, "string"))

    cols = []
    for name in RAW_COLUMNS:
        if name == "loaded_at":
            continue
        c = col(name)
        if name in DOUBLE_COLUMNS:
            c = nan_to_null(c.cast("double"))
        elif name in DATE_COLUMNS:
            c = api_timestamp(c.cast("string"))
        elif name == "images_count":
            c = nan_to_null(c.cast("double")).try_cast("int")
        else:
            c = c.cast(types[name])
        cols.append(c.alias(name))
    bad_date = F.lit(False)
    for name in DATE_COLUMNS:
        bad_date = bad_date | (col(name).isNotNull() & api_timestamp(col(name).cast("string")).isNull())
    return extract.select(F.col("run_id").cast("long").alias("run_id"), *cols, bad_date.alias("_bad_date"))


def load_extract(extract: DataFrame, crawl_runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed raw rows of every accepted run, with their run_id, and an account of all runs.

    The account has one row per run in ``crawl_runs`` or the extract: run_id,
    search_area, loaded_at, rows_offered (repeats included), rows_loaded,
    bad_date_rows and outcome: the first that applies of 'no_rows',
    'no_load_time', 'bad_date', 'conflicting_rows' and 'loaded'.
    """
    payload = [c for c in RAW_COLUMNS if c != "loaded_at"]
    count = F.count(F.lit(1))
    # Each different row once, with how often it came; read for the account and again for the output.
    rows = pin(
        typed_extract(extract).groupBy("run_id", *payload).agg(count.alias("_n"), F.count_if("_bad_date").alias("_bad")), "typed_extract"
    )
    listings = rows.groupBy("run_id", "listing_id").agg(count.alias("_rows"), F.sum("_n").alias("_n"), F.sum("_bad").alias("_bad"))
    offered = listings.groupBy("run_id").agg(
        F.sum("_n").alias("_offered"), F.sum("_bad").alias("_bad"), F.sum("_rows").alias("_different"), F.max("_rows").alias("_most")
    )
    runs = crawl_runs.select(F.col("run_id").cast("long").alias("run_id"), "search_area", "loaded_at")
    outcome = (
        F.when(F.col("_offered").isNull(), "no_rows")
        .when(F.col("loaded_at").isNull(), "no_load_time")
        .when(F.col("_bad") > 0, "bad_date")
        .when(F.col("_most") > 1, "conflicting_rows")
        .otherwise("loaded")
    )
    counted = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    account = pin(
        runs.join(offered, "run_id", "full").select(
            "run_id",
            "search_area",
            "loaded_at",
            counted("_offered").alias("rows_offered"),
            F.when(outcome == "loaded", F.col("_different")).otherwise(0).cast("long").alias("rows_loaded"),
            counted("_bad").alias("bad_date_rows"),
            outcome.alias("outcome"),
        ),
        "load_account",
    )
    accepted = account.where("outcome = 'loaded'").select("run_id", "loaded_at")
    return rows.join(accepted, "run_id").select("run_id", *RAW_COLUMNS), account


def write_raw_layer(rows: DataFrame, path: str) -> None:
    """Add runs to the raw layer; a run already present is replaced, never doubled."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path)


def read_raw_layer(spark, path: str) -> DataFrame:
    """The raw layer with its declared columns, whatever runs it holds, also none."""
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(RAW_COLUMNS)
