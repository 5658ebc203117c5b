"""Dense surrogate keys 1..n in a stated order, without a single-partition sort.

A global ``row_number()`` moves every row into one task.  Instead the rows are
range-partitioned and sorted by the natural key, the layout is written once to the
shared checkpoint folder (range bounds are sampled, so a recomputation could
partition differently), each row gets its position inside its partition, and
a prefix sum of the per-partition counts (one row per partition, a proven
small table) is broadcast back as the partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.session import pin

_ID_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33


def _as_order(c) -> Column:
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c


def assign_dense_keys(
    df: DataFrame,
    order_by: list,
    key_col: str,
) -> DataFrame:
    """Add ``key_col`` numbering rows 1..n in ``order_by`` order (NULLs last).

    Rows that tie on ``order_by`` take consecutive keys; pass a total order for
    keys that repeat across reruns.  The result is checkpointed.
    """
    order = [_as_order(c) for c in order_by]
    # Without a fixed number, adaptive execution merges small neighbouring ranges.
    placed = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    # The positions are stored with the rows, so reading them back in any
    # split gives the same keys.
    placed = pin(placed, "keys", compression="zstd")
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    keyed = placed.join(F.broadcast(offsets), "_part").withColumn(
        key_col,
        F.col("_offset") + (F.col("_row") - F.shiftleft(F.col("_part").cast("long"), _ID_BITS)) + 1,
    )
    return keyed.drop("_part", "_row", "_offset")
