"""Best-two-fit packing of tokenized documents into sequences of fixed capacity.

Lengths are whole numbers up to the capacity, so the driver plans on a histogram
of lengths, whose size doesn't grow with the corpus.  A plan holds bin patterns
with how often each is used.  Executors then number the pieces of each length
and look up the place that the plan gives to that number.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.llm.batches import offsets, text_steps
from rentgrid.llm.word_ids import text_encoder
from rentgrid.session import pin

PIECES = "array<struct<piece:int,start:long,length:long,ids:binary,doc_tokens:long>>"
# Bytes of text whose distinct words are looked up together.
STEP_BYTES = 8 << 20


def cut_pieces(ids: np.ndarray, at: np.ndarray, capacity: int, end_id: int) -> pa.Array:
    """Lists of pieces, one per text, over the ids of all texts."""
    ids = np.insert(ids, at[1:], np.uint32(end_id)).astype("<u4")
    at = at + np.arange(len(at))
    n = -(-np.diff(at) // capacity)
    first = offsets(n)
    piece = np.arange(first[-1]) - np.repeat(first[:-1], n)
    # All pieces but the first are full, so their ends count back from the text's end.
    end = np.repeat(at[1:], n) - (np.repeat(n, n) - 1 - piece) * capacity
    start = np.maximum(end - capacity, np.repeat(at[:-1], n))
    edges = pa.py_buffer((np.r_[start, at[-1]] * 4).astype(np.int32))
    columns = {
        "piece": pa.array(piece, pa.int32()),
        "start": pa.array(start - np.repeat(at[:-1], n)),
        "length": pa.array(end - start),
        "ids": pa.Array.from_buffers(pa.binary(), len(start), [None, edges, pa.py_buffer(ids)]),
        "doc_tokens": pa.array(np.repeat(np.diff(at), n)),
    }
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.StructArray.from_arrays([*columns.values()], [*columns]))


def tokenized_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, text_col: str = "text"
) -> DataFrame:
    """One row per piece: the other columns, then ``piece``, ``start``, ``length``, ``ids`` and ``doc_tokens``.

    A document is its token ids and ``end_id``; a NULL or empty text is ``end_id``
    alone.  Only documents above the capacity are cut; then all pieces but the
    first are full.  ``ids`` holds little-endian unsigned 32-bit numbers and
    ``doc_tokens`` the length of the whole document.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    @F.arrow_udf(PIECES)
    def pieces(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = text_encoder(tokenizer_path)
        for column in columns:
            steps = [cut_pieces(*encoder(step), capacity, end_id) for step in text_steps(column, STEP_BYTES)]
            yield pa.concat_arrays(steps or [cut_pieces(np.zeros(0, np.uint32), np.zeros(1, np.int64), capacity, end_id)])

    added = ["piece", "start", "length", "ids", "doc_tokens"]
    others = [c for c in docs.columns if c not in (text_col, *added)]
    return docs.select(*others, F.inline(pieces(F.col(text_col)))).select(*others, *added)


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, Counter]]:
    """Bin patterns (how many bins, items of each length in one) that use up all ``counts``.

    Each bin starts with the longest item left and takes the longest that still
    fits until none does.  Then its shortest item gives way to two unpacked ones
    if they fill the widened gap better.  A pattern repeats while its items last.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    at = np.arange(capacity + 1)
    while left.any():
        free, items, gap = left.copy(), Counter(), capacity
        while gap and (fits := np.flatnonzero(free[: gap + 1])).size:
            length = int(fits[-1])
            n = int(min(gap // length, free[length]))
            items[length] += n
            free[length] -= n
            gap -= n * length
        if gap and items.total() > 1:
            shortest = min(items)
            room = gap + shortest
            longest_within = np.maximum.accumulate(np.where(free > 0, at, 0))
            one = np.flatnonzero(free[:room])
            other = longest_within[room - one]
            short = (other == one) & (free[one] < 2)  # an item can't be its own partner
            other[short] = longest_within[np.maximum(other[short] - 1, 0)]
            both = np.where(other > 0, one + other, 0)
            if both.size and both.max() > shortest:
                best = int(both.argmax())
                items -= Counter([shortest])
                items.update([int(one[best]), int(other[best])])
        times = min(int(left[length]) // n for length, n in items.items())
        for length, n in items.items():
            left[length] -= times * n
        plan.append((times, items))
    return plan


def places(plan: list[tuple[int, Counter]]) -> np.ndarray:
    """Rows (length, first number, items in a bin, first bin, offset), sorted, one per pattern and length."""
    used, rows, bins = Counter(), [], 0
    for times, items in plan:
        offset = 0
        for length, n in sorted(items.items(), reverse=True):
            rows.append((length, used[length], n, bins, offset))
            used[length] += times * n
            offset += n * length
        bins += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def numbered(
    pieces: DataFrame, capacity: int, length_col: str = "length", order_by: tuple[str, ...] = ()
) -> tuple[DataFrame, dict[int, int]]:
    """The rows, stored once, with ``_number`` (from 0 among those of equal length), and how many there are of each length."""
    spark = pieces.sparkSession
    keys = [F.col(c) for c in order_by or pieces.columns]
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One length may hold most pieces: they are numbered slice by slice.
    stored = pin(pieces.withColumn("_slice", F.pmod(F.xxhash64(*keys), F.lit(slices))), "pieces")
    sizes = stored.groupBy(F.col(length_col).alias("_length"), "_slice").agg(F.count("*").alias("_n"))
    counts = {r[0]: r[1] for r in sizes.groupBy("_length").agg(F.sum("_n")).limit(capacity + 1).collect()}
    if any(length is None or not 1 <= length <= capacity for length in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")

    before = Window.partitionBy("_length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_length", F.col("_slice").alias("_of"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(length_col, "_slice").orderBy(*keys)
    rows = stored.withColumn("_row", F.row_number().over(within) - 1).join(
        starts, (F.col(length_col) == F.col("_length")) & (F.col("_slice") == F.col("_of"))
    )
    return rows.select(*pieces.columns, (F.col("_before") + F.col("_row")).cast("long").alias("_number")), counts


def look_up(rows: np.ndarray, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset that the table ``places`` gives to the pieces of these lengths and numbers."""
    key = lambda a, b: a.astype(np.int64) << 48 | b
    rows = rows[np.searchsorted(key(rows[:, 0], rows[:, 1]), key(length, number), side="right") - 1]
    nth = number - rows[:, 1]
    return rows[:, 3] + nth // rows[:, 2], rows[:, 4] + nth % rows[:, 2] * length


def pack(pieces: DataFrame, capacity: int = 2048, length_col: str = "length", order_by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows whose length is 1 up to the capacity.

    Items of equal length are interchangeable.  ``order_by`` names columns that
    tell rows apart, which makes the result repeatable.  The rows are stored once
    in the shared folder; lengths outside the range raise an error.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows, counts = numbered(pieces, capacity, length_col, order_by)
    table = pieces.sparkSession.sparkContext.broadcast(places(plan_bins(counts, capacity)))

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        found = look_up(table.value, length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], ["sequence_id", "offset"])

    placed = rows.withColumn("_place", place(F.col(length_col).cast("long"), "_number"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
