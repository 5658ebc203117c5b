"""Packing by non-negative least squares on the histogram of lengths.

Combinations of up to three lengths that exactly fill a window (the capacity or a
smaller power of two, which needs no padding either) are repeated as often as a
least-squares fit to the histogram asks for.  What rounding leaves is packed
greedily, and only what still doesn't fill its sequences is cut.  The driver sees
the histogram alone, whose size doesn't grow with the corpus.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.llm.packing import look_up, numbered, places, plan_bins

PARTS = "array<struct<sequence_id:long,offset:long,from:long,size:long>>"


def filling_combinations(counts: dict[int, int], capacity: int, most: int = 200) -> list[tuple[int, ...]]:
    """Up to two lengths at hand that add up to a window; three among the ``most`` commonest."""
    windows = {capacity} | {1 << i for i in range(capacity.bit_length()) if 1 << i <= capacity}
    common = sorted(sorted(counts, key=lambda length: (-counts[length], length))[:most])
    found = []
    for window in sorted(windows, reverse=True):
        found += [(window,)] if window in counts else []
        found += [(a, window - a) for a in counts if 2 * a <= window and window - a in counts]
        found += [(a, b, window - a - b) for i, a in enumerate(common) for b in common[i:] if a + 2 * b <= window and window - a - b in counts]
    return found


def fitted_repeats(combinations: list[tuple[int, ...]], counts: dict[int, int], sweeps: int = 20) -> list[float]:
    """Repeats (0 or more) whose use of each length comes closest to ``counts``, by coordinate descent on the squares."""
    left = {length: float(n) for length, n in counts.items()}
    repeats = [0.0] * len(combinations)
    sized = [(lengths, sum(v * v for v in Counter(lengths).values())) for lengths in combinations]
    for _ in range(sweeps):
        moved = 0.0
        for i, (lengths, square) in enumerate(sized):
            step = max(sum([left[length] for length in lengths]) / square, -repeats[i])
            if step:
                repeats[i] += step
                for length in lengths:
                    left[length] -= step
                moved = max(moved, abs(step))
        if moved < 0.25:
            break
    return repeats


def plan_windows(counts: dict[int, int], capacity: int, most_padding: float = 0.002) -> tuple[list[tuple[int, Counter]], dict[int, int]]:
    """Patterns (how many sequences, pieces of each length in one) without much padding, and the pieces that fit none."""
    left, plan = dict(counts), []
    combinations = filling_combinations(counts, capacity)
    repeats = fitted_repeats(combinations, counts)
    for i in sorted(range(len(combinations)), key=lambda i: -repeats[i]):
        items = Counter(combinations[i])
        times = min(round(repeats[i]), *[left[length] // n for length, n in items.items()])
        if times > 0:
            plan.append((times, items))
            for length, n in items.items():
                left[length] -= times * n
    loose = Counter()
    for times, items in plan_bins(left, capacity):
        if capacity - sum(length * n for length, n in items.items()) <= most_padding * capacity:
            plan.append((times, items))
        else:
            loose.update({length: times * n for length, n in items.items()})
    return plan, dict(loose)


class Layout:
    """Where each piece goes: whole into a pattern's place, or into the stream of loose pieces.

    The stream is cut into full sequences, and its rest into powers of two.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        plan, loose = plan_windows(counts, capacity)
        self.capacity, self.table, self.bins = capacity, places(plan), sum(times for times, _ in plan)
        # By length: how many pieces are in patterns, and where the loose ones start in the stream.
        self.placed, self.stream = np.zeros(capacity + 1, np.int64), np.zeros(capacity + 1, np.int64)
        total = 0
        for length, n in counts.items():
            self.placed[length] = n - loose.get(length, 0)
            self.stream[length] = total
            total += length * loose.get(length, 0)
        self.full, rest = divmod(total, capacity)
        sizes = [1 << i for i in reversed(range(capacity.bit_length())) if rest >> i & 1]
        self.ends = np.cumsum([0, *sizes])

    def window_at(self, at: np.ndarray) -> np.ndarray:
        """Number of the stream's window that holds each position."""
        beyond = np.searchsorted(self.ends, at - self.full * self.capacity, side="right") - 1
        return np.where(at < self.full * self.capacity, at // self.capacity, self.full + beyond)

    def start_of(self, window: np.ndarray) -> np.ndarray:
        small = np.clip(window - self.full, 0, len(self.ends) - 1)
        return np.minimum(window, self.full) * self.capacity + self.ends[small]

    def parts(self, length: np.ndarray, number: np.ndarray) -> pa.Array:
        """For each piece the parts it is cut into, one for most."""
        loose = number >= self.placed[length]
        at = np.where(loose, self.stream[length] + (number - self.placed[length]) * length, 0)
        first = self.window_at(at)
        n = np.where(loose, self.window_at(at + length - 1) - first + 1, 1)
        rows = np.repeat(np.arange(len(length)), n)
        window = first[rows] + np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)
        begin = np.maximum(at[rows], self.start_of(window))
        size = np.minimum(at[rows] + length[rows], self.start_of(window + 1)) - begin
        found = np.array([window + self.bins, begin - self.start_of(window), begin - at[rows], size])
        whole = ~loose[rows]
        if whole.any():
            own = length[rows][whole]
            found[:, whole] = [*look_up(self.table, own, number[rows][whole]), np.zeros_like(own), own]
        parts = pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "offset", "from", "size"])
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n)], pa.int32()), parts)


def pack_by_histogram(pieces: DataFrame, capacity: int = 4096, order_by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``start``, ``length`` (1 up to the capacity) and ``ids``.

    A sequence is full but for 0.2 % at most, or its length is a power of two.  A row
    that is cut appears once per part, with the part's start, length and ids.
    ``order_by`` names columns that tell rows apart, which makes the result
    repeatable.  An empty table gives an empty one; other lengths raise an error.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows, counts = numbered(pieces, capacity, order_by=order_by)
    layout = pieces.sparkSession.sparkContext.broadcast(Layout(counts, capacity))

    @F.arrow_udf(PARTS)
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        return layout.value.parts(length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False))

    part = rows.select("*", F.inline(place("length", "_number")))
    changed = {
        "start": F.col("start") + F.col("from"),
        "length": F.col("size"),
        "ids": F.when(F.col("size") == F.col("length"), F.col("ids")).otherwise(F.expr("substring(ids, int(4 * from + 1), int(4 * size))")),
    }
    return part.select(*[changed.get(c, F.col(c)).alias(c) for c in pieces.columns], "sequence_id", "offset")
