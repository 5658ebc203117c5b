"""Exact search for hard negatives over blocks of vectors in Hilbert order.

The vectors are stored as Parquet blocks along a Hilbert curve, so that a block
holds neighbours, and a zone map keeps each block's least and greatest value per
dimension.  Interval arithmetic on the zone maps bounds the scores that a block can
give an anchor; only blocks that can hold rows of an anchor's windows are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.session import work_folder

CURVE_DIMENSIONS, CURVE_BITS = 8, 7
ROWS_PER_BLOCK, MOST_BLOCKS = 4096, 1024
# Anchors that are searched for at once, and scores that a task holds at once.
ANCHORS_AT_ONCE, CELLS = 4096, 1 << 22
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each point, given as one row of ``bits``-bit numbers per dimension."""
    x = cells.copy()
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for i in range(len(x)):
            inside = x[i] >> bit & 1 == 1
            swap = np.where(inside, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inside, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(1, bits):
        turn ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for row in x:
            key = key << 1 | row >> bit & 1
    return key


def as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


@dataclass
class Search:
    """Anchors with windows of scores; ``same`` tells whether rows of the anchor's label or of others count."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray  # of each window: the anchor's place in the above
    low: np.ndarray
    high: np.ndarray
    same: bool
    most: int  # rows wanted for each window

    def best(self, found: list[np.ndarray], low: np.ndarray) -> list[np.ndarray]:
        """The first rows of each window among those found; raises ``low`` where it is full."""
        window, score, ids = found
        order = np.lexsort((ids, -score, window))
        window, score, ids = window[order], score[order], ids[order]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        last = rank == self.most - 1
        low[window[last]] = score[last]
        return [x[rank < self.most] for x in (window, score, ids)]

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first rows of each window among all rows of a task."""
        low, found = self.low.copy(), [np.zeros(0, np.int64)] * 3
        most, step = max(1, CELLS // max(1, len(self.anchor))), 32
        for batch in batches:
            ids, labels = batch["id"].to_numpy(), batch["label"].to_numpy()
            rows, start = as_matrix(batch["vector"], self.vectors.shape[1]).astype(self.vectors.dtype), 0
            while start < len(ids):
                # Short steps first: they raise the lower bounds that later rows must reach.
                step = min(2 * step, most)
                part = slice(start, start + step)
                scores = (self.vectors @ rows[part].T)[self.anchor]
                hit = (scores >= low[:, None]) & (scores <= self.high[:, None])
                window, row = np.nonzero(hit)
                own = self.anchor[window]
                fits = ((self.labels[own] == labels[part][row]) == self.same) & (self.ids[own] != ids[part][row])
                window, row = window[fits], row[fits]
                new = [window, scores[window, row].astype(np.int64), ids[part][row]]
                found = self.best([np.concatenate(x) for x in zip(found, new)], low)
                start += step
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["window", "score", "id"])


class Blocks:
    """Stored candidate blocks with their zone maps."""

    def __init__(self, rows: DataFrame):
        """``rows`` has id, label, vector (whole numbers) and whether it is an anchor."""
        self.spark = rows.sparkSession
        spread = rows.select(F.posexplode("vector").alias("d", "x")).groupBy("d").agg(F.count("*"), F.avg("x"), F.stddev_pop("x")).collect()
        self.dimensions, count = max([r[0] + 1 for r in spread], default=1), max([r[1] for r in spread], default=0)
        widest = sorted(spread, key=lambda r: (-r[3], r[0]))[:CURVE_DIMENSIONS]
        dims, middle = [r[0] for r in widest], np.array([r[2] for r in widest])[:, None]
        scale = np.array([max(r[3], 1e-9) for r in widest])[:, None] / (1 << CURVE_BITS - 2)
        dimensions, half = self.dimensions, 1 << CURVE_BITS - 1

        @F.arrow_udf("long")
        def place(vectors: pa.Array) -> pa.Array:
            x = as_matrix(vectors, dimensions)[:, dims].T
            return pa.array(hilbert_key(np.clip((x - middle) / scale + half, 0, 2 * half - 1).astype(np.int64), CURVE_BITS))

        padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(dimensions) - F.size("vector")))
        # One row for each id; the key of equal vectors is spread by the id.
        rows = rows.groupBy("id").agg(F.min(F.struct("label", padded.alias("vector"), "is_anchor")).alias("r")).select("id", "r.*")
        blocks = min(MOST_BLOCKS, -(-count // ROWS_PER_BLOCK) or 1)
        placed = rows.withColumn("_key", place("vector") if widest else F.lit(0)).repartitionByRange(blocks, "_key", "id").drop("_key")
        path = work_folder(self.spark, "vector-blocks")
        placed.withColumn("block", F.spark_partition_id()).write.partitionBy("block").parquet(path)
        self.rows = self.spark.read.schema(rows.withColumn("block", F.lit(0)).schema).parquet(path)

        zones = self.rows.select("block", F.posexplode("vector").alias("d", "x")).groupBy("block", "d").agg(F.min("x"), F.max("x")).collect()
        self.numbers = np.array(sorted({r[0] for r in zones}), np.int64)
        self.least, self.greatest = np.zeros((2, len(self.numbers), self.dimensions), np.int64)
        for block, d, least, greatest in zones:
            i = np.searchsorted(self.numbers, block)
            self.least[i, d], self.greatest[i, d] = least, greatest
        largest = max(abs(int(self.least.min(initial=0))), abs(int(self.greatest.max(initial=0))))
        if self.dimensions * largest**2 >= 1 << 63:
            raise ValueError("scores must fit 64 bits")
        # Sums of products below 2^53 are exact as floating-point numbers.
        self.type = np.float64 if self.dimensions * largest**2 < 1 << 53 else np.int64

    def within_reach(self, search: Search) -> np.ndarray:
        """Numbers of the blocks whose bounds meet a window of the search."""
        up, down = np.maximum(search.vectors, 0), np.minimum(search.vectors, 0)
        least, greatest = self.least.T.astype(self.type), self.greatest.T.astype(self.type)
        upper, lower = up @ greatest + down @ least, up @ least + down @ greatest
        needed = np.zeros(len(self.numbers), bool)
        for i in range(0, len(search.anchor), 1024):
            part = slice(i, i + 1024)
            own = search.anchor[part]
            needed |= ((upper[own] >= search.low[part, None]) & (lower[own] <= search.high[part, None])).any(axis=0)
        return self.numbers[needed]

    def first_rows(self, search: Search, blocks: np.ndarray) -> DataFrame:
        """The first rows of each window in these blocks: window, score, id and rank."""
        shared = self.spark.sparkContext.broadcast(search)
        rows = self.rows.where(F.col("block").isin(blocks.tolist())).select("id", "label", "vector")
        found = rows.mapInArrow(lambda batches: shared.value.scan(batches), "window long, score long, id long")
        rank = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= search.most)

    def find(self, search: Search, home: np.ndarray) -> DataFrame:
        """As ``first_rows`` over all blocks; those around the anchors show first which others matter."""
        if len(home) < len(self.numbers):
            full = self.first_rows(search, home).where(F.col("rank") == search.most).select("window", "score").collect()
            low = search.low.copy()
            low[[r[0] for r in full]] = [r[1] for r in full]
            search = replace(search, low=low)
        return self.first_rows(search, self.within_reach(search))


def mine_hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "vector",
) -> DataFrame:
    """For each anchor and each of its first positives, the first rows of other labels in the positive's window.

    ``rows`` has whole numbers as ids and vectors, ``anchors`` says which are anchors.  A
    row's score is its inner product with the anchor; greater scores come first, ties
    by smaller id.  Positives are the first rows of the anchor's label.  A window goes
    from ``least_percent`` of the positive's score to that score, both included.

    Rows without id, label or vector, or with a NULL in it, take no part.  Of several
    rows with one id that with the smallest label and vector counts.  Shorter vectors
    count as filled up with zeros.  Anchors are worked off in groups of bounded
    size; the driver holds one group and its positives at a time.
    """
    named = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<long>").alias("vector"), anchors.alias("is_anchor")
    )
    blocks = Blocks(named.where("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)"))
    spark, out = rows.sparkSession, work_folder(rows.sparkSession, "hard-negatives")
    spark.createDataFrame([], RESULT).write.parquet(out)
    for group in batched(blocks.rows.where("is_anchor").select("id", "label", "vector", "block").toLocalIterator(), ANCHORS_AT_ONCE):
        ids, labels, home = np.array([r[0] for r in group]), np.array([r[1] for r in group]), np.unique([r[3] for r in group])
        every, limit = np.arange(len(ids)), np.iinfo(np.int64).max
        search = Search(
            ids, labels, np.array([r[2] for r in group], blocks.type), every, np.full(len(ids), -limit), np.full(len(ids), limit), True, positives
        )
        pairs = [(r["window"], r["id"], r["score"]) for r in blocks.find(search, home).collect() if r["score"] >= 0]
        if not pairs:
            continue
        anchor, positive, high = np.array(pairs, np.int64).T
        found = blocks.find(replace(search, anchor=anchor, low=-(-least_percent * high // 100), high=high, same=False, most=negatives), home)
        windows = spark.createDataFrame(
            [*zip(range(len(pairs)), ids[anchor].tolist(), positive.tolist(), high.tolist())],
            "window long, anchor_id long, positive_id long, positive_score long",
        )
        found.join(windows, "window").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(out)
    return spark.read.schema(RESULT).parquet(out)
