"""Removing word windows that earlier documents already hold.

Documents are dealt into blocks of neighbouring ids.  A block hashes every window
by Rabin-Karp and sends each distinct hash once, packed by bucket.  The bucket's
task sees which block holds a hash first and answers with one bit per hash.  The
block then merges the windows seen before into maximal intervals and cuts them.
A window shared by many documents so costs one hash per block, not per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.llm.batches import encoded, merged_runs, offsets

# Neighbouring ids in a block, as a power of two.
BLOCK_BITS = 8
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)  # odd, so they have inverses modulo 2**64
LAST = (1 << 62) - 1


def rolling_hashes(codes: np.ndarray, window: int, base: int) -> np.ndarray:
    """Rabin-Karp hash, modulo 2**64, of each run of ``window`` codes."""
    n = len(codes)
    if n < window:
        return np.zeros(0, np.uint64)
    power = lambda b: np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, b, np.uint64)])
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(codes * power(base), out=total[1:])
    found = (total[window:] - total[:-window]) * power(pow(base, -1, 1 << 64))[: n - window + 1]
    found ^= found >> np.uint64(32)
    found *= np.uint64(BASES[0])
    return found ^ found >> np.uint64(29)


class Block:
    """The windows of a block's documents, in order of id, and their distinct hashes by bucket."""

    def __init__(self, table: pa.Table, window: int, buckets: int):
        # Rows without an id come last.  Equal ids don't count against each other.
        ids = np.array([LAST if i is None else i for i in table["id"].to_pylist()], np.int64)
        self.order = np.argsort(ids, kind="stable")
        self.ids = table["id"].take(pa.array(self.order))
        ids = ids[self.order]
        self.words = [t.split() for t in encoded(table["text"].take(pa.array(self.order)))]
        self.at = offsets([len(w) for w in self.words])
        codes = np.frombuffer(b"".join([xxhash.xxh3_64_digest(w) for words in self.words for w in words]), np.uint64)
        hashes, second = (rolling_hashes(codes, window, b) for b in BASES)
        of = np.repeat(np.arange(len(self.words)), np.diff(self.at))[: len(hashes)]
        inside = np.flatnonzero(np.arange(len(hashes)) + window <= self.at[of + 1])
        bucket = (second[inside] % np.uint64(buckets)).astype(np.int64)
        by_hash = np.lexsort((hashes[inside], bucket))  # stable: equal hashes stay in order of id
        self.starts, hashes, self.bucket = inside[by_hash], hashes[inside][by_hash], bucket[by_hash]
        new = np.r_[True, (hashes[1:] != hashes[:-1]) | (self.bucket[1:] != self.bucket[:-1])][: len(hashes)]
        self.distinct = np.cumsum(new) - 1
        self.first = np.flatnonzero(new)
        self.hashes = hashes[self.first]
        own = ids[of[self.starts]]
        self.earlier_here = own > own[self.first][self.distinct]

    def packed(self) -> Iterator[tuple[int, bytes]]:
        buckets = self.bucket[self.first]
        edges = np.flatnonzero(np.diff(buckets, prepend=-1))
        for start, end in zip(edges, [*edges[1:], len(buckets)]):
            yield int(buckets[start]), self.hashes[start:end].tobytes()


def remove_repeated_windows(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text", buckets: int | None = None
) -> DataFrame:
    """Cut each word covered by a window of words that also starts in a document with a smaller id.

    Returns the id, ``n_words``, ``removed`` (maximal intervals of word positions) and
    ``kept`` (the other words, joined by one blank).  Words end at ASCII white space
    and are compared as they are; windows are judged on the input.  NULL texts have no
    words.  Ids are whole numbers; rows with equal ids don't count against each other,
    and a missing id counts as the largest.

    A window is known by its hash and its bucket, which an independent second hash
    chooses.  ``buckets`` defaults to four for each shuffle partition.
    """
    spark = docs.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Rows without an id could be many: they are dealt by their text.
    spread = F.lit(LAST) + F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    blocks = rows.select(F.coalesce(F.shiftright("id", BLOCK_BITS), spread).alias("block"), "id", "text")

    def send(table: pa.Table) -> pa.Table:
        packed = list(Block(table, window, buckets).packed())
        block = table["block"][0].as_py()
        return pa.table({
            "bucket": pa.array([b for b, _ in packed], pa.int64()),
            "block": pa.array([block] * len(packed), pa.int64()),
            "hashes": pa.array([h for _, h in packed], pa.binary()),
        })

    def judge(table: pa.Table) -> pa.Table:
        blocks = np.minimum(table["block"].to_numpy(), LAST)
        lists = [np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist()]
        at = offsets([len(x) for x in lists])
        block = np.repeat(blocks, np.diff(at))
        order = np.lexsort((block, hashes := np.concatenate(lists)))
        new = np.r_[True, np.diff(hashes[order]) != 0]
        first = block[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
        seen = np.zeros(len(order), bool)
        seen[order] = block[order] > first
        bits = [np.packbits(seen[a:b]).tobytes() if seen[a:b].any() else b"" for a, b in zip(at, at[1:])]
        return pa.table({"block": table["block"], "bucket": table["bucket"], "seen": pa.array(bits, pa.binary())})

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({n: pa.array([], t) for n, t in zip(result.names, result.types)})
        block = Block(table, window, buckets)
        seen = np.zeros(len(block.hashes), bool)
        sizes = offsets(np.bincount(block.bucket[block.first], minlength=buckets))
        for bucket, bits in zip(answers["bucket"].to_pylist(), answers["seen"].to_pylist()):
            if bits:
                start, end = sizes[bucket], sizes[bucket + 1]
                seen[start:end] = np.unpackbits(np.frombuffer(bits, np.uint8), count=end - start)
        starts = np.sort(block.starts[block.earlier_here | seen[block.distinct]])
        starts, ends = merged_runs(starts, starts + window)
        of = np.searchsorted(block.at, starts, side="right") - 1
        removed, kept = [[] for _ in block.words], [None] * len(block.words)
        # Windows of neighbouring documents may adjoin: intervals end with the document.
        for d, start, end in zip(of.tolist(), starts.tolist(), ends.tolist()):
            while start < end:
                here = min(end, int(block.at[d + 1]))
                if start < here:
                    removed[d].append((start - int(block.at[d]), here - int(block.at[d])))
                start, d = here, d + 1
        for d, words in enumerate(block.words):
            at, left = 0, []
            for start, end in removed[d]:
                left += words[at:start]
                at = end
            kept[d] = b" ".join(left + words[at:]).decode()
        return pa.table([
            block.ids,
            pa.array([len(w) for w in block.words], pa.int64()),
            pa.array([[{"start": a, "end": b} for a, b in r] for r in removed], result.field("removed").type),
            pa.array(kept, pa.string()),
        ], schema=result)

    result = pa.schema([
        ("id", pa.int64()), ("n_words", pa.int64()),
        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.string()),
    ])
    sent = blocks.groupBy("block").applyInArrow(send, "bucket long, block long, hashes binary")
    answers = sent.groupBy("bucket").applyInArrow(judge, "block long, bucket long, seen binary")
    done = blocks.groupBy("block").cogroup(answers.where("seen <> X''").groupBy("block")).applyInArrow(
        cut, "id long, n_words long, removed array<struct<start:long,end:long>>, kept string"
    )
    return done.withColumnRenamed("id", id_col)
