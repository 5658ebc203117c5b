"""Removing repeated byte strings with suffix arrays built by two-stage sorting.

Equal strings must meet in one task without moving every suffix.  Each window of
bytes therefore names an anchor: the substring in it with the smallest hash.
Blocks of neighbouring documents first send only their distinct anchors.  For
anchors that occur again, the text around them (all windows that name them) goes
to the anchor's bucket, each distinct piece once per block.  The bucket sorts the
suffixes of its pieces: directly only those smaller than their successors, the
rest by scans over the buckets of first bytes.  Neighbours with a common prefix of
a whole window are repeats, and all but the earliest are cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentgrid.llm.batches import encoded, merged_runs, offsets

BLOCK_BITS = 8
LAST = 1 << 62
# Anchor length in bytes, and window starts handled in one step.
ANCHOR = 32
STEP = 1 << 21
FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def two_stage_order(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes at ``starts`` (a mask over ``text``), ordered by at least ``depth`` bytes."""
    n = len(text)
    at = np.arange(n)
    change = np.r_[text[:-1] != text[1:], True]
    decided = np.minimum.accumulate(np.where(change, at, n)[::-1])[::-1]
    smaller = np.r_[text[:-1] < text[1:], False][decided]
    # A larger suffix is induced from its successor, so runs of them need the next smaller one.
    stop = np.minimum.accumulate(np.where(smaller, at, n)[::-1])[::-1]
    edges = np.zeros(n + 2, np.int64)
    np.add.at(edges, at[starts], 1)
    np.add.at(edges, np.minimum(stop[starts], n - 1) + 1, -1)
    needed = np.cumsum(edges[:n]) > 0

    direct = np.flatnonzero(needed & smaller)
    padded = np.r_[text, np.zeros(depth, np.uint8)]
    keys = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(keys.view(f"S{depth}").ravel(), kind="stable")]
    direct_at = np.searchsorted(text[direct], np.arange(257))

    rest = needed & ~smaller
    begin = offsets(np.bincount(text[rest], minlength=256))
    head, induced = begin[:-1].copy(), np.empty(int(begin[-1]), np.int64)

    def induce(positions: np.ndarray) -> None:
        positions = positions[positions >= 0]
        positions = positions[rest[positions]]
        if len(positions):
            first = text[positions]
            order = np.argsort(first, kind="stable")
            counts = np.bincount(first, minlength=256)
            first = first[order]
            induced[head[first] + np.arange(len(first)) - offsets(counts)[first]] = positions[order]
            head[:] += counts

    induce(np.array([n - 1]))
    ordered = []
    for byte in np.unique(text[needed]).tolist():
        done = begin[byte]
        while done < head[byte]:
            done, batch = head[byte], induced[done : head[byte]]
            induce(batch - 1)
        own = direct[direct_at[byte] : direct_at[byte + 1]]
        induce(own - 1)
        ordered += [induced[begin[byte] : begin[byte + 1]], own]
    order = np.concatenate(ordered) if ordered else at[:0]
    return order[starts[order]]


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Common prefix of each suffix with the one before it, up to ``depth``; 0 for the first."""
    view = np.lib.stride_tricks.sliding_window_view(text, depth)
    out = np.zeros(len(order), np.int64)
    for i in range(1, len(order), 1 << 16):
        now = order[i : i + (1 << 16)]
        differ = view[now] != view[order[i - 1 : i - 1 + len(now)]]
        out[i : i + len(now)] = np.where(differ.any(axis=1), differ.argmax(axis=1), depth)
    return out


def in_order(table: pa.Table) -> tuple[list[int], list[bytes]]:
    """Row numbers by id, then text; and the texts in that order."""
    ids, texts = table["_id"].to_pylist(), encoded(table["_text"])
    order = sorted(range(len(ids)), key=lambda i: (LAST if ids[i] is None else ids[i], texts[i]))
    return order, [texts[i] for i in order]


class ByteBlock:
    """The texts of a block in order of id, and the pieces around their anchors."""

    def __init__(self, table: pa.Table, window: int, buckets: int):
        _, self.texts = in_order(table)
        self.data = b"".join(self.texts)
        self.at = offsets([len(t) for t in self.texts])
        self.buckets = buckets
        parts = [self.anchors(a, window) for a in range(0, len(self.data) - window + 1, STEP)]
        self.hash, self.start, self.end = (np.concatenate(x) if parts else np.zeros(0, np.int64) for x in zip(*parts or [[()] * 3] * 3))
        self.hash = self.hash.astype(np.uint64)

    def anchors(self, begin: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor hash, start and end of the pieces whose windows start in one step."""
        data = np.frombuffer(self.data, np.uint8)[begin : begin + STEP + window - 1]
        words = np.ndarray((len(data) - 7,), "<u8", data.tobytes(), strides=(1,)).copy()
        n = len(data) - ANCHOR + 1
        hashes = np.zeros(n, np.uint64)
        for i, factor in enumerate(FACTORS):
            hashes = (hashes ^ hashes >> np.uint64(29)) * factor + words[8 * i : 8 * i + n] * factor
        hashes ^= hashes >> np.uint64(32)
        # The smaller hash wins, then the place further left: both depend on the window alone.
        least = (hashes & np.uint64(0xFFFFFFFF)) << np.uint64(32) | np.arange(n, dtype=np.uint64)
        width, wanted = 1, window - ANCHOR + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        starts = np.arange(len(chosen)) + begin
        of = np.searchsorted(self.at, starts, side="right")
        inside = starts + window <= self.at[of]
        chosen[~inside] = -1
        new = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (of[1:] != of[:-1])])
        last = np.r_[new[1:], len(chosen)] - 1
        new, last = new[chosen[new] >= 0], last[chosen[new] >= 0]
        return hashes[chosen[new]], starts[new], starts[last] + window

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct anchor hashes in order of bucket, each anchor's place among them, and their buckets."""
        hashes, of = np.unique(self.hash, return_inverse=True)
        # Anchors were chosen for small lower halves of their hashes; the upper halves are spread evenly.
        bucket = (hashes >> np.uint64(32)) % np.uint64(self.buckets)
        order = np.argsort(bucket, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return hashes[order], place[of], bucket[order].astype(np.int64)


ANCHORS = "bucket long, block long, hashes binary"
ANSWERS = "block long, bucket long, again binary"
PIECES = "bucket long, block long, text binary, sizes binary, starts binary, copies binary"
CUTS = "block long, starts binary, ends binary"


def _by_bucket(bucket: np.ndarray, buckets: int) -> list[tuple[int, int, int]]:
    at = np.searchsorted(bucket, np.arange(buckets + 1))
    return [(b, int(at[b]), int(at[b + 1])) for b in np.unique(bucket).tolist()]


def _ints(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x, np.int64) for x in column.to_pylist()]


def remove_repeated_bytes(
    docs: DataFrame, window: int = 100, id_col: str = "doc_id", text_col: str = "text", buckets: int | None = None
) -> DataFrame:
    """Cut each byte covered by a ``window``-byte string that also starts earlier.

    Earlier means a smaller id, or the same text and an earlier start.  Matches lie
    within one text and are judged on the input; overlapping ones count.  Returns the
    other columns with ``n_bytes``, ``removed`` (maximal intervals of byte positions)
    and ``kept`` (the other bytes, which may cut a character).  NULL texts are empty.
    Ids are whole numbers.  Rows with equal ids are ordered by text; rows without an
    id come last.  Columns already named like a new one are replaced.
    """
    if window < ANCHOR:
        raise ValueError(f"window must be at least {ANCHOR} bytes")
    buckets = buckets or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    added = T._parse_datatype_string("n_bytes long, removed array<struct<start:long,end:long>>, kept binary").fields
    others = [f for f in docs.schema if f.name not in {text_col, *(a.name for a in added)}]
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"), *[F.col(f.name) for f in others])
    spread = F.lit(LAST) + F.pmod(F.xxhash64("_text"), F.lit(1 << 20))
    blocks = rows.select(F.coalesce(F.shiftright("_id", BLOCK_BITS), spread).alias("_block"), "*")

    def send_anchors(table: pa.Table) -> pa.Table:
        hashes, place, bucket = ByteBlock(table, window, buckets).distinct()
        # An anchor that the block itself repeats is sent twice, and so counts as repeated.
        times = np.minimum(np.bincount(place, minlength=len(hashes)), 2)
        block = table["_block"][0].as_py()
        packed = [(b, block, np.repeat(hashes[i:j], times[i:j]).tobytes()) for b, i, j in _by_bucket(bucket, buckets)]
        return pa.table([pa.array(x, t) for x, t in zip(zip(*packed) if packed else [[]] * 3, (pa.int64(), pa.int64(), pa.binary()))], ["bucket", "block", "hashes"])

    def judge_anchors(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
        _, of, n = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        again, at = n[of] > 1, offsets([len(x) for x in lists])
        answers = []
        for hashes, a, b in zip(lists, at, at[1:]):
            answers.append(np.packbits(again[a:b][np.r_[True, hashes[1:] != hashes[:-1]]]).tobytes())
        return pa.table({"block": table["block"], "bucket": table["bucket"], "again": pa.array(answers, pa.binary())})

    def send_pieces(table: pa.Table, answers: pa.Table) -> pa.Table:
        packed = []
        if table.num_rows and answers.num_rows:
            block = ByteBlock(table, window, buckets)
            hashes, place, bucket = block.distinct()
            again = np.zeros(len(hashes), bool)
            at = np.searchsorted(bucket, np.arange(buckets + 1))
            for b, bits in zip(answers["bucket"].to_pylist(), answers["again"].to_pylist()):
                again[at[b] : at[b + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=at[b + 1] - at[b])
            chosen = np.flatnonzero(again[place])
            chosen = chosen[np.argsort(bucket[place[chosen]], kind="stable")]
            for b, i, j in _by_bucket(bucket[place[chosen]], buckets):
                first, copies = {}, []
                for start, end in zip(block.start[chosen[i:j]].tolist(), block.end[chosen[i:j]].tolist()):
                    if first.setdefault(block.data[start:end], start) != start:
                        copies += [start, end]
                numbers = [np.array(x, np.int64).tobytes() for x in ([len(x) for x in first], [*first.values()], copies)]
                packed.append((b, table["_block"][0].as_py(), b"".join(first), *numbers))
        kinds = [pa.int64()] * 2 + [pa.binary()] * 4
        return pa.table([pa.array(x, t) for x, t in zip(zip(*packed) if packed else [[]] * 6, kinds)], ["bucket", "block", "text", "sizes", "starts", "copies"])

    def judge_pieces(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        blocks, texts = table["block"].to_pylist(), table["text"].to_pylist()
        cuts = [[c.reshape(-1, 2)] for c in _ints(table["copies"])]
        first, where = {}, []
        for row, (text, sizes, starts) in enumerate(zip(texts, _ints(table["sizes"]), _ints(table["starts"]))):
            at = offsets(sizes).tolist()
            later = []
            for a, b, start in zip(at, at[1:], starts.tolist()):
                piece = text[a:b]
                if piece in first:
                    later.append((start, start + b - a))
                else:
                    first[piece] = None
                    where.append((row, start))
            cuts[row].append(np.array(later, np.int64).reshape(-1, 2))
        text = np.frombuffer(b"".join(first), np.uint8)
        at = offsets([len(x) for x in first])
        piece = np.repeat(np.arange(len(first)), np.diff(at))
        order = two_stage_order(text, np.arange(len(text)) + window <= at[piece + 1], window)
        group = np.cumsum(common_prefixes(text, order, window) < window)
        row, start = np.array(where, np.int64).reshape(-1, 2).T
        row, start = row[piece[order]], start[piece[order]] + order - at[piece[order]]
        by_age = np.lexsort((start, row, group))
        later = by_age[np.r_[False, np.diff(group[by_age]) == 0][: len(by_age)]]
        later = later[np.argsort(row[later], kind="stable")]
        edges = np.searchsorted(row[later], np.arange(len(blocks) + 1))
        for i in range(len(blocks)):
            own = start[later[edges[i] : edges[i + 1]]]
            cuts[i].append(np.stack([own, own + window], axis=1))
        runs = [merged_runs(*np.concatenate(c).T) for c in cuts]
        return pa.table({"block": table["block"], "starts": [a.tobytes() for a, _ in runs], "ends": [b.tobytes() for _, b in runs]})

    def cut(table: pa.Table, cuts: pa.Table) -> pa.Table:
        order, texts = in_order(table)
        at = offsets([len(t) for t in texts])
        starts, ends = merged_runs(*(np.concatenate([np.zeros(0, np.int64), *_ints(cuts[c])]) for c in ("starts", "ends")))
        removed = [[] for _ in order]
        for d, start, end in zip((np.searchsorted(at, starts, side="right") - 1).tolist(), starts.tolist(), ends.tolist()):
            while start < end:  # cuts of neighbouring texts may adjoin
                here = min(end, int(at[d + 1]))
                if start < here:
                    removed[d].append({"start": start - int(at[d]), "end": here - int(at[d])})
                start, d = here, d + 1
        kept = []
        for text, spans in zip(texts, removed):
            edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        taken = table.take(pa.array(order, pa.int64()))
        columns = [taken[f.name] for f in others] + [
            pa.array(np.diff(at)),
            pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            pa.array(kept, pa.binary()),
        ]
        return pa.table(columns, [f.name for f in [*others, *added]])

    anchors = blocks.groupBy("_block").applyInArrow(send_anchors, ANCHORS)
    answers = anchors.groupBy("bucket").applyInArrow(judge_anchors, ANSWERS).withColumnRenamed("block", "_block")
    pieces = blocks.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(send_pieces, PIECES)
    cuts = pieces.groupBy("bucket").applyInArrow(judge_pieces, CUTS).withColumnRenamed("block", "_block")
    return blocks.groupBy("_block").cogroup(cuts.groupBy("_block")).applyInArrow(cut, T.StructType([*others, *added]))
