"""Finding test phrases in training texts with an FM-index per shard.

Every task codes the words of its texts by the phrases' vocabulary.  A word that
no phrase contains separates matches, so only runs of known words, each at least
as long as the shortest phrase, enter the shard's index.  All phrases are then
searched backwards at once, by ranks in a wavelet tree over the index's last
column, and their places are found from sampled suffix positions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.llm.batches import encoded, merged_runs, offsets, text_steps

# Bytes of test items that the driver gathers and sends out at once; more take more passes.
ITEM_BYTES = 16 << 20
SHARD_BYTES = 16 << 20
SAMPLE_EVERY = 8

# A-Z in lower case; digits, a-z and all bytes above 127 stay; the rest ends a word.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class WaveletTree:
    """Ranks of symbols in a sequence: one level of bits for each binary digit."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for shift in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            bits = symbols >> shift & 1
            self.levels.append((shift, offsets(bits), len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its end."""
        start = np.zeros_like(end)
        for shift, ones, zeros in self.levels:
            up = (symbol >> shift & 1).astype(bool)
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - start


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in order; a 0 ends a comparison, earlier zeros first."""
    n = len(symbols)
    rank = np.where(symbols > 0, symbols.astype(np.int64) + n, np.arange(n))
    width = 1
    while True:
        following = np.zeros(n, np.int64)
        following[:-width] = rank[width:]
        following[symbols == 0] = 0
        order = np.lexsort((following, rank))
        new = np.r_[True, (np.diff(rank[order]) != 0) | (np.diff(following[order]) != 0)]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        if new.all():
            return order
        width = min(2 * width, n - 1)


class FMIndex:
    """Backward search and location over symbols from 1; a 0 stands after each run."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.tree = WaveletTree(self.last, n_symbols)
        self.before = offsets(np.bincount(symbols, minlength=n_symbols))
        # Every few positions are kept, and each run's start, as zeros can't be stepped over.
        self.sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.position = np.where(self.sampled, order, -1)

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.before[symbol] + self.tree.rank(symbol, row)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the index that start with each phrase (equal lengths): first and end."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for column in phrases.T[::-1]:
            low, high = self.step(column, low), self.step(column, high)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The position of each row's suffix, by steps back to a sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while (open_ := np.flatnonzero(~self.sampled[rows])).size:
            rows[open_] = self.step(self.last[rows[open_]], rows[open_])
            steps[open_] += 1
        return self.position[rows] + steps


class Phrases:
    """The windows of test items, as symbols, by length; and the items of each window."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.symbols: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str | None]] = {}
        for item, text in items:
            symbols = [self.symbols.setdefault(w, len(self.symbols) + 1) for w in words_of((text or "").encode())]
            for i in range(max(len(symbols) - window, 0) + 1 if symbols else 0):
                windows.setdefault(tuple(symbols[i : i + window]), set()).add(item)
        self.shortest = min(map(len, windows), default=0)
        self.groups = []
        for length in sorted({len(w) for w in windows}):
            own = [w for w in windows if len(w) == length]
            self.groups.append((np.array(own, np.int64), [sorted(x for x in windows[w] if x is not None) for w in own]))

    def find(self, texts: list[bytes]) -> tuple[np.ndarray, dict[int, list[tuple[int, int, list[str]]]]]:
        """Each text's word count, and (start, end, items) of every match by the text's number."""
        lists = [words_of(t) for t in texts]
        counts = np.array([len(x) for x in lists], np.int64)
        # A 0 after each text keeps matches inside it.
        codes = np.zeros(int(counts.sum()) + len(texts), np.int64)
        at = offsets(counts + 1)
        for start, words in zip(at, lists):
            codes[start : start + len(words)] = np.fromiter(map(self.symbols.get, words, repeat(0)), np.int64, len(words))
        found: dict[int, list] = {}
        edges = np.flatnonzero(np.diff(np.r_[0, codes > 0, 0]))
        starts, ends = edges[::2], edges[1::2]
        keep = ends - starts >= max(self.shortest, 1)
        starts, ends = starts[keep], ends[keep]
        if self.groups and len(starts):
            taken = offsets(ends - starts + 1)
            origin = np.repeat(starts - taken[:-1], ends - starts + 1) + np.arange(taken[-1])
            symbols = codes[origin]
            symbols[taken[1:] - 1] = 0
            index = FMIndex(symbols, len(self.symbols) + 1)
            for phrases, items in self.groups:
                low, high = index.search(phrases)
                which = np.repeat(np.arange(len(phrases)), high - low)
                rows = np.arange(len(which)) - np.repeat(offsets(high - low)[:-1], high - low) + low[which]
                place = origin[index.locate(rows)]
                text = np.searchsorted(at, place, side="right") - 1
                for t, start, phrase in zip(text.tolist(), (place - at[text]).tolist(), which.tolist()):
                    found.setdefault(t, []).append((start, start + phrases.shape[1], items[phrase]))
        return counts, found


HITS = "struct<n_words:long,spans:array<struct<start:long,end:long>>,items:array<string>,clean:string>"
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
HITS_ARROW = pa.struct([("n_words", pa.int64()), ("spans", SPANS), ("items", pa.list_(pa.string())), ("clean", pa.string())])


def without_words(text: bytes, starts: np.ndarray, ends: np.ndarray) -> str:
    """The text without the words of the spans and what stands between them."""
    words = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(WORD_BYTES))]
    kept, at = [], 0
    for start, end in zip(starts.tolist(), ends.tolist()):
        kept.append(text[at : words[start][0]])
        at = words[end - 1][1]
    return b"".join([*kept, text[at:]]).decode()


def hits_with(phrases: Broadcast):
    """The function that adds one block of phrases to the hits found so far."""

    @F.arrow_udf(HITS)
    def hits(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, earlier in columns:
            rows, earlier = [], earlier.to_pylist()
            for step in text_steps(column, SHARD_BYTES):
                texts = encoded(step)
                counts, found = phrases.value.find(texts)
                for k, (text, n) in enumerate(zip(texts, counts.tolist())):
                    before = earlier[len(rows)] or {"spans": [], "items": [], "clean": None}
                    if k not in found:
                        rows.append({**before, "n_words": n})
                        continue
                    spans = [(s["start"], s["end"]) for s in before["spans"]] + [x[:2] for x in found[k]]
                    starts, ends = merged_runs(*np.array(spans, np.int64).T)
                    names = set(before["items"]).union(*(x[2] for x in found[k]))
                    rows.append({
                        "n_words": n,
                        "spans": [{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist())],
                        "items": sorted(names),
                        "clean": without_words(text, starts, ends),
                    })
            yield pa.array(rows, HITS_ARROW)

    return hits


def with_phrase_hits(
    docs: DataFrame, items: DataFrame, window: int = 10, text_col: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Add ``hits``: word count, merged spans of hit words, items found, and the text without them.

    A phrase is each run of ``window`` words of an item, or all words of a shorter
    item.  Words are compared in lower case (A-Z).  ``clean`` is NULL where nothing
    was found.  NULL texts have no words; items without an id hit words but aren't
    listed.  A column already named ``hits`` is replaced.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    part = F.pmod(F.xxhash64("id", "text"), F.lit(passes))
    none = F.lit(None).cast(HITS)
    for i in range(passes):
        own = spark.sparkContext.broadcast(Phrases([tuple(r) for r in items.where(part == i).collect()], window))

        docs = docs.withColumn("hits", hits_with(own)(F.col(text_col), F.col("hits") if i else none))
    return docs
