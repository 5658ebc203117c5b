"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Equal fingerprints are united first, so copies cost one row.  Fingerprints are
cut into segments; two that differ in few bits must agree, up to a small Hamming
ball, in one segment.  Each fingerprint's segment values and their balls meet in
an equi-join, which keeps pairs whose whole distance is small enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.llm.batches import encoded, text_steps
from rentgrid.llm.components import connected_components
from rentgrid.session import pin

BITS = 64
SEED = 42
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes, shingle: int) -> int:
    """64 majority bits over the hashes of all word shingles; 0 for a text without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    digests = np.frombuffer(b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles]), np.uint8).reshape(-1, BITS // 8)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(digests), 1 << 16):
        ones += np.unpackbits(digests[start : start + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(digests)).tobytes(), signed=True)


def with_fingerprint(docs: DataFrame, shingle: int = 3, text_col: str = "text") -> DataFrame:
    """Add ``fingerprint``, 64 bits as a long.  NULL, empty and blank texts get 0."""

    @F.arrow_udf("long")
    def compute(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([fingerprint(t, shingle) for step in text_steps(column) for t in encoded(step)], pa.int64())

    return docs.withColumn("fingerprint", compute(F.col(text_col)))


def fingerprint_links(prints: DataFrame, max_bits: int = 3, segments: int = 2) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` holds each fingerprint once.  A pair may come once for each segment.
    """
    width = BITS // segments
    radius = max_bits // segments
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    key = lambda i: F.shiftrightunsigned("fingerprint", i * width).bitwiseAND((1 << width) - 1)
    keys = F.array(*[F.struct(F.lit(i).alias("segment"), key(i).alias("key")) for i in range(segments)])
    table = prints.select(F.col("fingerprint").alias("b"), F.inline(keys))
    # Of two values that differ, only the smaller one looks for the larger.
    near = F.filter(F.transform(F.array(*map(F.lit, masks)), lambda m: F.col("key").bitwiseXOR(m)), lambda k: k >= F.col("key"))
    probes = prints.select(F.col("fingerprint").alias("a"), F.inline(keys)).select("a", "segment", F.col("key").alias("own"), F.explode(near).alias("key"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    once = (F.col("own") < probes["key"]) | (F.col("a") < F.col("b"))
    same = (probes["segment"] == table["segment"]) & (probes["key"] == table["key"])
    return probes.join(table, same & close & (F.col("a") != F.col("b")) & once).select("a", "b")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links, the own one included.
    Rows without an id take part in links but never name a group; a group of only
    such rows has a NULL ``component_id``.
    """
    prints = pin(with_fingerprint(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), shingle, "_text").drop("_text"), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("_id").alias("first_id"))
    stars = connected_components(fingerprint_links(classes, max_bits))
    members = stars.union(stars.select("b", "b")).distinct().toDF("fingerprint", "root")
    linked = members.join(classes, "fingerprint")
    roots = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    linked = linked.join(roots, "root").select("fingerprint", "group_id")
    named = classes.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    return prints.join(named, "fingerprint").select(F.col("_id").alias(id_col), "fingerprint", "component_id")
