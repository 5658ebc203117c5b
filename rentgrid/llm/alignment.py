"""Alignment of the tokens that two tokenizers give to the same texts.

Tokens are known by the bytes they end at.  Where an end of the one meets an end
of the other, a group of tokens closes; tokens of one group are linked.  Merging
the two lists of ends is divided by diagonal binary searches into pieces of equal
work, however long a text is.  How many documents hold a pair of ids linked is
counted over the whole corpus and brought back to each document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.llm.batches import offsets, text_steps
from rentgrid.llm.word_ids import text_bytes, text_encoder, with_blank
from rentgrid.session import pin

# Bytes of text that one block of documents holds, and ends that one piece of a merge takes.
BLOCK_BYTES = 3 << 20
PIECE = 1 << 16
# Blocks that the stored table's writers and readers hold at a time: each is one row of many megabytes.
ROW_GROUP = {"parquet.block.row.count.limit": "4"}
# Links of a group above which its repeated ids are merged before they are paired.
LARGE_GROUP = 256


def merge_cuts(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> np.ndarray:
    """How many of ``a`` come before each ``piece``-th place of the merged lists (``a`` first on ties)."""
    diagonal = np.r_[np.arange(0, len(a) + len(b), piece), len(a) + len(b)]
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - middle - 1, 0, len(b) - 1)])
        low = np.where(before, middle + 1, low)
        high = np.where(open_ & ~before, middle, high)
    return low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> np.ndarray:
    """Values of both strictly rising lists, found piece by piece."""
    if not len(a) or not len(b):
        return np.zeros(0, np.int64)
    i = merge_cuts(a, b, piece)
    j = np.r_[np.arange(0, len(a) + len(b), piece), len(a) + len(b)] - i
    found = []
    for a0, a1, b0, b1 in zip(i, i[1:], j, j[1:]):
        # An end may be the last of the piece before here and the first of this one there.
        if a0 and b0 < len(b) and a[a0 - 1] == b[b0]:
            found.append(a[a0 - 1 : a0])
        merged = np.concatenate([a[a0:a1], b[b0:b1]])
        merged.sort(kind="stable")
        found.append(merged[1:][merged[1:] == merged[:-1]])
    return np.concatenate(found)


def counted(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and how often each occurs or the sum of its weights."""
    if weights is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.diff(np.r_[first, len(keys)]) if weights is None else np.add.reduceat(weights, first) if len(first) else weights


def linked_pairs(a: np.ndarray, b: np.ndarray, a_at: np.ndarray, b_at: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of (text, id of A, id of B), sorted, and how many links of each there are.

    ``a_at`` and ``b_at`` hold where the tokens of each group start; ``text`` the group's text.
    """
    n_a, n_b = np.diff(a_at), np.diff(b_at)
    large = n_a * n_b > LARGE_GROUP
    # Each token of A in a small group meets all of B's there.
    of = np.repeat(np.arange(len(n_a)), n_a)
    times = np.where(large, 0, n_b)[of]
    at = offsets(times)
    partner = np.repeat(b_at[:-1][of] - at[:-1], times)
    partner += np.arange(at[-1])
    keys = np.repeat((text[of] << 32) | (a.astype(np.int64) << 16), times)
    keys |= b[partner]
    found = [counted(keys)]
    for g in np.flatnonzero(large):
        ids_a, in_a = counted(a[a_at[g] : a_at[g + 1]].astype(np.int64))
        ids_b, in_b = counted(b[b_at[g] : b_at[g + 1]].astype(np.int64))
        found.append((((text[g] << 32) | (ids_a[:, None] << 16) | ids_b).ravel(), np.outer(in_a, in_b).ravel()))
    return found[0] if len(found) == 1 else counted(*map(np.concatenate, zip(*found)))


def written_groups(a: np.ndarray, b: np.ndarray, a_at: np.ndarray, b_at: np.ndarray, names: np.ndarray, size: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as ``a1,a2|b1;`` in one string, and where each group starts in it.

    ``names`` holds the decimal ids, first with a comma, then with a bar, then with a semicolon behind, ``size`` their lengths.
    """
    n = len(names) // 3
    a, b = a.astype(np.int64), b.astype(np.int64)
    a[a_at[1:] - 1] += n
    b[b_at[1:] - 1] += 2 * n
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.repeat(b_at[:-1], np.diff(a_at))] = a
    order[np.arange(len(b)) + np.repeat(a_at[1:], np.diff(b_at))] = b
    return b"".join(names[order].tolist()), offsets(size[order])[a_at + b_at]


def byte_strings(values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """An array to pick byte strings from without copying them, and their lengths."""
    return np.array(values, object), np.array([*map(len, values)], np.int64)


class Aligner:
    """The two tokenizers with the bytes of their tokens: a byte-level BPE file and a sentencepiece model."""

    def __init__(self, path_a: str, path_b: str):
        self.a, self.b = text_encoder(path_a, specials=False), text_encoder(path_b)
        model = self.b.words.model
        pieces = [(i, model.id_to_piece(i)) for i in range(model.vocab_size())]
        self.bytes_b, self.size_b = byte_strings([bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in pieces])
        self.size_a = self.a.words.size
        ids = range(max(len(self.size_a), len(pieces)))
        if ids.stop > 1 << 16:
            raise ValueError("vocabularies may hold 65,536 tokens at most")
        self.names, self.name_size = byte_strings([b"%d%s" % (i, sign) for sign in (b",", b"|", b";") for i in ids])

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of A and B and each text's place in them; none where the bytes of B aren't those of the text."""
        spaced = with_blank(texts)
        (a, a_at), (b, b_at) = self.a(spaced), self.b(texts)
        data, at = text_bytes(spaced)
        data, joined = data.tobytes(), b"".join(self.bytes_b[b].tolist())
        if data != joined:
            own = offsets(self.size_b[b])[b_at]
            same = np.array([data[i:j] == joined[k:m] for i, j, k, m in zip(at, at[1:], own, own[1:])])
            n_a, n_b = np.diff(a_at), np.diff(b_at)
            a, b = a[np.repeat(same, n_a)], b[np.repeat(same, n_b)]
            a_at, b_at = offsets(n_a * same), offsets(n_b * same)
        return a, b, a_at, b_at

    def block(self, number: int, ids: pa.Array, texts: pa.Array, keep_groups: bool) -> dict:
        """One row of the table ``BLOCKS``."""
        a, b, a_at, b_at = self.tokens(texts)
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        ends = common_ends(ends_a, ends_b)
        group_a, group_b = (np.r_[0, np.searchsorted(e, ends) + 1] for e in (ends_a, ends_b))
        groups_at = np.searchsorted(group_a, a_at)
        n_groups = np.diff(groups_at)
        keys, n = linked_pairs(a, b, group_a, group_b, np.repeat(np.arange(len(ids)), n_groups))
        pairs, place = np.unique(keys & 0xFFFFFFFF, return_inverse=True)
        written, at = written_groups(a, b, group_a, group_b, self.names, self.name_size)
        # The last sign of a text's groups is the semicolon that would part it from the next.
        groups = [written[i : max(i, j - 1)] for i, j in zip(at[groups_at], at[groups_at[1:]])]
        links_at = np.searchsorted(keys >> 32, np.arange(len(ids) + 1))
        return {
            "block": number,
            "id": ids,
            "n_a": np.diff(a_at),
            "n_b": np.diff(b_at),
            "n_groups": n_groups,
            "n_links": np.diff(offsets(n)[links_at]),
            "groups_sha256": [hashlib.sha256(g).hexdigest() if g else "" for g in groups],
            "groups": [g.decode() if keep_groups else None for g in groups],
            "pairs": pairs,
            "holders": np.bincount(place, minlength=len(pairs)),
            "links_at": links_at,
            "link_pairs": place.astype(np.int32),
            "link_counts": n,
        }


DOCUMENT = {"id": "long", "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string", "groups": "string"}
BLOCKS = {"block": "long"} | {c: f"array<{t}>" for c, t in DOCUMENT.items()} | {
    "pairs": "array<long>", "holders": "array<long>", "links_at": "array<long>", "link_pairs": "array<int>", "link_counts": "array<long>"
}
ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}


def schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{c} {t}" for c, t in columns.items())


def align_tokens(
    docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text", keep_groups: bool = False
) -> DataFrame:
    """One row per document: its tokens by both tokenizers, the groups they form and how usual their links are.

    A is a byte-level BPE file, given each text with a blank before it; B a
    sentencepiece model, which puts that blank there itself.  Special strings are
    ordinary text.  ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens,
    groups and links.  ``groups_sha256`` is the hash of the groups written as
    ``a1,a2|b1;a3|b2``, and ``groups`` that text itself if asked for.  Over a
    document's links, ``count_sum`` adds up how many documents hold the pair of ids
    linked, and ``n_best`` counts those whose pair is its A id's commonest.

    Texts that are NULL or empty, or that B doesn't give back byte by byte, have
    zeros and ''.  Rows with equal ids stay apart, each a document of its own.  A text
    is aligned whole, however long, in one task.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = Aligner(path_a, path_b), TaskContext.get().partitionId() << 32
        for batch in batches:
            done = 0
            for texts in text_steps(batch["text"], BLOCK_BYTES):
                row = aligner.block(number, batch["id"].slice(done, len(texts)), texts, keep_groups)
                done, number = done + len(texts), number + 1
                kinds = {c: t.removeprefix("array<").removesuffix(">") for c, t in BLOCKS.items()}
                lists = {c: pa.array(row[c], ARROW[t]) for c, t in kinds.items() if c != "block"}
                columns = {"block": pa.array([row["block"]])} | {
                    c: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for c, values in lists.items()
                }
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    blocks = pin(rows.mapInArrow(aligned, schema(BLOCKS)), "aligned", **ROW_GROUP)

    # A block sends each distinct pair once, and gets its count in the corpus back.
    sent = blocks.select(F.col("block").alias("of"), F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "p")).select("of", "place", "p.*")
    counts = sent.groupBy("pairs").agg(F.sum("holders").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pairs", 16)))
    answers = sent.select("of", "place", "pairs").join(counts.withColumn("best", F.col("count") == highest), "pairs")

    def judged(block: pa.Table, answers: pa.Table) -> pa.Table:
        columns = {c: block[c].combine_chunks().flatten() for c in block.column_names if c != "block"}
        at, place, n = (columns[c].to_numpy() for c in ("links_at", "link_pairs", "link_counts"))
        found = {c: columns[c] for c in DOCUMENT}
        for name, column in (("n_best", "best"), ("count_sum", "count")):
            value = np.zeros(answers.num_rows, np.int64)
            value[answers["place"].to_numpy()] = answers[column].to_numpy()
            found[name] = pa.array(np.diff(offsets(value[place] * n)[at]))
        return pa.table(found)

    result = DOCUMENT | {"n_best": "long", "count_sum": "long"}
    done = blocks.groupBy("block").cogroup(answers.groupBy("of")).applyInArrow(judged, schema(result))
    return done.withColumnRenamed("id", id_col).drop(*[] if keep_groups else ["groups"])
