"""Deduplication operators against brute force on small rows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from rentgrid.llm.components import connected_components
from rentgrid.llm.simhash import near_duplicate_groups
from rentgrid.llm.suffix_dedup import ByteBlock, common_prefixes, remove_repeated_bytes, two_stage_order
from rentgrid.llm.window_dedup import remove_repeated_windows

WORD = r"[^\x20\x09-\x0D]+"


def rows(df):
    return [tuple(r) for r in df.select("doc_id", "text").collect()]


def test_windows_of_earlier_documents_go(odd_docs):
    words = {i: re.findall(WORD, t or "") for i, t in rows(odd_docs)}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 9):
            first.setdefault(tuple(words[i][k : k + 10]), i)
    found = {r.doc_id: r for r in remove_repeated_windows(odd_docs, window=10).collect()}
    assert found.keys() == words.keys()
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 9) if first[tuple(own[k : k + 10])] < i for j in range(10)}
        assert found[i].n_words == len(own)
        assert found[i].kept == " ".join(w for k, w in enumerate(own) if k not in gone)
        assert {k for s in found[i].removed for k in range(s.start, s.end)} == gone
        assert all(a.end < b.start for a, b in zip(found[i].removed, found[i].removed[1:]))


def test_suffix_order_equals_sorting():
    random.seed(3)
    for _ in range(200):
        text = np.array([random.choice(b"aaab\x00\xff"[: random.randint(1, 6)]) for _ in range(random.randint(5, 200))], np.uint8)
        depth = random.randint(1, min(len(text), 40))
        starts = np.array([random.random() < 0.6 and i + depth <= len(text) for i in range(len(text))])
        order = two_stage_order(text, starts, depth)
        found = [text[i : i + depth].tobytes() for i in order]
        assert sorted(order) == np.flatnonzero(starts).tolist() and found == sorted(found)
        same = common_prefixes(text, order, depth)[1:] == depth
        assert same.tolist() == [a == b for a, b in zip(found, found[1:])]


@pytest.mark.parametrize("buckets", [256, 800, 4096])
def test_anchors_are_spread_evenly_over_buckets(buckets):
    text = "".join(random.Random(3).choices("abcdefgh ", k=1_000_000))
    _, _, bucket = ByteBlock(pa.table({"_id": [1], "_text": [text]}), 100, buckets).distinct()
    counts = np.bincount(bucket, minlength=buckets)
    mean = len(bucket) / buckets
    assert len(bucket) > 20_000 and counts.max() < mean + 6 * mean**0.5 + 6


def test_bytes_that_start_earlier_go(odd_docs):
    seen, expected = set(), {}
    for i, text in sorted(rows(odd_docs), key=lambda r: r[0]):
        text = (text or "").encode()
        gone = set()
        for k in range(len(text) - 39):
            if text[k : k + 40] in seen:
                gone.update(range(k, k + 40))
            seen.add(text[k : k + 40])
        expected[i] = bytes(b for k, b in enumerate(text) if k not in gone)
    found = remove_repeated_bytes(odd_docs, window=40)
    assert found.columns == ["doc_id", "lang", "n_words", "n_bytes", "removed", "kept"]
    assert {r.doc_id: bytes(r.kept) for r in found.collect()} == expected


def test_missing_and_repeated_ids_are_kept(spark):
    text = "same words again and again " * 10
    docs = spark.createDataFrame([(None, text), (None, text), (5, text), (5, text)], "doc_id long, text string")
    assert sorted(len(r.kept) for r in remove_repeated_windows(docs, window=10).collect()) == [0, 0, len(text) - 1, len(text) - 1]
    assert remove_repeated_bytes(docs, window=40).count() == 4
    assert {r.component_id for r in near_duplicate_groups(docs).collect()} == {5}


def test_near_duplicates_equal_all_pairs(odd_docs):
    prints = {}
    for i, text in rows(odd_docs):
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(len(words) - 2, 1))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    found = near_duplicate_groups(odd_docs).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in found} == {i: (prints[i], group[i]) for i in prints}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 160)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_windows(docs).count() == remove_repeated_bytes(docs).count() == near_duplicate_groups(docs).count() == 0
