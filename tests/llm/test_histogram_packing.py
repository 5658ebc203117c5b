"""Packing by the histogram of lengths: nothing is lost and hardly anything padded."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from rentgrid.llm.histogram_packing import filling_combinations, fitted_repeats, pack_by_histogram
from rentgrid.llm.packing import tokenized_pieces
from rentgrid.llm.token_counts import load_tokenizer


def padding(packed, capacity):
    """Checks that rows adjoin in their sequences; returns the padded share of all tokens."""
    filled = defaultdict(int)
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.length > 0 and r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= capacity
    return sum(capacity - n for n in filled.values() if n & (n - 1)) / sum(filled.values())


def test_documents_come_back_whole(odd_docs, tokenizer):
    library = load_tokenizer(tokenizer)
    packed = pack_by_histogram(tokenized_pieces(odd_docs, tokenizer, 64), 64, order_by=("doc_id", "start")).collect()
    assert padding(packed, 64) < 0.01
    joined = defaultdict(list)
    for r in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(joined[r.doc_id]) and r.length == len(ids)
        joined[r.doc_id] += ids
        assert r.doc_tokens == len(library.encode({d.doc_id: d.text for d in odd_docs.collect()}[r.doc_id] or "", add_special_tokens=False).ids) + 1
    assert joined == {d.doc_id: library.encode(d.text or "", add_special_tokens=False).ids + [0] for d in odd_docs.collect()}


@pytest.mark.parametrize("lengths", [[600] * 1000, [1], [1000] * 3 + [24], [*range(1, 1025)], []])
def test_little_padding_for_any_lengths(spark, lengths):
    # Lengths of which few or none add up to a window are cut.
    rows = [(i, 0, n, bytes(4 * n)) for i, n in enumerate(lengths)]
    table = spark.createDataFrame(rows, "doc_id long, start long, length long, ids binary")
    packed = pack_by_histogram(table, 1024, order_by=("doc_id",)).collect()
    assert sum(r.length for r in packed) == sum(lengths) and all(len(r.ids) == 4 * r.length for r in packed)
    assert not lengths or padding(packed, 1024) <= 0.002


def test_combinations_fill_windows_and_repeats_fit_the_histogram():
    random.seed(2)
    truth = Counter({(10, 54): 40, (7, 25): 30, (5, 20, 39): 12, (16,): 9})
    counts = Counter()
    for lengths, n in truth.items():
        counts.update({length: lengths.count(length) * n for length in lengths})
    found = filling_combinations(counts, 64)
    assert set(truth) <= set(found) and all(sum(c) in {1, 2, 4, 8, 16, 32, 64} for c in found)
    used = Counter()
    for lengths, n in zip(found, fitted_repeats(found, counts, sweeps=200)):
        assert n >= 0
        used.update({length: lengths.count(length) * n for length in lengths})
    assert all(abs(used[length] - n) < 1 for length, n in counts.items())
