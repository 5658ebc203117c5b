"""Token counts and packing against the tokenizer itself."""

from collections import Counter

import numpy as np

from rentgrid.llm.packing import pack, plan_bins, tokenized_pieces
from rentgrid.llm.token_counts import load_tokenizer, with_token_counts


def test_counts_equal_the_tokenizer(odd_docs, tokenizer):
    library = load_tokenizer(tokenizer)
    found = with_token_counts(odd_docs, tokenizer).collect()
    assert all(r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids) for r in found)


def test_pieces_hold_all_tokens_and_fill_sequences_without_gaps(odd_docs, tokenizer):
    library = load_tokenizer(tokenizer)
    packed = pack(tokenized_pieces(odd_docs, tokenizer, 64), 64, order_by=("doc_id", "piece")).collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    joined = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(joined.setdefault(r.doc_id, [])) and r.length == len(ids) and (r.piece == 0 or r.length == 64)
        joined[r.doc_id] += ids
    assert joined == {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts.items()}
    sequences = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    # No packing can do with fewer than this: pieces over half the capacity never share a sequence.
    least = max(-(-sum(sequences.values()) // 64), sum(r.length > 32 for r in packed))
    assert len(sequences) <= least + 1


def test_two_items_replace_a_worse_one():
    # Greedy filling takes 6 and 3 of 10; 2 and 2 fill the gap that 3 leaves open.
    plan = plan_bins({6: 1, 3: 1, 2: 2}, 10)
    assert plan[0] == (1, Counter({6: 1, 2: 2}))
    assert sum((Counter({k: n * v for k, v in items.items()}) for n, items in plan), Counter()) == {6: 1, 3: 1, 2: 2}


def test_empty_table(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert with_token_counts(docs, tokenizer).count() == pack(tokenized_pieces(docs, tokenizer)).count() == 0
