"""Token alignment against a plain version that walks the tokens one by one."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import sentencepiece
from tokenizers import Tokenizer

from rentgrid.llm import alignment
from rentgrid.llm.alignment import align_tokens, common_ends
from rentgrid.llm.word_ids import bytes_of_signs
from rentgrid.session import pin


def plain_groups(text, tokenizer, model):
    """Groups of token ids, found by comparing byte offsets; none if the bytes differ."""
    sign = bytes_of_signs()
    a = tokenizer.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(sign[c] for c in tokenizer.id_to_token(i))) for i in a.ids]
    b = [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()) for i in model.encode(text) for p in [model.id_to_piece(i)]]
    whole = (" " + text).encode()
    if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
        return []
    ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in (a, b)]
    both, groups, start = sorted(set(ends[0]) & set(ends[1])), [], 0
    for end in both:
        groups.append(tuple([i for (i, _), e in zip(side, own) if start < e <= end] for side, own in zip((a, b), ends)))
        start = end
    return groups


def test_alignment_equals_the_plain_version(spark, odd_docs, tokenizer):
    second = os.path.join(os.path.dirname(tokenizer), "piece_bpe_32k.model")
    # Made up for the test: texts that the second tokenizer changes, control signs, and a long run without common ends.
    extra = [(9001, "a▁b c"), (9002, "x\x00y \x01 z"), (9003, "=" * 3000 + "\n" * 700), (9003, "<s> a"), (None, "twice"), (9005, "ﬁ ½ é　b")]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    library, model = Tokenizer.from_file(tokenizer), sentencepiece.SentencePieceProcessor(model_file=second)
    library.encode_special_tokens = True
    rows = [(r.doc_id, plain_groups(r.text or "", library, model)) for r in docs.collect()]
    links = [Counter((a, b) for x, y in groups for a in x for b in y) for _, groups in rows]
    count = Counter(pair for own in links for pair in own)
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    want = []
    for (i, groups), own in zip(rows, links):
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        want.append((
            i, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), own.total(),
            sum(n for p, n in own.items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in own.items()),
            hashlib.sha256(text.encode()).hexdigest() if text else "", text,
        ))
    found = align_tokens(docs, tokenizer, second, keep_groups=True)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups"]
    assert sorted(map(repr, map(tuple, found.select(columns).collect()))) == sorted(map(repr, want))


def test_pieces_of_a_merge_miss_no_common_end():
    random.seed(5)
    for piece in (1, 2, 3, 7):
        for _ in range(100):
            a, b = (np.array(sorted(random.sample(range(60), random.randint(0, 30))), np.int64) for _ in range(2))
            assert common_ends(a, b, piece).tolist() == sorted({*a.tolist()} & {*b.tolist()})


def test_empty_table(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string, n_a int")
    second = os.path.join(os.path.dirname(tokenizer), "piece_bpe_32k.model")
    assert align_tokens(docs, tokenizer, second).count() == 0


def test_few_blocks_are_held_at_a_time(spark, tokenizer, monkeypatch):
    stored = []
    monkeypatch.setattr(alignment, "pin", lambda *a, **b: stored.append(pin(*a, **b)) or stored[-1])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)  # a block for each document
    try:
        docs = spark.range(0, 30, 1, 1).selectExpr("id AS doc_id", "concat('word ', id) AS text")
        alignment.align_tokens(docs, tokenizer, os.path.join(os.path.dirname(tokenizer), "piece_bpe_32k.model"))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    (path,) = stored[0].inputFiles()
    footer = pq.ParquetFile(path.removeprefix("file://")).metadata
    sizes = [footer.row_group(i).num_rows for i in range(footer.num_row_groups)]
    assert sum(sizes) == 30 and max(sizes) <= 4
