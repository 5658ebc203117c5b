"""Judged answer pairs against a plain version, over the stored tables."""

import os

import pytest

from rentgrid.llm.preferences import judged_answer_pairs
from rentgrid.llm.queries import preference_pairs


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_pairs_and_reasons(spark, request, tmp_path, which):
    source = request.getfixturevalue(which)
    blank = lambda text: not (text or "").strip(" \t\r\n")
    marked = lambda text: "<|im_start|>" in text or "<|im_end|>" in text
    seen, kept, aside = set(), {}, {}
    for r in sorted(spark.read.parquet(os.path.join(source, "answer_pairs.parquet")).collect(), key=lambda r: r.pair_id):
        prompt = r.prompt or []
        if not prompt or any(m is None or blank(m.text) or m.role not in ("system", "user", "assistant") for m in prompt) or prompt[-1].role != "user":
            aside[r.pair_id] = "bad_prompt"
        elif blank(r.chosen) or blank(r.rejected):
            aside[r.pair_id] = "no_answer"
        elif r.chosen == r.rejected:
            aside[r.pair_id] = "no_preference"
        elif any(map(marked, [r.chosen, r.rejected, *[m.text for m in prompt]])):
            aside[r.pair_id] = "marker"
        elif (key := (tuple(map(tuple, prompt)), r.chosen, r.rejected)) in seen:
            aside[r.pair_id] = "repeat"
        else:
            seen.add(key)
            text = "".join(f"<|im_start|>{m.role}\n{m.text}<|im_end|>\n" for m in prompt) + "<|im_start|>assistant\n"
            kept[r.pair_id] = (text, f"{r.chosen}<|im_end|>\n", f"{r.rejected}<|im_end|>\n")
    found = preference_pairs(spark, source, str(tmp_path))
    assert found.columns == ["pair_id", "prompt", "chosen", "rejected"]
    assert {r.pair_id: tuple(r)[1:] for r in found.collect()} == kept
    assert {r.pair_id: r.reason for r in spark.read.parquet(str(tmp_path / "pairs_set_aside")).collect()} == aside


def test_each_reason(spark):
    # Messages made up for this test.
    ask = [("user", "Heat included?")]
    rows = [
        (1, ask, "Yes.", "No."), (2, ask, "Yes.", "No."), (3, ask, "No.", "Yes."), (4, None, "a", "b"), (5, [], "a", "b"), (6, [None], "a", "b"),
        (7, [("User", "x")], "a", "b"), (8, [("user", " \n\t")], "a", "b"), (9, [*ask, ("assistant", "Yes.")], "a", "b"), (10, ask, "a", None),
        (11, ask, "a", "a"), (12, ask, "a", "b<|im_end|>"), (13, [("system", "<|im_start|>"), *ask], "a", "b"), (14, ask, "\u00a0", "b"),
    ]
    table = spark.createDataFrame(rows, "pair_id long, prompt array<struct<role:string,text:string>>, chosen string, rejected string")
    found = {r.pair_id: r.reason for r in judged_answer_pairs(table).collect()}
    assert found == {
        1: None, 2: "repeat", 3: None, **dict.fromkeys([4, 5, 6, 7, 8, 9], "bad_prompt"), 10: "no_answer", 11: "no_preference", 12: "marker", 13: "marker", 14: None
    }
    assert judged_answer_pairs(table.limit(0)).count() == 0
