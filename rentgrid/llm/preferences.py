"""Formatting preference pairs: one prompt, two completions, and the spans to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int>>"


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def _render(turn: Column) -> Column:
    return F.concat(_header(turn), F.coalesce(turn["text"], F.lit("")), F.lit("\n"))


def _learned(turns: Column, role: str) -> Column:
    """Character spans of the role's texts, line end included, in the joined turns."""
    def add(state: Column, turn: Column) -> Column:
        end = state["end"] + F.length(_render(turn))
        own = F.array(F.struct((state["end"] + F.length(_header(turn))).alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == role, F.concat(state["spans"], own)).otherwise(state["spans"])
        return F.struct(end.alias("end"), spans.cast(SPANS).alias("spans"))

    start = F.struct(F.lit(0).alias("end"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(turns, start, add, lambda state: state["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id", learn_role: str = "assistant") -> DataFrame:
    """One row per conversation that both tables hold.

    Both have the id, ``turn``, ``role`` and ``text``.  The longest run of equal first
    turns becomes ``prompt``; the turns after it become ``chosen`` and ``rejected``.
    ``chosen_spans`` and ``rejected_spans`` tell which characters of a completion to
    learn from: the texts of ``learn_role``.  Repeated rows count once, turns are in
    order of number, and of equal numbers in order of role and text.  Equal
    conversations have empty completions; NULL roles and texts are rendered empty.
    """
    side = lambda df, name: df.select(id_col, F.lit(name).alias("_side"), F.struct("turn", "role", "text").alias("_turn"))
    turns = side(chosen, "chosen").unionByName(side(rejected, "rejected"))
    own = lambda name: F.sort_array(F.collect_set(F.when(F.col("_side") == name, F.col("_turn")))).alias(f"_{name}")
    pairs = turns.groupBy(id_col).agg(own("chosen"), own("rejected")).where("size(_chosen) > 0 and size(_rejected) > 0")
    differ = F.transform("_chosen", lambda t, i: F.when(~t.eqNullSafe(F.get("_rejected", i)), i))
    pairs = pairs.withColumn("n_common_turns", F.coalesce(F.array_min(differ), F.size("_chosen")))
    joined = lambda turns: F.array_join(F.transform(turns, _render), "")
    rest = lambda name: F.slice(f"_{name}", F.col("n_common_turns") + 1, F.size(f"_{name}"))
    pairs = pairs.select(id_col, "n_common_turns", F.slice("_chosen", F.lit(1), F.col("n_common_turns")).alias("_prompt"), rest("chosen").alias("_chosen"), rest("rejected").alias("_rejected"))
    return pairs.select(
        id_col,
        "n_common_turns",
        joined("_prompt").alias("prompt"),
        joined("_chosen").alias("chosen"),
        _learned(F.col("_chosen"), learn_role).alias("chosen_spans"),
        joined("_rejected").alias("rejected"),
        _learned(F.col("_rejected"), learn_role).alias("rejected_spans"),
    )


MARKERS = ("<|im_start|>", "<|im_end|>")
ROLES = ("system", "user", "assistant")


def blank(text: Column) -> Column:
    """NULL, or nothing but spaces, tabs and line breaks."""
    return F.coalesce(F.btrim(text, F.lit(" \t\r\n")) == "", F.lit(True))


def judged_answer_pairs(pairs: DataFrame) -> DataFrame:
    """Judged answers to a conversation in one chat template, each with ``reason``, NULL for pairs to train on.

    ``prompt`` holds the conversation with the opening of the answer, ``chosen`` and
    ``rejected`` the answers with their end mark.  Reasons to set a pair aside, the
    first that applies: 'bad_prompt' (no messages, a blank text, another role, or
    no question at the end), 'no_answer', 'no_preference' (equal answers), 'marker'
    (a text holds a mark of the template) and 'repeat' (of equal pairs the smallest id stays).
    """
    start, end = MARKERS
    sound = lambda m: m.isNotNull() & ~blank(m["text"]) & F.coalesce(m["role"].isin(*ROLES), F.lit(False))
    asked = (F.size("prompt") > 0) & F.forall("prompt", sound) & (F.element_at("prompt", -1)["role"] == "user")
    marked = lambda text: text.contains(start) | text.contains(end)
    reason = (
        F.when(~F.coalesce(F.when(F.size("prompt") > 0, asked), F.lit(False)), "bad_prompt")
        .when(blank(F.col("chosen")) | blank(F.col("rejected")), "no_answer")
        .when(F.col("chosen") == F.col("rejected"), "no_preference")
        .when(marked(F.col("chosen")) | marked(F.col("rejected")) | F.exists("prompt", lambda m: marked(m["text"])), "marker")
    )
    judged = pairs.select("pair_id", "prompt", "chosen", "rejected", reason.alias("_reason"))
    first = judged.where("_reason is null").groupBy("prompt", "chosen", "rejected").agg(F.min("pair_id").alias("pair_id"))
    judged = judged.join(first.select("pair_id", F.lit(True).alias("_first")), "pair_id", "left")
    message = lambda m: F.concat(F.lit(start), m["role"], F.lit("\n"), m["text"], F.lit(f"{end}\n"))
    return judged.select(
        "pair_id",
        F.concat(F.array_join(F.transform("prompt", message), ""), F.lit(f"{start}assistant\n")).alias("prompt"),
        F.concat("chosen", F.lit(f"{end}\n")).alias("chosen"),
        F.concat("rejected", F.lit(f"{end}\n")).alias("rejected"),
        F.coalesce("_reason", F.when(F.col("_first").isNull(), "repeat")).alias("reason"),
    )
