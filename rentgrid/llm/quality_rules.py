"""Text quality rules whose cutoffs keep the share of good texts they reject below a limit.

Labelled good texts are the holdout.  For each stratum, rule and candidate cutoff
the exact binomial tail tells how likely so few false rejections would be if their
true rate were above the limit.  A cutoff counts as proved if that is unlikely even
among all candidates together, and the strictest proved one is used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.session import pin

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CUTOFFS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8)


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by its measures; a NULL text counts as empty.

    ``n_words`` and ``word_chars`` (characters in words), ``n_symbols``, ``n_lines``
    (with a word), ``n_dup_lines`` (equal to an earlier line) and ``n_repeat_words``
    (words in three-word windows that the text holds twice or more).  Windows are
    compared by 64-bit hashes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    docs = docs.withColumns({
        "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")),
        "_lines": lines,
        "word_chars": F.length(F.translate(text, BLANKS, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
    }).drop(text_col)
    docs = docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        # The low bits of a window's key hold its number, the others its hash.
        "_low": F.expr("shiftleft(1L, length(bin(size(_words)))) - 1"),
    }).drop("_lines")
    word = lambda i: F.get("_words", i)
    hashed = lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2))
    key = lambda i: hashed(i).bitwiseAND(-F.col("_low") - 1).bitwiseOR(i.cast("long"))
    windows = F.when(F.size("_words") >= 3, F.transform(F.sequence(F.lit(0), F.size("_words") - 3), key))
    docs = docs.withColumn("_keys", F.sort_array(F.coalesce(windows, F.array().cast("array<bigint>"))))
    same = lambda x, i: F.coalesce(x.bitwiseXOR(F.get("_keys", i)).between(F.lit(0), F.col("_low")), F.lit(False))
    # Sorting plain numbers is quick and finds all repeats; the few windows left are compared by their whole hashes.
    likely = F.transform(F.filter("_keys", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x.bitwiseAND(F.col("_low")))
    whole = lambda at: F.struct(hashed(at.cast("int")).alias("hash"), at.alias("at"))
    docs = docs.withColumn("_likely", F.sort_array(F.transform(likely, whole))).drop("_keys", "_low", "_words")
    equal = lambda x, i: F.coalesce(x["hash"] == F.get("_likely", i)["hash"], F.lit(False))
    repeated = F.filter("_likely", lambda x, i: equal(x, i - 1) | equal(x, i + 1))
    docs = docs.withColumn("_at", F.sort_array(F.transform(repeated, lambda x: x["at"]))).drop("_likely")
    covered = F.transform("_at", lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get("_at", i + 1) - x, F.lit(3).cast("long"))))
    return docs.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)).drop("_at")


def rule_values() -> dict[str, Column]:
    """What each rule limits: shares from 0 up, larger for worse texts."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "symbols": share("n_symbols", "word_chars"),
        "dup_lines": share("n_dup_lines", "n_lines"),
        "repeat_words": share("n_repeat_words", "n_words"),
    }


def log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function for x >= 1, by Stirling's series eight steps further up."""
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    steps = sum((F.log(x + i) for i in range(1, 8)), F.log(x))
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + series - steps


def binomial_tail(n: Column, k: Column, rate: float) -> Column:
    """Probability of at most ``k`` hits in ``n`` trials; 1 where ``k`` is above the mean.

    Terms fall from ``k`` down; those beyond nine standard deviations don't show in a double.
    """
    n, k = n.cast("double"), k.cast("double")
    log_top = log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1) + k * math.log(rate) + (n - k) * math.log1p(-rate)
    last = F.least(k, 50 + 9 * F.sqrt(n * rate)).cast("int")

    def add(state: Column, i: Column) -> Column:
        left = k - i
        return F.struct(
            (state["total"] + state["term"]).alias("total"),
            (state["term"] * left * (1 - rate) / ((n - left + 1) * rate)).alias("term"),
        )

    start = F.struct(F.lit(0.0).alias("total"), F.lit(1.0).alias("term"))
    total = F.aggregate(F.sequence(F.lit(0), last), start, add, lambda state: state["total"])
    return F.when(k > n * rate, F.lit(1.0)).otherwise(F.exp(log_top) * total)


def proved_cutoffs(good: DataFrame, stratum: str, max_rejected: float = 0.02, risk: float = 0.05) -> DataFrame:
    """One row per stratum with a proved cutoff: the strictest of each rule, else NULL.

    With probability ``1 - risk`` all rules together reject at most ``max_rejected``
    of the good texts of every stratum.  Each rule gets an equal part of the limit
    (so a text rejected by several counts for each), each candidate an equal part of the risk.
    """
    rules = rule_values()
    counts = good.groupBy(stratum).agg(
        F.count("*").alias("_n"),
        *[F.count_if(value > cutoff).alias(f"_{rule}_{i}") for rule, value in rules.items() for i, cutoff in enumerate(CUTOFFS)],
    )
    counts = pin(counts, "rejections")
    limit = risk / max(1, counts.count() * len(rules) * len(CUTOFFS))
    candidates = [
        F.struct(F.lit(rule).alias("_rule"), F.lit(cutoff).alias("_cutoff"), F.col(f"_{rule}_{i}").alias("_k"))
        for rule in rules
        for i, cutoff in enumerate(CUTOFFS)
    ]
    tail = binomial_tail(F.col("_n"), F.col("_k"), max_rejected / len(rules))
    proved = counts.select(F.col(stratum), "_n", F.inline(F.array(*candidates))).where(tail <= limit)
    return proved.groupBy(stratum).agg(*[F.min(F.when(F.col("_rule") == rule, F.col("_cutoff"))).alias(f"max_{rule}") for rule in rules])


def judge_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum: str = "lang",
    max_rejected: float = 0.02, risk: float = 0.05,
) -> DataFrame:
    """Measures of every text, ``base_failed`` and ``kept``.

    Fixed rules reject texts under 50 words or with over half their words in repeated
    windows.  Of the others, those above a proved cutoff of their stratum go.  A text
    is good if all its ``labels`` rows have quality 1; without enough of them a
    stratum (NULL is one) keeps all its texts.
    """
    measured = with_measures(docs.select(id_col, F.col(stratum).alias("_stratum"), F.col(text_col).alias("_text")), "_text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = pin(measured.withColumn("base_failed", failed), "measures")
    good = labels.groupBy(id_col).agg(F.min(F.coalesce("quality", F.lit(0))).alias("_good")).where("_good = 1").select(id_col)
    cutoffs = proved_cutoffs(measured.where("not base_failed").join(good, id_col, "left_semi"), "_stratum", max_rejected, risk)
    cutoffs = cutoffs.withColumnRenamed("_stratum", "_of")
    judged = measured.join(cutoffs, F.col("_stratum").eqNullSafe(F.col("_of")), "left")
    over = [F.coalesce(value > F.col(f"max_{rule}"), F.lit(False)) for rule, value in rule_values().items()]
    rejected = F.col("base_failed")
    for x in over:
        rejected = rejected | x
    return judged.withColumn("kept", ~rejected).drop("_of", *[f"max_{rule}" for rule in rule_values()]).withColumnRenamed("_stratum", stratum)
