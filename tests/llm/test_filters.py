"""Language, quality, URL and benchmark filters, and preference formatting."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rentgrid.llm.decontamination import with_phrase_hits
from rentgrid.llm.language_id import learn_languages, with_language
from rentgrid.llm.preferences import format_preferences
from rentgrid.llm.quality_rules import binomial_tail, judge_quality, with_measures
from rentgrid.llm.queries import BLOCKED_URLS
from rentgrid.llm.url_filter import GlobAutomaton, judge_urls


def test_held_out_documents_get_their_language(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    held = F.col("doc_id") % 4 == 1
    judged = with_language(docs.where(held), learn_languages(docs.where(~held)))
    right = judged.where("lang = lang_pred").count()
    assert right >= 0.98 * judged.count()


def test_texts_without_letters_have_no_language(spark, odd_docs):
    found = {r.doc_id: r for r in with_language(odd_docs, learn_languages(odd_docs)).collect()}
    assert [found[i * 100].lang_pred for i in (0, 1, 2, 3, 9)] == ["und"] * 5
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in with_language(odd_docs, learn_languages(odd_docs.limit(0))).collect()} == {"und"}


def test_shares_equal_those_of_plain_sets(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("text is not null")

    def grams(text):
        spaced = re.sub(rb"[\x00-\x60\x7b-\x7f]+", b" ", text.lower().encode()).strip()
        return [x[i : i + 4] for x in [b" %s " % spaced] for i in range(len(x) - 3)]

    rows, known = docs.collect(), {}
    for r in rows:
        if r.lang:
            known.setdefault(r.lang, set()).update(grams(r.text))
    model = learn_languages(docs)
    assert model.languages == sorted(known)
    found = model.shares(pa.array([r.text for r in rows]))
    want = [[sum(g in known[k] for g in own) / max(len(own), 1) for k in model.languages] for own in (grams(r.text) for r in rows)]
    assert np.abs(found - want).max() < 0.15 and np.abs(found - want).mean() < 0.01


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("item_bytes", [1 << 20, 200])  # one pass, and several
def test_phrase_hits_equal_brute_force(spark, odd_docs, monkeypatch, item_bytes):
    monkeypatch.setattr("rentgrid.llm.decontamination.ITEM_BYTES", item_bytes)
    items = [(1, "One, TWO three! one two"), (2, "dont"), (3, None), (4, "w3 w0 w3 w6"), (5, "a"), (6, "three one two three " * 20), (None, "é à é")]
    phrases = {}
    for item, text in items:
        own = words(text)
        for k in range(max(len(own) - 4, 0) + 1 if own else 0):
            phrases.setdefault(tuple(own[k : k + 4]), set()).update({str(item)} - {"None"})
    for r in with_phrase_hits(odd_docs, spark.createDataFrame(items, "item_id long, text string"), window=4).collect():
        own, hit, found = words(r.text), set(), set()
        for phrase, names in phrases.items():
            for k in range(len(own) - len(phrase) + 1):
                if tuple(own[k : k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    found |= names
        assert r.hits.n_words == len(own) and r.hits["items"] == sorted(found)
        assert {k for s in r.hits.spans for k in range(s.start, s.end)} == hit
        assert words(r.hits.clean) == [w for k, w in enumerate(own) if k not in hit] if hit else r.hits.clean is None


def test_automaton_equals_single_patterns():
    random.seed(5)
    texts = ["".join(random.choices("ab/", k=random.randint(0, 9))) for _ in range(300)]
    patterns = ["".join(random.choices("ab*?", k=random.randint(0, 7))) for _ in range(60)] + ["**b", "a**", "*/b*"]
    found = GlobAutomaton(patterns).matches([t.encode() for t in texts])
    as_regex = [re.compile(re.sub(r"\*\*|\*|\?", lambda m: {"**": ".*", "*": "[^/]*", "?": "."}[m[0]], p)) for p in patterns]
    assert found.tolist() == [[bool(p.fullmatch(t)) for p in as_regex] for t in texts]


def test_longest_url_rule_wins(spark):
    urls = ["http://A.Example.NET/en/x?q", "http://example.net/de/", "https://badexample.net", "x.net/", None, "http://spam-1.org/fr/", "http://spam-1.org/", "http://o.org/?u=://net/"]
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules, ["*spam-**"]).orderBy("page_id").collect()]
    assert found == [
        ("a.example.net", "/en/x", "example.net/en/", "allow"), ("example.net", "/de/", "net/", "block"), ("badexample.net", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("spam-1.org", "/fr/", "org/fr/", "allow"), ("spam-1.org", "/", None, "block"), ("o.org", "/", None, "allow"),
    ]


def test_junk_hosts_are_blocked_by_whole_words(spark):
    # Hosts made up for this test.
    junk = ["casino.example.com", "www.bets.example.com/en/", "SPAM.example.org", "adult-videos.org/x", "m.buy-pills.net:8080/", "my-ads-host.org", "top.casino", "play.bet:443"]
    clean = ["alphabets.org", "downloads.example.com/", "oil-spills.org", "adults.example.com", "news.org/casino.html", "news.org/free-bets/", "news.org?u=casino.com", "spammer.io"]
    pages = spark.createDataFrame([(f"https://{host}",) for host in junk + clean], "url string")
    found = {r.url[8:]: r.verdict for r in judge_urls(pages, {}, BLOCKED_URLS).collect()}
    assert found == dict.fromkeys(junk, "block") | dict.fromkeys(clean, "allow")


def test_measures_equal_brute_force(spark, odd_docs):
    labels = spark.createDataFrame([(100, 1), (100, 0), (None, 1)], "doc_id long, quality int")
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for r in judge_quality(odd_docs.drop("n_words"), labels).collect():
        own = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        lines = [x for x in texts[r.doc_id].split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(own[k : k + 3]) for k in range(len(own) - 2)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        failed = len(own) < 50 or 2 * len(repeated) > len(own)
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(repeated))
        assert (r.base_failed, r.kept) == (failed, not failed)  # too few labels to prove a cutoff


def test_windows_with_partly_equal_hashes_are_no_repeats(spark):
    # The hashes of "w6336963 x y" and "w30812927 x y" differ only in their last 17 bits.
    text = " ".join(["w6336963 x y w30812927 x y", *(f"f{i}" for i in range(70_000)), "a b c a b c"])
    docs = spark.createDataFrame([(text,), (text + " w6336963 x y",)], "text string")
    assert sorted(r.n_repeat_words for r in with_measures(docs).collect()) == [6, 12]


def test_binomial_tail_is_exact(spark):
    cases = [(100, 0), (500, 3), (3000, 10), (1, 0), (0, 0)]
    found = spark.createDataFrame(cases, "n long, k long").withColumn("p", binomial_tail(F.col("n"), F.col("k"), 0.01)).collect()
    for r in found:
        assert r.p == pytest.approx(sum(math.comb(r.n, j) * 0.01**j * 0.99 ** (r.n - j) for j in range(r.k + 1)), rel=1e-8)


def test_proved_cutoffs_reject_bad_texts_and_few_good_ones(spark):
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.concat(F.lit("w"), (i * F.col("id")).cast("string"))))
    bad = F.col("id") % 10 == 0
    docs = spark.range(1, 20001).select(F.col("id").alias("doc_id"), F.when(bad, F.concat(text, F.lit(" ###" * 20))).otherwise(text).alias("text"), F.lit("en").alias("lang"))
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 10 == 0, 0).otherwise(1).alias("quality"))
    assert [r.doc_id % 10 for r in judge_quality(docs, labels).where("not kept").collect()] == [0] * 2000


def test_preference_pairs_share_their_first_turns(spark):
    # Chat turns made up for this test.
    turns = lambda rows: spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    first = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 1, "assistant", "yes"), (1, 2, "user", None), (2, 0, "user", "same"), (3, 0, "user", "alone")]
    second = [(1, 0, "user", "hi"), (1, 1, "assistant", "no"), (2, 0, "user", "same")]
    found = {r.conv_id: r for r in format_preferences(turns(first), turns(second)).collect()}
    assert found.keys() == {1, 2}
    one = found[1]
    assert (one.n_common_turns, one.prompt, one.rejected) == (1, "<|user|>\nhi\n", "<|assistant|>\nno\n")
    assert one.chosen == "<|assistant|>\nyes\n<|user|>\n\n" and [one.chosen[s.start : s.end] for s in one.chosen_spans] == ["yes\n"]
    assert (found[2].prompt, found[2].chosen, found[2].rejected_spans) == ("<|user|>\nsame\n", "", [])
